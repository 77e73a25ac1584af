"""What differs between two states of a table, so that copies elsewhere can follow it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.silver import Star

#: Tables that change with the feeds, and the key that tells their rows apart.
KEYS = {"dim_customer": "cst_id", "dim_product": "prd_key", "fact_sales": "sls_ord_id"}


def table_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """(row_key, change, changed_columns): keys that were added, removed or changed between two states of a table.

    NULL equals NULL, also as a key. Where several rows share a key, a column differs when its values differ, repeats
    counted. Both states are read once and meet in one shuffle, in which only a sum of hashes for each
    column travels: later rows count up, earlier ones down, and a column with equal values ends at zero.
    """
    columns = earlier.columns
    both = earlier.withColumn("side", F.lit(-1)).unionByName(later.withColumn("side", F.lit(1)))
    hashes = [F.sum(F.xxhash64(F.isnull(c), c).cast("decimal(20,0)") * F.col("side")).alias(f"sum {i}") for i, c in enumerate(columns)]
    sums = both.groupBy(F.col(key).cast("string").alias("row_key")).agg(F.count_if(F.col("side") < 0).alias("before"), F.count_if(F.col("side") > 0).alias("after"), *hashes)
    differing = F.array_compact(F.array(*[F.when(F.col(f"sum {i}") != 0, F.lit(c)) for i, c in enumerate(columns)]))
    change = F.when(F.col("before") == 0, "added").when(F.col("after") == 0, "removed").when(F.size(differing) > 0, "changed")
    found = sums.select("row_key", change.alias("change"), differing.alias("changed_columns")).where("change is not null")
    return found.withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))


def star_changes(earlier: Star, later: Star, keys: Mapping[str, str] = KEYS) -> DataFrame:
    """table_changes() of customers, products and facts, with table_name in front."""
    before, after = earlier.tables(), later.tables()
    parts = [table_changes(before[t], after[t], key).select(F.lit(t).alias("table_name"), "*") for t, key in keys.items()]
    return reduce(DataFrame.unionByName, parts)
