"""Keep one defined row per key.

The survivor of a key is the minimum of an ordering struct, so it is chosen
by an ordinary aggregate: Spark pre-aggregates each map partition before the
shuffle, a hot key arrives at its reducer as one row per map task, and the
result does not depend on row order or partitioning. Because ``min`` is
associative, the same rule merges a stored survivor with later candidates,
which is what the incremental loads rely on.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(c: Column) -> list[Column]:
    """Ascending, NULLs last."""
    return [c.isNull(), c]


def desc_number(c: Column) -> list[Column]:
    """Descending for an integer column, NULLs last."""
    return [c.isNull(), -c.cast("bigint")]


def desc_date(c: Column) -> list[Column]:
    """Descending for a date column, NULLs last."""
    return [c.isNull(), -F.unix_date(c)]


def ordering(parts: Iterable[list[Column]]) -> Column:
    """A struct whose natural order is the lexicographic order of ``parts``."""
    cols = [c for part in parts for c in part]
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)])


def keep_survivor(
    df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str]
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is smallest.

    Returns ``columns`` (which should include the keys) plus ``_order``, the
    winning ordering struct, so callers can merge later candidates.
    """
    best = F.min(F.struct(order.alias("o"), F.struct(*columns).alias("r"))).alias("_best")
    return df.groupBy(*keys).agg(best).select("_best.r.*", F.col("_best.o").alias("_order"))
