"""Data-quality checks on the silver tables.

Every check is a lazy aggregate that yields rows of
``(table_name, check_name, violations, passed)``; a gate collects those few
rows and refuses to write when one fails. Checks that look at every row of a
table share one pass over it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmart.schemas import FOREIGN_KEYS, MAX_TEXT_LENGTH, PRIMARY_KEYS


CHECK_SCHEMA = "table_name string, check_name string, violations bigint, passed boolean"


class QualityGateError(RuntimeError):
    """A table failed a check and was not written."""


def _rows(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """One aggregate pass over ``df``; one output row per named violation count."""
    if not checks:
        return df.sparkSession.createDataFrame([], CHECK_SCHEMA)
    agg = df.agg(*[v.cast("bigint").alias(f"c{i}") for i, (_, v) in enumerate(checks)])
    cells = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("violations"))
        for i, (name, _) in enumerate(checks)
    ])
    return agg.select(F.inline(cells)).select(
        F.lit(table).alias("table_name"),
        "check_name",
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def not_null_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL."""
    return _rows(df, table, [(f"not_null:{key}", F.count_if(F.col(key).isNull()))])


def not_empty_check(df: DataFrame, table: str) -> DataFrame:
    """1 when the table has no rows."""
    return _rows(df, table, [("not_empty", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))])


def calendar_check(dim_date: DataFrame, expected_days: int) -> DataFrame:
    """Difference between the calendar's row count and the days of its range."""
    return _rows(
        dim_date, "dim_date", [("calendar", F.abs(F.count(F.lit(1)) - F.lit(expected_days)))]
    )


def column_fit_check(df: DataFrame, table: str, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Per text column, rows longer than ``max_length`` characters (NULL fits)."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return _rows(
        df, table, [(f"fits:{c}", F.count_if(F.length(c) > max_length)) for c in text_cols]
    )


def primary_key_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0))
    return _rows(per_key, table, [("primary_key", F.coalesce(bad, F.lit(0)))])


def foreign_key_check(
    fact: DataFrame, fk: str, dim: DataFrame, pk: str, table: str = "fact_sales"
) -> DataFrame:
    """Fact rows whose non-NULL key has no dimension row; NULL keys pass.

    Fact keys are counted per key before the anti join, so a hot key crosses
    the shuffle as one row.
    """
    per_key = fact.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    keys = dim.select(F.col(pk).alias(fk)).distinct()
    orphans = per_key.join(keys, fk, "left_anti")
    return _rows(orphans, table, [(f"foreign_key:{fk}", F.coalesce(F.sum("n"), F.lit(0)))])


def key_checks(df: DataFrame, table: str, key: str | None, calendar_days: int | None = None) -> DataFrame:
    """Not-NULL key (when ``key`` is given), not empty and, for a calendar, its length: one pass."""
    checks = []
    if key is not None:
        checks.append((f"not_null:{key}", F.count_if(F.col(key).isNull())))
    checks.append(("not_empty", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)))
    if calendar_days is not None:
        checks.append(("calendar", F.abs(F.count(F.lit(1)) - F.lit(calendar_days))))
    return _rows(df, table, checks)


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_checks(tables: Mapping[str, DataFrame], calendar_days: int) -> dict[str, DataFrame]:
    """Every check of the star, grouped by kind, each a DataFrame of check rows."""
    names = ["dim_customer", "dim_product", "dim_date", "fact_sales"]
    fact = tables["fact_sales"]
    return {
        "not_null": union_all([not_null_check(tables[t], t, PRIMARY_KEYS[t]) for t in names]),
        "not_empty": union_all([not_empty_check(tables[t], t) for t in names]),
        "calendar": calendar_check(tables["dim_date"], calendar_days),
        "primary_key": union_all([primary_key_check(tables[t], t, PRIMARY_KEYS[t]) for t in names]),
        "foreign_key": union_all(
            [foreign_key_check(fact, fk, tables[dim], pk) for fk, dim, pk in FOREIGN_KEYS]
        ),
        "column_fit": union_all([column_fit_check(tables[t], t) for t in names]),
    }


def failures(check_rows: DataFrame) -> list[tuple[str, str, int]]:
    """The failed checks, collected (a handful of rows at most)."""
    bad = check_rows.filter(~F.col("passed")).collect()
    return [(r["table_name"], r["check_name"], r["violations"]) for r in bad]


def enforce(check_rows: DataFrame) -> None:
    """Raise ``QualityGateError`` when any check row failed."""
    bad = failures(check_rows)
    if bad:
        raise QualityGateError("quality checks failed: " + ", ".join(f"{t} {c}={v}" for t, c, v in bad))
