"""Shared test helpers: DuckDB over the feeds, and multiset comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from salesmart.schemas import FEEDS


def data_dir(scale: str) -> str:
    """Folder of one test scale, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(feeds_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` on DuckDB with each feed registered as a view of its own name."""
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, expected_rows, context: str = "") -> None:
    """Equal as multisets of rows; on failure show a few differences."""
    got = normalise(tuple(r) for r in spark_rows)
    want = normalise(expected_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{context}: {sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )


def plain_report(star, name: str) -> list[tuple]:
    """A gold report worked out row by row from the collected star."""
    people = {c.cst_id: c for c in star.dim_customer.collect()}
    goods = {p.prd_id: p for p in star.dim_product.collect()}
    days = {d.date_key: d for d in star.dim_date.collect()}
    groups: dict[tuple, list] = {}
    for fact in star.fact_sales.collect():
        who, what, day = people.get(fact.cst_id), goods.get(fact.prd_id), days.get(fact.sls_date_id)
        if name == "potential_customer":
            key = who and (who.cst_id, who.full_name, who.cst_birthday, who.age, who.country)
        elif day is None:
            key = None
        elif name == "sales_by_region":
            key = who and (day.year, who.country)
        elif name == "revenue_by_month_year":
            key = what and (day.month, day.year, what.prd_id)
        elif name == "monthly_active_customers":
            key = day.month, day.year
        elif name == "product_sales_ranking":
            key = what and (day.year, what.prd_id, what.prd_key)
        else:
            bands = ((17, "Under 18"), (25, "18-25"), (40, "26-40"), (50, "41-50"))
            key = who and (next((b for top, b in bands if who.age is not None and who.age <= top), "Over 51"), day.year, who.country)
        if key:
            groups.setdefault(key, []).append(fact)

    def total(facts, column):
        values = [f[column] for f in facts if f[column] is not None]
        return sum(values) if values else None

    def rank(value, values):
        higher = {v for v in values if v is None or (value is not None and v > value)}
        return 1 if value is None else len(higher) + 1

    money = {k: total(facts, "sls_price") for k, facts in groups.items()}
    pieces = {k: total(facts, "sls_quantity") for k, facts in groups.items()}
    buyers = {k: len({f.cst_id for f in facts} - {None}) for k, facts in groups.items()}
    if name == "potential_customer":
        return [(*k, m, rank(m, money.values())) for k, m in money.items()]
    if name == "product_sales_ranking":
        year = lambda of, k: [v for other, v in of.items() if other[0] == k[0]]
        return [(*k, pieces[k], rank(pieces[k], year(pieces, k)), money[k], rank(money[k], year(money, k))) for k in groups]
    last = {"sales_by_region": lambda k: (money[k], pieces[k]), "revenue_by_month_year": lambda k: (money[k],),
            "monthly_active_customers": lambda k: (buyers[k],), "customer_segmentation_age": lambda k: (buyers[k], money[k])}[name]
    return [(*k, *last(k)) for k in groups]
