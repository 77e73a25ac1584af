"""Each job against the DuckDB statement of what it returns, over the same feeds."""

import pytest

from helpers import assert_same_rows, duckdb_rows
from salesmart import jobs
from salesmart.plans.duckdb_sql import available, duckdb_query

NAMES = [n for n in available() if n not in ("build_dim_customer", "build_dim_product", "build_dim_date", "build_fact_sales")]


def _silver(spark, feeds_dir, name):
    star = jobs.star_from_feeds(spark, feeds_dir)
    return {
        "build_dim_customer": star.dim_customer,
        "build_dim_product": star.dim_product,
        "build_dim_date": star.dim_date,
        "build_fact_sales": star.fact_sales,
    }[name]


@pytest.mark.parametrize("name", NAMES)
def test_report(spark, feeds_dir, name):
    df = getattr(jobs, name)(spark, feeds_dir)
    assert_same_rows(df.collect(), duckdb_rows(feeds_dir, duckdb_query(name)), name)


def test_report_order(spark, feeds_dir):
    years = [r["year"] for r in jobs.sales_by_region(spark, feeds_dir).collect()]
    assert years == sorted(years)
    months = [r["month"] for r in jobs.monthly_active_customers(spark, feeds_dir).collect()]
    assert months == sorted(months)
