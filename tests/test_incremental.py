"""Incremental merges end equal to full builds, and replaying a batch changes nothing."""

from pyspark.sql import functions as F

from helpers import assert_same_rows
from salesmart.plans import incremental
from salesmart.plans.silver import build_dim_customer, build_dim_product, build_fact_sales
from salesmart.sources.feeds import read_parquet_feeds


def _halves(df):
    # A deterministic split of the test feeds into an earlier and a later part.
    h = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % 3
    return df.filter(h != 0), df.filter(h == 0)


def test_customer_upsert_equals_full_build(spark, small_dir):
    f = read_parquet_feeds(spark, small_dir)
    parts = {n: _halves(f[n]) for n in ("crm_customers", "erp_customers", "erp_locations")}
    state = incremental.customer_state(*(parts[n][0] for n in ("crm_customers", "erp_customers", "erp_locations")))
    dim = incremental.customers_from_state(state).checkpoint()
    late = [parts[n][1] for n in ("crm_customers", "erp_customers", "erp_locations")]
    merged, state = incremental.upsert_customers(dim, state, *late)
    merged = merged.checkpoint()
    again, _ = incremental.upsert_customers(merged, state, *late)
    full = build_dim_customer(f["crm_customers"], f["erp_customers"], f["erp_locations"]).collect()
    assert_same_rows(merged.select(*incremental.CUSTOMER_COLUMNS).collect(), [tuple(r) for r in full], "merge")
    assert_same_rows(again.select(*incremental.CUSTOMER_COLUMNS).collect(), [tuple(r) for r in full], "replay")


def test_product_upsert_equals_full_build(spark, small_dir):
    f = read_parquet_feeds(spark, small_dir)
    early, late = _halves(f["crm_products"])
    dim = build_dim_product(early, f["erp_categories"]).checkpoint()
    once = incremental.upsert_products(dim, late, f["erp_categories"]).checkpoint()
    twice = incremental.upsert_products(once, late, f["erp_categories"])
    full = [tuple(r) for r in build_dim_product(f["crm_products"], f["erp_categories"]).collect()]
    assert_same_rows(once.collect(), full, "merge")
    assert_same_rows(twice.collect(), full, "replay")


def test_fact_append_equals_full_build(spark, small_dir):
    f = read_parquet_feeds(spark, small_dir)
    customers = build_dim_customer(f["crm_customers"], f["erp_customers"], f["erp_locations"]).checkpoint()
    products = build_dim_product(f["crm_products"], f["erp_categories"]).checkpoint()
    first, second = _halves(f["crm_sales"])
    fact = spark.createDataFrame([], incremental.FACT_SALES)
    for batch in (second, first, first):
        fact = incremental.append_sales(fact, batch, customers, products).checkpoint()
    full = [tuple(r) for r in build_fact_sales(f["crm_sales"], customers, products).collect()]
    assert_same_rows(fact.collect(), full, "append")
