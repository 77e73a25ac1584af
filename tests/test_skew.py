"""A customer holding a third of all sales lines: results must not change when Spark splits it."""

from pyspark.sql import functions as F

from helpers import assert_same_rows
from salesmart.plans import gold
from salesmart.plans.silver import build_star
from salesmart.sources.feeds import read_warehouse_feeds

SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _with_hot_customer(feeds):
    # Every third sales line is moved to one existing customer id, made up for the test;
    # the lines are spread over several tasks so a hot partition can be split.
    sales = feeds["crm_sales"].repartition(8)
    hot = F.when(F.abs(F.xxhash64("sls_ord_num", "sls_prd_key")) % 3 == 0, F.lit("11000"))
    return {**feeds, "crm_sales": sales.withColumn("sls_cust_id", F.coalesce(hot, F.col("sls_cust_id")))}


def _collect(spark, feeds, settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        star = build_star(feeds, spark)
        fact = star.fact_sales.collect()
        plan = star.fact_sales._jdf.queryExecution().executedPlan().toString()
        return fact, gold.sales_by_region(star).collect(), plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_customer_gives_the_same_results(spark, small_dir):
    feeds = _with_hot_customer(read_warehouse_feeds(spark, small_dir))
    split_fact, split_region, plan = _collect(spark, feeds, SKEW_SETTINGS)
    plain_fact, plain_region, _ = _collect(spark, feeds, {"spark.sql.adaptive.enabled": "false"})
    assert "SortMergeJoin(skew=true)" in plan
    assert_same_rows(split_fact, [tuple(r) for r in plain_fact], "fact")
    assert_same_rows(split_region, [tuple(r) for r in plain_region], "sales_by_region")
    hot = sum(1 for r in split_fact if r["cst_id"] == 11000)
    assert hot > len(split_fact) // 5
