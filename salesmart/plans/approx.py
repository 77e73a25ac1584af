"""Estimated reports: cheap at scale, within a stated error of the exact ones.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) that
are built per partition and merged, so customer ids are never shuffled to be
de-duplicated. Quantiles use Spark's mergeable quantile summaries
(``percentile_approx``), which return a value of the data whose rank is
within ``1 / accuracy`` of the requested rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import age_band
from salesmart.plans.gold import by_customer_and_period, customer_totals, dated
from salesmart.plans.silver import Star

# Relative standard deviation of the distinct-count sketches (1%: well inside a 5% bound).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per calendar month (same months as the exact report)."""
    return (
        dated(star.fact_sales.select("sls_date_id", "cst_id"), star.dim_date, "month", "year")
        .groupBy("month", "year")
        .agg(F.approx_count_distinct("cst_id", rsd).cast("bigint").alias("active_customers"))
    )


def approx_customer_segmentation_age(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Segmentation by age band, year and country with estimated customers and exact revenue."""
    per = by_customer_and_period(star, "year")
    cust = star.dim_customer.select("cst_id", "age", "country")
    return (
        per.join(cust, "cst_id")
        .groupBy(age_band(F.col("age")).alias("age_group"), "year", "country")
        .agg(
            F.approx_count_distinct("cst_id", rsd).cast("bigint").alias("customer_count"),
            F.sum("revenue").cast("bigint").alias("total_revenue"),
        )
    )


def approx_customer_revenue_quantiles(
    star: Star, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per country: customers with a revenue total, and estimated median and 90th percentile."""
    totals = customer_totals(star).filter(F.col("total_revenue").isNotNull())
    q = F.percentile_approx("total_revenue", [0.5, 0.9], accuracy)
    return (
        totals.groupBy("country")
        .agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
        .select(
            "country",
            F.col("customers").cast("bigint"),
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def product_heavy_hitters(star: Star, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of the dated facts, with counts and shares.

    Counts are partial aggregates per product, so each task holds at most one
    counter per product it sees and spills beyond memory; only the products
    above the threshold (at most ``1 / min_share`` of them) are reported.
    """
    dated_facts = star.fact_sales.filter(F.col("sls_date_id").isNotNull())
    counts = dated_facts.groupBy("prd_id").agg(F.count(F.lit(1)).alias("orders"))
    total = dated_facts.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    prod = star.dim_product.select("prd_id", "prd_key")
    return (
        counts.filter(F.col("orders") >= F.lit(min_share * total))
        .join(prod, "prd_id")
        .select(
            "prd_id",
            "prd_key",
            F.col("orders").cast("bigint"),
            (F.col("orders") / F.lit(float(total))).alias("share"),
        )
    )
