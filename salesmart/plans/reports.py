"""Further reports over the silver star: breakdowns, rankings, trends and cohorts.

They follow the gold reports' plan shape: facts are summed to the grain of
the dimension key first (customer or product, plus a calendar period), then
joined to the dimension and summed again. Revenue is ``sum(sls_price)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.cleaning import age_band
from salesmart.operators.ranking import top_dense_desc_within
from salesmart.plans.gold import (
    by_customer,
    by_customer_and_period,
    by_product_and_period,
    dated,
    sales_by_region,
)
from salesmart.plans.silver import Star


def _sum(c: str, alias: str):
    return F.sum(c).cast("bigint").alias(alias)


def revenue_by_category_year(star: Star) -> DataFrame:
    """Yearly revenue, quantity and order count per category and subcategory."""
    per = by_product_and_period(star, "year")
    prod = star.dim_product.select("prd_id", "cat_name", "subcat_name")
    return (
        per.join(prod, "prd_id")
        .groupBy("year", "cat_name", "subcat_name")
        .agg(_sum("revenue", "total_revenue"), _sum("quantity", "total_quantity"),
             _sum("orders", "orders"))
    )


def quantity_by_product_line(star: Star) -> DataFrame:
    """Yearly quantity and revenue per product line (stored value; NULL is its own line)."""
    per = by_product_and_period(star, "year")
    prod = star.dim_product.select("prd_id", "prd_line")
    return (
        per.join(prod, "prd_id")
        .groupBy("year", "prd_line")
        .agg(_sum("quantity", "total_quantity"), _sum("revenue", "total_revenue"))
    )


def revenue_by_gender_marital(star: Star) -> DataFrame:
    """Yearly buying customers and revenue by gender and marital status."""
    per = by_customer_and_period(star, "year")
    cust = star.dim_customer.select("cst_id", "gender", "marital_status")
    return (
        per.join(cust, "cst_id")
        .groupBy("year", "gender", "marital_status")
        .agg(F.count_distinct("cst_id").cast("bigint").alias("customers"),
             _sum("revenue", "total_revenue"))
    )


def active_customers_by_country_year(star: Star) -> DataFrame:
    """Distinct buying customers and orders per country and year."""
    per = by_customer_and_period(star, "year")
    cust = star.dim_customer.select("cst_id", "country")
    return (
        per.join(cust, "cst_id")
        .groupBy("year", "country")
        .agg(F.count_distinct("cst_id").cast("bigint").alias("active_customers"),
             _sum("orders", "orders"))
    )


def top_customers_per_country(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue customers of each country, ties included (all facts count)."""
    per = star.fact_sales.groupBy("cst_id").agg(F.sum("sls_price").alias("revenue"))
    cust = star.dim_customer.select("cst_id", "country", "full_name")
    totals = (
        per.join(cust, "cst_id")
        .groupBy("country", "cst_id", "full_name")
        .agg(_sum("revenue", "total_revenue"))
        .filter(F.col("total_revenue").isNotNull())
    )
    return top_dense_desc_within(totals, ["country"], "total_revenue", "country_rank", k).select(
        "country", "cst_id", "full_name", "total_revenue", "country_rank"
    )


def top_products_per_category_year(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue products of each category and year, ties included."""
    per = by_product_and_period(star, "year")
    prod = star.dim_product.select("prd_id", "cat_name", "prd_key")
    totals = (
        per.join(prod, "prd_id")
        .groupBy("year", "cat_name", "prd_id", "prd_key")
        .agg(_sum("revenue", "total_revenue"))
        .filter(F.col("total_revenue").isNotNull())
    )
    ranked = top_dense_desc_within(totals, ["year", "cat_name"], "total_revenue", "category_rank", k)
    return ranked.select("year", "cat_name", "prd_id", "prd_key", "total_revenue", "category_rank")


def revenue_by_quarter_country(star: Star) -> DataFrame:
    """Quarterly revenue and quantity per customer country."""
    per = by_customer_and_period(star, "year", "quarter")
    cust = star.dim_customer.select("cst_id", "country")
    return (
        per.join(cust, "cst_id")
        .groupBy("year", "quarter", "country")
        .agg(_sum("revenue", "total_revenue"), _sum("quantity", "total_quantity"))
    )


def weekend_revenue_by_year(star: Star) -> DataFrame:
    """Yearly orders and revenue on weekend versus weekday order dates."""
    facts = star.fact_sales.select("sls_date_id", "sls_price")
    return (
        dated(facts, star.dim_date, "year", "is_weekend")
        .groupBy("year", "is_weekend")
        .agg(F.count(F.lit(1)).alias("orders"), _sum("sls_price", "total_revenue"))
    )


def customer_summary(star: Star) -> DataFrame:
    """Every customer of the dimension with its order count, totals and first and last order."""
    per = by_customer(star)
    cust = star.dim_customer.select("cst_id", "full_name", "country", "age")
    return cust.join(per, "cst_id", "left").select(
        "cst_id",
        "full_name",
        "country",
        age_band(F.col("age")).alias("age_group"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.col("revenue").cast("bigint").alias("total_revenue"),
        F.col("quantity").cast("bigint").alias("total_quantity"),
        "first_order_dt",
        "last_order_dt",
    )


def new_customers_by_month(dim_customer: DataFrame) -> DataFrame:
    """Customers counted by the year and month of their create date (NULL dates together)."""
    return (
        dim_customer.groupBy(
            F.year("create_date").alias("year"), F.month("create_date").alias("month")
        )
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def customer_profile_by_country(dim_customer: DataFrame) -> DataFrame:
    """Customer counts and age statistics per country and gender."""
    return dim_customer.groupBy("country", "gender").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("age").alias("with_age"),
        F.avg("age").alias("avg_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def age_band_by_gender(dim_customer: DataFrame) -> DataFrame:
    """Customers per age band and gender."""
    return (
        dim_customer.groupBy(age_band(F.col("age")).alias("age_group"), "gender")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def revenue_by_color_size(star: Star) -> DataFrame:
    """Revenue, quantity and distinct products per colour and size, over all facts."""
    per = star.fact_sales.groupBy("prd_id").agg(
        F.sum("sls_price").alias("revenue"), F.sum("sls_quantity").alias("quantity")
    )
    prod = star.dim_product.select("prd_id", "color", "size")
    return (
        per.join(prod, "prd_id")
        .groupBy("color", "size")
        .agg(_sum("revenue", "total_revenue"), _sum("quantity", "total_quantity"),
             F.count_distinct("prd_id").cast("bigint").alias("products"))
    )


def maintenance_revenue_by_year(star: Star) -> DataFrame:
    """Yearly revenue and distinct products, by whether the product needs maintenance."""
    per = by_product_and_period(star, "year")
    prod = star.dim_product.select("prd_id", "maintenance")
    return (
        per.join(prod, "prd_id")
        .groupBy("year", "maintenance")
        .agg(_sum("revenue", "total_revenue"),
             F.count_distinct("prd_id").cast("bigint").alias("products"))
    )


def yoy_revenue_by_country(star: Star) -> DataFrame:
    """Yearly revenue per country with the previous year's revenue and the growth rate."""
    cur = sales_by_region(star).select("year", "country", "total_revenue")
    prev = cur.select(
        (F.col("year") + 1).alias("_year"),
        F.col("country").alias("_country"),
        F.col("total_revenue").alias("prev_revenue"),
    )
    joined = cur.join(
        prev,
        (cur["year"] == prev["_year"]) & cur["country"].eqNullSafe(prev["_country"]),
        "left",
    )
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("total_revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue"),
    )
    return joined.select("year", "country", "total_revenue", "prev_revenue", growth.alias("growth"))


def running_revenue_by_month(star: Star) -> DataFrame:
    """Monthly revenue and the cumulative revenue since the first month with sales.

    The running sum is a window over the monthly rows, one per calendar month
    with sales, so its single partition is bounded by the calendar's length.
    """
    facts = star.fact_sales.select("sls_date_id", "sls_price")
    monthly = (
        dated(facts, star.dim_date, "year", "month")
        .groupBy("year", "month")
        .agg(_sum("sls_price", "revenue"))
    )
    upto = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn(
        "cumulative_revenue", F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(upto).cast("bigint")
    )


def first_purchase_cohort(star: Star) -> DataFrame:
    """Active customers per month, grouped by the month of each customer's first dated purchase."""
    active = (
        by_customer_and_period(star, "year", "month").select("cst_id", "year", "month")
    )
    first = Window.partitionBy("cst_id")
    ym = F.col("year") * 12 + F.col("month")
    with_cohort = active.withColumn("_first", F.min(ym).over(first))
    return (
        with_cohort.groupBy(
            ((F.col("_first") - 1) / 12).cast("int").alias("cohort_year"),
            (((F.col("_first") - 1) % 12) + 1).cast("int").alias("cohort_month"),
            "year",
            "month",
            (ym - F.col("_first")).cast("int").alias("months_since"),
        )
        .agg(F.count_distinct("cst_id").cast("bigint").alias("active_customers"))
    )


def product_reach_by_country(star: Star) -> DataFrame:
    """Distinct customers, orders and quantity per product and customer country (all facts)."""
    per = star.fact_sales.groupBy("prd_id", "cst_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sls_quantity").alias("quantity")
    )
    cust = star.dim_customer.select("cst_id", "country")
    return (
        per.join(cust, "cst_id")
        .groupBy("prd_id", "country")
        .agg(F.count_distinct("cst_id").cast("bigint").alias("customers"),
             _sum("orders", "orders"), _sum("quantity", "total_quantity"))
    )


def revenue_share_by_country(star: Star) -> DataFrame:
    """Each country's share of its year's revenue (the yearly rows are few, one per country)."""
    rows = sales_by_region(star).select("year", "country", "total_revenue")
    year_total = F.sum(F.coalesce(F.col("total_revenue"), F.lit(0))).over(Window.partitionBy("year"))
    share = F.when(year_total != 0, F.col("total_revenue").cast("double") / year_total)
    return rows.select("year", "country", "total_revenue", share.alias("share"))


def inactive_customers(star: Star) -> DataFrame:
    """Customers of the dimension with no fact at all, for reactivation."""
    buyers = star.fact_sales.select("cst_id").distinct()
    return star.dim_customer.join(buyers, "cst_id", "left_anti").select(
        "cst_id", "full_name", "country", "create_date", "age"
    )


STAR_REPORTS = {
    "revenue_by_category_year": revenue_by_category_year,
    "quantity_by_product_line": quantity_by_product_line,
    "revenue_by_gender_marital": revenue_by_gender_marital,
    "active_customers_by_country_year": active_customers_by_country_year,
    "top_customers_per_country": top_customers_per_country,
    "top_products_per_category_year": top_products_per_category_year,
    "revenue_by_quarter_country": revenue_by_quarter_country,
    "weekend_revenue_by_year": weekend_revenue_by_year,
    "customer_summary": customer_summary,
    "revenue_by_color_size": revenue_by_color_size,
    "maintenance_revenue_by_year": maintenance_revenue_by_year,
    "yoy_revenue_by_country": yoy_revenue_by_country,
    "running_revenue_by_month": running_revenue_by_month,
    "first_purchase_cohort": first_purchase_cohort,
    "product_reach_by_country": product_reach_by_country,
    "revenue_share_by_country": revenue_share_by_country,
    "inactive_customers": inactive_customers,
}

CUSTOMER_REPORTS = {
    "new_customers_by_month": new_customers_by_month,
    "customer_profile_by_country": customer_profile_by_country,
    "age_band_by_gender": age_band_by_gender,
}
