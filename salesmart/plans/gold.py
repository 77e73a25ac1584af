"""The six gold reports over the silver star.

Revenue is the sum of ``sls_price`` (the product's unit cost) and quantity
the sum of ``sls_quantity``; both skip NULLs and are NULL for an all-NULL group.

Facts are first summed to the grain of the dimension key they join on
(customer and year, product and day) and only then joined. That keeps the
joins small, and a customer or product holding a large share of the sales
reaches the join as a handful of pre-aggregated rows instead of a hot
partition. Sums are summed again after the join, so the result equals
joining the raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import age_band
from salesmart.operators.ranking import dense_rank_desc_within, global_dense_rank_desc
from salesmart.plans.silver import Star


def dated(fact: DataFrame, dim_date: DataFrame, *parts: str) -> DataFrame:
    """Facts inner-joined to the calendar, with the calendar ``parts`` added.

    The calendar is a bounded table (one row per day of a fixed range), so it
    is broadcast.
    """
    cal = F.broadcast(dim_date.select(F.col("date_key").alias("sls_date_id"), *parts))
    return fact.join(cal, "sls_date_id")


def by_customer_and_period(star: Star, *parts: str) -> DataFrame:
    """Dated facts summed per customer and calendar period.

    The calendar join is a broadcast (no shuffle), so facts go straight into
    one aggregation whose partial step runs before the shuffle.
    Columns: ``cst_id``, ``parts``, ``revenue``, ``quantity``, ``orders``.
    """
    facts = star.fact_sales.select("cst_id", "sls_date_id", "sls_price", "sls_quantity")
    return (
        dated(facts, star.dim_date, *parts)
        .groupBy("cst_id", *parts)
        .agg(
            F.sum("sls_price").alias("revenue"),
            F.sum("sls_quantity").alias("quantity"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def by_product_and_period(star: Star, *parts: str) -> DataFrame:
    """Dated facts summed per product and calendar period.

    Columns: ``prd_id``, ``parts``, ``revenue``, ``quantity``, ``orders``.
    """
    facts = star.fact_sales.select("prd_id", "sls_date_id", "sls_price", "sls_quantity")
    return (
        dated(facts, star.dim_date, *parts)
        .groupBy("prd_id", *parts)
        .agg(
            F.sum("sls_price").alias("revenue"),
            F.sum("sls_quantity").alias("quantity"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def by_customer(star: Star) -> DataFrame:
    """All facts (dated or not) summed per customer: revenue, quantity, orders, first and last date."""
    return star.fact_sales.groupBy("cst_id").agg(
        F.sum("sls_price").alias("revenue"),
        F.sum("sls_quantity").alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
        F.min("sls_order_dt").alias("first_order_dt"),
        F.max("sls_order_dt").alias("last_order_dt"),
    )


def sales_by_region(star: Star) -> DataFrame:
    """Yearly revenue and quantity per customer country, ordered by year."""
    per = by_customer_and_period(star, "year")
    cust = star.dim_customer.select("cst_id", "country")
    return (
        per.join(cust, "cst_id")
        .groupBy("year", "country")
        .agg(
            F.sum("revenue").cast("bigint").alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
        .orderBy("year")
    )


def revenue_by_month_year(star: Star) -> DataFrame:
    """Monthly revenue per product (each product sells in one month, its start month + lag)."""
    per = by_product_and_period(star, "month", "year")
    prod = star.dim_product.select("prd_id")
    return (
        per.join(prod, "prd_id")
        .groupBy("month", "year", "prd_id")
        .agg(F.sum("revenue").cast("bigint").alias("revenue"))
        .select("month", "year", "prd_id", "revenue")
    )


def monthly_active_customers(star: Star) -> DataFrame:
    """Distinct buying customers per calendar month, ordered by month."""
    per = by_customer_and_period(star, "month", "year")
    return (
        per.groupBy("month", "year")
        .agg(F.count_distinct("cst_id").cast("bigint").alias("active_customers"))
        .orderBy("month")
    )


def customer_segmentation_age(star: Star) -> DataFrame:
    """Distinct customers and revenue per age band, year and country, ordered by year."""
    per = by_customer_and_period(star, "year")
    cust = star.dim_customer.select("cst_id", "age", "country")
    return (
        per.join(cust, "cst_id")
        .withColumn("age_group", age_band(F.col("age")))
        .groupBy("age_group", "year", "country")
        .agg(
            F.count_distinct("cst_id").cast("bigint").alias("customer_count"),
            F.sum("revenue").cast("bigint").alias("total_revenue"),
        )
        .orderBy("year")
    )


def customer_totals(star: Star) -> DataFrame:
    """Lifetime revenue per buying customer with its dimension attributes (all facts count)."""
    per = star.fact_sales.groupBy("cst_id").agg(F.sum("sls_price").alias("revenue"))
    cust = star.dim_customer.select("cst_id", "full_name", "cst_birthday", "age", "country")
    return (
        per.join(cust, "cst_id")
        .groupBy("cst_id", "full_name", "cst_birthday", "age", "country")
        .agg(F.sum("revenue").cast("bigint").alias("total_revenue"))
    )


def potential_customer(star: Star, slices: int | None = None) -> DataFrame:
    """Every buying customer with lifetime revenue and its dense rank over all customers."""
    totals = customer_totals(star)
    ranked = global_dense_rank_desc(totals, "total_revenue", "revenue_rank", slices)
    return ranked.select(
        "cst_id", "full_name", "cst_birthday", "age", "country", "total_revenue", "revenue_rank"
    )


def product_sales_ranking(star: Star) -> DataFrame:
    """Yearly quantity and revenue per product with dense ranks of both within the year."""
    per = by_product_and_period(star, "year")
    prod = star.dim_product.select("prd_id", "prd_key")
    totals = (
        per.join(prod, "prd_id")
        .groupBy("year", "prd_id", "prd_key")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("revenue").cast("bigint").alias("total_revenue"),
        )
    )
    ranked = dense_rank_desc_within(totals, ["year"], "total_quantity", "sales_rank_quantity")
    ranked = dense_rank_desc_within(ranked, ["year"], "total_revenue", "sales_rank_revenue")
    return ranked.select(
        "year", "prd_id", "prd_key", "total_quantity", "sales_rank_quantity",
        "total_revenue", "sales_rank_revenue",
    )


GOLD_REPORTS = {
    "sales_by_region": sales_by_region,
    "revenue_by_month_year": revenue_by_month_year,
    "monthly_active_customers": monthly_active_customers,
    "customer_segmentation_age": customer_segmentation_age,
    "potential_customer": potential_customer,
    "product_sales_ranking": product_sales_ranking,
}


def gold_reconciliation(star: Star) -> DataFrame:
    """Check that revenue agrees across the gold reports and with the fact table.

    Reports that join the calendar must add up to the revenue of dated facts;
    the customer ranking, which does not, to the revenue of all facts.
    """
    sums = [
        GOLD_REPORTS[name](star)
        .agg(F.sum(col).cast("bigint").alias("report_revenue"))
        .select(F.lit(name).alias("report_name"), F.lit(basis).alias("basis"), "report_revenue")
        for name, col, basis in (
            ("sales_by_region", "total_revenue", "dated"),
            ("revenue_by_month_year", "revenue", "dated"),
            ("customer_segmentation_age", "total_revenue", "dated"),
            ("product_sales_ranking", "total_revenue", "dated"),
            ("potential_customer", "total_revenue", "all"),
        )
    ]
    reports = sums[0]
    for s in sums[1:]:
        reports = reports.unionByName(s)
    fact = star.fact_sales
    expected = fact.agg(
        F.coalesce(F.sum(F.when(F.col("sls_date_id").isNotNull(), F.col("sls_price"))), F.lit(0))
        .cast("bigint").alias("dated"),
        F.coalesce(F.sum("sls_price"), F.lit(0)).cast("bigint").alias("all"),
    ).select(F.stack(F.lit(2), F.lit("dated"), "dated", F.lit("all"), "all").alias("basis", "expected"))
    return reports.join(F.broadcast(expected), "basis").select(
        "report_name",
        F.coalesce(F.col("report_revenue"), F.lit(0)).cast("bigint").alias("report_revenue"),
        "expected",
        (F.coalesce(F.col("report_revenue"), F.lit(0)) == F.col("expected")).alias("passed"),
    )


def sales_cube(star: Star) -> DataFrame:
    """Orders, distinct customers, revenue and quantity at every level of time, country and category.

    The levels are all, year, month; all, country; and all, category, subcategory. A column is NULL where a row covers
    all its values. Facts are summed per customer and product first. Each level then keeps one row per customer before
    customers are counted, so distinct customers cost no more than a second sum.
    """
    facts = star.fact_sales.select("cst_id", "prd_id", "sls_date_id", "sls_price", "sls_quantity")
    sums = {"orders": F.count("*"), "total_revenue": F.sum("sls_price"), "total_quantity": F.sum("sls_quantity")}
    again = [F.sum(c).alias(c) for c in sums]
    base = (
        dated(facts, star.dim_date, "year", "month")
        .groupBy("cst_id", "prd_id", "year", "month")
        .agg(*(total.alias(c) for c, total in sums.items()))
        .join(star.dim_customer.select("cst_id", "country"), "cst_id")
        .join(star.dim_product.select("prd_id", "cat_name", "subcat_name"), "prd_id")
    )
    levels = ["year", "month", "country", "cat_name", "subcat_name"]
    times, countries, categories = ([], ["year"], ["year", "month"]), ([], ["country"]), ([], ["cat_name"], ["cat_name", "subcat_name"])
    sets = [[*t, *c, *k, "cst_id"] for t in times for c in countries for k in categories]
    customers = base.groupingSets(sets, *levels, "cst_id").agg(F.grouping_id().alias("level"), *again)
    return customers.groupBy("level", *levels).agg(F.count("*").alias("customers"), *again).select(*levels, "orders", "customers", "total_revenue", "total_quantity")
