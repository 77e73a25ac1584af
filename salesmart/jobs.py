"""Runnable jobs: each takes a SparkSession and the folder holding the six
feeds as ``<name>.parquet`` and returns its result as a DataFrame.

These are the entry points a scheduler or notebook calls; they wire the feed
readers, the silver builds and the reports together with the default
configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_CONFIG
from salesmart.functions.product_names import split_name
from salesmart.operators import quality
from salesmart.plans import approx, audits, gold, orders, products, reports, warehouse
from salesmart.session import serving_store, warehouse_root
from salesmart.sources.storage import TableStore
from salesmart.plans.silver import (
    Star,
    build_dim_customer,
    build_dim_date,
    build_dim_product,
    build_star,
)
from salesmart.sources.feeds import read_parquet_feed, read_parquet_feeds, read_warehouse_feeds


def star_from_feeds(spark: SparkSession, feeds_dir: str) -> Star:
    """The silver star built from a folder of raw feeds."""
    return build_star(read_warehouse_feeds(spark, feeds_dir), spark, DEFAULT_CONFIG)


def customer_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The customer dimension built from a folder of raw feeds."""
    feeds = read_warehouse_feeds(spark, feeds_dir)
    return build_dim_customer(
        feeds["crm_customers"], feeds["erp_customers"], feeds["erp_locations"], DEFAULT_CONFIG
    )


def sales_by_region(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly revenue and quantity per customer country."""
    return gold.sales_by_region(star_from_feeds(spark, feeds_dir))


def revenue_by_month_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly revenue per product."""
    return gold.revenue_by_month_year(star_from_feeds(spark, feeds_dir))


def monthly_active_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct buying customers per calendar month."""
    return gold.monthly_active_customers(star_from_feeds(spark, feeds_dir))


def customer_segmentation_age(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers and revenue per age band, year and country."""
    return gold.customer_segmentation_age(star_from_feeds(spark, feeds_dir))


def potential_customer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every buying customer with lifetime revenue and a global dense revenue rank."""
    return gold.potential_customer(star_from_feeds(spark, feeds_dir))


def product_sales_ranking(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly product quantity and revenue with dense ranks within the year."""
    return gold.product_sales_ranking(star_from_feeds(spark, feeds_dir))


def revenue_by_category_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly revenue, quantity and order count per category and subcategory."""
    return reports.revenue_by_category_year(star_from_feeds(spark, feeds_dir))


def quantity_by_product_line(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly quantity and revenue per product line."""
    return reports.quantity_by_product_line(star_from_feeds(spark, feeds_dir))


def revenue_by_gender_marital(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly buying customers and revenue by gender and marital status."""
    return reports.revenue_by_gender_marital(star_from_feeds(spark, feeds_dir))


def active_customers_by_country_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct buying customers and orders per country and year."""
    return reports.active_customers_by_country_year(star_from_feeds(spark, feeds_dir))


def top_customers_per_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten highest-revenue customers of each country, ties included."""
    return reports.top_customers_per_country(star_from_feeds(spark, feeds_dir))


def top_products_per_category_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five highest-revenue products of each category and year, ties included."""
    return reports.top_products_per_category_year(star_from_feeds(spark, feeds_dir))


def revenue_by_quarter_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Quarterly revenue and quantity per customer country."""
    return reports.revenue_by_quarter_country(star_from_feeds(spark, feeds_dir))


def weekend_revenue_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly orders and revenue on weekend versus weekday order dates."""
    return reports.weekend_revenue_by_year(star_from_feeds(spark, feeds_dir))


def customer_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every customer with order count, revenue, quantity, first and last order and age band."""
    return reports.customer_summary(star_from_feeds(spark, feeds_dir))


def new_customers_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers of the dimension counted by their creation month."""
    return reports.new_customers_by_month(customer_dimension(spark, feeds_dir))


def customer_profile_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customer counts and age statistics per country and gender."""
    return reports.customer_profile_by_country(customer_dimension(spark, feeds_dir))


def age_band_by_gender(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers of the dimension per age band and gender."""
    return reports.age_band_by_gender(customer_dimension(spark, feeds_dir))


def revenue_by_color_size(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, quantity and product count per product colour and size."""
    return reports.revenue_by_color_size(star_from_feeds(spark, feeds_dir))


def maintenance_revenue_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly revenue of products that need maintenance versus those that do not."""
    return reports.maintenance_revenue_by_year(star_from_feeds(spark, feeds_dir))


def yoy_revenue_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly revenue per country with last year's revenue and the growth rate."""
    return reports.yoy_revenue_by_country(star_from_feeds(spark, feeds_dir))


def running_revenue_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly revenue with the cumulative revenue since the first month with sales."""
    return reports.running_revenue_by_month(star_from_feeds(spark, feeds_dir))


def first_purchase_cohort(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Active customers per month by the month of their first dated purchase."""
    return reports.first_purchase_cohort(star_from_feeds(spark, feeds_dir))


def product_reach_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How widely each product sells in each customer country."""
    return reports.product_reach_by_country(star_from_feeds(spark, feeds_dir))


def revenue_share_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each country's share of its year's revenue."""
    return reports.revenue_share_by_country(star_from_feeds(spark, feeds_dir))


def inactive_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers who have never bought, for reactivation."""
    return reports.inactive_customers(star_from_feeds(spark, feeds_dir))


def product_name_parse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every raw product name split into base name, colour and size."""
    products = read_parquet_feeds(spark, feeds_dir)["crm_products"]
    parts = split_name(F.col("prd_nm"))
    return products.select(
        "prd_id", "prd_nm", parts["prd_name"].alias("prd_name"),
        parts["color"].alias("color"), parts["size"].alias("size"),
    )


def gold_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue totals of the gold reports checked against the fact table."""
    return gold.gold_reconciliation(star_from_feeds(spark, feeds_dir).checkpointed())


def _star_checks(spark: SparkSession, feeds_dir: str) -> dict[str, DataFrame]:
    star = star_from_feeds(spark, feeds_dir).checkpointed()
    return quality.star_checks(star.tables(), DEFAULT_CONFIG.calendar_days)


def check_not_null(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """NULL keys in each silver table."""
    return _star_checks(spark, feeds_dir)["not_null"]


def check_not_empty(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whether each silver table has rows."""
    return _star_checks(spark, feeds_dir)["not_empty"]


def check_primary_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """NULL or repeated primary keys in the four silver tables."""
    return _star_checks(spark, feeds_dir)["primary_key"]


def check_foreign_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows whose customer, product or date key has no dimension row."""
    return _star_checks(spark, feeds_dir)["foreign_key"]


def check_column_fit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Text values too long for the serving columns."""
    return _star_checks(spark, feeds_dir)["column_fit"]


def star_quality_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every key, emptiness, calendar, reference and size check of the star together."""
    return quality.union_all(list(_star_checks(spark, feeds_dir).values()))


def customer_merge_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """CRM customer rows counted by the merge rule that dropped them, or kept."""
    f = read_warehouse_feeds(spark, feeds_dir)
    return audits.customer_merge_rejects(
        f["crm_customers"], f["erp_customers"], f["erp_locations"], DEFAULT_CONFIG
    )


def product_category_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each raw product row with the reason it was dropped, or kept."""
    f = read_warehouse_feeds(spark, feeds_dir)
    return audits.product_category_rejects(f["crm_products"], f["erp_categories"], DEFAULT_CONFIG)


def sales_match_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales lines and orders counted by outcome."""
    star = star_from_feeds(spark, feeds_dir)
    sales = read_warehouse_feeds(spark, feeds_dir)["crm_sales"]
    return audits.sales_match_rejects(sales, star.dim_customer, star.dim_product, DEFAULT_CONFIG)


def duplicate_key_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Natural keys repeated within a raw feed."""
    return audits.duplicate_key_report(read_parquet_feeds(spark, feeds_dir))


def facts_outside_calendar(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales facts with no calendar key, with the reason."""
    return audits.facts_outside_calendar(star_from_feeds(spark, feeds_dir).fact_sales, DEFAULT_CONFIG)


def country_recode_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How each raw ERP country value is recoded."""
    return audits.country_recode_audit(read_parquet_feeds(spark, feeds_dir)["erp_locations"], DEFAULT_CONFIG)


def feed_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """NULLs, blanks, distinct values and longest value of every feed column."""
    return audits.feed_profile(read_parquet_feeds(spark, feeds_dir))


def approx_feed_distinct_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct values of every feed column."""
    return audits.approx_feed_distinct_counts(read_parquet_feeds(spark, feeds_dir))


def approx_monthly_active_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return approx.approx_monthly_active_customers(star_from_feeds(spark, feeds_dir))


def approx_customer_segmentation_age(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Age segmentation with estimated customer counts and exact revenue."""
    return approx.approx_customer_segmentation_age(star_from_feeds(spark, feeds_dir))


def approx_customer_revenue_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of customer lifetime revenue per country."""
    return approx.approx_customer_revenue_quantiles(star_from_feeds(spark, feeds_dir))


def approx_product_heavy_hitters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Best-selling products by dated order count, with counts and shares."""
    return approx.product_heavy_hitters(star_from_feeds(spark, feeds_dir))


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_root(spark))


def build_dim_customer_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build the customer dimension, gate it and replace the silver copy; returns the stored rows."""
    return warehouse.publish_silver(_store(spark), "dim_customer", customer_dimension(spark, feeds_dir))


def build_dim_product_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build the product dimension, gate it and replace the silver copy; returns the stored rows."""
    f = read_warehouse_feeds(spark, feeds_dir)
    dim = build_dim_product(f["crm_products"], f["erp_categories"], DEFAULT_CONFIG)
    return warehouse.publish_silver(_store(spark), "dim_product", dim)


def build_dim_date_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build the calendar, gate it and replace the silver copy (the feeds are not needed)."""
    return warehouse.publish_silver(_store(spark), "dim_date", build_dim_date(spark, DEFAULT_CONFIG))


def build_fact_sales_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build the sales fact against fresh dimensions, gate it and replace the silver copy."""
    star = star_from_feeds(spark, feeds_dir)
    return warehouse.publish_silver(_store(spark), "fact_sales", star.fact_sales)


def feed_schema_validation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each feed checked for the columns the warehouse jobs need."""
    return warehouse.feed_schema_validation(spark, read_parquet_feeds(spark, feeds_dir))


def publish_star(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the four silver tables into the serving store, dimensions first."""
    star = star_from_feeds(spark, feeds_dir).checkpointed()
    return warehouse.publish_star(spark, star, serving_store(spark))


def publish_gold_views(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Register the six gold reports as views and store a copy of each."""
    star = star_from_feeds(spark, feeds_dir).checkpointed()
    return warehouse.publish_gold_views(spark, star, _store(spark))


def refresh_warehouse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The whole flow from the raw feeds to the gold reports."""
    settings = warehouse.RefreshSettings(root=warehouse_root(spark) + "/refresh", serving=serving_store(spark))
    return warehouse.refresh_warehouse(spark, read_parquet_feeds(spark, feeds_dir), settings, DEFAULT_CONFIG)


def check_calendar(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The calendar's row count against the days of its range."""
    return _star_checks(spark, feeds_dir)["calendar"]


def sales_amount_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw sales lines by whether their amount agrees with price times quantity."""
    return audits.sales_amount_audit(read_parquet_feeds(spark, feeds_dir)["crm_sales"])


def _product_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feeds = [read_parquet_feed(spark, feeds_dir, name) for name in ("crm_products", "erp_categories")]
    return products.product_history(*feeds, DEFAULT_CONFIG)


def build_product_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every product version with its cost and dates, stored as a silver table; returns the stored rows."""
    return _store(spark).replace("silver/product_history", _product_history(spark, feeds_dir))


def product_margin_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly revenue, cost and margin per product, by the prices charged and the cost in force."""
    return products.product_margin_by_year(read_parquet_feed(spark, feeds_dir, "crm_sales"), _product_history(spark, feeds_dir))


def sales_lead_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Days from order to shipping and to the due date, and late deliveries, per order year."""
    return orders.sales_lead_times(*(read_parquet_feed(spark, feeds_dir, name) for name in ("crm_sales", "crm_backorders")))


def products_bought_together(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Products that are ordered together, and how much more often than chance."""
    return orders.products_bought_together(read_parquet_feed(spark, feeds_dir, "crm_sales"))


def _order_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    sales = read_parquet_feed(spark, feeds_dir, "crm_sales")
    return orders.order_lines(sales, customer_dimension(spark, feeds_dir), _product_history(spark, feeds_dir))


def build_fact_order_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every order line as it was sold, stored as a silver table unless there are none; returns the stored rows."""
    gate = lambda df: quality.enforce(quality.not_empty_check(df, "fact_order_lines"))
    return _store(spark).replace("silver/fact_order_lines", _order_lines(spark, feeds_dir), gate)


def customer_rfm_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Buying customers scored by how recently, how often and for how much they bought."""
    return orders.customer_rfm_scores(_order_lines(spark, feeds_dir))


def order_backlog_by_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Deliveries waiting to be shipped on each day of the calendar, and how long they had waited."""
    feeds = (read_parquet_feed(spark, feeds_dir, name) for name in ("crm_sales", "crm_backorders"))
    return orders.order_backlog_by_day(*feeds, build_dim_date(spark, DEFAULT_CONFIG))


def sales_cube(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales at every level of time, country and category, stored as a gold table; returns the stored rows."""
    return _store(spark).replace("gold/sales_cube", gold.sales_cube(star_from_feeds(spark, feeds_dir)))
