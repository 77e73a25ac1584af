"""Product versions over time, and margins by the cost that was in force when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_CONFIG, WarehouseConfig
from salesmart.functions.cleaning import parse_compact_date, to_int
from salesmart.operators.survivor import keep_survivor
from salesmart.plans.silver import dim_product_candidates, product_order
from salesmart.schemas import SALES_FEED_SCHEMA


def product_history(products: DataFrame, erp_categories: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every version of each product with its cost and the first and last day it was in force.

    A version ends the day before the next one starts, so a product's periods neither overlap nor leave gaps. A
    version without a start date comes first. Of versions that start together, the one with the highest id counts.
    The current version, which has no end, is the row of the product dimension.
    """
    columns = ["prd_key", "prd_id", "prd_cost", "prd_start_dt"]
    versions = keep_survivor(dim_product_candidates(products, erp_categories, cfg), ["prd_key", "prd_start_dt"], product_order(), columns)
    later = F.lead("prd_start_dt").over(Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first()))
    return versions.select(
        "prd_key", "prd_id", "prd_cost", F.col("prd_start_dt").alias("valid_from"),
        F.date_sub(later, 1).alias("valid_to"), later.isNull().alias("is_current"),
    )


def in_force(events: DataFrame, history: DataFrame, day: str) -> DataFrame:
    """Adds unit_cost: the cost of the product version in force on ``day``, or of the first version before that.

    events has prd_key and ``day``; those of unknown products are left out. Events and versions are sorted together, and each
    event takes the last version before it, so no event is paired with every version of its product.
    """
    first = F.row_number().over(Window.partitionBy("prd_key").orderBy(F.col("valid_from").asc_nulls_first())) == 1
    starts = history.select(
        "prd_key", F.when(first, F.lit("0001-01-01").cast("date")).otherwise(F.col("valid_from")).alias(day),
        F.struct("prd_cost").alias("version"),
    )
    both = events.unionByName(starts, allowMissingColumns=True)
    order = Window.partitionBy("prd_key").orderBy(F.col(day), F.col("version").isNull())
    latest = F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("latest", latest).where(F.col("version").isNull() & F.col("latest").isNotNull()).select(*events.columns, F.col("latest.prd_cost").alias("unit_cost"))


def product_margin_by_year(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Yearly quantity, revenue, cost and margin of each product, from the prices charged and the cost in force.

    Needs every column of a sales export. Lines sent again, also with another quantity, count once, with the lowest quantity.
    Lines without a usable price, quantity or unit cost only count as unpriced_lines.
    """
    columns = [c for c in SALES_FEED_SCHEMA.names if c != "sls_quantity"]
    lines = sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
    lines = lines.groupBy(*columns).agg(F.min(to_int(F.col("sls_quantity"))).alias("quantity"))
    quantity, price = F.col("quantity").cast("long"), to_int(F.col("sls_price"))
    priced = quantity.isNotNull() & price.isNotNull()
    days = (
        lines.select(F.col("sls_prd_key").alias("prd_key"), parse_compact_date(F.col("sls_order_dt")).alias("day"), F.when(priced, quantity).alias("quantity"), F.when(priced, quantity * price).alias("revenue"))
        .where("day is not null")
        .groupBy("prd_key", "day")
        .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"), F.count("quantity").alias("priced"), F.count("*").alias("lines"))
    )
    costed = in_force(days, history, "day")
    known = lambda c: F.sum(F.when(F.col("unit_cost").isNotNull(), c))
    unpriced = F.col("lines") - F.when(F.col("unit_cost").isNotNull(), F.col("priced")).otherwise(0)
    return costed.groupBy(F.year("day").alias("year"), "prd_key").agg(
        known(F.col("quantity")).alias("quantity"), known(F.col("revenue")).alias("revenue"),
        known(F.col("unit_cost") * F.col("quantity")).alias("cost"),
        known(F.col("revenue") - F.col("unit_cost") * F.col("quantity")).alias("margin"),
        F.sum(unpriced).alias("unpriced_lines"),
    )
