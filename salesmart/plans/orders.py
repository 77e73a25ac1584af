"""What the raw order lines say about deliveries and baskets, with the dates and products of the sale itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.cleaning import parse_compact_date, to_int
from salesmart.operators.ranking import quantile_scores
from salesmart.schemas import SALES_FEED_SCHEMA


def order_lines(sales: DataFrame, dim_customer: DataFrame, history: DataFrame) -> DataFrame:
    """Every order line of a known customer and product, with the price, amount and dates of the sale.

    Customers and products match as in the sales fact, which keeps one line of each order only. Lines sent again, also
    with another quantity, count once, with the lowest quantity. prd_id is the product version in force on the order
    date: the first one before that, and the current one without a date. Each line looks its version up in the short
    list of its product's versions, so lines and versions are never paired.
    """
    columns = [c for c in SALES_FEED_SCHEMA.names if c != "sls_quantity"]
    customers = dim_customer.select(F.col("cst_id").cast("string").alias("sls_cust_id"))
    versions = history.groupBy(F.col("prd_key").alias("sls_prd_key")).agg(F.sort_array(F.collect_list(F.struct("valid_from", "prd_id"))).alias("versions"))
    lines = (
        sales.where("sls_ord_num is not null")
        .join(customers, "sls_cust_id", "left_semi")
        .groupBy(*columns)
        .agg(F.min(to_int(F.col("sls_quantity"))).alias("quantity"))
        .join(versions, "sls_prd_key")
        .withColumn("price", to_int(F.col("sls_price")))
        .withColumn("order_dt", parse_compact_date(F.col("sls_order_dt")))
    )
    started = F.filter("versions", lambda v: v.valid_from.isNull() | F.col("order_dt").isNull() | (v.valid_from <= F.col("order_dt")))
    version = F.coalesce(F.try_element_at(started, F.lit(-1)), F.col("versions")[0])
    return lines.select(
        F.col("sls_ord_num").alias("sls_ord_id"), F.col("sls_cust_id").cast("int").alias("cst_id"), F.col("sls_prd_key").alias("prd_key"),
        version.prd_id.alias("prd_id"), "quantity", "price", (F.col("price").cast("long") * F.col("quantity")).alias("amount"),
        "order_dt", parse_compact_date(F.col("sls_ship_dt")).alias("ship_dt"), parse_compact_date(F.col("sls_due_dt")).alias("due_dt"),
    )


def customer_rfm_scores(lines: DataFrame) -> DataFrame:
    """Last order date, orders and spending of every buying customer, each scored from 1 to 5 among all customers.

    Takes order_lines. 5 is the latest date or the highest value.
    """
    orders = lines.groupBy("cst_id", "sls_ord_id").agg(F.max("order_dt").alias("last"), F.sum("amount").alias("amount"))
    customers = orders.groupBy("cst_id").agg(F.max("last").alias("last_order_dt"), F.count("*").alias("orders"), F.sum("amount").alias("total_amount"))
    return quantile_scores(customers, {"last_order_dt": "recency_score", "orders": "frequency_score", "total_amount": "monetary_score"})


def deliveries(sales: DataFrame, backorders: DataFrame) -> DataFrame:
    """(sls_ord_num, ordered, shipped, due): an order number with its three dates, once however often it was sent."""
    dates = {"ordered": "sls_order_dt", "shipped": "sls_ship_dt", "due": "sls_due_dt"}
    read = [parse_compact_date(F.col(c)).alias(name) for name, c in dates.items()]
    lines = sales.select("sls_ord_num", *read).unionByName(backorders.select("sls_ord_num", *read))
    return lines.where("sls_ord_num is not null and ordered is not null").distinct()


def order_backlog_by_day(sales: DataFrame, backorders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Deliveries that waited to be shipped on each calendar day, those overdue, and the mean days they had waited.

    A delivery is open from its order date until the day before it ships, and overdue from the day after its due date. It
    changes the numbers only on the days when it opens, falls due and ships. These changes are summed per day first, so
    the running totals go over the days of the calendar alone, and no delivery is repeated for each day that it waits.
    """
    first, last = dim_date.agg(F.min("full_date"), F.max("full_date")).first()
    day = lambda c: F.greatest(c, F.lit(first))
    opened, late = day(F.col("ordered")), day(F.greatest(F.col("ordered"), F.date_add("due", 1)))
    since = F.unix_date("ordered").cast("long")
    change = lambda at, n, overdue: F.struct(at.alias("full_date"), F.lit(n).alias("open"), (since * n).alias("since"), F.lit(overdue).alias("overdue"))
    waits = deliveries(sales, backorders).where(F.col("shipped").isNull() | ((F.col("shipped") > F.col("ordered")) & (F.col("shipped") > F.lit(first))))
    falls_due = F.col("due").isNotNull() & (F.col("shipped").isNull() | (F.col("shipped") > late))
    none = lambda at, overdue: F.struct(at.alias("full_date"), F.lit(0).alias("open"), F.lit(0).cast("long").alias("since"), F.lit(overdue).alias("overdue"))
    changes = F.array(change(opened, 1, 0), change(F.col("shipped"), -1, 0), F.when(falls_due, none(late, 1)), F.when(falls_due, none(F.col("shipped"), -1)))
    by_day = (
        waits.select(F.inline(F.filter(changes, lambda c: c.full_date <= F.lit(last))))
        .groupBy("full_date")
        .agg(F.sum("open").alias("open"), F.sum("since").alias("since"), F.sum("overdue").alias("overdue"))
    )
    so_far = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    running = dim_date.select("full_date").join(by_day, "full_date", "left").select("full_date", *(total(c).alias(c) for c in ("open", "since", "overdue")))
    waited = F.col("open") * F.unix_date("full_date") - F.col("since")
    return running.select("full_date", F.col("open").alias("open_deliveries"), F.col("overdue").alias("overdue_deliveries"), F.when(F.col("open") > 0, waited / F.col("open")).alias("avg_days_waiting"))


def sales_lead_times(sales: DataFrame, backorders: DataFrame) -> DataFrame:
    """Days from order to shipping and to the due date for each order year, and how many deliveries ship late.

    A delivery is one order number with its three dates, so lines sent again, or with another quantity, change nothing.
    """
    return deliveries(sales, backorders).groupBy(F.year("ordered").alias("year")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("shipped").isNull()).alias("not_shipped"),
        F.count_if(F.col("shipped") > F.col("due")).alias("shipped_late"),
        F.avg(F.datediff("shipped", "ordered")).alias("avg_days_to_ship"),
        F.avg(F.datediff("due", "ordered")).alias("avg_days_to_due"),
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every two products that share an order, with the orders of both and of each, and the lift over chance.

    Orders are first reduced to their sets of products, and equal sets are counted once with their number. A
    best-seller thus reaches the pair count as a few sets from each task, and no order meets another.
    """
    lines = sales.where("sls_ord_num is not null and sls_prd_key is not null")
    baskets = lines.groupBy("sls_ord_num").agg(F.array_sort(F.collect_set("sls_prd_key")).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count("*").alias("n"))
    total = baskets.agg(F.sum("n").alias("total"))
    single = baskets.select(F.explode("basket").alias("key"), "n").groupBy("key").agg(F.sum("n").alias("n"))
    first = baskets.select("basket", "n", F.posexplode("basket").alias("at", "prd_key_a"))
    pairs = first.select("prd_key_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("prd_key_b"), "n")
    pairs = pairs.groupBy("prd_key_a", "prd_key_b").agg(F.sum("n").alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("key").alias(f"prd_key_{side}"), F.col("n").alias(f"orders_{side}")), f"prd_key_{side}")
    lift = F.col("orders").cast("double") * total.scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("prd_key_a", "prd_key_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
