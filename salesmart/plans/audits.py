"""Audits of the raw feeds and of the merge rules.

They explain where rows go: which rule dropped a customer, product or sales
line, which keys repeat, how countries are recoded and what each feed column
holds. All are aggregates; no step gathers a key's rows into one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_CONFIG, WarehouseConfig
from salesmart.functions.cleaning import WHOLE_NUMBER_PATTERN, category_id, recode, to_int
from salesmart.plans.silver import (
    crm_customer_candidates,
    dim_product_candidates,
    erp_customer_keys,
    erp_location_keys,
    keep_survivor,
    product_order,
)
from salesmart.schemas import FEEDS

# Natural key of each raw feed (crm_sales: order number and product key).
FEED_KEYS = {
    "crm_customers": ("cst_id",),
    "erp_customers": ("CID",),
    "erp_locations": ("CID",),
    "crm_products": ("prd_key",),
    "erp_categories": ("ID",),
    "crm_sales": ("sls_ord_num", "sls_prd_key"),
}


def _present(keys: DataFrame, name: str) -> DataFrame:
    return keys.select("cst_key").distinct().withColumn(name, F.lit(True))


def customer_merge_rejects(
    crm: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Count CRM customer rows by the first merge rule that drops them, or 'kept'.

    Rows passing every rule that share an id text collapse to one kept row
    and the rest are 'superseded', so 'kept' equals the dimension's size.
    """
    rows = (
        crm_customer_candidates(crm, cfg)
        .join(_present(erp_customer_keys(erp_customers), "_erp"), "cst_key", "left")
        .join(_present(erp_location_keys(erp_locations, cfg), "_loc"), "cst_key", "left")
    )
    reason = (
        F.when(F.col("_erp").isNull(), "no_erp_customer")
        .when(F.col("_loc").isNull(), "no_erp_location")
        .when(~F.col("cst_key").startswith(cfg.customer_key_prefix), "key_prefix")
        .when(F.col("first_name").isNull() | F.col("last_name").isNull(), "missing_name")
    )
    tagged = rows.select("cst_id_text", reason.alias("reason"))
    dropped = tagged.filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_id = tagged.filter(F.col("reason").isNull()).groupBy("cst_id_text").agg(
        F.count(F.lit(1)).alias("n")
    )
    passing = per_id.agg(
        F.count(F.lit(1)).alias("kept"), F.sum(F.col("n") - 1).alias("superseded")
    ).select(F.stack(F.lit(2), F.lit("kept"), "kept", F.lit("superseded"), "superseded").alias("reason", "rows"))
    return dropped.unionByName(passing.filter(F.col("rows") > 0)).select(
        "reason", F.col("rows").cast("bigint")
    )


def product_category_rejects(
    products: DataFrame, erp_categories: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each raw product row with the reason it was dropped, or 'kept' for dimension rows."""
    cat_state = erp_categories.groupBy(F.translate("ID", "_", "-").alias("cat_id")).agg(
        F.max(F.col("CAT").isNotNull()).alias("_named")
    )
    kept = (
        keep_survivor(
            dim_product_candidates(products, erp_categories, cfg), ["prd_key"], product_order(),
            ["prd_key", "prd_id_text"],
        )
        .select(F.col("prd_id_text").alias("prd_id"), F.lit(True).alias("_kept"))
        .distinct()
    )
    rows = products.withColumn("cat_id", category_id(F.col("prd_key"))).join(
        cat_state, "cat_id", "left"
    )
    reason = (
        F.when(F.col("_named").isNull(), "no_category")
        .when(~F.col("_named"), "no_category_name")
        .when(F.col("prd_cost").isNull(), "no_cost")
        .when(F.col("_kept").isNull(), "superseded")
        .otherwise("kept")
    )
    return rows.join(kept, "prd_id", "left").select("prd_id", "prd_key", reason.alias("reason"))


def sales_match_rejects(
    sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Count sales lines and orders by outcome: dropped and why, collapsed into the order, or kept."""
    customers = (
        dim_customer.select(F.col("cst_id").cast("string").alias("sls_cust_id"))
        .distinct()
        .withColumn("_cust", F.lit(True))
    )
    products = (
        dim_product.select(F.col("prd_key").alias("sls_prd_key")).distinct().withColumn("_prod", F.lit(True))
    )
    lines = (
        sales.select("sls_ord_num", "sls_cust_id", "sls_prd_key")
        .join(customers, "sls_cust_id", "left")
        .join(products, "sls_prd_key", "left")
    )
    reason = (
        F.when(F.col("sls_ord_num").isNull(), "no_order_number")
        .when(F.col("_cust").isNull(), "unknown_customer")
        .when(F.col("_prod").isNull(), "unknown_product")
    )
    return reason_counts(lines.select("sls_ord_num", reason.alias("reason")))


def reason_counts(tagged: DataFrame) -> DataFrame:
    """From lines tagged with a drop reason (NULL when matched), rows and orders per outcome."""
    dropped = tagged.filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sls_ord_num").alias("orders")
    )
    per_order = tagged.filter(F.col("reason").isNull()).groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("n")
    )
    matched = per_order.agg(
        F.count(F.lit(1)).alias("kept"),
        F.sum(F.col("n") - 1).alias("collapsed_rows"),
        F.count_if(F.col("n") > 1).alias("collapsed_orders"),
    ).select(
        F.inline(F.array(
            F.struct(F.lit("kept").alias("reason"), F.col("kept").alias("rows"),
                     F.col("kept").alias("orders")),
            F.struct(F.lit("collapsed").alias("reason"), F.col("collapsed_rows").alias("rows"),
                     F.col("collapsed_orders").alias("orders")),
        ))
    )
    return dropped.unionByName(matched.filter(F.col("rows") > 0)).select(
        "reason", F.col("rows").cast("bigint"), F.col("orders").cast("bigint")
    )


def duplicate_key_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Natural keys found on two or more rows of a raw feed, with their distinct whole rows."""
    parts = []
    for feed in FEEDS:
        df = feeds[feed]
        keys = FEED_KEYS[feed]
        key_value = F.concat_ws("|", *keys) if len(keys) > 1 else F.col(keys[0])
        exact = (
            df.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
            .groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(*keys, "n")
        )
        parts.append(
            exact.groupBy(*keys)
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(feed).alias("feed"), key_value.alias("key_value"), F.col("rows").cast("bigint"),
                    F.col("distinct_rows").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def facts_outside_calendar(fact: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Facts with no calendar key and why: no date, or before or after the calendar."""
    d = F.col("sls_order_dt")
    reason = (
        F.when(d.isNull(), "no_date")
        .when(d < F.lit(cfg.calendar_start), "before_calendar")
        .when(d > F.lit(cfg.calendar_end), "after_calendar")
    )
    return fact.filter(F.col("sls_date_id").isNull()).select(
        "sls_ord_id", "prd_id", "cst_id", "sls_order_dt", reason.alias("reason")
    )


def country_recode_audit(erp_locations: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each raw ERP country value, its recoded country and how many rows carry it."""
    return (
        erp_locations.groupBy(F.col("CNTRY").alias("raw_country"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "raw_country",
            recode(F.col("raw_country"), cfg.country_recodes, cfg.null_country).alias("country"),
            "rows",
        )
    )


def _cells(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every (feed, column, value) cell of the feeds, counted per distinct value.

    Counting per value before anything else collapses repeated values on the
    map side, so a hot value never travels as many rows.
    """
    parts = []
    for feed in FEEDS:
        df = feeds[feed]
        cells = df.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                for c in df.columns
            ])).alias("cell")
        ).select("cell.*")
        parts.append(
            cells.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("feed", F.lit(feed))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and longest value of every feed column."""
    v = F.col("value")
    return (
        _cells(feeds)
        .groupBy("feed", "column_name")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(F.sum(F.when(F.trim(v) == "", F.col("n"))), F.lit(0)).cast("bigint").alias("blanks"),
            F.count(v).cast("bigint").alias("distinct_values"),
            F.max(F.length(v)).cast("int").alias("max_length"),
        )
    )


def approx_feed_distinct_counts(feeds: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact rows and NULLs, and an estimated distinct count, of every feed column.

    Distinct values are estimated with HyperLogLog++ sketches merged across
    partitions, so no column's values are shuffled.
    """
    parts = []
    for feed in FEEDS:
        df = feeds[feed]
        aggs = []
        for i, c in enumerate(df.columns):
            col = F.col(f"`{c}`")
            aggs += [
                F.count_if(col.isNull()).alias(f"n_{i}"),
                F.approx_count_distinct(col, rsd).alias(f"d_{i}"),
            ]
        summary = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
        cells = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{i}").alias("nulls"),
                F.col(f"d_{i}").alias("distinct_values"),
            )
            for i, c in enumerate(df.columns)
        ])
        parts.append(
            summary.select(F.lit(feed).alias("feed"), "rows", F.inline(cells)).select(
                "feed", "column_name", F.col("rows").cast("bigint"),
                F.col("nulls").cast("bigint"), F.col("distinct_values").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_amount_audit(sales: DataFrame) -> DataFrame:
    """Raw sales lines by whether their amount agrees with price times quantity.

    Outcome of each line, the first that applies: 'no_amount' (amount NULL or
    not a whole number), 'no_price_or_quantity' (price or quantity NULL or not
    a whole 32-bit number), 'mismatch' (amount differs from price × quantity,
    computed in 64 bits), else 'ok'. One row per outcome: lines and distinct
    non-NULL order numbers.
    """
    amount = F.when(F.col("sls_sales").rlike(WHOLE_NUMBER_PATTERN), F.col("sls_sales").try_cast("bigint"))
    price, qty = to_int(F.col("sls_price")), to_int(F.col("sls_quantity"))
    outcome = (
        F.when(amount.isNull(), "no_amount")
        .when(price.isNull() | qty.isNull(), "no_price_or_quantity")
        .when(amount != price.cast("bigint") * qty.cast("bigint"), "mismatch")
        .otherwise("ok")
    )
    return (
        sales.groupBy(outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("sls_ord_num").alias("orders"))
    )
