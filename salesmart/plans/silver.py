"""Silver star: customer, product and date dimensions around the sales fact.

Each builder is a pure DataFrame function. Survivors are chosen by ordered
aggregates (see ``operators.survivor``), so no step collects a key's rows into
one task, and repeated ERP rows never multiply candidates: each side is first
reduced to its best row per join key, which gives the same survivor as ranking
every pairing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import DATA_SOURCE_TAG, DEFAULT_CONFIG, WarehouseConfig
from salesmart.functions.calendar import calendar_columns, calendar_key
from salesmart.functions.cleaning import (
    age_in_years,
    category_id,
    drop_hyphen_after_capitals,
    parse_mdy,
    recode,
    short_product_key,
    strip_leading,
    to_int,
)
from salesmart.functions.product_names import split_name
from salesmart.operators.survivor import asc, desc_date, desc_number, keep_survivor, ordering
from salesmart.session import saved
from salesmart.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES


@dataclass(frozen=True)
class Star:
    """The four silver tables."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def checkpointed(self) -> "Star":
        """The same star with each table written to the checkpoint folder.

        For jobs that read the star many times: each table is computed once,
        and a lost executor recomputes from the written files, not the feeds.
        The folder is the session's ``spark.checkpoint.dir``, which must be set.
        """
        return Star(*map(saved, (self.dim_customer, self.dim_product, self.dim_date, self.fact_sales)))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_date": self.dim_date,
            "dim_product": self.dim_product,
            "fact_sales": self.fact_sales,
        }


# ---------------------------------------------------------------- customers

def crm_customer_candidates(crm: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """CRM rows cleaned and recoded, with the join key ``cst_key``."""
    return crm.select(
        F.col("cst_id").alias("cst_id_text"),
        F.col("cst_key"),
        F.col("cst_firstname").alias("first_name"),
        F.trim("cst_lastname").alias("last_name"),
        recode(F.col("cst_marital_status"), cfg.marital_recodes).alias("marital_status"),
        recode(F.col("cst_gndr"), cfg.gender_recodes, cfg.null_gender).alias("gender"),
        parse_mdy(F.col("cst_create_date")).alias("create_date"),
    )


def erp_customer_keys(erp_customers: DataFrame) -> DataFrame:
    """ERP birth rows under the CRM key: ``cst_key``, raw ``erp_cst_key``, ``cst_birthday``."""
    return erp_customers.select(
        strip_leading(F.col("CID"), "NAS").alias("cst_key"),
        F.col("CID").alias("erp_cst_key"),
        parse_mdy(F.col("BDATE")).alias("cst_birthday"),
    )


def erp_location_keys(erp_locations: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """ERP country rows under the CRM key: ``cst_key``, ``raw_country``, recoded ``country``."""
    return erp_locations.select(
        drop_hyphen_after_capitals(F.col("CID")).alias("cst_key"),
        F.col("CNTRY").alias("raw_country"),
        recode(F.col("CNTRY"), cfg.country_recodes, cfg.null_country).alias("country"),
    )


def _best_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    best = keep_survivor(df, [key], ordering(asc(F.col(c)) for c in cols), [key, *cols])
    return best.drop("_order")


def customer_order(cfg: WarehouseConfig = DEFAULT_CONFIG) -> Column:
    """Survivor order of one customer id: latest create date, then every column ascending."""
    cols = [F.col(f.name) for f in DIM_CUSTOMER.fields]
    return ordering([desc_date(F.col("create_date")), *[asc(c) for c in cols]])


def dim_customer_candidates(
    crm: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Every CRM row that passes the merge rules, in dimension columns plus ``cst_id_text``.

    Each CRM row is paired with the best ERP birth row and the best location
    row of its key; the best pairing of a row is what the survivor rule would
    pick among all of its pairings, so nothing else needs to be joined.
    """
    erp = _best_per_key(erp_customer_keys(erp_customers), "cst_key", ["erp_cst_key", "cst_birthday"])
    loc = _best_per_key(erp_location_keys(erp_locations, cfg).drop("raw_country"), "cst_key", ["country"])
    crm_ok = crm_customer_candidates(crm, cfg).filter(
        F.col("cst_key").startswith(cfg.customer_key_prefix)
        & F.col("first_name").isNotNull()
        & F.col("last_name").isNotNull()
    )
    joined = crm_ok.join(erp, "cst_key").join(loc, "cst_key")
    return joined.select(
        "cst_id_text",
        to_int(F.col("cst_id_text")).alias("cst_id"),
        F.col("cst_key").alias("crm_cst_key"),
        "erp_cst_key",
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        "first_name",
        "last_name",
        "marital_status",
        "gender",
        "cst_birthday",
        age_in_years(F.col("cst_birthday"), cfg.as_of).alias("age"),
        "country",
        "create_date",
        F.lit(DATA_SOURCE_TAG).alias("cst_data_source"),
    )


def build_dim_customer(
    crm: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Customer dimension: one row per distinct CRM id text."""
    cand = dim_customer_candidates(crm, erp_customers, erp_locations, cfg)
    cols = [f.name for f in DIM_CUSTOMER.fields]
    return keep_survivor(cand, ["cst_id_text"], customer_order(cfg), cols).select(*cols)


# ---------------------------------------------------------------- products

def category_rows(erp_categories: DataFrame) -> DataFrame:
    """Categories with a name, one row per hyphenated id (repeated rows add nothing)."""
    named = erp_categories.filter(F.col("CAT").isNotNull()).select(
        F.translate("ID", "_", "-").alias("cat_id"),
        F.col("CAT").alias("cat_name"),
        F.col("SUBCAT").alias("subcat_name"),
        F.col("MAINTENANCE").alias("maintenance"),
    )
    return _best_per_key(named, "cat_id", ["cat_name", "subcat_name", "maintenance"])


def product_order() -> Column:
    """Survivor order of one short key: latest start date, highest id, then columns ascending."""
    rest = [asc(F.col(f.name)) for f in DIM_PRODUCT.fields]
    return ordering([desc_date(F.col("prd_start_dt")), desc_number(F.col("prd_id")), *rest])


def dim_product_candidates(
    products: DataFrame, erp_categories: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every categorised, costed product row in dimension columns plus ``prd_id_text``."""
    cats = category_rows(erp_categories)
    prod = products.filter(F.col("prd_cost").isNotNull()).withColumn(
        "cat_id", category_id(F.col("prd_key"))
    )
    joined = prod.join(cats, "cat_id")
    parts = split_name(F.col("prd_nm"))
    return joined.select(
        F.col("prd_id").alias("prd_id_text"),
        to_int(F.col("prd_id")).alias("prd_id"),
        "cat_id",
        "cat_name",
        "subcat_name",
        short_product_key(F.col("prd_key"), F.col("cat_id")).alias("prd_key"),
        parts["prd_name"].alias("prd_name"),
        parts["color"].alias("color"),
        parts["size"].alias("size"),
        to_int(F.col("prd_cost")).alias("prd_cost"),
        "prd_line",
        parse_mdy(F.col("prd_start_dt")).alias("prd_start_dt"),
        "maintenance",
        F.lit(DATA_SOURCE_TAG).alias("prd_data_source"),
    )


def build_dim_product(
    products: DataFrame, erp_categories: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Product dimension: the current version of each short product key."""
    cols = [f.name for f in DIM_PRODUCT.fields]
    cand = dim_product_candidates(products, erp_categories, cfg)
    return keep_survivor(cand, ["prd_key"], product_order(), cols).select(*cols)


# ---------------------------------------------------------------- calendar

def build_dim_date(spark: SparkSession, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per day from ``calendar_start`` to ``calendar_end``, both included."""
    days = spark.range(cfg.calendar_days, numPartitions=1)
    d = F.date_add(F.lit(cfg.calendar_start), F.col("id").cast("int"))
    return days.select(*calendar_columns(d))


# ---------------------------------------------------------------- sales fact

def matched_sales(
    sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Sales lines with an order number, a known customer and a known product.

    Customers are matched on the text form of their id (so '0042' matches
    nothing) by a semi join; products on the exact short key. Columns: the
    order number, ``prd_id``, ``cst_id``, quantity and the product's cost and
    start date.
    """
    customers = dim_customer.select(F.col("cst_id").cast("string").alias("sls_cust_id"))
    products = dim_product.select(F.col("prd_key").alias("sls_prd_key"), "prd_id", "prd_cost", "prd_start_dt")
    lines = sales.filter(F.col("sls_ord_num").isNotNull()).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_quantity"
    )
    return (
        lines.join(customers, "sls_cust_id", "left_semi")
        .join(products, "sls_prd_key")
        .select(
            "sls_ord_num",
            "prd_id",
            F.col("sls_cust_id").cast("int").alias("cst_id"),
            to_int(F.col("sls_quantity")).alias("sls_quantity"),
            "prd_cost",
            "prd_start_dt",
        )
    )


def sales_order() -> Column:
    """Survivor order of one order number: lowest product, customer, quantity; NULLs last."""
    return ordering([asc(F.col("prd_id")), asc(F.col("cst_id")), asc(F.col("sls_quantity"))])


def fact_columns(cfg: WarehouseConfig = DEFAULT_CONFIG) -> list[Column]:
    """Fact columns from a surviving matched line."""
    order_dt = F.date_add(F.col("prd_start_dt"), cfg.order_lag_days)
    return [
        F.col("sls_ord_num").alias("sls_ord_id"),
        F.col("prd_id"),
        F.col("cst_id"),
        F.col("prd_cost").alias("sls_price"),
        F.col("sls_quantity"),
        F.try_multiply(F.col("prd_cost"), F.col("sls_quantity")).alias("sls_sales"),
        order_dt.alias("sls_order_dt"),
        calendar_key(order_dt, cfg.calendar_start, cfg.calendar_end).alias("sls_date_id"),
    ]


def surviving_lines(matched: DataFrame) -> DataFrame:
    """One matched line per order number, with its ``_order`` struct."""
    cols = ["sls_ord_num", "prd_id", "cst_id", "sls_quantity", "prd_cost", "prd_start_dt"]
    return keep_survivor(matched, ["sls_ord_num"], sales_order(), cols)


def build_fact_sales(
    sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Sales fact: one row per order number, priced and dated from its product.

    The calendar key is computed from the date (the calendar is one contiguous
    range), which gives the same key as a lookup without a join.
    """
    best = surviving_lines(matched_sales(sales, dim_customer, dim_product, cfg))
    return best.select(*fact_columns(cfg))


def build_star(feeds: dict[str, DataFrame], spark: SparkSession,
               cfg: WarehouseConfig = DEFAULT_CONFIG) -> Star:
    """All four silver tables from the six raw feeds."""
    dim_customer = build_dim_customer(
        feeds["crm_customers"], feeds["erp_customers"], feeds["erp_locations"], cfg
    )
    dim_product = build_dim_product(feeds["crm_products"], feeds["erp_categories"], cfg)
    dim_date = build_dim_date(spark, cfg)
    fact = build_fact_sales(feeds["crm_sales"], dim_customer, dim_product, cfg)
    return Star(dim_customer, dim_product, dim_date, fact)


def conform(df: DataFrame, schema) -> DataFrame:
    """Cast and order columns to a declared schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


FACT_COLUMNS = [f.name for f in FACT_SALES.fields]
