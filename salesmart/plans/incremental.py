"""Incremental loads: merge later batches into the dimensions and the fact.

Every survivor rule is the minimum of an ordering struct, an associative and
idempotent merge. A stored table can therefore absorb a later batch by taking
the survivor of (stored rows + new candidates) per key; loading the same
batch twice changes nothing, and any split into batches ends with the table a
full build gives.

The customer dimension needs a little more state, because a later ERP row can
change the best pairing of CRM rows that arrived earlier. It keeps three
compact tables, each one row per key: the best CRM row per (id text, key), and
the best ERP birth row and location row per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import DATA_SOURCE_TAG, DEFAULT_CONFIG, WarehouseConfig
from salesmart.functions.cleaning import age_in_years, to_int
from salesmart.operators.survivor import asc, desc_date, keep_survivor, ordering
from salesmart.plans.silver import (
    crm_customer_candidates,
    customer_order,
    dim_product_candidates,
    erp_customer_keys,
    erp_location_keys,
    fact_columns,
    matched_sales,
    product_order,
    sales_order,
)
from salesmart.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES

CUSTOMER_COLUMNS = [f.name for f in DIM_CUSTOMER.fields]
PRODUCT_COLUMNS = [f.name for f in DIM_PRODUCT.fields]
FACT_COLUMNS = [f.name for f in FACT_SALES.fields]

_CRM_PART = ["cst_id_text", "cst_key", "first_name", "last_name", "marital_status", "gender", "create_date"]


@dataclass(frozen=True)
class CustomerState:
    """Compact merge state of the customer dimension (one row per key in each table)."""

    crm: DataFrame   # best CRM row per (cst_id_text, cst_key), after the key and name filters
    erp: DataFrame   # best ERP birth row per cst_key
    loc: DataFrame   # best location row per cst_key


def _crm_order() -> F.Column:
    # The CRM-side columns in the order the customer survivor rule compares them.
    return ordering([
        desc_date(F.col("create_date")),
        asc(to_int(F.col("cst_id_text"))),
        asc(F.col("cst_key")),
        asc(F.concat_ws(" ", "first_name", "last_name")),
        asc(F.col("first_name")),
        asc(F.col("last_name")),
        asc(F.col("marital_status")),
        asc(F.col("gender")),
    ])


def _reduce_customer_batch(crm: DataFrame, erp: DataFrame, loc: DataFrame,
                           cfg: WarehouseConfig) -> CustomerState:
    crm_ok = crm_customer_candidates(crm, cfg).filter(
        F.col("cst_key").startswith(cfg.customer_key_prefix)
        & F.col("first_name").isNotNull()
        & F.col("last_name").isNotNull()
    )
    return CustomerState(
        crm=keep_survivor(crm_ok, ["cst_id_text", "cst_key"], _crm_order(), _CRM_PART).drop("_order"),
        erp=keep_survivor(
            erp_customer_keys(erp), ["cst_key"],
            ordering([asc(F.col("erp_cst_key")), asc(F.col("cst_birthday"))]),
            ["cst_key", "erp_cst_key", "cst_birthday"],
        ).drop("_order"),
        loc=keep_survivor(
            erp_location_keys(loc, cfg).drop("raw_country"), ["cst_key"],
            ordering([asc(F.col("country"))]), ["cst_key", "country"],
        ).drop("_order"),
    )


def customer_state(crm: DataFrame, erp: DataFrame, loc: DataFrame,
                   cfg: WarehouseConfig = DEFAULT_CONFIG) -> CustomerState:
    """Merge state built from a first batch of the three customer feeds."""
    return _reduce_customer_batch(crm, erp, loc, cfg)


def merge_customer_state(state: CustomerState, crm: DataFrame, erp: DataFrame, loc: DataFrame,
                         cfg: WarehouseConfig = DEFAULT_CONFIG) -> CustomerState:
    """State after a later batch: per key, the better of the stored and the new row."""
    new = _reduce_customer_batch(crm, erp, loc, cfg)
    return CustomerState(
        crm=keep_survivor(state.crm.unionByName(new.crm), ["cst_id_text", "cst_key"], _crm_order(),
                          _CRM_PART).drop("_order"),
        erp=keep_survivor(state.erp.unionByName(new.erp), ["cst_key"],
                          ordering([asc(F.col("erp_cst_key")), asc(F.col("cst_birthday"))]),
                          ["cst_key", "erp_cst_key", "cst_birthday"]).drop("_order"),
        loc=keep_survivor(state.loc.unionByName(new.loc), ["cst_key"],
                          ordering([asc(F.col("country"))]), ["cst_key", "country"]).drop("_order"),
    )


def customers_from_state(state: CustomerState, cfg: WarehouseConfig = DEFAULT_CONFIG,
                         only_keys: DataFrame | None = None) -> DataFrame:
    """Dimension rows (plus ``cst_id_text``) from merge state, optionally only for some keys."""
    crm = state.crm if only_keys is None else state.crm.join(only_keys, "cst_key", "left_semi")
    cand = crm.join(state.erp, "cst_key").join(state.loc, "cst_key").select(
        "cst_id_text",
        to_int(F.col("cst_id_text")).alias("cst_id"),
        F.col("cst_key").alias("crm_cst_key"),
        "erp_cst_key",
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        "first_name", "last_name", "marital_status", "gender", "cst_birthday",
        age_in_years(F.col("cst_birthday"), cfg.as_of).alias("age"),
        "country", "create_date",
        F.lit(DATA_SOURCE_TAG).alias("cst_data_source"),
    )
    return keep_survivor(cand, ["cst_id_text"], customer_order(cfg), ["cst_id_text", *CUSTOMER_COLUMNS]).drop("_order")


def upsert_customers(dim_by_text: DataFrame, state: CustomerState, crm: DataFrame, erp: DataFrame,
                     loc: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> tuple[DataFrame, CustomerState]:
    """Merge a later batch into the dimension (kept with ``cst_id_text``) by customer id.

    Only ids whose CRM rows or ERP keys appear in the batch are recomputed;
    their new rows replace the stored ones and new ids are inserted.
    Returns the merged dimension and the merged state.
    """
    merged = merge_customer_state(state, crm, erp, loc, cfg)
    touched_keys = (
        crm.select(F.col("cst_key"))
        .unionByName(erp_customer_keys(erp).select("cst_key"))
        .unionByName(erp_location_keys(loc, cfg).select("cst_key"))
        .distinct()
    )
    touched_ids = merged.crm.join(touched_keys, "cst_key", "left_semi").select("cst_id_text").distinct()
    touched_ids = touched_ids.withColumnRenamed("cst_id_text", "_touched")
    touched = F.col("cst_id_text").eqNullSafe(F.col("_touched"))
    affected = merged.crm.join(touched_ids, touched, "left_semi").select("cst_key").distinct()
    # keys can belong to several ids: of those, only the touched ones are replaced
    fresh = customers_from_state(merged, cfg, only_keys=affected).join(touched_ids, touched, "left_semi")
    kept = dim_by_text.join(touched_ids, touched, "left_anti")
    return kept.unionByName(fresh), merged


def upsert_products(dim_product: DataFrame, products: DataFrame, erp_categories: DataFrame,
                    cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge later product versions by short key: a stored row stays unless a new one wins."""
    cand = dim_product_candidates(products, erp_categories, cfg).select(*PRODUCT_COLUMNS)
    both = dim_product.select(*PRODUCT_COLUMNS).unionByName(cand)
    return keep_survivor(both, ["prd_key"], product_order(), PRODUCT_COLUMNS).select(*PRODUCT_COLUMNS)


def append_sales(fact: DataFrame, sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                 cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge a batch of sales lines into the fact by order number.

    A stored fact row is turned back into the matched line it came from (its
    price is the product cost, its order date the start date plus the lag),
    so stored and new lines compete under the same survivor rule.
    """
    stored = fact.select(
        F.col("sls_ord_id").alias("sls_ord_num"), "prd_id", "cst_id", "sls_quantity",
        F.col("sls_price").alias("prd_cost"),
        F.date_sub(F.col("sls_order_dt"), cfg.order_lag_days).alias("prd_start_dt"),
    )
    lines = matched_sales(sales, dim_customer, dim_product, cfg).unionByName(stored)
    cols = ["sls_ord_num", "prd_id", "cst_id", "sls_quantity", "prd_cost", "prd_start_dt"]
    best = keep_survivor(lines, ["sls_ord_num"], sales_order(), cols)
    return best.select(*fact_columns(cfg))
