"""Column layouts of the feeds and of the silver star, in output order."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Names of the six raw feeds.
FEEDS = (
    "crm_customers",
    "erp_customers",
    "erp_locations",
    "crm_products",
    "erp_categories",
    "crm_sales",
)

# Columns each feed must carry for the warehouse jobs.
REQUIRED_FEED_COLUMNS = {
    "crm_customers": (
        "cst_id", "cst_key", "cst_firstname", "cst_lastname",
        "cst_marital_status", "cst_gndr", "cst_create_date",
    ),
    "erp_customers": ("CID", "BDATE"),
    "erp_locations": ("CID", "CNTRY"),
    "crm_products": ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt"),
    "erp_categories": ("ID", "CAT", "SUBCAT", "MAINTENANCE"),
    "crm_sales": ("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_quantity"),
}

# The nine columns of a sales export, all text.
SALES_FEED_SCHEMA = StructType(
    [
        StructField(name, StringType(), True)
        for name in (
            "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
            "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
        )
    ]
)

# Where ingest lands each feed below the bronze root.
BRONZE_PATHS = {
    "crm_customers": "crm/customers",
    "crm_products": "crm/products",
    "crm_sales": "crm/sales",
    "erp_customers": "erp/customers",
    "erp_locations": "erp/locations",
    "erp_categories": "erp/product_categories",
}


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, D, B = StringType(), IntegerType(), DateType(), BooleanType()

DIM_CUSTOMER = _schema(
    ("cst_id", I), ("crm_cst_key", S), ("erp_cst_key", S), ("full_name", S),
    ("first_name", S), ("last_name", S), ("marital_status", S), ("gender", S),
    ("cst_birthday", D), ("age", I), ("country", S), ("create_date", D),
    ("cst_data_source", S),
)
DIM_PRODUCT = _schema(
    ("prd_id", I), ("cat_id", S), ("cat_name", S), ("subcat_name", S), ("prd_key", S),
    ("prd_name", S), ("color", S), ("size", S), ("prd_cost", I), ("prd_line", S),
    ("prd_start_dt", D), ("maintenance", S), ("prd_data_source", S),
)
DIM_DATE = _schema(
    ("date_key", I), ("full_date", D), ("day", I), ("month", I), ("year", I),
    ("weekday_name", S), ("weekday_number", I), ("quarter", I), ("month_year", S),
    ("is_weekend", B),
)
FACT_SALES = _schema(
    ("sls_ord_id", S), ("prd_id", I), ("cst_id", I), ("sls_price", I),
    ("sls_quantity", I), ("sls_sales", I), ("sls_order_dt", D), ("sls_date_id", I),
)

SILVER_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "fact_sales": FACT_SALES,
}

# Primary key of each silver table.
PRIMARY_KEYS = {
    "dim_customer": "cst_id",
    "dim_product": "prd_id",
    "dim_date": "date_key",
    "fact_sales": "sls_ord_id",
}

# Fact foreign keys: (fact column, dimension table, dimension column).
FOREIGN_KEYS = (
    ("prd_id", "dim_product", "prd_id"),
    ("cst_id", "dim_customer", "cst_id"),
    ("sls_date_id", "dim_date", "date_key"),
)

# Longest text a serving column holds.
MAX_TEXT_LENGTH = 255
