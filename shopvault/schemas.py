"""Declared schemas of every table the library reads or writes.

Three layers share these definitions:

* branch extracts: one file per operational table, stacked over branches with a
  ``branch_code`` column; ids are local to a branch, so a row's identity is
  ``(branch_code, id)``;
* the star-schema warehouse (dimensions, bridge and the sale-line fact);
* the ISO-week mart and the restore log.

Surrogate keys are ``BIGINT`` throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(14, 2)
QUANTITY = T.DecimalType(12, 3)
MART_MONEY = T.DecimalType(16, 2)
MART_QUANTITY = T.DecimalType(16, 3)


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


AUDIT = (("rowguid", T.StringType()), ("modifieddate", T.TimestampType()))

BRANCH_SITE = _fields(
    ("branch_code", T.StringType()),
    ("branch_name", T.StringType()),
    ("opened_date", T.DateType()),
    ("load_order", T.IntegerType()),
)

# Operational tables of one branch, without the branch tag.
BRANCH_TABLES: dict[str, T.StructType] = {
    "customer": _fields(("customer_id", T.LongType()), ("customer_name", T.StringType()), *AUDIT),
    "category": _fields(("category_id", T.LongType()), ("category_name", T.StringType()), *AUDIT),
    "product": _fields(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("list_price", MONEY),
        *AUDIT,
    ),
    "product_category": _fields(("product_id", T.LongType()), ("category_id", T.LongType()), *AUDIT),
    "sale": _fields(
        ("sale_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("sale_date", T.DateType()),
        ("total_amount", AMOUNT),
        *AUDIT,
    ),
    "sale_item": _fields(
        ("sale_item_id", T.LongType()),
        ("sale_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", QUANTITY),
        ("unit_price", MONEY),
        ("line_amount", AMOUNT),
        *AUDIT,
    ),
}

# Parents are listed before children: cleaning and restores follow this order.
BRANCH_TABLE_ORDER = ["category", "customer", "product", "product_category", "sale", "sale_item"]

# Identity of a row inside one branch.
BRANCH_KEYS: dict[str, list[str]] = {
    "customer": ["customer_id"],
    "category": ["category_id"],
    "product": ["product_id"],
    "product_category": ["product_id", "category_id"],
    "sale": ["sale_id"],
    "sale_item": ["sale_item_id"],
}

# References between branch tables: (child, child column, parent, parent column).
BRANCH_REFERENCES = [
    ("sale", "customer_id", "customer", "customer_id"),
    ("sale_item", "sale_id", "sale", "sale_id"),
    ("sale_item", "product_id", "product", "product_id"),
    ("product_category", "product_id", "product", "product_id"),
    ("product_category", "category_id", "category", "category_id"),
]

# Value rules of the branch tables: (table, column, rule) with rule ">=0" or ">0".
BRANCH_DOMAIN_RULES = [
    ("product", "list_price", ">=0"),
    ("sale", "total_amount", ">=0"),
    ("sale_item", "quantity", ">0"),
    ("sale_item", "unit_price", ">=0"),
    ("sale_item", "line_amount", ">=0"),
]


def extract_schema(table: str) -> T.StructType:
    """Schema of a stacked extract: ``branch_code`` followed by the branch table's columns."""
    return T.StructType([T.StructField("branch_code", T.StringType(), True), *BRANCH_TABLES[table].fields])


EXTRACT_NAMES = {table: f"shop_{table}" for table in BRANCH_TABLE_ORDER}

WAREHOUSE: dict[str, T.StructType] = {
    "dim_branch": _fields(("branch_key", T.LongType()), ("branch_code", T.StringType())),
    "dim_date": _fields(
        ("date_key", T.LongType()),
        ("full_date", T.DateType()),
        ("year", T.IntegerType()),
        ("month", T.IntegerType()),
        ("day", T.IntegerType()),
    ),
    "dim_customer": _fields(
        ("customer_key", T.LongType()),
        ("branch_key", T.LongType()),
        ("customer_id", T.LongType()),
        ("customer_name", T.StringType()),
    ),
    "dim_product": _fields(
        ("product_key", T.LongType()),
        ("branch_key", T.LongType()),
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("list_price", MONEY),
    ),
    "dim_category": _fields(
        ("category_key", T.LongType()),
        ("branch_key", T.LongType()),
        ("category_id", T.LongType()),
        ("category_name", T.StringType()),
    ),
    "bridge_product_category": _fields(("product_key", T.LongType()), ("category_key", T.LongType())),
    "fact_sale_item": _fields(
        ("fact_key", T.LongType()),
        ("branch_key", T.LongType()),
        ("date_key", T.LongType()),
        ("customer_key", T.LongType()),
        ("product_key", T.LongType()),
        ("sale_id", T.LongType()),
        ("sale_item_id", T.LongType()),
        ("quantity", QUANTITY),
        ("unit_price", MONEY),
        ("list_price", MONEY),
        ("line_amount", AMOUNT),
    ),
}

# Order in which a load writes the warehouse: dimensions before bridge and facts.
WAREHOUSE_ORDER = [
    "dim_branch",
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_category",
    "bridge_product_category",
    "fact_sale_item",
]

MART: dict[str, T.StructType] = {
    "dim_week": _fields(
        ("week_key", T.LongType()),
        ("iso_year", T.IntegerType()),
        ("iso_week", T.IntegerType()),
        ("week_start_date", T.DateType()),
        ("week_end_date", T.DateType()),
    ),
    "fact_week_sales": _fields(
        ("week_sales_key", T.LongType()),
        ("branch_key", T.LongType()),
        ("week_key", T.LongType()),
        ("revenue_total", MART_MONEY),
        ("items_qty_total", MART_QUANTITY),
        ("orders_count", T.IntegerType()),
        ("customers_count", T.IntegerType()),
        ("avg_check", MART_MONEY),
        ("avg_items_per_order", MART_QUANTITY),
    ),
}

RESTORE_LOG = _fields(
    ("id", T.LongType()),
    ("branch_code", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("customers_inserted", T.IntegerType()),
    ("products_inserted", T.IntegerType()),
    ("categories_inserted", T.IntegerType()),
    ("sales_inserted", T.IntegerType()),
    ("sale_items_inserted", T.IntegerType()),
    ("run_at", T.TimestampType()),
)

# Columns of the weekly mart as users read it: natural keys instead of surrogate keys.
WEEKLY_COLUMNS = [
    "branch_code",
    "iso_year",
    "iso_week",
    "week_start_date",
    "week_end_date",
    "revenue_total",
    "items_qty_total",
    "orders_count",
    "customers_count",
    "avg_check",
    "avg_items_per_order",
]
