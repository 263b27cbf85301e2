"""Schemas of the six source extracts, in column (file) order.

Two forms exist.  The typed form (``proc`` and ``kpi`` profiles) parses
integers and ISO dates on load.  The raw form (``star`` profile) keeps the
identifiers and sales numbers as exact decimals and leaves dates and cost as
text until the silver layer parses them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

# Declared limit of every text column in the typed bronze layer.
TEXT_LIMIT = 50

RAW_NUMBER = DecimalType(38, 10)


def _struct(cols: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


TYPED = {
    "crm_cust_info": _struct([
        ("cst_id", LongType()), ("cst_key", StringType()),
        ("cst_firstname", StringType()), ("cst_lastname", StringType()),
        ("cst_marital_status", StringType()), ("cst_gndr", StringType()),
        ("cst_create_date", DateType()),
    ]),
    "crm_prd_info": _struct([
        ("prd_id", LongType()), ("prd_key", StringType()), ("prd_nm", StringType()),
        ("prd_cost", IntegerType()), ("prd_line", StringType()),
        ("prd_start_dt", DateType()), ("prd_end_dt", DateType()),
    ]),
    "crm_sales_details": _struct([
        ("sls_ord_num", StringType()), ("sls_prd_key", StringType()),
        ("sls_cust_id", LongType()), ("sls_order_dt", IntegerType()),
        ("sls_ship_dt", IntegerType()), ("sls_due_dt", IntegerType()),
        ("sls_sales", IntegerType()), ("sls_quantity", IntegerType()),
        ("sls_price", IntegerType()),
    ]),
    "erp_cust_az12": _struct([
        ("cid", StringType()), ("bdate", DateType()), ("gen", StringType()),
    ]),
    "erp_loc_a101": _struct([("cid", StringType()), ("cntry", StringType())]),
    "erp_px_cat_g1v2": _struct([
        ("id", StringType()), ("cat", StringType()),
        ("subcat", StringType()), ("maintenance", StringType()),
    ]),
}

RAW = {
    "crm_cust_info": _struct([
        ("cst_id", RAW_NUMBER), ("cst_key", StringType()),
        ("cst_firstname", StringType()), ("cst_lastname", StringType()),
        ("cst_marital_status", StringType()), ("cst_gndr", StringType()),
        ("cst_create_date", StringType()),
    ]),
    "crm_prd_info": _struct([
        ("prd_id", RAW_NUMBER), ("prd_key", StringType()), ("prd_nm", StringType()),
        ("prd_cost", StringType()), ("prd_line", StringType()),
        ("prd_start_dt", StringType()), ("prd_end_dt", StringType()),
    ]),
    "crm_sales_details": _struct([
        ("sls_ord_num", StringType()), ("sls_prd_key", StringType()),
        ("sls_cust_id", RAW_NUMBER), ("sls_order_dt", RAW_NUMBER),
        ("sls_ship_dt", RAW_NUMBER), ("sls_due_dt", RAW_NUMBER),
        ("sls_sales", RAW_NUMBER), ("sls_quantity", RAW_NUMBER),
        ("sls_price", RAW_NUMBER),
    ]),
    "erp_cust_az12": _struct([
        ("cid", StringType()), ("bdate", StringType()), ("gen", StringType()),
    ]),
    "erp_loc_a101": _struct([("cid", StringType()), ("cntry", StringType())]),
    "erp_px_cat_g1v2": _struct([
        ("id", StringType()), ("cat", StringType()),
        ("subcat", StringType()), ("maintenance", StringType()),
    ]),
}


def declared_length(table: str, column: str) -> int | None:
    """Length limit of a typed bronze column: 50 for text, None otherwise."""
    field = TYPED[table][column]
    return TEXT_LIMIT if isinstance(field.dataType, StringType) else None
