"""Spot lookups on the bronze extracts and the star fact, as used to check a load by hand."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lookups import lookup
from strata.sources.extracts import read_extract


def customers_by_first_name(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """CRM customer rows whose first name equals ``name`` exactly (no trimming or case folding)."""
    return lookup(read_extract(spark, folder, "crm_cust_info"), "cst_firstname", name)


def products_by_name(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Product rows whose name equals ``name`` exactly."""
    return lookup(read_extract(spark, folder, "crm_prd_info"), "prd_nm", name)


def products_by_key(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Every version of the product with full key ``key``."""
    return lookup(read_extract(spark, folder, "crm_prd_info"), "prd_key", key)


def sales_by_order_date(spark: SparkSession, folder: str, day: str) -> DataFrame:
    """Sales lines whose raw order date equals ``day`` (``yyyymmdd`` text).

    A ``day`` that is not a number raises ``ValueError`` before any work.
    """
    number = int(day.strip())
    return lookup(read_extract(spark, folder, "crm_sales_details"), "sls_order_dt", number)


def star_lines_by_key(fact: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame,
                      customer_id: int | None = None, product_sls_key: str | None = None,
                      order_date: dt.date | None = None) -> DataFrame:
    """Stored fact lines of one customer, of one product and of one order date.

    Each value is looked up in its dimension first.  The range of the surrogate
    keys found there is a filter on the fact's scan, which skips most files of a
    table clustered by its keys; a join then keeps exactly those keys.  Values
    not given are chosen from the fact: the highest customer, the first product
    and the latest date, which reads one key column each.
    """
    keys = [
        ("customer", "customer_key", customers.select("customer_key", "customer_id"), customer_id, F.max),
        ("product", "product_key", products.select("product_key", "product_sls_key"), product_sls_key, F.min),
        ("order_date", "order_date_key",
         dates.select(F.col("date_key").alias("order_date_key"), F.col("date_value").alias("order_date")),
         order_date, F.max),
    ]
    found = []
    for name, key, dimension, value, choose in keys:
        column = dimension.columns[1]
        if value is None:
            value = dimension.join(fact.select(key), key, "left_semi").agg(choose(column)).first()[0]
        members = lookup(dimension, column, value).select(key)
        low, high = members.agg(F.min(key), F.max(key)).first()
        lines = fact.where(F.col(key).between(F.lit(low), F.lit(high))).join(members, key, "left_semi")
        found.append(lines.select(F.lit(name).alias("lookup"), *fact.columns))
    lines = reduce(DataFrame.unionByName, found)
    for _, key, dimension, *_ in keys:
        lines = lines.join(dimension, key, "left")
    return lines.select("lookup", "order_number", "customer_id", "product_sls_key", "order_date",
                        "sales_amount", "quantity", "price")
