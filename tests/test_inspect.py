"""Exact-match lookups keep spaces, case and repeats; bad parameters fail."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import inspect
from compare import duck, normalized, spark_rows


def test_first_name_lookup_is_exact(spark, odd_dir):
    con = duck(odd_dir)
    names = [r[0] for r in con.execute(
        "SELECT cst_firstname FROM crm_cust_info WHERE cst_firstname IS NOT NULL "
        "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3").fetchall()]
    for name in names + [" " + names[0], names[0].upper(), "no such name"]:
        expected = con.execute("SELECT * FROM crm_cust_info WHERE cst_firstname = ?", [name]).fetchall()
        got = spark_rows(inspect.customers_by_first_name(spark, odd_dir, name))
        assert normalized(got) == normalized(expected)


def test_product_lookups(spark, odd_dir):
    con = duck(odd_dir)
    key, name = con.execute("SELECT prd_key, prd_nm FROM crm_prd_info WHERE prd_key IS NOT NULL "
                            "AND prd_nm IS NOT NULL ORDER BY prd_id LIMIT 1").fetchone()
    assert normalized(spark_rows(inspect.products_by_key(spark, odd_dir, key))) == normalized(
        con.execute("SELECT * FROM crm_prd_info WHERE prd_key = ?", [key]).fetchall())
    assert normalized(spark_rows(inspect.products_by_name(spark, odd_dir, name))) == normalized(
        con.execute("SELECT * FROM crm_prd_info WHERE prd_nm = ?", [name]).fetchall())


def test_sales_by_order_date(spark, small_dir):
    con = duck(small_dir)
    day = con.execute("SELECT sls_order_dt FROM crm_sales_details WHERE sls_order_dt > 0 LIMIT 1").fetchone()[0]
    got = spark_rows(inspect.sales_by_order_date(spark, small_dir, str(day)))
    expected = con.execute("SELECT * FROM crm_sales_details WHERE sls_order_dt = ?", [day]).fetchall()
    assert got and normalized(got) == normalized(expected)
    with pytest.raises(ValueError):
        inspect.sales_by_order_date(spark, small_dir, "2020-12-29")


def test_star_lines_by_key(spark):
    fact = spark.createDataFrame([
        ("1", 1, 1, 20240101), ("1", 1, 1, 20240101), ("2", 2, 3, 20240102), ("3", 3, 2, None), ("4", 4, 1, 20240102)],
        "order_number string, customer_key bigint, product_key bigint, order_date_key int").selectExpr(
        "*", "1.5 sales_amount", "1 quantity", "1.5 price")
    # Customer 7 has two rows; product b lies between the versions of a; customer 9 never ordered.
    customers = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, None), (5, 9)], "customer_key bigint, customer_id bigint")
    products = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "product_key bigint, product_sls_key string")
    dates = spark.createDataFrame([(20240101, dt.date(2024, 1, 1)), (20240102, dt.date(2024, 1, 2))],
                                  "date_key int, date_value date")
    tables = fact, customers, products, dates

    def orders(**values):
        found = {"customer": [], "product": [], "order_date": []}
        for r in inspect.star_lines_by_key(*tables, **values).collect():
            found[r["lookup"]].append(r["order_number"])
        return {k: sorted(v) for k, v in found.items()}

    assert orders() == {"customer": ["2", "3"], "product": ["1", "1", "2", "4"], "order_date": ["2", "4"]}
    assert orders(customer_id=5, product_sls_key="A", order_date=dt.date(2024, 1, 1)) == {
        "customer": ["1", "1"], "product": [], "order_date": ["1", "1"]}
