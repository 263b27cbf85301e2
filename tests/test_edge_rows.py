"""Hand-built rows through each cleansing branch of the three profiles.

Every customer, product and sales row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from strata.plans import silver as S
from strata.sources.schemas import TYPED

D = dt.date
ORDER, SHIP, DUE = 20240101, 20240105, 20240110

# (amount, quantity, price, due) -> expected proc (None = dropped) and kpi measures.
SALES_CASES = [
    ((20, 2, 10, DUE), (20, 2, 10), (20, 2, 10)),
    ((None, 2, 10, DUE), (20, 2, 10), (0, 2, 10)),
    ((0, 2, 10, DUE), (20, 2, 10), (0, 2, 10)),
    ((-25, 2, 10, DUE), (25, 2, 10), (25, 2, 10)),
    ((25, -2, -10, DUE), (20, 2, 10), (25, 2, 10)),
    ((20, 2, None, DUE), None, (20, 2, None)),
    ((20, 0, 10, DUE), None, (20, 0, 10)),
    ((20, None, 10, DUE), None, (20, 0, 10)),
    ((25, 2, None, None), (25, 2, 12), (25, 2, None)),
    ((-25, 2, None, None), (25, 2, -12), (25, 2, None)),
    ((25, 2, 0, None), (0, 2, None), (25, 2, 0)),
    ((25, 0, None, None), (25, 0, None), (25, 0, None)),
]


def _sales(spark, rows):
    return spark.createDataFrame(rows, TYPED["crm_sales_details"])


@pytest.mark.parametrize("case", range(len(SALES_CASES)))
def test_sales_repair(spark, case):
    (a, q, p, due), proc, kpi = SALES_CASES[case]
    # Made-up sales line for the test.
    df = _sales(spark, [("SO1", "XY-1", 1, ORDER, SHIP, due, a, q, p)])
    got = [(r.sls_sales, r.sls_quantity, r.sls_price) for r in S.sales_proc(df).collect()]
    assert got == ([] if proc is None else [proc])
    got = [(r.sls_sales, r.sls_quantity, r.sls_price) for r in S.sales_kpi(df).collect()]
    assert got == [kpi]


def test_sales_dates(spark):
    rows = [("SO1", "K", 1, 0, SHIP, DUE, 20, 2, 10), ("SO2", "K", 1, 1234, SHIP, DUE, 20, 2, 10),
            ("SO3", "K", 1, ORDER, 0, DUE, 20, 2, 10)]
    proc = {r.sls_ord_num: r for r in S.sales_proc(_sales(spark, rows)).collect()}
    kpi = {r.sls_ord_num: r for r in S.sales_kpi(_sales(spark, rows)).collect()}
    assert proc["SO1"].sls_order_dt is None and proc["SO2"].sls_order_dt is None
    assert "SO3" not in proc
    assert kpi["SO3"].sls_ship_dt is None and kpi["SO1"].sls_order_dt is None
    assert proc["SO1"].sls_ship_dt == D(2024, 1, 5)


def test_impossible_date_fails(spark):
    # The due date follows the order date numerically but is no calendar date.
    df = _sales(spark, [("SO1", "K", 1, 20231201, 20231205, 20231301, 20, 2, 10)])
    for job in (S.sales_proc, S.sales_kpi, S.sales_star):
        with pytest.raises(Exception):
            job(df).collect()


def test_code_decoding_per_profile(spark):
    cust = spark.createDataFrame([(1, "CX1", "A", "B", " s ", "MALE", D(2024, 1, 1))], TYPED["crm_cust_info"])
    assert [(r.cst_marital_status, r.cst_gndr) for r in S.customers_proc(cust).collect()] == [("Single", "Unknown")]
    assert [(r.cst_marital_status, r.cst_gndr) for r in S.customers_star(cust).collect()] == [("s", "MALE")]
    assert [(r.cst_marital_status, r.cst_gndr) for r in S.customers_kpi(cust).collect()] == [("Single", "Male")]
    demo = spark.createDataFrame([("NASCU-1", D(2025, 3, 3), "man")], TYPED["erp_cust_az12"])
    assert [tuple(r) for r in S.demographics_proc(demo).collect()] == [("CU-1", None, "Unknown")]
    assert [(r.cust_key_std, r.bdate, r.gen) for r in S.demographics_star(demo).collect()] == [
        ("CU1", D(2025, 3, 3), "man")]
    assert [tuple(r) for r in S.demographics_kpi(demo).collect()] == [("NASCU-1", "2025-03-03", "Male")]


@pytest.mark.parametrize("raw, proc, star, kpi", [
    (None, "Unknown", None, None),
    (" usa ", "United States", "usa", "United States"),
    ("de", "de", "de", "de"),
    ("DE", "Germany", "DE", "Germany"),
    ("  ", "Unknown", "", "Unknown"),
    (" France ", " France ", "France", " France "),
])
def test_country_rules(spark, raw, proc, star, kpi):
    loc = spark.createDataFrame([("CX-1", raw)], TYPED["erp_loc_a101"])
    assert S.locations_proc(loc).first().cntry == proc
    assert S.locations_star(loc).first().cntry == star
    assert S.locations_kpi(loc).first().cntry == kpi


def test_product_keys_and_cost(spark):
    prd = spark.createDataFrame([(1, "AA-BB-CC-DD", "P", None, "m", D(2011, 7, 1), None)], TYPED["crm_prd_info"])
    p = S.products_proc(prd).first()
    assert (p.cat_id, p.sls_prd_key, p.prd_cost, p.prd_line) == ("AA_BB", "CC-DD", 0, "Mountain")
    s = S.products_star(prd).first()
    assert (s.category_id, s.prd_sls_key, s.prd_cost) == ("AA_BB", "CC-DD-", None)
    k = S.products_kpi(prd).first()
    assert (k.prd_key, k.prd_cost, k.prd_line) == ("AA-BB-CC-DD", 0, "m")
    nokey = spark.createDataFrame([(2, None, "P", 1, None, None, None)], TYPED["crm_prd_info"])
    s = S.products_star(nokey).first()
    assert (s.category_id, s.prd_sls_key) == ("_", "--")


def test_latest_customer_row_prefers_null_date(spark):
    rows = [(1, "CX1", "A", "B", "S", "F", D(2024, 1, 1)), (1, "CX1", "A", "C", "S", "F", D(2024, 2, 1)),
            (1, "CX1", "A", "D", "S", "F", None), (None, "CX9", "A", "E", "S", "F", None)]
    got = S.customers_proc(spark.createDataFrame(rows, TYPED["crm_cust_info"])).collect()
    assert [(r.cst_id, r.cst_lastname) for r in got] == [(1, "D")]


def test_version_end_dates(spark):
    rows = [(i, "AA-BB-K-1", "P", 1, "R", D(2011 + i, 7, 1), D(2000, 1, 1)) for i in range(3)]
    got = sorted((r.prd_start_dt, r.prd_end_dt) for r in
                 S.products_proc(spark.createDataFrame(rows, TYPED["crm_prd_info"])).collect())
    assert got == [(D(2011, 7, 1), D(2012, 6, 30)), (D(2012, 7, 1), D(2013, 6, 30)), (D(2013, 7, 1), None)]
