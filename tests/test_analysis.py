"""Analyses over small made-up sales lines, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from strata.plans import analysis as A
from strata.sources.workspace import with_settings


def day(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cohorts(spark):
    fact = spark.createDataFrame([
        (1, 10, day("2024-01-05"), 5), (2, 10, day("2024-01-09"), None), (1, 10, day("2024-03-01"), 7),
        (3, 11, day("2024-01-31"), 1), (4, 12, day("2024-03-02"), None), (None, 13, day("2024-01-01"), 9),
        (5, 14, None, 9)], "customer_key bigint, customer_id bigint, order_date date, sales_amount int")
    jan, mar = day("2024-01-01"), day("2024-03-01")
    assert rows(A.customer_cohorts(fact)) == [
        (jan, jan, 0, 2, 2, 6), (jan, mar, 2, 2, 1, 7), (mar, mar, 0, 1, 1, None)]


def test_margin_takes_the_version_in_force(spark):
    versions = spark.createDataFrame([
        (1, 2, "A", "X", day("2020-07-01")), (2, 3, "B", "X", day("2021-07-01")), (3, 0, "C", "X", day("2022-07-01")),
        (9, 4, "B", "X", day("2021-07-01")), (8, 50, "D", "X", None)],
        "prd_id bigint, prd_cost int, cat_id string, sls_prd_key string, prd_start_dt date")
    sales = spark.createDataFrame([
        ("X", day("2020-06-30"), 10, 1), ("X", day("2021-06-30"), 10, 2), ("X", day("2021-07-01"), 10, 2),
        ("X", day("2021-08-01"), 5, None), ("X", day("2023-01-01"), 7, 1), (None, None, None, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    assert rows(A.category_margin(sales, versions)) == sorted([
        (2020, None, 10, 0, 10, 10), (2021, "A", 10, 4, 6, 0), (2021, "B", 15, 8, 7, 5),
        (2023, "C", 7, 0, 7, 7), (None, None, 0, 0, 0, 0)], key=repr)


def test_pairs_count_each_order_once(spark):
    sales = spark.createDataFrame([
        ("1", "a"), ("1", "b"), ("1", "b"), ("2", "b"), ("2", "a"), ("3", "b"), ("3", "c"), ("4", "c"),
        (None, "a"), ("4", None)], "sls_ord_num string, sls_prd_key string")
    assert rows(A.products_bought_together(sales)) == [
        ("a", "b", 2, 2, 3, 4 * 2 / 6), ("b", "c", 1, 3, 2, 4 * 1 / 6)]


def test_pairs_of_large_orders_are_formed_in_blocks(spark):
    # Made-up orders: one number that holds 40 products, and a few ordinary ones.
    lines = [("0", f"p{i}") for i in range(40)] * 2 + [("1", "p3"), ("1", "p4"), ("2", "p4"), ("2", "zz"), ("2", "p3")]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")
    got = rows(A.products_bought_together(sales, most=7))
    assert len(got) == 40 * 39 // 2 + 2
    assert got == rows(A.products_bought_together(sales))
    assert ("p3", "p4", 3, 3, 3, 1.0) in got


def test_pairs_join_few_products_without_a_shuffle(spark):
    session = with_settings(spark, spark__sql__autoBroadcastJoinThreshold="8k")
    sales = session.range(20_000).selectExpr("sha2(string(id div 2), 256) AS sls_ord_num", "string(id % 4) AS sls_prd_key")
    pairs = A.products_bought_together(sales)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert all(f"BroadcastHashJoin [product_{side}#" in plan for side in "ab")
    assert rows(pairs) == [("0", "1", 5000, 5000, 5000, 2.0), ("2", "3", 5000, 5000, 5000, 2.0)]


def test_no_orders_have_no_pairs(spark):
    sales = spark.createDataFrame([(None, "a"), ("1", None)], "sls_ord_num string, sls_prd_key string")
    assert rows(A.products_bought_together(sales)) == []


def test_late_lines_compare_with_earlier_loads_only(spark):
    loads = spark.createDataFrame([
        ("1", "p", 20240110, day("2024-01-11")), ("2", "p", 20240105, day("2024-01-11")),
        ("3", None, 20240108, day("2024-01-12")), ("3", None, 20240108, day("2024-01-12")),
        ("4", "p", 20240110, day("2024-01-12")), ("5", "p", 0, day("2024-01-13")), ("6", "p", 20240101, None)],
        "sls_ord_num string, sls_prd_key string, sls_order_dt int, sls_load_dt date")
    late = ("3", None, day("2024-01-08"), day("2024-01-12"), day("2024-01-10"), 2)
    assert rows(A.late_lines(loads)) == [late, late]


def test_forecast_continues_a_straight_line(spark):
    months = [dt.date(2021 + m // 12, m % 12 + 1, 9) for m in range(40)]
    rising = [(1, d, 100 + 10 * m) for m, d in enumerate(months)]
    falling = [(2, d, 1000 - 100 * m) for m, d in enumerate(months[:10])]  # and nothing since
    fact = spark.createDataFrame(rising + falling + [(None, months[39], 5), (1, None, 99)],
                                 "product_key bigint, order_date date, sales_amount int")
    products = spark.createDataFrame([(1, "Tents"), (2, "Boots")], "product_key bigint, category string")
    got = {(r[0], r[1]): r[2:] for r in A.category_forecast(fact, products).collect()}
    assert len(got) == 18 and all(forecast >= 0 for *_, forecast in got.values())
    for m in range(37, 43):
        kind, actual, forecast = got["Tents", dt.date(2021 + m // 12, m % 12 + 1, 1)]
        assert (kind, actual) == (("test", 100 + 10 * m) if m < 40 else ("future", None))
        assert abs(forecast - (100 + 10 * m)) < 1e-6
    assert got["Boots", day("2024-04-01")][:2] == ("test", 0)
    assert got[None, day("2024-04-01")] == ("test", 5, 0.0)


def test_forecast_of_a_single_month_repeats_it(spark):
    fact = spark.createDataFrame([(1, day("2024-04-05"), 8)], "product_key bigint, order_date date, sales_amount int")
    products = spark.createDataFrame([(1, "Tents")], "product_key bigint, category string")
    got = sorted((r[1].month, r[3], r[4]) for r in A.category_forecast(fact, products).collect())
    assert got == [(2, 0, 0.0), (3, 0, 0.0), (4, 8, 0.0), (5, None, 8.0), (6, None, 8.0), (7, None, 8.0)]
    assert A.category_forecast(fact.limit(0), products).count() == 0


def test_drilldown_codes_tell_groups_apart_at_every_level(spark):
    # Made-up groups for the test.
    days = [None, dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1)]
    rows = [(d, a, b, c) for d in days for a in (None, "Bikes") for b in (None, "Road") for c in (None, "Chile", "chile")]
    finest = spark.createDataFrame(rows, "order_date date, category string, subcategory string, country string").selectExpr("*", "1L AS sales")
    coded, masks = A._with_codes(finest)
    groups = coded.select(F.inline(A._drilldown_groups(masks))).distinct().collect()
    assert len(masks) == len(set(masks)) == 24
    assert len({g.code for g in groups}) == len({tuple(g)[:-1] for g in groups}) == len(groups)
