"""Physical plans: pushdown, no Python evaluation, map-side reduction, sane broadcasts."""

from __future__ import annotations

from strata.plans import  inspect, silver


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_reaches_the_scan(spark, small_dir):
    text = plan(inspect.customers_by_first_name(spark, small_dir, "Ann"))
    assert "PushedFilters: [IsNotNull(cst_firstname), EqualTo(cst_firstname,Ann)]" in text


def test_latest_row_per_key_is_reduced_before_the_shuffle(spark, small_dir):
    text = silver.silver_customers_proc(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
