"""The model of repeat buying against simulated customers and plain integration, and its use on sales."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.repeat_buying import RepeatBuying
from strata.plans import expected_orders as E

TRUTH = RepeatBuying(r=1.2, alpha=6.0, a=1.5, b=4.0)


def simulated(customers, observed, ahead):
    """Made-up histories: repeats, time of the last one, age, and purchases in the time ahead."""
    rnd, rows = np.random.default_rng(4), []
    for _ in range(customers):
        rate, leaves, now, times = rnd.gamma(TRUTH.r, 1 / TRUTH.alpha), rnd.beta(TRUTH.a, TRUTH.b), 0.0, []
        while (now := now + rnd.exponential(1 / rate)) < observed + ahead:
            times.append(now)
            if rnd.random() < leaves:
                break
        before = [t for t in times if t <= observed]
        rows.append((len(before), before[-1] if before else 0.0, observed, len(times) - len(before)))
    return np.array(rows, float).T


def test_likelihood_equals_plain_integration():
    rate, leaves = np.meshgrid((np.arange(4000) + 0.5) / 1000, (np.arange(400) + 0.5) / 400)
    prior = rate ** (TRUTH.r - 1) * np.exp(-TRUTH.alpha * rate) * leaves ** (TRUTH.a - 1) * (1 - leaves) ** (TRUTH.b - 1)
    for x, last, age in ((0, 0.0, 9.0), (1, 2.0, 9.0), (4, 8.5, 9.0)):
        stayed = (1 - leaves) ** x * rate ** x * np.exp(-rate * age)
        left = leaves * (1 - leaves) ** (x - 1) * rate ** x * np.exp(-rate * last) if x else 0
        chance = (prior * (stayed + left)).sum() / prior.sum()
        got = np.exp(TRUTH.likelihood(*np.array([[x], [last], [age]], float)))[0]
        assert got == pytest.approx(chance, rel=0.02)


def test_the_model_forecasts_simulated_customers():
    repeats, last, age, later = simulated(6000, 20.0, 10.0)
    model = RepeatBuying.fit(repeats, last, age, np.ones(len(age)))
    expected = model.expected(repeats, last, age, 10.0)
    assert expected.sum() == pytest.approx(later.sum(), rel=0.08)
    assert expected == pytest.approx(TRUTH.expected(repeats, last, age, 10.0), abs=0.4)
    recent = last > 15
    assert expected[recent].sum() == pytest.approx(later[recent].sum(), rel=0.1)
    assert ((later - expected) ** 2).sum() < ((later - repeats / 2) ** 2).sum()


def test_forecasts_beat_last_years_orders(spark, small_dir):
    rows = E.customer_expected_orders_job(spark, small_dir).collect()
    assert len({(r.customer_id, r.kind) for r in rows}) == len(rows) > 200
    assert all(r.expected_orders >= 0 and (r.actual_orders is None) == (r.kind == "future") for r in rows)
    fact = E.ProcGold.from_extracts(spark, small_dir, dense=False).fact_sales.where(
        "order_number IS NOT NULL AND customer_key IS NOT NULL AND order_date IS NOT NULL")
    cut = fact.agg(F.max("order_date")).head()[0] - dt.timedelta(days=365)
    lines = fact.select("customer_id", "order_number", "order_date").distinct().collect()
    orders = lambda a, b: {c: len({r.order_number for r in lines if r.customer_id == c and a < r.order_date <= b})
                           for c in {r.customer_id for r in lines}}
    before, after = orders(cut - dt.timedelta(days=365), cut), orders(cut, dt.date.max)
    tested = [r for r in rows if r.kind == "test"]
    assert {r.customer_id for r in tested} == {r.customer_id for r in lines if r.order_date <= cut}
    assert all(r.actual_orders == after[r.customer_id] for r in tested)
    error = lambda guess: sum((after[r.customer_id] - guess(r)) ** 2 for r in tested)
    assert error(lambda r: r.expected_orders) < error(lambda r: before[r.customer_id])


@pytest.mark.parametrize("days", [[], ["2024-01-05"], ["2020-01-05", "2024-01-05"]])
def test_few_or_no_orders(spark, days):
    rows = [(7, 1, f"SO{i}", dt.date.fromisoformat(d)) for i, d in enumerate(days)]
    fact = spark.createDataFrame(rows, "customer_id long, customer_key long, order_number string, order_date date")
    got = E.customer_expected_orders(fact).collect()
    assert sorted(r.kind for r in got) == [[], ["future"], ["future", "test"]][len(days)]
    assert all(0 <= r.expected_orders < 20 for r in got)
