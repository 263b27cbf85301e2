"""Orders that each customer is expected to place in the next year, and a test of the same forecast on the last one.

Customers are reduced to few kinds of history: how long ago their first and
last orders were, and how many orders they placed.  The model of buying and dropping out is
fitted to the number of customers of each kind, and its forecasts are joined back.
Time runs by the volume of all sales, so that the growth of the business isn't taken
for a change in one customer; a straight line through the latest periods says how much
volume lies ahead.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.repeat_buying import RepeatBuying
from strata.plans.gold import ProcGold
from strata.sources.workspace import stored

AHEAD = 365  # days
PERIOD = 30  # days
TREND_PERIODS = 36
EXACT = 50  # numbers up to this one make kinds of their own, larger ones in steps of 5 %

KIND = ["first", "last", "size"]
FORECAST = "first long, last long, size long, base double, per_order double"


def _days_before(cut: dt.date, day: Column) -> Column:
    return F.datediff(F.lit(cut), day)


def _step(number: Column) -> Column:
    return F.when(number <= EXACT, number).otherwise(EXACT + F.ceil(F.log(number / EXACT) * 20)).cast("long")


def _volume(lines: DataFrame, cut: dt.date) -> np.ndarray:
    """Sales lines per period before ``cut``, latest first (one number per period of the calendar)."""
    period = F.floor(_days_before(cut, F.col("order_date")) / PERIOD)
    counts = {r[0]: r[1] for r in lines.groupBy(period).count().collect()}
    return np.array([counts.get(p, 0) for p in range(max(counts) + 1)], float)


def _volume_ahead(volume: np.ndarray) -> float:
    """Volume of the next ``AHEAD`` days, by a straight line through the latest whole periods."""
    latest = volume[:-1][:TREND_PERIODS] if len(volume) > 1 else volume
    slope, level = np.polyfit(-np.arange(len(latest)), latest, 1) if len(latest) > 2 else (0.0, latest.mean())
    ahead = AHEAD / PERIOD
    return max(0.0, ahead * (level + slope * (ahead + 1) / 2))


def forecast_orders(lines: DataFrame, cut: dt.date) -> DataFrame:
    """``(customer_id, expected_orders)`` for the ``AHEAD`` days after ``cut``, learnt from ``lines`` up to it."""
    lines = lines.where(F.col("order_date") <= cut)
    day, orders = F.col("order_date"), F.col("orders")
    customers = stored(
        lines.groupBy("customer_id").agg(
            F.count_distinct("order_number").alias("orders"), _days_before(cut, F.min(day)).alias("age"),
            _days_before(cut, F.max(day)).alias("idle"))
        .withColumns({"first": F.floor(F.col("age") / PERIOD), "last": _step(F.col("idle")), "size": _step(orders)}),
        "order-histories")
    kinds = customers.groupBy(*KIND).agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in ("orders", "age", "idle")]).collect()
    if not kinds:
        return customers.select("customer_id", F.lit(0.0).alias("expected_orders"))
    volume = _volume(lines, cut)
    # Time between a day and the cut; a period of mean volume is one unit.
    upto = np.concatenate([[0.0], np.cumsum(volume)]) / volume.mean()
    age, idle = (np.interp([k[name] for k in kinds], np.arange(len(upto)) * PERIOD, upto) for name in ("age", "idle"))
    repeats = np.array([k.orders - 1 for k in kinds], float)
    model = RepeatBuying.fit(repeats, age - idle, age, np.array([k.customers for k in kinds], float))
    expected = model.expected(repeats, age - idle, age, _volume_ahead(volume) / volume.mean())
    # Within a kind the forecast follows the customer's own number of orders.
    per_order = expected / (model.r + repeats)
    rows = [(*(k[name] for name in KIND), float((model.r - 1) * p), float(p)) for k, p in zip(kinds, per_order)]
    forecasts = lines.sparkSession.createDataFrame(rows, FORECAST)
    return customers.join(forecasts, KIND).select(
        "customer_id", F.greatest(F.lit(0.0), F.col("base") + F.col("per_order") * orders).alias("expected_orders"))


def customer_expected_orders(fact: DataFrame) -> DataFrame:
    """Expected orders per customer: kind ``test`` for the last year, beside the actual ones, and ``future`` for the next.

    Sales lines without an order number, a customer or an order date are left out.
    """
    lines = stored(fact.where("order_number IS NOT NULL AND customer_key IS NOT NULL AND order_date IS NOT NULL").select(
        "customer_id", "order_number", "order_date"), "dated-orders")
    latest = lines.agg(F.max("order_date")).head()[0] or dt.date(1970, 1, 1)
    cut = latest - dt.timedelta(days=AHEAD)
    actual = lines.where(F.col("order_date") > cut).groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("actual_orders"))
    test = forecast_orders(lines, cut).join(actual, "customer_id", "left").select(
        "customer_id", F.lit("test").alias("kind"), F.coalesce("actual_orders", F.lit(0)).alias("actual_orders"),
        "expected_orders")
    future = forecast_orders(lines, latest).select(
        "customer_id", F.lit("future").alias("kind"), F.lit(None).cast("long").alias("actual_orders"), "expected_orders")
    return test.unionByName(future)


def customer_expected_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expected orders per customer, over the proc fact."""
    return customer_expected_orders(ProcGold.from_extracts(spark, folder, dense=False).fact_sales)
