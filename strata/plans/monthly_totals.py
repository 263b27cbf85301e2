"""Stored monthly sales that follow corrections without adding up all sales again.

Each change set of silver sales lines (see :mod:`strata.operators.changes`) adds
one small increment: what it changes in the months it touches.  The totals are
the sums over all increments, so change sets may come in any order and in
portions, a month that no change touches is never written, and a change set
that comes again is known by its name and ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from strata.operators.changes import as_changes, signed_copies
from strata.sources.increments import IncrementalTable

_SUMS = ("sales", "n_sales", "quantity", "n_quantity", "lines")
SCHEMA = StructType([StructField("month", DateType()), *[StructField(c, LongType()) for c in _SUMS]])


class MonthlyTotals:
    """Sales, quantity and lines per order month, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = IncrementalTable(spark, path, SCHEMA)

    def start(self, sales: DataFrame) -> bool:
        """Begin with the silver lines ``sales``."""
        return self.apply("start", as_changes(sales))

    def apply(self, name: str, changes: DataFrame) -> bool:
        """Take in a change set of silver lines; False if one of that ``name`` is in already."""
        n = signed_copies()
        total = lambda c: F.coalesce(F.sum(F.col(c) * n), F.lit(0))
        known = lambda c: F.coalesce(F.sum(F.when(F.col(c).isNotNull(), n)), F.lit(0))
        months = changes.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
            total("sls_sales").alias("sales"), known("sls_sales").alias("n_sales"),
            total("sls_quantity").alias("quantity"), known("sls_quantity").alias("n_quantity"), F.sum(n).alias("lines"))
        return self.table.add(name, months)

    def read(self, changed_by: str | None = None) -> DataFrame:
        """One row per month with lines: ``month``, ``total_sales``, ``total_quantity``, ``lines`` and ``changed``.

        ``changed`` tells whether the change set named ``changed_by`` holds a line of the month.
        """
        rows = self.table.read().withColumn("changed", F.lit(False))
        if changed_by is not None:
            touched = self.table.read(changed_by).select("month", *[F.lit(0).cast("long").alias(c) for c in _SUMS])
            rows = rows.unionByName(touched.withColumn("changed", F.lit(True)))
        sums = rows.groupBy("month").agg(*[F.sum(c).alias(c) for c in _SUMS], F.max("changed").alias("changed"))
        left = lambda c: F.when(F.col(f"n_{c}") > 0, F.col(c)).alias(f"total_{c}")
        return sums.where("lines > 0").select("month", left("sales"), left("quantity"), "lines", "changed")
