"""Surrogate keys that last: once given, a key stays with its business key.

A registry is a table of business keys and their surrogate keys.  Only business
keys it does not hold yet are numbered, from the next free number on and in their
own order; nothing is ever renumbered or removed, so stored facts stay right
through any number of refreshes.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from strata.operators.keys import with_dense_key
from strata.sources.increments import IncrementalTable

KEY, FIRST = "surrogate_key", "first_delivery"


def same_values(left: str, right: str, columns: list[str]) -> Column:
    """Whether the rows aliased ``left`` and ``right`` agree in ``columns``; NULL equals NULL."""
    return reduce(and_, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


class KeyRegistry:
    """Surrogate keys, from 1 without gaps, of the business keys ``columns``, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, columns: list[StructField]):
        self.columns = [c.name for c in columns]
        self.table = IncrementalTable(spark, path, StructType(
            [*columns, StructField(KEY, LongType()), StructField(FIRST, IntegerType())]))

    def read(self) -> DataFrame:
        """Business key, ``surrogate_key`` and ``first_delivery``, one row per business key."""
        return self.table.read()

    def register(self, rows: DataFrame, delivery: int) -> int:
        """Number the business keys in ``rows`` that have no key yet; how many there were.

        ``delivery`` is noted as the delivery that first held them.  Repeated rows
        and their order do not matter; the same rows again change nothing.
        """
        while True:
            known = self.read()
            last = known.agg(F.coalesce(F.max(KEY), F.lit(0))).head()[0]
            new = rows.select(*self.columns).distinct().alias("n").join(
                known.alias("k"), same_values("n", "k", self.columns), "left_anti")
            numbered = with_dense_key(new, KEY, self.columns).withColumn(KEY, F.col(KEY) + last)
            count = numbered.count()
            # The name says where the numbers start: of two loads at once one wins, and the other starts anew.
            if not count or self.table.add(f"keys after {last}", numbered.withColumn(FIRST, F.lit(delivery))):
                return count

    def attach(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with their surrogate key as first column, ``name``; all must be registered."""
        keys = self.read().alias("k")
        return rows.alias("r").join(keys, same_values("r", "k", self.columns)).select(F.col(f"k.{KEY}").alias(name), "r.*")


def with_copy_number(rows: DataFrame, columns: list[str], name: str = "copy", ignored: tuple[str, ...] = ()) -> DataFrame:
    """Number the rows that share a business key, so that each of them can have a surrogate key of its own.

    They are numbered in the order of their other values, but for ``ignored`` columns.
    """
    rest = [c for c in rows.columns if c not in (*columns, *ignored)]
    return rows.withColumn(name, F.row_number().over(Window.partitionBy(*columns).orderBy(*rest)))
