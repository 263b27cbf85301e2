"""Profiles of a table's loads, to notice a changed extract before it reaches the reports.

Every load leaves one small profile: per column its NULLs, a sketch of its
distinct values and a summary of how its values are spread.  The next load is
compared with that profile alone; the rows of earlier loads are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from strata.operators.distributions import largest_gap, value_summaries
from strata.sources.workspace import path_exists

SKETCH_BITS = 15  # standard error of distinct counts: 0.6 %
PROFILE = ("column_name string, lines long, nulls long, distinct_values binary, "
           "points array<struct<number:double,text:string,weight:double>>, load string")


def _sketch(name: str, kind: DataType) -> Column:
    return F.hll_sketch_agg(F.col(f"`{name}`").cast("long" if isinstance(kind, IntegralType) else "string"), SKETCH_BITS)


def column_profiles(rows: DataFrame) -> DataFrame:
    """One row per column of ``rows``: lines, NULLs, a sketch of its distinct values and a summary of all values."""
    lines = F.count(F.lit(1))
    counts = rows.agg(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), lines.alias("lines"),
                 (lines - F.count(F.col(f"`{f.name}`"))).alias("nulls"), _sketch(f.name, f.dataType).alias("distinct_values"))
        for f in rows.schema]).alias("columns")).select(F.inline("columns"))
    points = value_summaries(rows).groupBy("column_name").agg(
        F.collect_list(F.struct("number", "text", "weight")).alias("points"))
    return counts.join(points, "column_name", "left")


class LoadProfiles:
    """The profiles of one table's loads, under ``root``; loads follow each other in the order of their names."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, load: str, rows: DataFrame) -> None:
        """Store the profile of ``load``; one stored before under this name is replaced."""
        (column_profiles(rows).withColumn("load", F.lit(load)).coalesce(1).write.partitionBy("load")
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.root))

    def read(self) -> DataFrame:
        """All profiles, one row per load and column."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], PROFILE)
        return self.spark.read.schema(PROFILE).parquet(self.root)

    def drift(self, load: str) -> DataFrame:
        """Each column of ``load`` beside the same column of the load before.

        ``drift`` is the largest difference between the two loads' shares of non-NULL
        values up to any value: 0 for equal distributions, 1 for ranges that don't
        overlap, NULL if either has no value.  A column that one load lacks has
        NULL in that load's fields, and so has every column of the first load of all.
        """
        profiles = self.read()
        before = profiles.where(F.col("load") < load).agg(F.max("load")).head()[0]
        sides = profiles.where(F.col("load").eqNullSafe(before)), profiles.where(F.col("load") == load)
        first, second = (side.select(
            "column_name", F.try_divide("nulls", "lines").alias(f"null_share_{name}"),
            F.when(F.col("lines") > F.col("nulls"), F.hll_sketch_estimate("distinct_values")).otherwise(0)
            .alias(f"distinct_{name}")) for side, name in zip(sides, ("first", "second")))
        gaps = largest_gap(*[side.select("column_name", F.inline("points")) for side in sides])
        return first.join(second, "column_name", "full").join(gaps, "column_name", "left").select(
            "column_name", "null_share_first", "null_share_second", "distinct_first", "distinct_second", "drift")
