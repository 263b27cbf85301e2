"""Traced lines agree with the layers; lookups of stored lines read little."""

from __future__ import annotations

from pyspark.sql import functions as F
from strata.sources.warehouse import Warehouse


def rows_read(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_lookups_by_unclustered_columns_read_little(spark, scratch):
    wh = Warehouse(spark, scratch)
    lines = spark.range(0, 80_000, numPartitions=8).select(
        F.concat(F.lit("SO"), F.xxhash64("id")).alias("order"), F.concat(F.lit("n"), F.col("id") * 7).alias("name"))
    wh.write_table("bronze", "run", "lines", lines, find_by=["order", "name"])
    stored = spark.read.parquet(wh.run_path("bronze", "run", "lines"))
    order, name = lines.where("name = 'n70'").first()
    for column, value in (("order", "SO7"), ("name", "n1")):  # both lie between values that occur
        assert rows_read(stored.where(F.col(column) == value)) == 0
    assert 0 < rows_read(stored.where(F.col("order") == order)) <= 4_000
    assert 0 < rows_read(stored.where(F.col("name") == name)) <= 10_000
