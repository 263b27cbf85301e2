"""How the values of each column are spread, as small summaries that can be merged.

A summary stands for a sorted column by at most ``POINTS`` of its values at equal
steps, each with the number of rows it stands for.  Thinning a column to a summary moves
the share of rows up to any value by at most 1 / ``POINTS``, and so does every
merge.  Tasks summarise their rows chunk by chunk; only summaries are shuffled,
and they are merged in groups of bounded size, so neither a frequent value nor
a large table fills a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, TimestampType

from strata.sources.workspace import stored

POINTS = 1000
CHUNK_ROWS = 1 << 18
CHUNK_BYTES = 64 << 20
MERGED_POINTS = 200 * POINTS  # merged by one task at once, about

SUMMARY = "column_name string, number double, text string, weight double"


def _comparable(name: str, kind: DataType) -> Column:
    # Numbers, dates and times compare as numbers, all else as text in binary order.
    c = F.col(f"`{name}`")
    if isinstance(kind, DateType):
        return F.unix_date(c).cast("double")
    return c.cast("double" if isinstance(kind, (NumericType, BooleanType, TimestampType)) else "string")


def _thinned(values: pa.Array, weights: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """At most ``POINTS`` of the weighted ``values``, at equal steps of their order."""
    if len(values) <= POINTS:
        return values, weights
    order = pc.sort_indices(values).to_numpy()
    upto = np.cumsum(weights[order])
    step = upto[-1] / POINTS
    return values.take(pa.array(order[np.searchsorted(upto, (np.arange(POINTS) + 0.5) * step)])), np.full(POINTS, step)


def _points(name: str, values: pa.Array, weights: np.ndarray) -> pa.Table:
    values, weights = _thinned(values, weights)
    none = pa.nulls(len(values))
    number, text = (values, none) if pa.types.is_floating(values.type) else (none, values)
    return pa.table([pa.array([name] * len(values), pa.string()), number.cast(pa.float64()), text.cast(pa.string()),
                     pa.array(weights, pa.float64())], ["column_name", "number", "text", "weight"])


def _summarised(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    def summed(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        for name, column in zip(names, table.columns):
            counted = pc.value_counts(column.drop_null().combine_chunks())
            yield from _points(name, counted.field("values"), counted.field("counts").to_numpy().astype(float)).to_batches()

    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= CHUNK_ROWS or sum(b.nbytes for b in chunk) >= CHUNK_BYTES:
            yield from summed(chunk)
            chunk = []
    if chunk:
        yield from summed(chunk)


def _merged(points: pa.Table) -> pa.Table:
    values = points["number"] if points["text"].null_count else points["text"]
    return _points(points["column_name"][0].as_py(), values.combine_chunks(), points["weight"].to_numpy())


def value_summaries(df: DataFrame) -> DataFrame:
    """``(column_name, number, text, weight)``: at most ``POINTS`` rows for each column of ``df``.

    ``number`` or ``text`` holds the value, ``weight`` the rows it stands for.  NULLs
    are left out; a column without other values has no rows.
    """
    columns = df.select(*[_comparable(f.name, f.dataType).alias(f"c{place}") for place, f in enumerate(df.schema)])
    names = df.columns
    points = stored(columns.mapInArrow(lambda batches: _summarised(batches, names), SUMMARY), "column-points")
    while True:
        most = points.groupBy("column_name").count().agg(F.max("count")).head()[0] or 0
        parts = math.ceil(most / MERGED_POINTS)
        # Any split will do, as each part keeps its own rows' weight; a random one is even.
        part = F.floor(F.rand(17) * max(1, parts))
        points = stored(points.withColumn("part", part).groupBy("column_name", "part").applyInArrow(
            lambda rows: _merged(rows), SUMMARY), "column-points")
        if parts <= 1:
            return points


def largest_gap(first: DataFrame, second: DataFrame) -> DataFrame:
    """``(column_name, drift)``: the largest difference between two summaries' shares of rows up to a value.

    0 means equal distributions, 1 ranges that don't overlap.  Both take ``(column_name,
    number, text, weight)``; columns that only one of them has are left out.
    """
    def shares(points: DataFrame, sign: int) -> DataFrame:
        total = F.sum("weight").over(Window.partitionBy("column_name"))
        return points.withColumn("share", sign * F.col("weight") / total).withColumn("side", F.lit(sign))

    steps = shares(first, 1).unionByName(shares(second, -1)).groupBy("column_name", "number", "text").agg(
        F.sum("share").alias("share"), F.min("side").alias("low"), F.max("side").alias("high"))
    upto = F.sum("share").over(Window.partitionBy("column_name").orderBy("number", "text"))
    return steps.withColumn("gap", F.abs(upto)).groupBy("column_name").agg(
        F.least(F.max("gap"), F.lit(1.0)).alias("drift"), F.min("low").alias("low"), F.max("high").alias("high"),
    ).where("low < high").select("column_name", "drift")
