"""Surrogate keys without a single-partition sort.

``row_number()`` over a window with no partition moves every row into one
task.  :func:`with_dense_key` instead range-partitions the rows on the order,
with a random tie breaker so that even a key (or a group of identical rows)
holding a large share of the table is spread over many partitions, and sorts
each partition.  A row's key is its position in its partition plus the number
of rows in the partitions before it: one number per partition, which the driver
adds up.

The input is written first, so its joins run once although range boundaries
are sampled.  The ranged rows are written too: that fixes each row's position
for every later use and survives the loss of any executor.  There are as many
ranges as the stored rows need to be sorted in memory, so a small table is
numbered by few tasks and a large one by many.

:func:`with_row_id` gives unique keys in no order, in one pass; reports that
join on a key but do not return it need no more.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import COMPRESSION, new_work_dir, planned_bytes, stored

RANGE_BYTES = 8 << 20  # of stored rows that one task sorts in memory
TIES = 1 << 10  # values of the tie breaker: enough to split any group, few enough to compress well
_POSITION_BITS = 33  # monotonically_increasing_id: partition id << 33 | position


def _order_columns(order: list[Column | str]) -> list[Column]:
    return [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order]


def with_dense_key(
    df: DataFrame,
    name: str,
    order: list[Column | str],
    partitions: int | None = None,
    seed: int = 17,
    path: str | None = None,
    only_order: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``name``: 1..N without gaps, following ``order``; ties broken arbitrarily.

    ``order`` items are column names (ascending, NULLs last) or sort
    expressions.  Work files go to ``path`` (a fresh folder under the shared
    checkpoint folder by default).  ``partitions`` fixes the number of ranges.
    Columns in ``only_order`` serve the order and are left out of the result.
    """
    spark = df.sparkSession
    path = path or new_work_dir(spark, f"keyed-{name}")
    cols = [F.col(f"`{c}`") for c in df.columns if c not in only_order]

    tie = F.floor(F.rand(seed) * TIES).cast("int")
    df.select("*", tie.alias("_tie")).write.parquet(f"{path}/rows", compression=COMPRESSION)
    sort = _order_columns(order) + [F.col("_tie").asc()]
    rows = spark.read.parquet(f"{path}/rows")
    ranged = rows.repartitionByRange(partitions or math.ceil(planned_bytes(rows) / RANGE_BYTES) or 1, *sort).sortWithinPartitions(*sort)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    ranged.select(*cols, F.spark_partition_id().alias("_part"), position.alias("_pos")).write.parquet(
        f"{path}/ranged", compression=COMPRESSION)
    rows = spark.read.parquet(f"{path}/ranged")

    sizes = dict(rows.groupBy("_part").agg(F.count(F.lit(1))).collect())
    before = list(accumulate((sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=1))
    # A plain projection of stored rows, so joins know the size of the result.
    key = F.lit(before)[F.col("_part")] + F.col("_pos")
    return rows.select(key.cast("bigint").alias(name), *cols)


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: unique, but neither dense nor ordered; the rows are stored, so ids stay fixed."""
    return stored(df.select(F.monotonically_increasing_id().alias(name), *[F.col(f"`{c}`") for c in df.columns]),
                  f"identified-{name}")
