"""Previous and next rows within a key, without putting a whole key in one task.

``lead``/``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in
one task, so a key holding a large share of the table becomes a straggler.
Here rows are range-partitioned on (key, order) with a random tie breaker,
which splits a hot key over several partitions, and stored with their
partition number.  Neighbours are then found inside each (partition, key)
group; the rows at a group's edge take their neighbour from the adjacent
group of the same key, looked up through a small table with one row per
(partition, key) group.  Adaptive execution merges small ranges, so a small
input takes few tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.workspace import new_work_dir


def with_neighbours(df: DataFrame, key: str, order: list[Column], values: list[str], direction: str,
                    prefix: str, seed: int = 23, partitions: int | None = None,
                    path: str | None = None) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value on the next (``direction="next"``)
    or previous (``"prev"``) row of the same ``key`` in ``order``; NULL at the ends.

    Rows with equal order values are ordered arbitrarily among themselves.
    """
    step = F.lead if direction == "next" else F.lag
    spark = df.sparkSession
    path = path or new_work_dir(spark, "neighbours")
    ranges = [partitions] if partitions else []
    sort = [F.col(key).asc_nulls_last()] + order + [F.col("_tie").asc()]
    (df.withColumn("_tie", F.rand(seed))
     .repartitionByRange(*ranges, *sort).sortWithinPartitions(*sort)
     .withColumn("_part", F.spark_partition_id())
     .write.mode("errorifexists").parquet(path))
    rows = spark.read.parquet(path)

    within = Window.partitionBy("_part", key).orderBy(*order, F.col("_tie").asc())
    group = Window.partitionBy("_part", key)
    local = rows.withColumn("_rn", F.row_number().over(within)).withColumn("_n", F.count(F.lit(1)).over(group))
    for v in values:
        local = local.withColumn(prefix + v, step(F.col(v)).over(within))
    edge_of_group = (F.col("_rn") == F.col("_n")) if direction == "next" else (F.col("_rn") == 1)
    opposite_edge = (F.col("_rn") == 1) if direction == "next" else (F.col("_rn") == F.col("_n"))

    # One row per (partition, key) group: the values at the edge a neighbouring group needs.
    edges = local.where(opposite_edge).select(key, "_part", *[F.col(v).alias("_e_" + v) for v in values])
    groups = Window.partitionBy(key).orderBy("_part")
    adjacent = edges.select(key, "_part", *[step(F.col("_e_" + v)).over(groups).alias("_a_" + v) for v in values])

    # The rows already lie by (partition, key), so a merge join moves only the edges, and none through the driver.
    joined = local.alias("l").join(
        adjacent.hint("merge").alias("a"),
        F.col(f"l.{key}").eqNullSafe(F.col(f"a.{key}")) & (F.col("l._part") == F.col("a._part")),
        "left")
    out = [F.col(f"l.`{c}`") for c in df.columns]
    out += [F.when(edge_of_group, F.col("a._a_" + v)).otherwise(F.col("l." + prefix + v)).alias(prefix + v)
            for v in values]
    return joined.select(*out)
