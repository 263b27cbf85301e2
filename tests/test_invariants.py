"""Laws that hold whatever the data: dense keys, version ranges, report totals."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators.keys import with_dense_key
from strata.operators.neighbours import with_neighbours
from strata.plans import silver as S


def _hot_rows(spark):
    # A third of the rows are copies of one row; the rest are distinct.
    hot = spark.range(3000).select(F.lit(7).alias("k"), F.lit("same").alias("v"))
    rest = spark.range(6000).select((F.col("id") % 500).alias("k"), F.col("id").cast("string").alias("v"))
    return hot.unionByName(rest)


def test_dense_keys_do_not_depend_on_partitioning(spark, scratch):
    df = _hot_rows(spark)
    results = []
    for i, parts in enumerate((3, 16)):
        keyed = with_dense_key(df.repartition(parts + 1), "key", ["k", "v"], partitions=parts,
                               path=f"{scratch}/k{i}")
        results.append(sorted((r.key, r.k, r.v) for r in keyed.collect()))
    merged = with_dense_key(df, "key", ["k", "v"])
    results.append(sorted((r.key, r.k, r.v) for r in merged.collect()))
    assert results[0] == results[1] == results[2]
    assert [r[0] for r in results[0]] == list(range(1, 9001))


def test_hot_group_is_spread_over_partitions(spark, scratch):
    with_dense_key(_hot_rows(spark), "key", ["k", "v"], partitions=8, path=f"{scratch}/k")
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/k/ranged").groupBy("_part").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * (9000 / 8)


def test_columns_that_only_order_rows_are_not_kept(spark, scratch):
    rows = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2)], "name string, place int")
    keyed = with_dense_key(rows, "key", ["place"], path=f"{scratch}/k", only_order=("place",))
    assert sorted(map(tuple, keyed.collect())) == [(1, "b"), (2, "c"), (3, "a")]
    assert "place" not in spark.read.parquet(f"{scratch}/k/ranged").columns


def test_rebuilt_versions_never_overlap(spark, odd_dir):
    rows = S.silver_products_proc(spark, odd_dir).where(F.col("prd_start_dt").isNotNull()).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.cat_id, r.sls_prd_key), []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.prd_start_dt)
        for a, b in zip(versions, versions[1:]):
            assert a.prd_end_dt is not None and a.prd_end_dt < b.prd_start_dt or a.prd_start_dt == b.prd_start_dt


def test_neighbours_split_a_hot_key(spark, scratch):
    from pyspark.sql import Window
    from strata.operators.neighbours import with_neighbours
    # One key holds half the rows; start values are distinct within every key.
    df = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        F.col("id").alias("s"))
    got = with_neighbours(df, "k", [F.col("s").asc()], ["s"], "next", "n_", partitions=8, path=f"{scratch}/n")
    w = Window.partitionBy("k").orderBy("s")
    expected = sorted(tuple(r) for r in df.withColumn("n_s", F.lead("s").over(w)).collect())
    assert sorted(tuple(r) for r in got.select("k", "s", "n_s").collect()) == expected
    parts = spark.read.parquet(f"{scratch}/n").where("k = 'hot'").select("_part").distinct().count()
    assert parts >= 3
    prev = with_neighbours(df, "k", [F.col("s").asc()], ["s"], "prev", "p_", partitions=8, path=f"{scratch}/p")
    expected = sorted(tuple(r) for r in df.withColumn("p_s", F.lag("s").over(w)).collect())
    assert sorted(tuple(r) for r in prev.select("k", "s", "p_s").collect()) == expected
    small = with_neighbours(df, "k", [F.col("s").asc()], ["s"], "prev", "p_")
    assert sorted(tuple(r) for r in small.select("k", "s", "p_s").collect()) == expected


def test_neighbours_do_not_pass_through_the_driver(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, v int")
    found = with_neighbours(rows, "k", [F.col("v")], ["v"], "next", "next_", path=f"{scratch}/n")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect()), key=str) == [("a", 1, 2), ("a", 2, None), ("b", 1, None)]


def test_ranges_grow_with_the_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr("strata.operators.keys.RANGE_BYTES", 1000)
    with_dense_key(_hot_rows(spark), "id", ["k", "v"], path=f"{scratch}/r")
    assert spark.read.parquet(f"{scratch}/r/ranged").select("_part").distinct().count() > 8
