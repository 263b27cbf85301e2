"""Shards: balance, gapless places, and small edits when rebalancing."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from strata.llm import sharding

DOCS = "doc_id long, text string"


def checked(rows, docs, shards):
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in rows) == sorted(
        (i or 0, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in docs)
    load, places = [0] * shards, defaultdict(list)
    for r in rows:
        load[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    return load


def test_documents_are_balanced(spark, corpus_dir):
    folder = corpus_dir.replace("0.001", "0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    rows = sharding.shard_documents_job(spark, folder).collect()
    load = checked(rows, docs, 40)
    assert max(load) - min(load) < 0.02 * sum(load) / 40
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}


def test_hot_id_and_odd_rows_spread(spark, scratch):
    docs = [(7, "same text")] * 900 + [(i, "x" * (i % 50)) for i in range(600)] + [(None, None), (None, "é")]
    df = spark.createDataFrame([(*d, 5) for d in docs], DOCS + ", part int").repartition(7)
    load = checked(sharding.assign_shards(df, 5, sharding.SlotMap(spark, f"{scratch}/map")).collect(), docs, 5)
    assert max(load) - min(load) < 0.02 * sum(load) / 5


def test_no_rows(spark, scratch):
    none = spark.createDataFrame([], DOCS)
    assert sharding.assign_shards(none, 4, sharding.SlotMap(spark, f"{scratch}/map")).collect() == []


def test_rebalancing_moves_little_and_keeps_versions(spark, scratch):
    rnd = random.Random(1)
    slots = [(s, 0, rnd.randrange(1000, 2000), 10) for s in range(2000)]
    frame = lambda rows: spark.createDataFrame(rows, "vslot int, piece int, bytes long, records long")
    slot_map = sharding.SlotMap(spark, f"{scratch}/map")
    assert slot_map.rebalance(frame(slots), 10) == 1
    grown = [(s, 0, b * 3 if s < 20 else b, n) for s, _, b, n in slots]
    assert slot_map.rebalance(frame(grown), 10) == 2
    assert slot_map.rebalance(frame(grown), 11) == 3
    one, two, three = ({r.vslot: r.shard for r in slot_map.read(v).collect()} for v in (1, 2, 3))
    assert sum(one[s] != two[s] for s in one) < 100
    assert 100 < sum(two[s] != three[s] for s in two) < 300
    for shards, sizes, at in ((10, slots, one), (10, grown, two), (11, grown, three)):
        load = [sum(b for s, _, b, _ in sizes if at[s] == k) for k in range(shards)]
        assert max(load) - min(load) < 0.02 * sum(load) / shards
