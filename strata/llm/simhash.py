"""Near-duplicate documents by SimHash fingerprints and deletion variants.

A document's fingerprint takes the majority bit over the hashes of its word
shingles, so texts that share most shingles differ in few bits.  To find every
pair within ``max_distance`` bits, the 64 bits are cut into so few segments
that one of them must differ in at most one bit.  Each fingerprint is indexed
under every segment with every single bit blanked; two fingerprints within
reach then agree on at least one of these keys, and rows with equal keys are
compared in full.

Equal texts are collapsed to their fingerprint first.  Groups of fingerprints
with equal keys return links that connect them, not all their pairs, so dense
groups of near copies stay linear in their number of members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.text import free_names, read_table, utf8_batches
from strata.operators.components import connected_components
from strata.sources.workspace import stored

HASH_SEED = 42
BITS = 64
_ROWS = 1 << 15  # shingle hashes whose bits are counted at once
_SMALL = 32  # runs of up to so many fingerprints are compared pair by pair


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one UTF-8 text; 0 for a text without words."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _ROWS):
        part = hashes[start:start + _ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of ``docs (doc_id, text)``, one row per row.

    ``fingerprint`` is the 64-bit value as a signed long; ``text_hash`` tells
    rows apart that share a ``doc_id``.  A NULL text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle) for t in utf8_batches(batch["text"])), "<u8", len(batch))
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(values.view(np.int64))],
                                  ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def _segments(max_distance: int) -> list[range]:
    # max_distance bits spread over n segments leave one with max_distance // n of them at most.
    edges = np.linspace(0, BITS, max_distance // 2 + 2).astype(int)
    return [range(a, b) for a, b in zip(edges, edges[1:])]


def _variants(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    # Key: the blanked bit's number in the top 6 bits, xor the segment's other bits.
    segments = _segments(max_distance)
    for batch in batches:
        values = batch["fingerprint"].to_numpy().view(np.uint64)
        for segment in segments:
            low, width = np.uint64(segment.start), len(segment)
            part = (values >> low) & np.uint64((1 << width) - 1)
            for bit in range(width):
                key = (part & ~np.uint64(1 << bit)) ^ (np.uint64(segment.start + bit) << np.uint64(BITS - 6))
                yield pa.record_batch([pa.array(key.view(np.int64)), batch["fingerprint"]], ["key", "fingerprint"])


def _near(a: np.ndarray, b: np.ndarray | np.uint64, max_distance: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_distance


def _link_large(values: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected within ``max_distance`` in one large run.

    Values are gathered around hubs; two gatherings are compared only if their
    hubs are near enough and nothing has joined them yet, up to the first link.
    """
    hubs, groups, left = [], [], values
    while len(left):
        near = _near(left, left[0], max_distance)
        yield from zip(repeat(int(left[0])), left[near][1:].tolist())
        hubs.append(left[0])
        groups.append(left[near])
        left = left[~near]
    hubs, joined = np.array(hubs, np.uint64), np.arange(len(hubs))
    for i in range(len(hubs)):
        for j in i + 1 + np.flatnonzero(_near(hubs[i + 1:], hubs[i], 3 * max_distance)):
            if joined[i] == joined[j]:
                continue
            few, many = sorted((groups[i], groups[j]), key=len)
            for value in few:
                hit = np.flatnonzero(_near(many, value, max_distance))
                if len(hit):
                    yield int(value), int(many[hit[0]])
                    joined[joined == joined[j]] = joined[i]
                    break


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Verified links within runs of equal keys; rows arrive sorted by key."""
    def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(keys)])
        a, b = [], []
        for start in starts[sizes > _SMALL]:
            stop = start + sizes[np.searchsorted(starts, start)]
            pairs = np.array(list(_link_large(values[start:stop], max_distance)), np.uint64).reshape(-1, 2)
            a.append(pairs[:, 0])
            b.append(pairs[:, 1])
        small = np.repeat(sizes <= _SMALL, sizes)
        keys, values = keys[small], values[small]
        at = np.arange(len(keys))
        for step in range(1, _SMALL):
            at = at[:np.searchsorted(at, len(keys) - step)]
            at = at[keys[at] == keys[at + step]]
            if not len(at):
                break
            hit = at[_near(values[at], values[at + step], max_distance)]
            a.append(values[hit])
            b.append(values[hit + step])
        cols = [np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (a, b)]
        return pa.record_batch([pa.array(c) for c in cols], ["a", "b"])

    held = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]  # rows of the last key, which may go on
    for batch in batches:
        keys, values = batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
        if not len(keys):
            continue
        cut = np.searchsorted(keys, keys[-1])
        if cut or held[0][0].size and held[0][0][0] != keys[0]:
            yield linked(*(np.concatenate(x) for x in zip(*held, (keys[:cut], values[:cut]))))
            held = []
        held.append((keys[cut:], values[cut:]))
    yield linked(*(np.concatenate(x) for x in zip(*held)))


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``prints.fingerprint``.

    Two fingerprints are joined by a chain of links exactly if a chain of
    steps of at most ``max_distance`` bits joins them.  Links may repeat.
    """
    keyed = prints.select("fingerprint").distinct().mapInArrow(
        lambda batches: _variants(batches, max_distance), "key long, fingerprint long")
    return (keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
            .mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Near-duplicate group of every row of ``docs (doc_id, text, ...)``.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
    smallest ``doc_id`` reachable over links of at most ``max_distance``
    differing bits, the row's own included), ``text_hash`` and ``kept`` (true
    for one text of each group, on the row or rows with that ``doc_id`` and
    ``text_hash``).  NULL and blank texts have fingerprint 0 and are linked
    like any other; rows with a NULL ``doc_id`` take part, and a group of
    nothing else has a NULL ``component_id``.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    roots = connected_components(near_links(prints, max_distance))
    first = prints.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    heads = stored(rooted.groupBy("root").agg(F.min("first").alias("head")), "group-heads")
    groups = stored(rooted.join(heads, "root").select("fingerprint", "head.doc_id", "head.text_hash")
                    .toDF("fingerprint", "component_id", "head_hash"), "groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "text_hash",
        (F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("head_hash"))).alias("kept"),
    )


def distinct_documents(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns.

    One document of each group stays, given that rows which share a ``doc_id``
    differ in their texts.
    """
    kept_id, kept_hash = free_names(docs, "kept_id", "kept_hash")
    kept = near_duplicates(docs, shingle, max_distance).where("kept").select(
        F.col("doc_id").alias(kept_id), F.col("text_hash").alias(kept_hash))
    same = F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.xxhash64("text") == F.col(kept_hash))
    return docs.join(stored(kept, "distinct-documents"), same, "left_semi")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, up to 4 differing bits."""
    return near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"), shingle=4, max_distance=4)
