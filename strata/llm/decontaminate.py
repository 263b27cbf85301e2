"""Benchmark passages in training documents, found with a positional inverted index.

Documents are indexed in segments: for every term its word positions in the
segment, in order.  A segment is one row of a table, so the index is built and
searched in parallel, never gathers a frequent term in one task, and serves
any number of benchmarks.

Benchmark texts are cut into windows of consecutive words.  In each segment a
window starts from the postings of its rarest term; every further term, again
from rare to frequent, keeps those starts at which it stands in its place
(an exact phrase) or within ``slack`` words of it (a proximity match).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.text import free_names, read_table, slices, utf8_batches
from strata.sources.workspace import stored

WINDOW = 13  # words
SLACK = 2  # words a term of a proximity match may be away from its place
_GAP = 64  # free positions between documents, more than any slack
_SEGMENT_BYTES = 4 << 20  # text of a segment
_BLOCK_BYTES = 4 << 20  # benchmark text searched at once
_STARTS = 1 << 20  # candidate starts followed at once

SEGMENT = "docs array<struct<doc_id:long,text_hash:long,n_words:long>>, terms binary, counts binary, positions binary"
MATCH = "segment long, place int, spans array<struct<start:long,stop:long>>, items array<string>, near array<string>"

# Bytes outside 0-9, A-Z, a-z and the multi-byte characters part words.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(_LOWER).split()


def _terms(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _SEGMENT_BYTES):
            by_doc = [_terms(words(t)) for t in utf8_batches(part["text"])]
            sizes = np.array([len(d) for d in by_doc], np.int64)
            starts = np.cumsum(sizes + _GAP) - sizes - _GAP
            terms = np.concatenate(by_doc)
            positions = np.arange(len(terms)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
            order = np.argsort(terms, kind="stable")
            distinct, counts = np.unique(terms[order], return_counts=True)
            docs = pa.StructArray.from_arrays(
                [part["doc_id"], part["text_hash"], pa.array(sizes)], ["doc_id", "text_hash", "n_words"])
            columns = [pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs)] + [
                pa.array([a.tobytes()], pa.binary())
                for a in (distinct, counts.astype(np.int32), positions[order].astype(np.int32))]
            yield pa.record_batch(columns, ["docs", "terms", "counts", "positions"])


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of ``docs (doc_id, text, ...)``: one row per segment of documents.

    NULL texts have no words; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    segments = rows.mapInArrow(_index, SEGMENT)
    return stored(segments.select(F.monotonically_increasing_id().alias("segment"), "*"), "positional-index")


@dataclass
class Phrases:
    """Windows of some benchmark items: terms of all items in a row, and where each window lies."""

    terms: np.ndarray
    starts: np.ndarray  # of each window in ``terms``
    sizes: np.ndarray
    items: list[str | None]  # of each window

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Phrases:
        """``items``: (item id, text).  An item shorter than a window is one window."""
        terms, starts, sizes, names, at = [np.zeros(0, np.uint64)], [], [], [], 0
        for item, text in items:
            found = _terms(words((text or "").encode()))
            count = max(1, len(found) - window + 1) if len(found) else 0
            terms.append(found)
            starts += range(at, at + count)
            sizes += [min(window, len(found))] * count
            names += [item] * count
            at += len(found)
        return cls(np.concatenate(terms), np.array(starts, np.int64), np.array(sizes, np.int64), names)


def _occurrences(phrases: Phrases, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray,
                 slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(window, start position, exact?) of every match in one segment."""
    if not len(terms) or not len(phrases.starts):
        return
    counts = counts.astype(np.int64)
    term = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    often = np.where(terms[term] == phrases.terms, counts[term], 0)
    first = np.cumsum(counts) - counts
    # One sorted list of all postings: a term's number, then the position.
    span = int(positions.max()) + 4 * _GAP
    postings = np.repeat(np.arange(len(terms)), counts) * span + positions

    absent = np.concatenate([[0], np.cumsum(often == 0)])
    whole = np.flatnonzero(absent[phrases.starts + phrases.sizes] == absent[phrases.starts])
    longest = int(phrases.sizes.max())
    places = phrases.starts[whole, None] + np.arange(longest)
    inside = np.arange(longest) < phrases.sizes[whole, None]
    rarity = np.where(inside, often[np.minimum(places, len(often) - 1)], np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")
    lists = rarity[np.arange(len(whole)), order[:, 0]]
    chunk = np.cumsum(lists) // _STARTS
    for part in np.split(np.arange(len(whole)), np.flatnonzero(np.diff(chunk)) + 1):
        rare = term[phrases.starts[whole[part]] + order[part, 0]]
        row = np.repeat(part, lists[part])
        within = np.arange(len(row)) - np.repeat(np.cumsum(lists[part]) - lists[part], lists[part])
        start = positions[np.repeat(first[rare], lists[part]) + within] - order[row, 0]
        exact = np.ones(len(row), bool)
        for turn in range(1, longest):
            offset = order[row, turn]
            used = turn < phrases.sizes[whole[row]]
            at = term[np.where(used, phrases.starts[whole[row]] + offset, 0)] * span + start + offset
            nearest = postings[np.minimum(np.searchsorted(postings, at - slack), len(postings) - 1)]
            here = postings[np.minimum(np.searchsorted(postings, at), len(postings) - 1)] == at
            keep = ~used | (nearest >= at - slack) & (nearest <= at + slack)
            row, start, exact = row[keep], start[keep], (exact & (here | ~used))[keep]
        yield whole[row], start, exact


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases, slack: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("segment", pa.int64()), ("place", pa.int32()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string()))])
    for batch in batches:
        for row in range(len(batch)):
            segment, sizes = batch["segment"][row].as_py(), np.array(batch["sizes"][row].as_py(), np.int64)
            terms, counts, positions = (np.frombuffer(batch[c][row].as_py(), t) for c, t in (
                ("terms", np.uint64), ("counts", np.int32), ("positions", np.int32)))
            first = np.cumsum(sizes + _GAP) - sizes - _GAP
            found: dict[int, tuple[list, set, set]] = {}
            for window, start, exact in _occurrences(phrases, terms, counts, positions, slack):
                # A proximity match may begin before its document does.
                doc = np.searchsorted(first, start + _GAP // 2, side="right") - 1
                start = start - first[doc]
                for d, w, s, e in zip(doc.tolist(), window.tolist(), start.tolist(), exact.tolist()):
                    spans, items, near = found.setdefault(d, ([], set(), set()))
                    near.add(phrases.items[w])
                    if e:
                        items.add(phrases.items[w])
                        stop = s + int(phrases.sizes[w])
                        if spans and spans[-1]["start"] <= s <= spans[-1]["stop"]:
                            spans[-1]["stop"] = max(stop, spans[-1]["stop"])
                        else:
                            spans.append({"start": s, "stop": stop})
            if found:
                rows = [{"segment": segment, "place": d, "spans": spans,
                         "items": sorted(items - {None}), "near": sorted(near - {None})}
                        for d, (spans, items, near) in found.items()]
                yield pa.RecordBatch.from_pylist(rows, schema)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's ``(item_id, text)`` in blocks of a few MB, each small enough to send to every task."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text"))
    size = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = math.ceil(size / _BLOCK_BYTES)
    for block in range(blocks):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        yield [tuple(r) for r in items.where(own).collect()]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK,
                   words_per_hit: int = 20) -> DataFrame:
    """Benchmark passages in every row of ``docs (doc_id, text, ...)``.

    ``benchmark (item_id, text, ...)`` is cut into windows of ``window`` words;
    a shorter text is one window.  Returns ``doc_id``, ``n_words``, ``n_hit``
    (words inside exact occurrences), ``n_items`` and ``items_sha256`` (items
    with exact occurrences: how many, and a digest of their ids, sorted as text
    and comma-joined), ``contaminated`` (at least one word in ``words_per_hit`` is
    hit), ``n_near`` (items with exact or proximity matches) and ``text_hash``.

    NULL and blank texts have no words and match nothing.  Repeated item ids
    count once; passages of items with a NULL id count as hits, not as items.
    Other columns are ignored.
    """
    index = build_index(docs)
    searched = index.select("segment", F.col("docs.n_words").alias("sizes"), "terms", "counts", "positions")
    matches = index.sparkSession.createDataFrame([], MATCH)
    for items in _blocks(benchmark):
        phrases = Phrases.of(items, window)
        matches = matches.union(searched.mapInArrow(lambda b, p=phrases: _search(b, p, slack), MATCH))
    matches = matches.groupBy("segment", "place").agg(*[
        F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near")])

    # Length of the union of spans: walk them in order, count what lies past the furthest stop.
    union = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["stop"], span["stop"]).alias("stop"),
            (seen["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(seen["stop"], span["start"]))).alias("n")),
        lambda seen: seen["n"])
    items = F.array_sort(F.array_distinct("items"))
    hits = stored(matches.select(
        "segment", "place", union.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.array_join(items, ",").alias("items"),
        F.size(F.array_distinct("near")).cast("long").alias("n_near")), "benchmark-hits")
    rows = index.select("segment", F.posexplode("docs").alias("place", "doc"))
    none = F.lit(0).cast("long")
    found = rows.join(hits, ["segment", "place"], "left").select(
        "doc.doc_id", "doc.n_words", F.coalesce("n_hit", none).alias("n_hit"),
        F.coalesce("n_items", none).alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
        F.coalesce("n_near", none).alias("n_near"), "doc.text_hash")
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                        contaminated.alias("contaminated"), "n_near", "text_hash")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    bad_id, bad_hash = free_names(docs, "bad_id", "bad_hash")
    found = find_benchmark(docs, benchmark).where("contaminated").select(
        F.col("doc_id").alias(bad_id), F.col("text_hash").alias(bad_hash))
    bad = stored(found.distinct(), "contaminated")
    same = F.col("doc_id").eqNullSafe(F.col(bad_id)) & (F.xxhash64("text") == F.col(bad_hash))
    return docs.join(bad, same, "left_anti")


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 13 words in all documents; contaminated from 5 % of a document's words."""
    return find_benchmark(read_table(spark, folder, "documents", "doc_id", "text"),
                          read_table(spark, folder, "benchmark", "item_id", "text"))
