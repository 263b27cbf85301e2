"""Phrases that occur more often than their parts suggest, mined shard by shard.

A phrase that occurs ``support`` times in all texts of a language occurs at
least ``support / SHARDS`` times in one of ``SHARDS`` parts of the texts.  So each
part is first mined completely at that lower support: runs of two words whose
words are frequent, then runs of three and four words whose pairs were found.
The union of what the parts yield holds every frequent phrase; a last pass
counts exactly these in all texts.

The number of shards does not grow with the corpus, as a support below two
would find every phrase.  A shard is therefore mined by many tasks: each counts
the phrases of a few MB of text at a time, and equal phrases are added up across
tasks.  Phrases are mined as 64-bit hashes and counted as text.  What one pass found
reaches the next as a bit map of fixed size; the fuller it gets, the more
phrases are counted in vain, but none is lost.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.text import read_table, slices, utf8_batches
from strata.sources.workspace import stored

SUPPORT = 30
LONGEST = 4  # words
SHARDS = 10
NO_LANGUAGE = "und"
INSIDE_PERCENT = 80  # a phrase goes if a longer one around it has this share of its occurrences
BEST = 2000

_RANKED_PARTS = 64  # of a language's phrases, ranked apart at first
_SLICE_BYTES = 2 << 20
_MAP_BITS = 27
_END = b"."  # stands where a piece of text ends
_COUNTED = pa.schema({"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()})
_MINED = pa.schema({"shard": pa.int32(), "length": pa.int32(), "key": pa.int64(), "count": pa.int64()})
_CODES = bytes.maketrans(string.ascii_uppercase.encode() + b"\t,;:!?\n\v\f\r",
                         string.ascii_lowercase.encode() + b" " + _END * 9)


def words(texts: list[bytes]) -> list[bytes]:
    """Lower-cased words of all texts in order, with ``_END`` wherever a piece ends."""
    return _END.join(texts).translate(_CODES).replace(_END, b" . ").split()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        for part in slices(batch, "text", _SLICE_BYTES):
            texts = defaultdict(list)
            for lang, text in zip(part["lang"].to_pylist(), utf8_batches(part["text"])):
                texts[lang].append(text)
            for lang, own in texts.items():
                yield lang, words(own)


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types)], schema)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, found in _by_language(batches):
        counts = Counter(found)
        counts.pop(_END, None)
        yield _batch(_COUNTED, [lang] * len(counts), [w.decode() for w in counts], np.fromiter(counts.values(), np.int64, len(counts)))


def _mix(keys: np.ndarray, more: np.ndarray | np.uint64) -> np.ndarray:
    """Hash of a sequence, from that of all but its last item and the last item's."""
    mixed = (keys ^ (more >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + more
    return mixed ^ (mixed >> np.uint64(29))


def _in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64((1 << _MAP_BITS) - 1)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _frequent_runs(lang: str, found: list[bytes], maps: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 1: places where a run may start, and the runs' hashes.

    All parts of such a run are in the maps of their lengths, as far as ``maps`` goes.
    """
    hashes = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    keys = _mix(np.full(len(found), xxh64_intdigest(lang.encode()), np.uint64), hashes)
    good = hashes != np.uint64(xxh64_intdigest(_END))
    for length in range(1, LONGEST + 1):
        if length > 1:
            keys = _mix(keys[:-1], hashes[length - 1:]) if len(keys) else keys
            good = good[:-1] & good[1:]
        if length <= len(maps):
            places = np.flatnonzero(good)
            good = np.zeros(len(good), bool)
            good[places[_in_map(maps[length - 1], keys[places])]] = True
        places = np.flatnonzero(good)
        yield length, places, keys[places]


def _mine(lengths: tuple[int, ...], maps: list[Broadcast]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for lang, found in _by_language(batches):
            for length, _, keys in _frequent_runs(lang, found, [m.value for m in maps]):
                if length in lengths:
                    distinct, counts = np.unique(keys, return_counts=True)
                    yield _batch(_MINED, np.full(len(distinct), shard), np.full(len(distinct), length),
                                 distinct.view(np.int64), counts)
    return run


def _count_phrases(maps: list[Broadcast]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in _by_language(batches):
            for length, places, keys in _frequent_runs(lang, found, [m.value for m in maps]):
                if length > 1:
                    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
                    phrases = [b" ".join(found[i:i + length]).decode() for i in places[first].tolist()]
                    yield _batch(_COUNTED, [lang] * len(phrases), phrases, counts)
    return run


def _bit_map(spark: SparkSession, keys: DataFrame) -> Broadcast:
    """Bit map of ``keys (key)``: 16 MB at any size."""
    slot = F.col("key").bitwiseAND(F.lit((1 << _MAP_BITS) - 1))
    cells = keys.select(F.shiftright(slot, 6).alias("cell"), F.expr(f"shiftleft(1L, int(key & 63))").alias("bit"))
    filled = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (_MAP_BITS - 6), np.int64)
    bits[filled["cell"].to_numpy()] = filled["bits"].to_numpy()
    return spark.sparkContext.broadcast(bits.view(np.uint64))


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, word = ([xxh64_intdigest(v) for v in utf8_batches(batch[c])] for c in ("lang", "phrase"))
        yield pa.record_batch([pa.array(_mix(np.array(lang, np.uint64), np.array(word, np.uint64)).view(np.int64))], ["key"])


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> tuple[DataFrame, DataFrame]:
    """Word sequences of up to ``LONGEST`` words that occur at least ``support`` times in a language.

    Returns ``(lang, phrase, n_words, count)``, phrases with single spaces, and
    ``(lang, n)``, the words of each language.  ``docs`` has ``text`` and
    ``lang``; a NULL text is empty, a NULL language is ``und``.  Every row
    counts, repeated ones too; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    total = lambda found: found.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    counted = "lang string, phrase string, count long"
    mined = "shard int, length int, key long, count long"

    vocabulary = stored(total(docs.mapInArrow(_count_words, counted)), "phrase-words")
    common = vocabulary.where(F.col("count") >= support)
    maps = [_bit_map(spark, common.select("lang", "phrase").mapInArrow(_word_keys, "key long"))]

    local_support = -(-support // SHARDS)
    for lengths in ((2,), tuple(range(3, LONGEST + 1))):
        found = docs.mapInArrow(_mine(lengths, maps), mined)
        local = stored(found.groupBy("shard", "length", "key").agg(F.sum("count").alias("count"))
                       .where(F.col("count") >= local_support).select("length", "key"), "phrase-candidates")
        maps = maps + [_bit_map(spark, local.where(F.col("length") == n)) for n in lengths]

    longer = total(docs.mapInArrow(_count_phrases(maps), counted)).where(F.col("count") >= support)
    phrases = stored(common.unionByName(longer).select(
        "lang", "phrase", F.size(F.split("phrase", " ")).alias("n_words"), "count"), "phrases")
    return phrases, vocabulary.groupBy("lang").agg(F.sum("count").alias("n"))


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, support: int = SUPPORT, best: int = BEST) -> DataFrame:
    """The ``best`` collocations of each language in ``docs (text, lang, ...)``.

    A phrase of two to four words that occurs ``a`` times is cut where its parts,
    which occur ``l`` and ``r`` times, explain it best: its ``score`` is the
    smallest ``2000000 * a / (l + r)``, rounded down, over all cuts (of equal ones
    the first).  Phrases that mostly occur inside a longer frequent one are left out.

    Returns ``lang``; ``rank`` from 1, by score, then ``a``, then phrase in byte
    order; ``phrase``, ``a``, ``l``, ``r``; ``n``, all words of the language;
    and ``score``.  See :func:`frequent_phrases` for odd rows.
    """
    phrases, sizes = frequent_phrases(docs, support)
    candidates = phrases.where("n_words > 1").select("lang", "phrase", "n_words", F.col("count").alias("a"),
                                                     F.split("phrase", " ").alias("words"))
    cut = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")
    parts = candidates.select("lang", "phrase", "a", "n_words", "words", cut).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("n_words")).alias("right"))
    count_of = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    exact = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = parts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"]).groupBy(
        "lang", "phrase").agg(F.min(F.struct(exact.alias("score"), "k", "a", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("n_words") - size + 1), lambda at: _part(at, size)))))
    around = candidates.where("n_words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < INSIDE_PERCENT * F.col("cut.a"), F.lit(True)))
    # The best of each part of a language's phrases, then the best of those: no task ranks them all.
    place = lambda *keys: F.row_number().over(Window.partitionBy("lang", *keys).orderBy(
        F.desc("cut.score"), F.desc("cut.a"), "phrase"))
    parted = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS)))
    top = parted.withColumn("rank", place("part")).where(F.col("rank") <= best).withColumn("rank", place()).where(
        F.col("rank") <= best)
    return top.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`collocations` of all documents."""
    return collocations(read_table(spark, folder, "documents", "lang", "text"))
