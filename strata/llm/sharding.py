"""Byte-balanced shards over fixed virtual slots.

Records hash into thousands of slots, whose number never changes.  Bytes are
summed per slot and a map assigns slots to shards so that shards hold nearly
equal bytes.  The map is a small versioned table: rebalancing writes a new
version that moves as few slots as it must, and every older version stays
readable.  Records themselves are never sorted or gathered by shard.

Records that share a key share a slot.  A slot that outweighs a fraction of a
shard is divided into pieces that are assigned separately, and its records
take turns between them, so one key with a large share of all rows spreads too.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import read_table
from strata.sources.workspace import new_work_dir, path_exists, stored

SLOTS = 8192
RECORD_BYTES = 16  # overhead of a record besides its text
PIECES = 16  # no piece of a slot outweighs this fraction of a shard by much
MAP_SCHEMA = "version int, vslot int, piece int, shard int, first long"


def place(weights: dict[tuple, int], shards: int, current: dict[tuple, int] | None = None,
          tolerance: float = 0.002) -> dict[tuple, int]:
    """Shard of each key of ``weights``, with nearly equal weight in every shard.

    Keys of ``current`` stay where they are unless their shard is gone or
    holds more than ``tolerance`` above the mean; the lightest such keys that
    suffice move.  New and moved keys go, heaviest first, to the lightest shard.
    """
    heaviest = sorted(weights, key=lambda k: (-weights[k], k))
    placed = {k: current[k] for k in heaviest if current and current.get(k, shards) < shards}
    load = [0] * shards
    for key, shard in placed.items():
        load[shard] += weights[key]
    most = sum(weights.values()) / shards * (1 + tolerance)
    for key in reversed(heaviest):
        if key in placed and load[placed[key]] > most:
            load[placed.pop(key)] -= weights[key]
    lightest = [(w, s) for s, w in enumerate(load)]
    heapq.heapify(lightest)
    for key in heaviest:
        if key not in placed:
            weight, shard = lightest[0]
            placed[key] = shard
            heapq.heapreplace(lightest, (weight + weights[key], shard))
    return placed


class SlotMap:
    """Versions of the slot-to-shard map under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self, version: int | None = None) -> DataFrame:
        """One version of the map, the latest by default."""
        maps = self.spark.read.schema(MAP_SCHEMA).parquet(self.path)
        return maps.where(F.col("version") == (self.latest() if version is None else version))

    def latest(self) -> int:
        """Number of the latest version; 0 before the first."""
        if not path_exists(self.spark, self.path):
            return 0
        return self.spark.read.schema(MAP_SCHEMA).parquet(self.path).agg(F.max("version")).head()[0] or 0

    def rebalance(self, pieces: DataFrame, shards: int) -> int:
        """Write and return the next version, for ``pieces (vslot, piece, bytes, records)``.

        Only these sums come to the driver: the slots and the few pieces of
        heavy ones, however many records there are.
        """
        last = self.latest()
        current = {(r.vslot, r.piece): r.shard for r in self.read(last).collect()} if last else None
        sizes = {(r.vslot, r.piece): (r.bytes, r.records) for r in pieces.collect()}
        placed = place({k: weight for k, (weight, _) in sizes.items()}, shards, current)
        first, rows = [0] * shards, []
        for key, shard in sorted(placed.items()):
            rows.append((last + 1, *key, shard, first[shard]))
            first[shard] += sizes[key][1]
        self.spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        return last + 1


def assign_shards(docs: DataFrame, shards: int, slot_map: SlotMap) -> DataFrame:
    """Shard of every row of ``docs (doc_id, text, ...)``, in ``0 .. shards - 1``.

    Writes a new version of ``slot_map`` fitted to ``docs``.  Returns
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard``, ``slot`` (the row's place in its shard, from 0 without gaps),
    ``virtual_slot`` and ``map_version``.  NULL texts count as empty; NULL ids
    hash like any value; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SLOTS)).cast("int").alias("vslot"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row")), "shard-rows")
    parts = stored(rows.groupBy("vslot", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("records")),
                   "slot-parts")
    # A row's turn in its slot: the rows of earlier partitions, then its place in its own,
    # so that no task has to order all rows of a slot.
    before = Window.partitionBy("vslot").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("vslot", "part", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("start"))
    turn = F.col("start") + F.row_number().over(Window.partitionBy("vslot", "part").orderBy("row")) - 1

    heavy = (parts.agg(F.sum("bytes")).head()[0] or 0) / shards / PIECES
    slots = stored(parts.groupBy("vslot").agg(
        F.least(F.sum("records"), F.ceil(F.sum("bytes") / F.lit(max(1.0, heavy)))).alias("pieces")), "slots")
    turned = stored(rows.join(starts, ["vslot", "part"]).withColumn("turn", turn).join(slots, "vslot").select(
        "doc_id", "size", "text_crc32", "vslot", F.expr("int(turn % pieces)").alias("piece"),
        F.expr("turn div pieces").alias("place")), "slot-rows")
    version = slot_map.rebalance(
        turned.groupBy("vslot", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("records")), shards)
    return turned.join(slot_map.read(version), ["vslot", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"),
        F.col("vslot").alias("virtual_slot"), F.col("version").alias("map_version"))


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 40 shards of nearly equal bytes.

    ``law`` names what is balanced.  ``grown_shard`` is NULL: with one more
    shard, the new map follows from bytes, not from a document's id alone.
    """
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    placed = assign_shards(docs, 40, SlotMap(spark, new_work_dir(spark, "slot-map")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
