"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so a new batch of
documents is compared with it by a sort-merge anti-join that never shuffles
the index.  Digests the index lacks are appended under the batch's name.
Only digests and ids are shuffled; texts are read once to be hashed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import ascii_lower, free_names, read_table
from strata.sources.workspace import new_work_dir, stored


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text with A-Z lower-cased; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(ascii_lower(text), F.lit("")), 256))


class DigestIndex:
    """Digests of all texts kept so far: ``digest``, the kept ``doc_id`` and its ``batch``.

    ``table`` names it in the session's catalog; its files go to ``path``.
    ``buckets`` (by default the session's number of shuffle partitions) is
    fixed when the table is made: allow for about 100 MB of digests in each.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int | None = None):
        self.spark, self.table, self.path = spark, table, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not spark.catalog.tableExists(table):
            self._write(spark.createDataFrame([], "digest binary, doc_id long, batch string"))

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, groups: DataFrame, batch: str) -> None:
        """Add the rows of ``groups (digest, doc_id)`` whose digest is new."""
        fresh = groups.join(self.read().hint("merge"), "digest", "left_anti")
        self._write(fresh.select("digest", "doc_id", F.lit(batch).alias("batch")))

    def _write(self, rows: DataFrame) -> None:
        (rows.repartition(self.buckets, "digest").write.mode("append").option("path", self.path)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a work folder, for a corpus that is deduplicated on its own."""
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex[:12]}", new_work_dir(spark, "digests"))


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Which row of ``docs (doc_id, text, ...)`` each row is a copy of.

    Of equal texts in the batch the row with the largest ``doc_id`` stays
    (any one of several such rows), unless an earlier batch holds the text.
    Returns ``doc_id``, ``keep_id``, ``group_size`` (equal texts in this
    batch), ``kept`` and ``text_sha256``, one row per row of ``docs``.  NULL
    texts count as empty and NULL ids as smallest; other columns are ignored.

    Running a batch again under the same name gives the same result and adds
    nothing to the index.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "digest-rows")
    groups = stored(
        rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
        .select("digest", "last.*", "group_size"), "digest-groups")
    index.append(groups, batch)
    settled = stored(
        groups.drop("doc_id").join(index.read(), "digest")
        .select("digest", F.col("doc_id").alias("keep_id"), "group_size",
                F.when(F.col("batch") == batch, F.col("row")).alias("keep_row")), "digest-settled")
    return rows.join(settled, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def new_documents(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, with all their columns."""
    deduplicate(docs, index, batch)
    digest, place = free_names(docs, "digest", "place")
    latest = Window.partitionBy(digest).orderBy(F.col("doc_id").desc_nulls_last())
    added = index.read().where(F.col("batch") == batch).select(F.col("digest").alias(digest))
    return (docs.withColumn(digest, text_digest(F.col("text")))
            .withColumn(place, F.row_number().over(latest)).where(F.col(place) == 1)
            .join(added, digest, "left_semi").select(*[f"`{c}`" for c in docs.columns]))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents, upper and lower case A-Z alike."""
    return deduplicate(read_table(spark, folder, "documents", "doc_id", "text"), new_index(spark), "documents")


#: The same groups in SQL.
EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       digest AS text_sha256
FROM hashed
WINDOW same AS (PARTITION BY digest)
"""
