"""Incremental merges of arriving CRM batches into stored silver tables.

A stored table is a Parquet folder partitioned by a hash bucket of its key.  A
merge reads only the buckets the batch touches, computes their new content and
replaces just those (dynamic partition overwrite).  The new content is
stored in a work folder first, which cuts its lineage to the files being
replaced; the folder is removed when they are.

The number of buckets is part of the folder's name.  When buckets have grown
past ``BUCKET_BYTES``, the table is rewritten with four times as many in a new
folder, which readers take once it is complete; the smaller one stays as it was.
From ``MOST_BUCKETS`` on, buckets grow instead, each held in several files.

Merges are idempotent: a batch delivered again leaves the table as it was, and
re-running a merge after a failure completes it.

* :func:`upsert_customers` keeps the latest record per customer id.
* :func:`merge_product_versions` inserts product versions and re-dates the
  versions around them so each ends the day before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.dedup import latest_per_key
from strata.operators.versions import with_rebuilt_end
from strata.plans import silver as S
from strata.sources.workspace import folder_bytes, new_work_dir, path_exists, remove_folder

BUCKET = "_bucket"
FIRST_BUCKETS = 16
MOST_BUCKETS = 4096
BUCKET_BYTES = 16 << 20

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                    "cst_marital_status", "cst_gndr", "cst_create_date"]
PRODUCT_COLUMNS = ["prd_id", "cat_id", "sls_prd_key", "prd_nm", "prd_cost", "prd_line",
                   "prd_start_dt", "prd_end_dt"]


def _bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _current_folder(spark: SparkSession, table: str) -> tuple[str, int] | None:
    """The table's complete folder with the most buckets, and their number."""
    found, buckets = None, FIRST_BUCKETS
    while path_exists(spark, f"{table}/buckets-{buckets}"):
        if path_exists(spark, f"{table}/buckets-{buckets}/_SUCCESS"):
            found = f"{table}/buckets-{buckets}", buckets
        buckets *= 4
    return found


def _write_buckets(rows: DataFrame, folder: str, replace: str) -> None:
    # Rebalancing gives each bucket few files and splits one that a hot key fills.
    # A "static" write replaces the whole folder and marks it as complete.
    (rows.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", replace)
     .partitionBy(BUCKET).parquet(folder))


def merge_into(spark: SparkSession, table: str, batch: DataFrame, key: str,
               merge: Callable[[DataFrame, DataFrame], DataFrame], bucket_bytes: int = BUCKET_BYTES) -> None:
    """Replace the buckets of ``table`` touched by ``batch`` with ``merge(stored, batch)``.

    ``merge`` receives the stored rows and the batch rows of the touched
    buckets (both with the bucket column) and returns their new rows.
    """
    folder, buckets = _current_folder(spark, table) or (f"{table}/buckets-{FIRST_BUCKETS}", FIRST_BUCKETS)
    batch = batch.withColumn(BUCKET, _bucket_of(key, buckets))
    complete = path_exists(spark, f"{folder}/_SUCCESS")
    if complete:
        touched = [r[BUCKET] for r in batch.select(BUCKET).distinct().collect()]
        stored = spark.read.schema(batch.schema).parquet(folder).where(F.col(BUCKET).isin(touched))
    else:
        stored = spark.createDataFrame([], batch.schema)
    merged, staged = merge(stored, batch), new_work_dir(spark, "merge")
    merged.write.parquet(staged)
    _write_buckets(spark.read.schema(merged.schema).parquet(staged), folder, "dynamic" if complete else "static")
    remove_folder(spark, staged)
    if buckets < MOST_BUCKETS and folder_bytes(spark, folder) > buckets * bucket_bytes:
        rows = spark.read.parquet(folder).withColumn(BUCKET, _bucket_of(key, buckets * 4))
        _write_buckets(rows, f"{table}/buckets-{buckets * 4}", "static")


def read_merged(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    current = _current_folder(spark, table)
    if current is None:
        raise LookupError(f"nothing has been merged into {table}")
    return spark.read.parquet(current[0]).select(*columns)


# --------------------------------------------------------------------------
# customers: latest record per id
# --------------------------------------------------------------------------

def cleanse_customer_records(records: DataFrame) -> DataFrame:
    """The proc silver cleansing of customer records, without the per-id reduction."""
    return records.where(F.col("cst_id").isNotNull()).select(
        "cst_id", "cst_key",
        C.trimmed("cst_firstname").alias("cst_firstname"),
        C.trimmed("cst_lastname").alias("cst_lastname"),
        C.decode("cst_marital_status", C.MARITAL_STATUS).alias("cst_marital_status"),
        C.decode("cst_gndr", C.GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
    )


def _latest_customers(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    # A total order of the records: which one stays depends on neither batches nor repeats.
    return latest_per_key(stored.unionByName(arriving), ["cst_id"], "cst_create_date",
                          tie_break=CUSTOMER_COLUMNS[1:-1])


def upsert_customers(spark: SparkSession, table: str, records: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Merge raw CRM customer records into the silver customer ``table`` by ``cst_id``.

    Records with a NULL id are ignored; a new id is inserted; a known id's
    row is replaced by a record with a later or NULL creation date.  Records
    of one date are ranked by their other columns.
    """
    merge_into(spark, table, cleanse_customer_records(records), "cst_id", _latest_customers, bucket_bytes)


def read_customers(spark: SparkSession, table: str) -> DataFrame:
    return read_merged(spark, table, CUSTOMER_COLUMNS)


# --------------------------------------------------------------------------
# products: version history with rebuilt end dates
# --------------------------------------------------------------------------

def merge_product_versions(spark: SparkSession, table: str, records: DataFrame, batch_id: str,
                           bucket_bytes: int = BUCKET_BYTES) -> None:
    """Merge raw product versions into the product history ``table``, re-dating neighbours.

    Every row of a new batch is added, equal ones too.  ``batch_id`` names the
    delivery: the same batch delivered again replaces its own rows.
    """
    def redated(stored: DataFrame, arriving: DataFrame) -> DataFrame:
        versions = stored.where(F.col("_batch") != batch_id).unionByName(arriving)
        return with_rebuilt_end(versions, "prd_key", "prd_start_dt", "prd_end_dt", tie_break=[
            "prd_id", "prd_nm", "prd_cost", "prd_line"])

    batch = S.product_versions(records).withColumn("_batch", F.lit(batch_id))
    merge_into(spark, table, batch, "prd_key", redated, bucket_bytes)


def read_product_history(spark: SparkSession, table: str) -> DataFrame:
    return read_merged(spark, table, PRODUCT_COLUMNS)
