"""Value segments of customers, kept current as sales arrive.

Every micro-batch adds its own sums per customer to the totals that the one before
it left.  Each task first adds up its own lines, so a customer with a large share of
all sales sends few rows.  The customers a micro-batch touched are written, with
their new total and whether their segment changed, to a folder named after the
batch; a batch that is repeated after a stop replaces its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.plans import silver as S
from strata.plans.reports import MONETARY_BANDS, MONETARY_DEFAULT
from strata.sources.workspace import path_exists, remove_folder
from strata.streaming.sales import batch_folder, sales_stream, start_stream

UPDATE = "customer_id long, total_sales long, monetary_segment string, changed boolean"


def _with_sums(known: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Every customer's total after ``lines``, and its segment; ``touched`` ones have a line among them."""
    sums = lines.groupBy("customer_id").agg(F.sum("sales").alias("total_sales")).withColumn("new", F.lit(True))
    if known is not None:
        sums = known.select("customer_id", "total_sales", F.lit(False).alias("new")).unionByName(sums)
    totals = sums.groupBy("customer_id").agg(
        F.sum("total_sales").alias("total_sales"), F.sum(F.when(~F.col("new"), F.col("total_sales"))).alias("before"),
        F.max("new").alias("touched"), F.min("new").alias("first"))
    segment = lambda total: C.segment(total, MONETARY_BANDS, MONETARY_DEFAULT)
    return totals.select(
        "customer_id", "total_sales", segment("total_sales").alias("monetary_segment"),
        (F.col("first") | (segment("total_sales") != segment("before"))).alias("changed"), "touched")


def stream_customer_segments(spark: SparkSession, landing: str, updates: str, checkpoint: str,
                             files_per_batch: int | None = None, every: str | None = None):
    """Follow the sales files in ``landing`` (catch up and stop, or run ``every``).

    Lines are cleansed first; those without a customer id are left out.
    """
    lines = S.sales_proc(sales_stream(spark, landing, files_per_batch)).where("sls_cust_id IS NOT NULL").select(
        F.col("sls_cust_id").cast("long").alias("customer_id"), F.col("sls_sales").cast("long").alias("sales"))
    totals, written = f"{updates}/_totals", set()

    def publish(batch: DataFrame, batch_id: int) -> None:
        read = batch.sparkSession.read.schema(f"{UPDATE}, touched boolean")
        known = read.parquet(batch_folder(totals, batch_id - 1)) if batch_id else None
        _with_sums(known, batch).write.mode("overwrite").parquet(batch_folder(totals, batch_id))
        written.add(batch_id)
        (read.parquet(batch_folder(totals, batch_id)).where("touched").drop("touched")
         .write.mode("overwrite").parquet(batch_folder(updates, batch_id)))
        # The batch before is complete now, so the totals it began with are not needed again.
        if batch_id - 2 in written:
            written.remove(batch_id - 2)
            remove_folder(spark, batch_folder(totals, batch_id - 2))

    return start_stream(lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), every)


def _read_updates(spark: SparkSession, updates: str) -> DataFrame:
    schema = f"{UPDATE}, batch long"
    return spark.read.schema(schema).parquet(updates) if path_exists(spark, updates) else spark.createDataFrame([], schema)


def read_segment_changes(spark: SparkSession, updates: str) -> DataFrame:
    """A row for each time a customer first appeared or changed segment, with the micro-batch that told it."""
    return _read_updates(spark, updates).where("changed").select("customer_id", "monetary_segment", "batch")


def read_customer_segments(spark: SparkSession, updates: str) -> DataFrame:
    """Total sales and segment of every customer seen so far."""
    latest = F.max(F.struct("batch", "total_sales", "monetary_segment")).alias("latest")
    return _read_updates(spark, updates).groupBy("customer_id").agg(latest).select(
        "customer_id", "latest.total_sales", "latest.monetary_segment")
