"""Continuous cleansing and monthly totals of arriving sales extract files.

Both jobs read a landing folder of sales files as a Structured Streaming
source.  Progress lives in a checkpoint folder on shared storage: after a
stop, a restart resumes after the last committed micro-batch, so no file is
lost and none is processed twice.

* :func:`stream_sales_to_silver` applies the proc cleansing, which depends
  only on the line itself, and appends kept lines to a Parquet table through
  the file sink, whose commit log makes the appends exactly-once.
* :func:`stream_monthly_sales` keeps running totals per order month.  A late
  line, however old, is added to its own month.  Each micro-batch adds its own
  sums to the complete (small) totals that the one before it wrote, and writes
  them to a folder named after its batch id, so a replayed batch rewrites the
  same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import silver as S
from strata.sources.schemas import TYPED
from strata.sources.workspace import path_exists

MONTHLY_TOTALS = "month date, total_sales bigint, total_quantity bigint, lines bigint"


def batch_folder(root: str, batch_id: int) -> str:
    """Where the micro-batch of that id writes under ``root``."""
    return f"{root}/batch={batch_id:012d}"


def sales_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Sales files in ``landing`` (Parquet, typed columns) as a stream, oldest file first."""
    reader = spark.readStream.schema(TYPED["crm_sales_details"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_stream(writer, every: str | None):
    """Catch up on everything that has arrived and stop; with ``every``, keep running and return the query."""
    if every is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


def stream_sales_to_silver(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           files_per_batch: int | None = None, every: str | None = None):
    """Cleanse arriving files and append kept lines to ``table``.

    Without ``every`` the job processes every file that has arrived and
    stops; with ``every`` (such as ``"1 minute"``) it keeps running and
    returns the streaming query.
    """
    cleansed = S.sales_proc(sales_stream(spark, landing, files_per_batch))
    writer = (
        cleansed.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start_stream(writer, every)


def monthly_totals(cleansed: DataFrame) -> DataFrame:
    """Sales, quantity and lines per order month (NULL month for lines without a date)."""
    return (
        cleansed.groupBy(F.trunc("sls_order_dt", "month").alias("month"))
        .agg(F.sum("sls_sales").cast("bigint").alias("total_sales"),
             F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
             F.count(F.lit(1)).alias("lines"))
    )


def stream_monthly_sales(spark: SparkSession, landing: str, totals: str, checkpoint: str,
                         files_per_batch: int | None = None, every: str | None = None):
    """Fold arriving files into the monthly totals (catch up and stop, or run ``every``)."""
    cleansed = S.sales_proc(sales_stream(spark, landing, files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sums = monthly_totals(batch)
        if batch_id:
            earlier = batch.sparkSession.read.schema(MONTHLY_TOTALS).parquet(batch_folder(totals, batch_id - 1))
            sums = earlier.unionByName(sums).groupBy("month").agg(
                *[F.sum(c).alias(c) for c in ("total_sales", "total_quantity", "lines")])
        sums.coalesce(1).write.mode("overwrite").parquet(batch_folder(totals, batch_id))

    return start_stream(cleansed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), every)


def read_monthly_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The totals written by the latest committed micro-batch."""
    if not path_exists(spark, totals):
        return spark.createDataFrame([], MONTHLY_TOTALS)
    latest = (
        spark.read.parquet(totals).select(F.max("batch").alias("b")).first()["b"]
    )
    return spark.read.parquet(batch_folder(totals, latest)).select(
        "month", "total_sales", "total_quantity", "lines")
