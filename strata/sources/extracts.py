"""Reading the six source extracts.

Extracts delivered as Parquet are read with their declared schema, columns
bound by position, so a renamed column in a delivery cannot silently shift
data.  Only the columns a job uses reach the scan: every job selects, and
Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import RAW, SOURCE_TABLES, TYPED


def read_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One typed extract from ``{folder}/{table}.parquet``."""
    schema = TYPED[table]
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"{table}: expected {len(schema.fields)} columns, found {len(df.columns)}")
    return df.select(*[
        F.col(f"`{src}`").cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, schema.fields)
    ])


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six typed extracts, keyed by table name (lazily planned)."""
    return {t: read_extract(spark, folder, t) for t in SOURCE_TABLES}


def _raw_value(c: Column, target) -> Column:
    # Typed dates and integers rendered as the text a CSV extract holds.
    if target.typeName() == "string":
        return c.cast("string")
    return c.cast(target)


def as_raw(table: str, df: DataFrame) -> DataFrame:
    """Re-type a typed extract to the raw bronze form (decimals and text)."""
    schema = RAW[table]
    return df.select(*[
        _raw_value(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields
    ])


def read_raw_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six extracts in the raw bronze form used by the star profile."""
    return {t: as_raw(t, read_extract(spark, folder, t)) for t in SOURCE_TABLES}
