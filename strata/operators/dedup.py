"""Duplicate handling: latest row per key and exact duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], by: str, tie_break: list[str] | None = None) -> DataFrame:
    """Keep one row per key: the one with the latest ``by``, NULL counting as latest.

    Rows tied on ``by`` are ordered by ``tie_break`` (any one survives when
    none is given).  ``row_number() == 1`` plans as a window group limit that
    already keeps one row per key on the map side, so a hot key is reduced
    before the shuffle.
    """
    order: list[Column] = [F.col(by).desc_nulls_first()]
    order += [F.col(c).asc_nulls_last() for c in (tie_break or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows equal in every column appear once (a partial, map-side aggregate)."""
    return df.distinct()
