"""Spot lookups and ordered previews of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, column: str, value, limit: int | None = None) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches.

    The value is cast to the column's type, so the comparison reaches the
    Parquet scan as a pushed-down filter.
    """
    target = df.schema[column].dataType
    result = df.where(F.col(column) == F.lit(value).cast(target))
    return result.limit(limit) if limit else result


def preview(df: DataFrame, n: int = 20, order: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (column names ascend, NULLs last).

    An ordered preview plans as a per-partition top-n and a merge, so it
    never sorts the whole table.
    """
    if not order:
        return df.limit(n)
    cols = [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order]
    return df.orderBy(*cols).limit(n)
