"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """``columns`` of ``{folder}/{table}.parquet`` (all of them by default)."""
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*(columns or ["*"]))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores put before it until no column of ``df`` has the name."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        free.append(name)
    return free


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone; NULL stays NULL.

    ``lower`` does the same to ASCII text, and faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def utf8_batches(column) -> list[bytes]:
    """An Arrow string column as UTF-8 byte strings; NULL becomes the empty text."""
    return [v or b"" for v in column.cast("binary").to_pylist()]


def slices(batch: pa.RecordBatch, text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in order, cut so that the ``text`` column of a part holds about ``most`` bytes.

    A longer text is a part of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch[text].cast("binary")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)
