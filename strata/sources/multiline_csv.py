"""Reading CSV files whose quoted text holds line breaks, by many tasks.

A line break inside quotes belongs to the value, so where a record begins
depends on all quotes before it.  The file is read by lines, in byte ranges.  A
first pass counts the quotes of each range; whether their number before a range is
odd tells if the range begins inside a value.  With that, every range puts its own
lines together to records, and the few records that cross a border are joined
from their pieces.  Spark's CSV parser then reads the records.

The same rules hold as for :mod:`strata.sources.csv_extracts`; text in quotes is
kept exactly, both kinds of line break included.  Text without quotes must not
hold any quote.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.csv_extracts import NULL_MARKER
from strata.sources.schemas import TYPED

_RECORDS = pa.schema({"record": pa.string(), "file": pa.string(), "start": pa.int64(), "place": pa.int32(),
                      "piece": pa.string(), "closes": pa.int32()})
_OPTIONS = {"mode": "FAILFAST", "nullValue": NULL_MARKER, "escape": '"', "dateFormat": "yyyy-MM-dd", "multiLine": "true"}


def _session_with_fixed_ranges(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` whose byte ranges stay the same when executors come or go."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    if session.conf.get("spark.sql.files.minPartitionNum", None) is None:
        session.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return session


def _ranges_inside_quotes(lines: DataFrame) -> dict[tuple[str, int], bool]:
    """For every byte range whether it begins inside a quoted value; one number per range comes to the driver."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).collect()
    inside, file, odd = {}, None, False
    for r in sorted(counts, key=lambda r: (r["file"], r["start"])):
        if r["file"] != file:
            if odd:
                break
            file = r["file"]
        inside[file, r["start"]] = odd
        odd ^= r["quotes"] % 2 == 1
    if odd:
        raise ValueError(f"{file}: a quote is never closed")
    return inside


def _assemble(inside: dict[tuple[str, int], bool]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(at: tuple[str, int], **columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        columns |= {"file": [at[0]] * n, "start": [at[1]] * n}
        return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                for f in _RECORDS], _RECORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, pending, odd, head, header = None, [], False, False, False

        def rest() -> Iterator[pa.RecordBatch]:
            if pending:
                if header:
                    raise ValueError(f"{at[0]}: the header row does not end")
                yield rows(at, place=[0 if head else 1], piece=["\n".join(pending)], closes=[0])

        for batch in batches:
            starts, files = batch["start"].to_numpy(), batch["file"].dictionary_encode().indices.to_numpy()
            cuts = np.flatnonzero(np.diff(starts) | np.diff(files)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(starts)]):
                if begin == end:
                    continue
                here = batch["file"][begin].as_py(), int(starts[begin])
                if here != at:
                    yield from rest()
                    at, pending = here, []
                    odd = head = inside[at]  # a range that the first pass did not see stops the job
                    header = at[1] == 0
                values = batch["value"].slice(begin, end - begin)
                quotes = np.cumsum(pc.count_substring(values, '"').to_numpy()) + odd
                values, done, last = values.to_pylist(), [], 0
                for stop in (np.flatnonzero(quotes % 2 == 0) + 1).tolist():
                    lines = pending + values[last:stop]
                    done.append((lines[0] if len(lines) == 1 else "\n".join(lines)).removesuffix("\r"))
                    pending, last = [], stop
                pending, odd = pending + values[last:], bool(quotes[-1] % 2)
                if done and header:
                    done, header = done[1:], False
                elif done and head:
                    yield rows(at, place=[0], piece=done[:1], closes=[1])
                    done, head = done[1:], False
                yield rows(at, record=[record for record in done if record])
        yield from rest()
    return run


def read_multiline_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A comma-separated file (or folder of files) with line breaks in quoted text, read by position.

    A quote that is never closed raises an error at once; a field that does not
    parse, or a wrong number of fields, fails the job that uses the rows.
    """
    session = _session_with_fixed_ranges(spark)
    lines = session.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    inside = _ranges_inside_quotes(lines)
    found = lines.mapInArrow(_assemble(inside), "record string, file string, start long, place int, piece string, closes int")
    records = found.where("record IS NOT NULL").select("record")
    if any(inside.values()):
        before = Window.partitionBy("file").orderBy("start", "place").rowsBetween(Window.unboundedPreceding, -1)
        pieces = found.where("piece IS NOT NULL").withColumn("nth", F.coalesce(F.sum("closes").over(before), F.lit(0)))
        joined = pieces.groupBy("file", "nth").agg(F.sort_array(F.collect_list(F.struct("start", "place", "piece"))).alias("all"))
        records = records.unionByName(joined.select(F.array_join("all.piece", "\n").alias("record")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return records.select(F.inline(F.array(F.from_csv("record", F.lit(fields), _OPTIONS))))


def read_multiline_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A typed extract whose text may hold line breaks and has no length limit."""
    return read_multiline_csv(spark, path, TYPED[table])
