"""A three-layer warehouse (bronze, silver, gold) stored under one root folder.

Layout under ``root``::

    {layer}/runs/{run_id}/{table}/   Parquet files of one load of a layer
    {layer}/_published/              publication log: one JSON line per publish
    _published/                      the same for updates of all layers at once
    _audit/                          audit rows, appended per table written

A layer load writes all of its tables into a fresh run folder and only then
appends one publication record naming that run.  Readers resolve the latest
publication, so they see either the previous complete layer or the new one,
never a mix, and a failed load leaves the previous layer untouched.  Both
logs are written with Spark and only ever appended, so they work on any
shared file system and survive the loss of any executor.

A table that an update changed is read from the files of several runs, less the
files whose rows were written anew.

A publication names the run of the layer below that it was built from, so
profiles can share a root.  Views are recorded by name and kind; how their rows
are found is told in :mod:`strata.plans.loads`.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from strata.operators.keys import TIES
from strata.sources.workspace import COMPRESSION, path_exists, planned_bytes

LAYERS = ("bronze", "silver", "gold")

AUDIT_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("layer", StringType()),
    StructField("table_name", StringType()),
    StructField("status", StringType()),
    StructField("row_count", LongType()),
    StructField("started_at", TimestampType()),
    StructField("ended_at", TimestampType()),
    StructField("duration_ms", LongType()),
    StructField("error_state", StringType()),
    StructField("error_message", StringType()),
])

PUBLICATION_SCHEMA = StructType([
    StructField("layer", StringType()),
    StructField("run_id", StringType()),
    StructField("refresh_id", StringType()),
    StructField("profile", StringType()),
    StructField("published_at", StringType()),
    StructField("objects", StringType()),
    StructField("source_run", StringType()),
])

CELLS_PER_KEY = 5  # at least, in tables clustered by several lookup keys
FILE_BYTES = 32 << 20  # of a file in such a table, about; one task sorts its rows in memory
KEY_SAMPLE_ROWS = 10_000
PAGE_ROWS = 2_000  # the least a lookup reads of a table with Bloom filters


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def error_state(exc: BaseException) -> str:
    """The engine's error class or SQL state of an exception, else its type name."""
    for attr in ("getCondition", "getErrorClass", "getSqlState"):
        fn = getattr(exc, attr, None)
        if callable(fn):
            try:
                value = fn()
            except Exception:
                value = None
            if value:
                return str(value)
    return type(exc).__name__


def grid_place(df: DataFrame, keys: list[str], files: int) -> Column:
    """A row's place on a path through a grid whose axes are ``keys``.

    Each key's values are cut into cells of about equal row counts, as found on
    a random sample of ``KEY_SAMPLE_ROWS`` rows, so that the grid has about one
    cell a file.  The path turns back at each edge: neighbouring places, which
    may share a file, differ by one step along one key.  The sample only shapes
    the layout, never the content.
    """
    cells = int(files ** (1 / len(keys)) + 1e-9)
    sample = df.select(*keys).orderBy(F.rand(29)).limit(KEY_SAMPLE_ROWS).collect()
    place = F.lit(0)
    for key in keys:
        values = sorted(r[key] for r in sample if r[key] is not None)
        bounds = sorted({values[len(values) * c // cells] for c in range(1, cells)} if values else set())
        cell = F.lit(0)
        for b in bounds:
            cell = cell + F.coalesce((F.col(key) >= F.lit(b)).cast("int"), F.lit(0))
        place = place * cells + F.when(place % 2 == 0, cell).otherwise(cells - 1 - cell)
    return place


def clustered(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` laid out by ``keys``, on a grid when there are several.

    A hash of the row splits hot keys.  Places are worked out on both sides of the
    shuffle, so that it carries nothing but the table.
    """
    files = []
    if len(keys) == 1:
        place = F.col(keys[0])
    else:
        files = [max(CELLS_PER_KEY ** len(keys), math.ceil(planned_bytes(df) / FILE_BYTES))]
        place = grid_place(df, keys, *files)
    split = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(TIES))
    return (df.repartitionByRange(*files, place.asc_nulls_last(), split.asc())
            .withColumn("_place", place).sortWithinPartitions("_place", *keys).drop("_place"))


@dataclass
class StoredFiles:
    """The files in ``folders`` but those named in ``replaced``."""

    folders: list[str]
    replaced: list[str]

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(*self.folders)
        return rows.where(~F.col("_metadata.file_name").isin(self.replaced)) if self.replaced else rows

    def sql(self) -> str:
        """A query that reads them, for views."""
        names = ", ".join(f"'{f}'" for f in self.replaced)
        kept = f" WHERE _metadata.file_name NOT IN ({names})" if names else ""
        return " UNION ALL ".join(f"SELECT * FROM parquet.`{f}`{kept}" for f in self.folders)


class Warehouse:
    """Tables and views of the three layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths --------------------------------------------------------------

    def run_path(self, layer: str, run_id: str, table: str) -> str:
        return f"{self.root}/{layer}/runs/{run_id}/{table}"

    def _published_path(self, layer: str) -> str:
        return f"{self.root}/{layer}/_published"

    def _audit_path(self) -> str:
        return f"{self.root}/_audit"

    # ---- writing --------------------------------------------------------------

    def write_table(self, layer: str, run_id: str, table: str, df: DataFrame,
                    cluster_by: list[str] | None = None, find_by: list[str] | None = None) -> int:
        """Write ``df`` as ``table`` of a staged run; returns the rows written.

        The row count is observed during the write, so the data is read once.
        ``cluster_by`` lays the files out by lookup keys, on a grid when
        there are several, so Parquet min/max statistics let a lookup by any
        of them skip most files (:func:`clustered`).  A grid has
        as many files as the rows need, which should be stored ones, so that
        their size is known; with one key, small ranges are merged while writing.

        ``find_by`` columns get Bloom filters, so a lookup skips the files that lack
        its value, wherever rows lie.  Each task sorts its own rows by the first of
        them, so of the other files a lookup by it reads single pages.
        """
        out = clustered(df, cluster_by) if cluster_by else df
        # Observed above the range exchange: its sampling pass must not count rows.
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        if find_by:
            out = out.sortWithinPartitions(*find_by)
        filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in find_by or []}
        pages = {"parquet.page.row.count.limit": PAGE_ROWS, "parquet.bloom.filter.adaptive.enabled": "true"} if find_by else {}
        out.write.mode("errorifexists").options(**filters, **pages).parquet(
            self.run_path(layer, run_id, table), compression=COMPRESSION)
        return int(obs.get["rows"])

    def audit(self, rows: list[dict]) -> None:
        """Append audit rows (dicts with the audit columns)."""
        if not rows:
            return
        records = [tuple(r.get(f.name) for f in AUDIT_SCHEMA.fields) for r in rows]
        self.spark.createDataFrame(records, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self._audit_path())

    def audit_log(self) -> DataFrame:
        if not path_exists(self.spark, self._audit_path()):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self._audit_path())

    def publish(self, layer: str, run_id: str, objects: list[dict], profile: str,
                refresh_id: str | None = None, source_run: str | None = None) -> None:
        """Make a staged run the current content of ``layer`` in one append.

        ``objects`` are dicts with ``name``, ``kind`` (``TABLE`` or ``VIEW``),
        ``stored`` (whether its rows are held), ``row_count`` and, for a table
        kept from an earlier run, that ``run_id``.
        """
        self._log(self._published_path(layer), [(layer, run_id, refresh_id, profile, objects, source_run)])

    def publish_all(self, run_id: str, objects: dict[str, list[dict]], profile: str) -> None:
        """Make ``objects`` the current content of their layers, of all of them in one append."""
        below = dict(zip(LAYERS[1:], LAYERS))
        self._log(f"{self.root}/_published", [
            (layer, run_id, None, profile, found, run_id if layer in below else None) for layer, found in objects.items()])

    def _log(self, path: str, publications: list[tuple]) -> None:
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        records = [(*p[:4], now, json.dumps(p[4]), p[5]) for p in publications]
        self.spark.createDataFrame(records, PUBLICATION_SCHEMA).coalesce(1).write.mode("append").json(path)

    # ---- reading --------------------------------------------------------------

    def publications(self, layer: str) -> list[dict]:
        """All publications of ``layer``, oldest first (one small row each)."""
        logs = [p for p in (self._published_path(layer), f"{self.root}/_published") if path_exists(self.spark, p)]
        if not logs:
            return []
        rows = self.spark.read.schema(PUBLICATION_SCHEMA).json(logs).collect()
        out = [r.asDict() for r in rows if r["layer"] == layer]
        for r in out:
            r["objects"] = json.loads(r["objects"])
        return sorted(out, key=lambda r: (r["published_at"], r["run_id"]))

    def current(self, layer: str, profile: str | None = None) -> dict | None:
        """The latest publication of ``layer`` (by ``profile``, if given)."""
        pubs = [p for p in self.publications(layer) if profile in (None, p["profile"])]
        return pubs[-1] if pubs else None

    def objects(self, layer: str) -> list[dict]:
        cur = self.current(layer)
        return [] if cur is None else cur["objects"]

    def stored_files(self, layer: str, profile: str | None = None) -> dict[str, StoredFiles]:
        """The files of each stored object of the latest publication of ``layer``."""
        cur = self.current(layer, profile)
        if cur is None:
            raise LookupError(f"nothing published in {layer}")
        return {o["name"]: self.files_of(layer, cur, o) for o in cur["objects"] if o["stored"]}

    def files_of(self, layer: str, publication: dict, o: dict) -> StoredFiles:
        parts = o.get("parts") or [o.get("run_id", publication["run_id"])]
        return StoredFiles([self.run_path(layer, run, o["name"]) for run in parts], o.get("replaced", []))

    def read_table(self, layer: str, table: str) -> DataFrame:
        """A stored table of the current publication of ``layer``."""
        files = self.stored_files(layer)
        if table not in files:
            raise LookupError(f"{layer}.{table} is not stored")
        return files[table].read(self.spark)

    def read_layer(self, layer: str, profile: str | None = None) -> tuple[str, dict[str, DataFrame]]:
        """Run id and stored tables of the latest publication of ``layer`` (by ``profile``, if given)."""
        cur = self.current(layer, profile)
        if cur is None:
            raise LookupError(f"nothing published in {layer}")
        return cur["run_id"], {o["name"]: self.files_of(layer, cur, o).read(self.spark)
                               for o in cur["objects"] if o["kind"] == "TABLE"}
