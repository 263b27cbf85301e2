"""Tables that grow by named increments, each added at most once.

An increment is written to a folder of its own and counts from the moment one
record in the table's log names it.  So a write that fails leaves nothing
behind that a reader would see, and adding the same increment again changes
nothing.  Of two writers that add an increment of one name at once, the first
in the log wins; the other's rows are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.workspace import path_exists

_LOG = "name string, folder string, added_at string"


class IncrementalTable:
    """The increments under the folder ``path``, all with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def folders(self) -> dict[str, str]:
        """Folder of each increment by name, in the order they were added."""
        if not path_exists(self.spark, f"{self.path}/log"):
            return {}
        log = self.spark.read.schema(_LOG).json(f"{self.path}/log").collect()
        folders: dict[str, str] = {}
        for r in sorted(log, key=lambda r: (r["added_at"], r["folder"])):
            folders.setdefault(r["name"], r["folder"])
        return folders

    def add(self, name: str, rows: DataFrame) -> bool:
        """Add ``rows`` unless there is an increment of that ``name``; whether they were added."""
        if name in self.folders():
            return False
        folder = f"rows/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(f"{self.path}/{folder}")
        record = (name, folder, dt.datetime.now(dt.timezone.utc).isoformat())
        self.spark.createDataFrame([record], _LOG).coalesce(1).write.mode("append").json(f"{self.path}/log")
        return self.folders()[name] == folder

    def read(self, name: str | None = None) -> DataFrame:
        """All rows, or those of one increment."""
        folders = self.folders()
        chosen = list(folders.values()) if name is None else [folders[name]]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in chosen])
