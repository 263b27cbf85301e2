"""Where jobs keep intermediate and published data.

Everything a job writes goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach and which
survives the loss of any one machine.  Only when no folder is configured and
the session runs in local mode is a private scratch folder created.

Work folders hold tables that a lazily evaluated result still reads, so they
stay until the application ends and are removed then.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Stored tables are read far more often than written, and some of them are larger than the extracts.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, configured on first use in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The folder is removed when the application ends.
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/strata/{purpose}-{uuid.uuid4().hex[:12]}"
    atexit.register(_remove_work_dir, spark, path)
    return path


def _remove_work_dir(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is None:  # the application has already been stopped
        return
    remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has made."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a work folder and read back.

    Cuts the lineage with a table that outlives any executor, fixes values
    that a recomputation could change, and gives the planner a real size.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def with_settings(spark: SparkSession, **settings: str) -> SparkSession:
    """A session with the settings of ``spark`` but for the given ones, whose dots are written as ``__``."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | {k.replace("__", "."): v for k, v in settings.items()}).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def planned_bytes(df: DataFrame) -> int:
    """The planner's estimate of ``df``'s size; good for a projection of stored rows, too high after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of ``path`` or, for a folder, of each file in it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in fs.listStatus(p))
