"""Layer loads and end-to-end refreshes of the warehouse.

* ``load_bronze`` lands the six extracts (typed or raw) as bronze tables.
* ``load_silver`` rebuilds the six silver tables of a profile from bronze.
* ``load_gold`` publishes the gold model of a profile.  The proc views are
  computed once per publication, so their surrogate keys stay as published; the
  kpi views follow the latest kpi silver whenever they are read; the star
  tables are clustered by their lookup keys.
* ``refresh_warehouse`` runs the three in order and resumes an interrupted
  refresh from the first layer it had not yet published.

Every layer writes into a staged run and publishes all of its tables at once
(:class:`strata.sources.warehouse.Warehouse`), so readers never see half a
layer and a failure leaves the previous layer readable.  Each table written
is recorded in the audit table with its row count and wall-clock timing; a
failure, also of a table's check, is recorded with the engine's error class and
message, and the error is raised again.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.operators.checks import require_primary_key
from strata.plans import reports as R
from strata.plans.gold import KpiGold, LastingKeys, ProcGold, StarGold
from strata.plans.inspect import star_lines_by_key
from strata.sources.csv_extracts import read_raw_extract, read_typed_extract
from strata.sources.schemas import SOURCE_TABLES
from strata.sources.extracts import read_extracts, read_raw_extracts
from strata.sources.workspace import file_states, new_work_dir, path_exists, with_settings
from strata.sources.warehouse import LAYERS, Warehouse, error_state, new_run_id

PROFILES = ("proc", "star", "kpi")

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
LAYER_COUNT_SCHEMA = StructType([StructField("layer", StringType()), StructField("table_name", StringType()),
                                 StructField("row_count", LongType())])

# Bronze columns that spot lookups search for a value.
LOOKUP_COLUMNS = {"crm_cust_info": ["cst_firstname"], "crm_prd_info": ["prd_key", "prd_nm"],
                  "crm_sales_details": ["sls_ord_num"]}

# Of source files read by one task of a bronze load, which sorts their rows in memory; they may be compressed.
SORTED_BYTES = 32 << 20

# Gold objects per profile: (name, kind, clustering keys of stored tables).
GOLD_OBJECTS = {
    "proc": [("dim_customers", "VIEW", None), ("dim_products", "VIEW", None), ("fact_sales", "VIEW", None)],
    "star": [("dim_customers", "TABLE", ["customer_id"]),
             ("dim_products", "TABLE", ["product_sls_key", "product_id"]),
             ("dim_date", "TABLE", ["date_value"]),
             ("fact_sales", "TABLE", ["customer_key", "product_key", "order_date_key"])],
    "kpi": [("dim_customers", "VIEW", None), ("dim_products", "VIEW", None), ("fact_sales", "VIEW", None),
            ("fact_sales_monthly", "VIEW", None), ("top_customers", "VIEW", None),
            ("sales_by_country", "VIEW", None)],
}


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def audit_row(run_id, layer, table, status, rows, started, ended, exc=None) -> dict:
    return {
        "run_id": run_id, "layer": layer, "table_name": table, "status": status,
        "row_count": rows, "started_at": started, "ended_at": ended,
        "duration_ms": int(round((ended - started).total_seconds() * 1000)),
        "error_state": None if exc is None else error_state(exc),
        "error_message": None if exc is None else str(exc),
    }


def _write_layer(wh: Warehouse, layer: str, tables: dict[str, Callable[[], DataFrame]],
                 profile: str, refresh_id: str | None, attempt_id: str | None,
                 source_run: str | None = None,
                 clustering: dict[str, list[str] | None] | None = None,
                 views: dict[str, Callable[[], DataFrame]] | None = None,
                 stored_views: bool = False,
                 checks: dict[str, Callable[[DataFrame], None]] | None = None,
                 kept: list[dict] | None = None,
                 keys: str | None = None,
                 parallel: int = 8) -> list[tuple[str, int]]:
    """Write ``tables`` to a staged run, audit each, then publish them with ``views``.

    The tables of a layer are independent, so up to ``parallel`` of them are
    written as concurrent Spark jobs; small tables then share the cluster
    instead of leaving it idle.  Publication waits for all of them.  ``checks``
    get a table as written and raise an error to stop the load.  ``kept`` are
    objects of earlier runs that stay published beside the new ones.  ``keys``
    is noted as the place of their lasting surrogate keys.
    """
    run_id = new_run_id()
    audit_id = attempt_id or run_id
    clustering, checks = clustering or {}, checks or {}

    def run(name: str, keep: bool, build: Callable[[], DataFrame]) -> tuple[dict, int | None, Exception | None]:
        started = now()
        try:
            if keep:
                n = wh.write_table(layer, run_id, name, build(), clustering.get(name), LOOKUP_COLUMNS.get(name) if layer == "bronze" else None)
                if name in checks:
                    checks[name](wh.spark.read.parquet(wh.run_path(layer, run_id, name)))
            else:
                n = build().count()
        except Exception as exc:
            return audit_row(audit_id, layer, name, "failed", None, started, now(), exc), None, exc
        return audit_row(audit_id, layer, name, "ok", n, started, now()), n, None

    work = [(n, "TABLE", True, b) for n, b in tables.items()]
    work += [(n, "VIEW", stored_views, b) for n, b in (views or {}).items()]
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(work)))) as pool:
        results = list(pool.map(lambda w: run(w[0], w[2], w[3]), work))
    wh.audit([r[0] for r in results])
    for (name, *_), (_, _, exc) in zip(work, results):
        if exc is not None:
            exc.add_note(f"while loading {layer}.{name}")
            raise exc
    objects = [{"name": w[0], "kind": w[1], "stored": w[2], "row_count": r[1]} | ({"keys": keys} if keys else {})
               for w, r in zip(work, results)]
    wh.publish(layer, run_id, objects + (kept or []), profile, refresh_id, source_run)
    return [(w[0], r[1]) for w, r in zip(work, results)]


def load_bronze(spark: SparkSession, wh: Warehouse, source_dir: str | None, raw: bool = False,
                profile: str = "proc", refresh_id: str | None = None, attempt_id: str | None = None,
                paths: dict[str, str] | None = None,
                reader: Callable[[SparkSession, str, str], DataFrame] | None = None) -> list[tuple[str, int]]:
    """Land the six extracts ``{source_dir}/{table}.csv`` as bronze tables.

    ``raw`` keeps identifiers and sales numbers as decimals and dates and cost
    as text (star profile); otherwise values are typed and text is limited to
    50 characters.  A bad field fails the load, naming the table, and the
    previous bronze layer stays current.  ``paths`` names the files of single
    tables instead; the other tables then stay as they were last loaded.
    ``reader`` reads a table's file in another way, such as
    :func:`strata.sources.multiline_csv.read_multiline_extract`.
    """
    earlier = wh.current("bronze", profile) if paths else None
    kept = [{"run_id": earlier["run_id"]} | o for o in earlier["objects"] if o["name"] not in paths] if earlier else []
    paths = paths or {t: f"{source_dir.rstrip('/')}/{t}.csv" for t in SOURCE_TABLES}
    reader = reader or (read_raw_extract if raw else read_typed_extract)
    session = with_settings(spark, spark__sql__files__maxPartitionBytes=str(SORTED_BYTES))
    tables = {t: (lambda t=t: reader(session, paths[t], t)) for t in paths}
    return _write_layer(wh, "bronze", tables, profile, refresh_id, attempt_id, kept=kept)


def silver_tables(profile: str, bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six silver tables of ``profile`` built from bronze tables."""
    builder = {"proc": ProcGold.build_silver, "star": StarGold.build_silver, "kpi": KpiGold.build_silver}
    return builder[profile](bronze)


def load_silver(spark: SparkSession, wh: Warehouse, profile: str,
                bronze: dict[str, DataFrame] | None = None,
                refresh_id: str | None = None, attempt_id: str | None = None) -> list[tuple[str, int]]:
    """Rebuild the six silver tables of ``profile`` and publish them together.

    They are built from ``bronze`` or the latest bronze layer that a load for ``profile`` published.
    """
    source_run = None
    if bronze is None:
        source_run, bronze = wh.read_layer("bronze", profile)
    silver = silver_tables(profile, bronze)
    tables = {t: (lambda t=t: silver[t]) for t in SOURCE_TABLES}
    return _write_layer(wh, "silver", tables, profile, refresh_id, attempt_id, source_run)


def gold_model(profile: str, silver: dict[str, DataFrame]):
    return {"proc": ProcGold, "star": StarGold, "kpi": KpiGold}[profile](silver)


def gold_frames(profile: str, g) -> dict[str, DataFrame]:
    """The gold objects of ``profile`` as DataFrames over its gold model ``g``."""
    if profile == "proc":
        return {"dim_customers": g.dim_customers, "dim_products": g.dim_products, "fact_sales": g.fact_sales}
    if profile == "star":
        return {"dim_customers": g.dim_customers, "dim_products": g.dim_products,
                "dim_date": g.dim_date, "fact_sales": g.fact_sales}
    products = g.dim_products.drop("_start")
    return {"dim_customers": g.dim_customers, "dim_products": products, "fact_sales": g.fact_sales,
            "fact_sales_monthly": R.fact_sales_monthly(g.fact_sales),
            "top_customers": R.top_customers(g.fact_sales, g.dim_customers),
            "sales_by_country": R.sales_by_country(g.fact_sales, g.dim_customers)}


def keys_path(wh: Warehouse) -> str | None:
    """Where the surrogate keys of the current proc gold are stored, if they are lasting ones."""
    cur = wh.current("gold", "proc")
    return next((o["keys"] for o in cur["objects"] if "keys" in o), None) if cur else None


def load_gold(spark: SparkSession, wh: Warehouse, profile: str,
              refresh_id: str | None = None, attempt_id: str | None = None,
              lasting_keys: bool = False) -> list[tuple[str, int]]:
    """Publish the gold objects of ``profile`` over the latest silver layer of that profile.

    With ``lasting_keys`` (proc profile), customers and products keep the
    surrogate keys of earlier such loads, and new ones get unused keys.

    Views are published in place of earlier definitions, so a rerun succeeds;
    the star tables are written clustered by their lookup keys, and the date
    dimension's key must be non-NULL and unique before anything is published.
    """
    if lasting_keys and profile != "proc":
        raise ValueError("only the proc profile has lasting keys")
    source_run, silver = wh.read_layer("silver", profile)
    keys = (keys_path(wh) or f"{wh.root}/_keys") if lasting_keys else None
    if keys:
        model = ProcGold(silver, keys=LastingKeys(keys, len(wh.publications("gold")) + 1))
    else:
        model = gold_model(profile, silver)
    if profile == "kpi":
        model.store_fact()  # four views are counted over it
    frames = gold_frames(profile, model)
    spec = GOLD_OBJECTS[profile]
    tables = {n: (lambda n=n: frames[n]) for n, kind, _ in spec if kind == "TABLE"}
    views = {n: (lambda n=n: frames[n]) for n, kind, _ in spec if kind == "VIEW"}
    clustering = {n: keys for n, kind, keys in spec if kind == "TABLE"}
    checks = {"dim_date": lambda dates: require_primary_key(dates, ["date_key"], "gold.dim_date")}
    return _write_layer(wh, "gold", tables, profile, refresh_id, attempt_id, source_run, clustering, views,
                        stored_views=profile == "proc", checks=checks, keys=keys)


def read_object(wh: Warehouse, layer: str, name: str) -> DataFrame:
    """A current table or view; a view that is not stored is computed from its profile's latest silver."""
    cur = wh.current(layer)
    if cur is None:
        raise LookupError(f"nothing published in {layer}")
    for o in cur["objects"]:
        if o["name"] == name:
            if o["stored"]:
                return wh.read_table(layer, name)
            return gold_frames(cur["profile"], gold_model(cur["profile"], wh.read_layer("silver", cur["profile"])[1]))[name]
    raise LookupError(f"{layer}.{name} does not exist")


# --------------------------------------------------------------------------
# end-to-end refresh
# --------------------------------------------------------------------------

REFRESH_SCHEMA = StructType([StructField("refresh_id", StringType()), StructField("profile", StringType()),
                             StructField("status", StringType()), StructField("at", StringType()),
                             StructField("files", StringType())])


def _refresh_log(wh: Warehouse) -> list[dict]:
    if not path_exists(wh.spark, f"{wh.root}/_refreshes"):
        return []
    rows = wh.spark.read.schema(REFRESH_SCHEMA).json(f"{wh.root}/_refreshes").collect()
    return sorted((r.asDict() for r in rows), key=lambda r: r["at"])


def _log_refresh(wh: Warehouse, refresh_id: str, profile: str, status: str, files: str) -> None:
    row = (refresh_id, profile, status, dt.datetime.now(dt.timezone.utc).isoformat(), files)
    wh.spark.createDataFrame([row], REFRESH_SCHEMA).coalesce(1).write.mode("append").json(
        f"{wh.root}/_refreshes")


def unfinished_refresh(wh: Warehouse, profile: str, files: str) -> str | None:
    """The last refresh of ``profile`` if it did not complete and had the same source ``files``."""
    log = [r for r in _refresh_log(wh) if r["profile"] == profile]
    return log[-1]["refresh_id"] if log and log[-1]["status"] != "complete" and log[-1]["files"] == files else None


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str, profile: str,
                      resume: bool = True, stop_after: str | None = None,
                      lasting_keys: bool = False) -> tuple[str, list[tuple[str, str, int]]]:
    """Run bronze, silver and gold of ``profile`` in order; returns (refresh id, counts).

    A layer starts only after the previous one was published.  When the last
    refresh of the same profile stopped part way, the source files are still
    the same and ``resume`` is set, layers it already published are kept and
    not loaded again, so the restarted refresh ends with the same tables and
    counts as an uninterrupted one.  Changed files start a new refresh.
    Each start has its own ``run_id`` in the audit table; that of the first
    start is the refresh id.  ``stop_after`` ends the run after the named layer
    (a planned stop, as a scheduler's time window would impose).
    ``lasting_keys``: see :func:`load_gold`.
    """
    wh = Warehouse(spark, root)
    files = json.dumps({t: file_states(spark, f"{source_dir.rstrip('/')}/{t}.csv") for t in SOURCE_TABLES})
    attempt_id = new_run_id()
    refresh_id = unfinished_refresh(wh, profile, files) if resume else None
    if refresh_id is None:
        refresh_id = attempt_id
        _log_refresh(wh, refresh_id, profile, "started", files)
    ids = {"refresh_id": refresh_id, "attempt_id": attempt_id}
    loaders = {
        "bronze": lambda: load_bronze(spark, wh, source_dir, raw=(profile == "star"), profile=profile, **ids),
        "silver": lambda: load_silver(spark, wh, profile, **ids),
        "gold": lambda: load_gold(spark, wh, profile, lasting_keys=lasting_keys, **ids),
    }
    result: list[tuple[str, str, int]] = []
    for layer in LAYERS:
        done = [p for p in wh.publications(layer) if p["refresh_id"] == refresh_id]
        if done:
            counts = [(o["name"], o["row_count"]) for o in done[-1]["objects"]]
        else:
            counts = loaders[layer]()
        result += [(layer, name, n) for name, n in counts]
        if stop_after == layer and layer != LAYERS[-1]:
            return refresh_id, result
    _log_refresh(wh, refresh_id, profile, "complete", files)
    return refresh_id, result


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(n, int(c)) for n, c in counts], COUNT_SCHEMA)


def layer_counts_frame(spark: SparkSession, counts: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame([(layer, n, int(c)) for layer, n, c in counts], LAYER_COUNT_SCHEMA)


def table_inventory(wh: Warehouse) -> DataFrame:
    """Every current object of the three layers with its kind and current row count.

    Each object is counted as :func:`read_object` gives it, so the count is
    what a reader sees now.
    """
    parts = []
    for layer in LAYERS:
        for o in wh.objects(layer):
            df = read_object(wh, layer, o["name"])
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(o["name"]).alias("table_name"),
                F.lit(o["kind"]).alias("table_type"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# jobs over a folder of extracts used as bronze, each in a fresh warehouse
# --------------------------------------------------------------------------

def _fresh(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, purpose))


def _bronze(spark: SparkSession, folder: str, profile: str) -> dict[str, DataFrame]:
    """The given tables as bronze: raw (decimals and text) for the star profile, else typed."""
    return read_raw_extracts(spark, folder) if profile == "star" else read_extracts(spark, folder)


def _silver_job(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    wh = _fresh(spark, f"silver-{profile}")
    return counts_frame(spark, load_silver(spark, wh, profile, bronze=_bronze(spark, folder, profile)))


def _load_gold(spark: SparkSession, folder: str, profile: str) -> tuple[Warehouse, list[tuple[str, int]]]:
    wh = _fresh(spark, f"gold-{profile}")
    load_silver(spark, wh, profile, bronze=_bronze(spark, folder, profile))
    return wh, load_gold(spark, wh, profile)


def _gold_job(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    return counts_frame(spark, _load_gold(spark, folder, profile)[1])


def load_silver_proc(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the six proc silver tables; rows per table."""
    return _silver_job(spark, folder, "proc")


def load_silver_star(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the six star silver tables from raw bronze; rows per table."""
    return _silver_job(spark, folder, "star")


def load_silver_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the six kpi silver tables; rows per table."""
    return _silver_job(spark, folder, "kpi")


def load_gold_proc(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the proc gold views over freshly loaded silver; rows per view."""
    return _gold_job(spark, folder, "proc")


def load_gold_star(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise the clustered star gold tables over fresh silver; rows per table."""
    return _gold_job(spark, folder, "star")


def load_gold_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the kpi gold and report views over fresh silver; rows per view."""
    return _gold_job(spark, folder, "kpi")


def star_key_lookups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of one customer, one product and one order date, from the stored star fact."""
    wh, _ = _load_gold(spark, folder, "star")
    return star_lines_by_key(*(wh.read_table("gold", t) for t in ("fact_sales", "dim_customers", "dim_products", "dim_date")))


def register_views(wh: Warehouse, prefix: str = "") -> list[str]:
    """Expose every current object as a temporary view named ``{prefix}{layer}_{name}``.

    Registering again replaces earlier definitions; do so after each load.
    """
    names = []
    for layer in LAYERS:
        for o in wh.objects(layer):
            view = f"{prefix}{layer}_{o['name']}"
            read_object(wh, layer, o["name"]).createOrReplaceTempView(view)
            names.append(view)
    return names
