"""The warehouse's objects in the session catalog, for queries by name.

``publish_catalog`` names every current object ``{layer}.{table}``, such as
``gold.fact_sales``.  The names are views over the stored files, kept in the
catalog that the cluster configures: with a shared metastore every later
application finds them, otherwise every session of the same application.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.checks import column_profile
from strata.plans.loads import read_object
from strata.sources.warehouse import LAYERS, StoredFiles, Warehouse, new_run_id


def publish_catalog(wh: Warehouse) -> list[tuple[str, str]]:
    """Name every current object in the catalog; returns (layer, table) pairs.

    Each definition is replaced in one step, so readers see the earlier or the
    new one.  An object that is computed when read is stored as it is now.
    """
    names = []
    for layer in LAYERS:
        wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{wh.root}/_catalog/{layer}'")
        files = wh.stored_files(layer)
        for o in wh.objects(layer):
            name = o["name"]
            if name not in files:
                run_id = new_run_id()
                wh.write_table(layer, run_id, name, read_object(wh, layer, name))
                files[name] = StoredFiles([wh.run_path(layer, run_id, name)], [])
            wh.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {files[name].sql()}")
            names.append((layer, name))
    return names


def describe_catalog(spark: SparkSession, names: list[tuple[str, str]]) -> DataFrame:
    """One row per column of the named objects, as ``spark`` finds them, with the object's row count."""
    parts = []
    for layer, name in names:
        table = spark.table(f"{layer}.{name}")
        columns = F.array(*(
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("ordinal_position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(table.schema.fields, 1)))
        parts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline(columns), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def object_columns(wh: Warehouse, layer: str, name: str) -> DataFrame:
    """Type, NULL count and longest text of each column of a current object of any layer."""
    return column_profile(read_object(wh, layer, name))
