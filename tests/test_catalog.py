"""Objects published under lasting names, as another session reads them."""

from __future__ import annotations

from strata.plans import catalog
from strata.plans import loads as L
from strata.sources.extracts import read_extracts
from strata.sources.warehouse import Warehouse


def publish(spark, wh, folder, profile):
    bronze = {t: (lambda df=df: df) for t, df in read_extracts(spark, folder).items()}
    L._write_layer(wh, "bronze", bronze, profile, None, None)
    L.load_silver(spark, wh, profile)
    L.load_gold(spark, wh, profile)
    return catalog.publish_catalog(wh)


def test_columns_of_a_gold_object(spark, odd_dir, scratch):
    wh = Warehouse(spark, scratch)
    publish(spark, wh, odd_dir, "proc")
    products = L.read_object(wh, "gold", "dim_products")
    got = {r.column_name: r for r in catalog.object_columns(wh, "gold", "dim_products").collect()}
    assert list(got) == products.columns
    assert got["category"].null_count == products.where("category IS NULL").count()
