"""Table-level cleansing operators on made-up rows."""

from __future__ import annotations

import datetime as dt

from strata.functions import cleanse as C
from strata.operators import cleansing as O


def test_operators(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame(
        [(" a ", "NASCU-1", "m", None, -5, 20240505, "12", dt.date(2030, 1, 1)),
         ("\tb", "CU-2", "x", " ", None, 0, " ", None)],
        "s string, cid string, code string, txt string, amt int, d int, cost string, bd date")
    r = O.trim_columns(df, ["s"]).collect()
    assert [x.s for x in r] == ["a", "\tb"]
    r = O.conform_key(df, "cid", prefix="NAS", remove="-", name="k").collect()
    assert [x.k for x in r] == ["CU1", "CU2"]
    r = O.decode_values(df, "code", {"M": "Male"}).collect()
    assert [x.code for x in r] == ["Male", "Unknown"]
    r = O.decode_values(df, "code", {"M": "Male"}, default=None).collect()
    assert [x.code for x in r] == ["Male", "x"]
    r = O.fill_defaults(df, {"txt": "Unknown", "amt": 0}).collect()
    assert [(x.txt, x.amt) for x in r] == [("Unknown", -5), ("Unknown", 0)]
    r = O.absolute_measures(df, ["amt"], {"amt": 0}).collect()
    assert [x.amt for x in r] == [5, 0]
    r = O.parse_int_dates(df, ["d"]).collect()
    assert [x.d for x in r] == [dt.date(2024, 5, 5), None]
    r = O.cast_columns(df, {"cost": "money"}).collect()
    assert [str(x.cost) if x.cost is not None else None for x in r] == ["12.00", None]
    r = O.null_future_dates(df, "bd", "2025-03-02").collect()
    assert [x.bd for x in r] == [None, None]
    r = O.drop_null_keys(df, ["amt"]).collect()
    assert len(r) == 1
    r = O.resolve_attribute(df.selectExpr("'Unknown' AS a", "txt AS b"), ["a", "b"], "g").collect()
    assert [x.g for x in r] == ["Unknown", " "]
    r = O.segment_by_threshold(df, "amt", [(0, "pos")], "neg", "seg").collect()
    assert [x.seg for x in r] == ["neg", "neg"]
    r = O.split_product_key(df.selectExpr("'AA-BB-CC-DD' AS k"), "k", how="delimited").first()
    assert (r.category_id, r.prd_sls_key) == ("AA_BB", "CC-DD-")
    assert C.UNKNOWN == "Unknown"


def test_register_views(spark, small_dir, scratch):
    from strata.plans import loads as L
    from strata.sources.extracts import read_extracts
    from strata.sources.warehouse import Warehouse
    wh = Warehouse(spark, scratch)
    L.load_silver(spark, wh, "proc", bronze=read_extracts(spark, small_dir))
    L.load_gold(spark, wh, "proc")
    names = L.register_views(wh, prefix="t_")
    assert "t_gold_fact_sales" in names and "t_silver_crm_sales_details" in names
    assert spark.sql("SELECT count(*) FROM t_gold_dim_products").first()[0] > 0
