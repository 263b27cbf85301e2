"""Streams and merges: same result as the batch cleansing, replay-safe, restartable."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.plans import silver as S
from strata.sources.extracts import read_extract
from strata.streaming import merges as M
from strata.streaming import sales as ST
from compare import duck, normalized, spark_rows


def _split(df, n, seed):
    b = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(n))
    return [df.where(b == i) for i in range(n)]


def _land(spark, sales, landing, parts):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)


def test_sales_stream_restarts_without_loss_or_duplicates(spark, odd_dir, scratch):
    sales = read_extract(spark, odd_dir, "crm_sales_details")
    parts = _split(sales, 4, 1)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/ckpt"
    _land(spark, sales, landing, parts[:2])
    ST.stream_sales_to_silver(spark, landing, table, ckpt, files_per_batch=1)
    first = spark.read.parquet(table).count()
    ST.stream_sales_to_silver(spark, landing, table, ckpt)
    assert spark.read.parquet(table).count() == first
    _land(spark, sales, landing, parts[2:])
    ST.stream_sales_to_silver(spark, landing, table, ckpt, files_per_batch=1)
    expected = spark_rows(S.silver_sales_proc(spark, odd_dir))
    assert normalized(spark_rows(spark.read.parquet(table))) == normalized(expected)


def test_monthly_totals_count_late_lines_once(spark, odd_dir, scratch):
    sales = read_extract(spark, odd_dir, "crm_sales_details")
    # Newest months first, so older lines arrive late.
    parts = [sales.where(F.col("sls_order_dt") >= 20220101), sales.where(F.col("sls_order_dt") < 20220101),
             sales.where(F.col("sls_order_dt").isNull())]
    landing, totals, ckpt = f"{scratch}/landing", f"{scratch}/totals", f"{scratch}/ckpt"
    _land(spark, sales, landing, parts[:1])
    ST.stream_monthly_sales(spark, landing, totals, ckpt)
    _land(spark, sales, landing, parts[1:])
    ST.stream_monthly_sales(spark, landing, totals, ckpt, files_per_batch=1)
    ST.stream_monthly_sales(spark, landing, totals, ckpt)
    expected = spark_rows(S.silver_sales_proc(spark, odd_dir).groupBy(F.trunc("sls_order_dt", "month")).agg(
        F.sum("sls_sales"), F.sum("sls_quantity"), F.count("*")))
    assert normalized(spark_rows(ST.read_monthly_totals(spark, totals))) == normalized(expected)


def _candidates(odd_dir):
    """Per customer id, the cleansed records tied at the winning date."""
    rows = duck(odd_dir).execute(f"""
        WITH c AS (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
        w AS (SELECT cst_id, bool_or(cst_create_date IS NULL) AS has_null, max(cst_create_date) AS latest
              FROM c GROUP BY cst_id)
        SELECT c.cst_id, c.cst_key, trim(c.cst_firstname), trim(c.cst_lastname),
          CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END,
          CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END,
          c.cst_create_date
        FROM c JOIN w USING (cst_id)
        WHERE (w.has_null AND c.cst_create_date IS NULL) OR (NOT w.has_null AND c.cst_create_date = w.latest)
    """).fetchall()
    out = {}
    for r in rows:
        out.setdefault(r[0], set()).add(tuple(normalized([r])[0]))
    return out


def test_customer_upsert_equals_latest_per_id(spark, odd_dir, scratch):
    cust = read_extract(spark, odd_dir, "crm_cust_info")
    candidates = _candidates(odd_dir)
    for seed, n in ((1, 3), (2, 5)):
        table = f"{scratch}/customers-{seed}"
        batches = _split(cust, n, seed)
        for b in batches:
            M.upsert_customers(spark, table, b)
        before = normalized(spark_rows(M.read_customers(spark, table)))
        M.upsert_customers(spark, table, batches[0])
        after = spark_rows(M.read_customers(spark, table))
        assert normalized(after) == before
        assert len(after) == len(candidates)
        for r in after:
            assert tuple(normalized([r])[0]) in candidates[r[0]]


def _in_file_order(df, rows):
    placed = df.select("*", F.floor(F.monotonically_increasing_id() / rows).alias("_run"))
    runs = [r["_run"] for r in placed.select("_run").distinct().orderBy("_run").collect()]
    return [placed.where(F.col("_run") == r).drop("_run") for r in runs]


def test_product_history_merge_equals_rebuilt_history(spark, odd_dir, scratch):
    prd = read_extract(spark, odd_dir, "crm_prd_info").coalesce(1)
    expected = normalized(spark_rows(S.silver_products_proc(spark, odd_dir)))
    for case, batches in enumerate((_in_file_order(prd, 30), _split(prd, 3, 3))):
        table = f"{scratch}/products-{case}"
        for i, b in enumerate(batches):
            M.merge_product_versions(spark, table, b, f"delivery {i}")
        for i in (0, len(batches) - 1):
            M.merge_product_versions(spark, table, batches[i], f"delivery {i}")
        assert normalized(spark_rows(M.read_product_history(spark, table))) == expected


VERSION = "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"


def test_versions_with_one_id_and_equal_rows_are_all_kept(spark, scratch):
    # Made-up versions for the test.
    def batch(*starts):
        return spark.createDataFrame([(1, "AB-CD-X-1", "Bell", 3, "R", dt.date(s, 7, 1), None) for s in starts], VERSION)
    M.merge_product_versions(spark, scratch, batch(2020), "a")
    M.merge_product_versions(spark, scratch, batch(2021, 2021), "b")
    M.merge_product_versions(spark, scratch, batch(2020), "a")
    got = sorted((r.prd_start_dt.year, str(r.prd_end_dt)) for r in M.read_product_history(spark, scratch).collect())
    assert got == [(2020, "2021-06-30"), (2021, "2021-06-30"), (2021, "None")]


CUSTOMER = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
            "cst_marital_status string, cst_gndr string, cst_create_date date")


def _customers(spark, ids, name="Ann"):
    # Made-up customers for the test.
    return spark.createDataFrame([(i, f"CX{i}", name, "Lee", "S", "F", None) for i in ids], CUSTOMER)


def test_an_earlier_batch_delivered_again_changes_no_tie(spark, scratch):
    first, second = _customers(spark, [1], "Ann"), _customers(spark, [1], "Bea")
    M.upsert_customers(spark, scratch, first)
    M.upsert_customers(spark, scratch, second)
    before = M.read_customers(spark, scratch).collect()
    for batch in (first, second, first):
        M.upsert_customers(spark, scratch, batch)
        assert M.read_customers(spark, scratch).collect() == before


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_small_batch_rewrites_few_files_and_a_grown_table_gets_more_buckets(spark, scratch):
    M.upsert_customers(spark, scratch, _customers(spark, range(400)), bucket_bytes=100)
    assert sorted(d for d in os.listdir(scratch) if d.startswith("buckets")) == ["buckets-16", "buckets-64"]
    before = _files(f"{scratch}/buckets-64")
    M.upsert_customers(spark, scratch, _customers(spark, [7, 1000]))
    assert len(before - _files(f"{scratch}/buckets-64")) <= 2
    assert M.read_customers(spark, scratch).count() == 401
