"""Exact deduplication: the whole table against SQL, and odd rows by hand."""

from __future__ import annotations

import hashlib

import duckdb

from strata.llm import exact_dedup

DOCS = "doc_id long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents_match_sql(spark, corpus_dir):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'")
    want = con.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_duplicates_job(spark, corpus_dir).collect())) == sorted(want)


def test_odd_rows(spark):
    long = "aB" * 200_000
    rows = [(1, None), (2, ""), (3, "Été A"), (4, "Été a"), (5, "été a"), (6, long), (7, long.lower()),
            (8, "x"), (8, "x"), (None, "X"), (None, "alone")]
    df = spark.createDataFrame([(*r, "d", 1) for r in rows], DOCS + ", digest string, row int")
    got = exact_dedup.deduplicate(df, exact_dedup.new_index(spark), "one").collect()
    assert sorted(((r.doc_id or 0, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == sorted([
        (1, 2, 2, sha("")), (2, 2, 2, sha("")), (3, 4, 2, sha("Été a")), (4, 4, 2, sha("Été a")),
        (5, 5, 1, sha("été a")), (6, 7, 2, sha(long.lower())), (7, 7, 2, sha(long.lower())),
        (8, 8, 3, sha("x")), (8, 8, 3, sha("x")), (0, 8, 3, sha("x")), (0, None, 1, sha("alone"))], key=str)
    assert sorted(r.doc_id or 0 for r in got if r.kept) == [0, 2, 4, 5, 7, 8]


def test_later_batches_keep_only_new_texts(spark):
    index = exact_dedup.new_index(spark)
    first = spark.createDataFrame([(1, "a"), (2, "b")], DOCS)
    second = spark.createDataFrame([(3, "B"), (4, "c"), (5, "C")], DOCS)
    assert exact_dedup.deduplicate(first, index, "first").where("kept").count() == 2
    for _ in range(2):  # a repeated batch changes nothing
        got = exact_dedup.deduplicate(second, index, "second").collect()
        assert sorted((r.doc_id, r.keep_id, r.kept) for r in got) == [(3, 2, False), (4, 5, False), (5, 5, True)]
        assert index.read().count() == 3


def test_new_documents_keep_their_columns(spark):
    df = spark.createDataFrame([(1, "a", "p", 7), (2, "A", "q", 8), (2, "A", "q", 8), (3, None, None, None)],
                               DOCS + ", digest string, `odd name` int")
    got = exact_dedup.new_documents(df, exact_dedup.new_index(spark), "one")
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect())) == [(2, "A", "q", 8), (3, None, None, None)]


def test_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_dedup.deduplicate(none, exact_dedup.new_index(spark), "one").collect() == []
