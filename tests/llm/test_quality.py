"""Quality grades: held-out accuracy on the labelled documents, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.llm import quality

DOCS = "doc_id long, text string"


def test_held_out_accuracy(spark, corpus_dir):
    folder = corpus_dir.replace("0.001", "0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(5)) == 0
    model = quality.fit_grades(docs, quality.label_grades(labels.where(~held)))
    graded = quality.with_grade(docs, model, 2).join(labels.where(held), "doc_id").select(
        "expected_grade", "tail", "quality", "toxic").toPandas()
    kept = graded["tail"] >= quality.LEAST_TAIL
    clean = (graded["quality"] == 1) & (graded["toxic"] == 0)
    assert kept[clean].mean() > 0.97
    assert kept[graded["toxic"] == 1].mean() < 0.15 and kept[graded["quality"] == 0].mean() < 0.05
    grade = graded["quality"] + 1 - graded["toxic"]
    assert (graded["expected_grade"] - grade).abs().mean() < 0.15


def test_toxic_documents_of_small_languages(spark, corpus_dir):
    """Held out in five parts; German, Spanish and French have 4 to 6 rated toxic documents each."""
    folder = corpus_dir.replace("0.001", "0.01")
    rows = spark.read.parquet(f"{folder}/documents.parquet").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").orderBy("doc_id").collect()
    found, grades = [quality.features(r.text.encode()) for r in rows], np.array([r.quality + 1 - r.toxic for r in rows])
    part, kept = np.random.default_rng(0).permutation(len(rows)) % 5, np.zeros(len(rows), bool)
    for k in range(5):
        model = quality.OrdinalModel.fit([f for f, p in zip(found, part) if p != k], grades[part != k], 3)
        for i in np.flatnonzero(part == k):
            kept[i] = model.tails(found[i])[1] >= quality.LEAST_TAIL
    share = {lang: kept[[r.toxic == 1 and r.lang == lang for r in rows]].mean() for lang in ("en", "de", "es", "fr")}
    assert share["en"] < 0.15 and share["de"] < 0.5 and share["fr"] < 0.5 and share["es"] < 1, share
    assert kept[[r.toxic == 0 and r.quality == 1 for r in rows]].mean() > 0.97
    assert kept[[r.quality == 0 for r in rows]].mean() < 0.05


def test_thresholds_are_ordered_and_tails_fall():
    rnd = np.random.default_rng(1)
    grades = rnd.integers(0, 4, 600)
    found = [np.array([g, 10 + rnd.integers(50)], np.uint32) for g in grades]
    model = quality.OrdinalModel.fit(found, grades, 4)
    assert (np.diff(model.thresholds) > 0).all()
    for f, g in zip(found, grades):
        tails = model.tails(f)
        assert (np.diff(tails) < 0).all() and round(tails.sum()) == g


def test_good_documents_keep_their_columns(spark):
    docs = [(i, "good words here" if i % 2 else "bad $$$ spam", i) for i in range(1, 60)]
    docs += [(None, "good words here", 0), (3, None, 1), (3, "", 2), (70, "bad spam " * 100_000, 3)]
    df = spark.createDataFrame(docs, DOCS + ", tail int")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(4, 60)] + [(None, 1, 0), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    got = quality.good_documents(df, df, labels, least=0.5)
    assert got.columns == df.columns
    assert {r.text for r in got.collect() if r.text} == {"good words here"}
    assert got.where("text = 'good words here'").count() == 31


def test_nothing_to_learn_from(spark):
    docs, none = spark.createDataFrame([(1, "a")], DOCS), spark.createDataFrame([], "doc_id long, grade int")
    row = quality.with_grade(docs, quality.fit_grades(docs, none), 2).head()
    assert 0 < row.tail < 1 and 0 < row.expected_grade < 2
    assert quality.with_grade(docs.limit(0), quality.fit_grades(docs, none), 2).collect() == []


def test_all_documents_are_kept_without_ratings(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "b c")], DOCS)
    for rows in ([], [(7, 1, 0), (None, 1, 0), (1, None, 0)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
        assert sorted(map(str, quality.good_documents(docs, docs, labels).collect())) == sorted(map(str, docs.collect()))
