"""Sketches against plain sets of shingles."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.llm import fingerprints as fp


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def like(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def pairs(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", fp.sketch(F.col("a")).alias("x"), fp.sketch(F.col("b")).alias("y"))
    return df.select("a", "b", "x", "y", fp.resemblance(F.col("x"), F.col("y")).alias("near"),
                     fp.containment(F.col("x"), F.col("y")).alias("inside"),
                     fp.distinct_shingles(F.col("x")).alias("n"), fp.as_text(F.col("x")).alias("text")).collect()


def test_small_texts_are_exact(spark):
    rnd = random.Random(3)
    text = lambda: " ".join(rnd.choices(["a", "B", "b", "é"], k=rnd.randrange(60)))
    rows = [(text(), text()) for _ in range(200)] + [(None, ""), ("", "a b"), ("one", "ONE"), (" a  b\n", "a b"), (None, None)]
    for r in pairs(spark, rows):
        a, b = shingles(r.a), shingles(r.b)
        assert abs(r.near - like(a, b)) < 1e-12 and r.n == len(a)
        assert abs(r.inside - (len(a & b) / len(a) if a else 1.0)) < 1e-12
        assert len(r.text) == 8 * len(r.x)


def test_long_texts_are_estimated(spark):
    rnd = random.Random(4)
    words = [str(rnd.randrange(10**6)) for _ in range(30000)]
    rows = [(" ".join(words[:20000]), " ".join(words[i:i + 20000])) for i in range(0, 10001, 1000)] + [(" ".join(words), " ".join(words[:9000]))]
    for r in pairs(spark, rows):
        a, b = shingles(r.a), shingles(r.b)
        assert abs(r.near - like(a, b)) < 0.18 and abs(r.inside - len(a & b) / len(a)) < 0.25
        assert abs(r.n / len(a) - 1) < 0.4


def test_groups_merge_to_the_sketch_of_all_their_shingles(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", None]), " ".join(rnd.choices("abcdef", k=5))) for _ in range(800)] + [("empty", None)]
    parts = spark.createDataFrame(rows, "source string, text string").withColumn("sketch", fp.sketch(F.col("text")))
    merged = {r.source: r.sketch for r in fp.merge_groups(parts, ["source"]).collect()}
    hashes = {}
    for r in parts.collect():
        hashes.setdefault(r.source, set()).update(r.sketch)
    assert merged == {source: sorted(all_)[:fp.SIZE] for source, all_ in hashes.items()}
    assert max(map(len, hashes.values())) > fp.SIZE and merged["empty"] == []
    assert fp.merge_groups(parts.limit(0), ["source"]).collect() == []
