"""Column profiles of loads, against exact shares and counts."""

from __future__ import annotations

import bisect
import random

import pytest

from strata.operators import distributions
from strata.plans.load_profiles import LoadProfiles

SCHEMA = "n int, t string, d double, none string"


def exact_gap(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(bisect.bisect_right(a, v) / len(a) - bisect.bisect_right(b, v) / len(b)) for v in {*a, *b})


@pytest.fixture()
def loads():
    # Made-up rows: a frequent value, NULLs, and text whose order depends on late characters.
    rnd = random.Random(5)
    row = lambda shift: (rnd.choice((7, rnd.randrange(1000) + shift, None)), f"SO0000{rnd.randrange(20_000 + 30 * shift):07d}é",
                         float(rnd.randrange(5)), None)
    return [[row(shift) for _ in range(15_000)] for shift in (0, 300)]


@pytest.mark.parametrize("merged", [distributions.MERGED_POINTS, 3000])
def test_drift_matches_the_exact_one(spark, scratch, loads, merged, monkeypatch):
    monkeypatch.setattr(distributions, "MERGED_POINTS", merged)
    profiles = LoadProfiles(spark, scratch)
    for name, rows in zip(("a", "b"), loads):
        profiles.add(name, spark.createDataFrame(rows, SCHEMA).repartition(6))
    got = {r.column_name: r for r in profiles.drift("b").collect()}
    assert set(got) == {"n", "t", "d", "none"}
    for place, column in enumerate(("n", "t", "d")):
        sides = [[r[place] for r in rows if r[place] is not None] for rows in loads]
        assert got[column].drift == pytest.approx(exact_gap(*sides), abs=0.01)
        for side, rows, distinct, nulls in zip(sides, loads, got[column][3:5], got[column][1:3]):
            assert distinct == pytest.approx(len(set(side)), rel=0.03)
            assert nulls == (len(rows) - len(side)) / len(rows)
    assert tuple(got["none"])[1:] == (1, 1, 0, 0, None)


def test_ranges_apart_empty_loads_and_the_first_load(spark, scratch):
    profiles = LoadProfiles(spark, scratch)
    table = lambda *values: spark.createDataFrame([(v,) for v in values], "`a.b` int")
    profiles.add("1", table(1, 2, 3))
    assert [tuple(r) for r in profiles.drift("1").collect()] == [("a.b", None, 0, None, 3, None)]
    profiles.add("2", table(8, 9, None, None))
    assert [tuple(r) for r in profiles.drift("2").collect()] == [("a.b", 0, 0.5, 3, 2, 1)]
    profiles.add("3", table())
    assert [tuple(r) for r in profiles.drift("3").collect()] == [("a.b", 0.5, None, 2, 0, None)]
    profiles.add("2", table(1, 2, 3))
    assert [tuple(r) for r in profiles.drift("2").collect()] == [("a.b", 0, 0, 3, 3, 0)]
