"""Change sets, totals that follow them, lasting keys and keys with typing errors, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from strata.operators.near_keys import one_error_pairs
from strata.operators.registry import KeyRegistry
from strata.plans import customer_matching
from strata.plans import loads as L
from strata.sources.extracts import read_extracts
from strata.sources.warehouse import Warehouse

SALES = "sls_ord_num string, sls_order_dt date, sls_sales int, sls_quantity int"


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def sales(rnd, n):
    day = lambda: rnd.choice([None, dt.date(2024, rnd.randrange(1, 5), rnd.randrange(1, 29))])
    return [(rnd.choice(["a", "A", "a ", "", None]), day(), rnd.choice([None, 1, 2]), rnd.choice([None, 5])) for _ in range(n)]


def monthly(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.sls_order_dt and r.sls_order_dt.replace(day=1), []).append(r)
    total = lambda values: sum(values) if values else None
    return {m: (total([r.sls_sales for r in rows if r.sls_sales is not None]),
                total([r.sls_quantity for r in rows if r.sls_quantity is not None]), len(rows)) for m, rows in found.items()}


def test_keys_once_given_never_change(spark, scratch):
    ids = lambda values: spark.createDataFrame([(v,) for v in values], "id long")
    registry = KeyRegistry(spark, scratch, ids([1]).schema.fields)
    keys = lambda: {r.id: (r.surrogate_key, r.first_delivery) for r in registry.read().collect()}
    assert registry.register(ids([30, 10, 10, 20]), 1) == 3
    assert registry.register(ids([5, 20, 40]), 2) == 2
    assert registry.register(ids([5, 20, 40]), 3) == 0 and registry.register(ids([]), 4) == 0
    assert registry.register(ids([None, 10, 1]), 5) == 2
    assert keys() == {10: (1, 1), 20: (2, 1), 30: (3, 1), 5: (4, 2), 40: (5, 2), 1: (6, 5), None: (7, 5)}


def test_gold_keys_survive_refreshes(spark, small_dir, scratch):
    wh, bronze = Warehouse(spark, scratch), read_extracts(spark, small_dir)
    seen = {}
    some = bronze["crm_cust_info"]
    deliveries = [some.where("cst_id % 3 != 0"), some.where("cst_id % 3 != 1").withColumn("cst_lastname", F.lit("New")), some]
    for customers in deliveries:
        L.load_silver(spark, wh, "proc", bronze=bronze | {"crm_cust_info": customers})
        L.load_gold(spark, wh, "proc", lasting_keys=True)
        rows = L.read_object(wh, "gold", "dim_customers").select("customer_key", "customer_id").collect()
        assert len({r.customer_key for r in rows}) == len(rows) > 0
        assert all(seen.setdefault(r.customer_key, r.customer_id) == r.customer_id for r in rows)
    assert sorted(seen) == list(range(1, len(seen) + 1))
    fact = L.read_object(wh, "gold", "fact_sales").where("customer_key IS NOT NULL").select("customer_key", "customer_id").distinct()
    assert all(seen[r.customer_key] == r.customer_id for r in fact.collect())
    with pytest.raises(ValueError):
        L.load_gold(spark, wh, "star", lasting_keys=True)


def one_error(a, b):
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    edits |= {a[:i] + c + a[i + d:] for i in range(len(a) + 1) for c in set(b) for d in (0, 1)}
    return a != b and b in edits


def test_typing_errors_are_found(spark):
    rnd = random.Random(9)
    words = lambda n: {"".join(rnd.choices("abO0é", k=rnd.randrange(6))) for _ in range(n)}
    left, right = words(150), words(150)
    frame = lambda values: spark.createDataFrame([(v,) for v in [*values, None]], "key string")
    got = one_error_pairs(frame(left), frame(right))
    assert counted(got) == Counter((a, b) for a in left for b in right if one_error(a, b))


def test_only_unmatched_numbers_look_for_customers(spark):
    customers = spark.createDataFrame([("CX10",), ("CX11",), ("CX20",), ("CX20",), ("CX99",), (None,)], "cst_key string")
    demographics = spark.createDataFrame(
        [("CX10", "a"), ("CX1O", "b"), ("CX2O", "c"), ("XC99", "d"), ("C99", "e"), ("Z", "f"), (None, "g")], "cid string, gen string")
    got = {r.erp_number: (r.candidates, r.customer_number) for r in customer_matching.customer_key_typos(customers, demographics).collect()}
    assert got == {"CX1O": (1, "CX11"), "CX2O": (1, "CX20"), "XC99": (1, "CX99"), "C99": (1, "CX99"), "Z": (0, None)}
    repaired = {r.gen: r.cid for r in customer_matching.with_repaired_numbers(demographics, customers).collect()}
    assert repaired == {"a": "CX10", "b": "CX11", "c": "CX20", "d": "XC99", "e": "C99", "f": "Z", "g": None}


def test_persons_with_several_ids_are_found(spark):
    rnd, day = random.Random(10), lambda n: n and dt.date(1980, 1, n)
    rows = [(rnd.randrange(90), day(rnd.choice([None, 1, 2])), rnd.choice(["a", "A b", "\tb", None, ""]),
             "".join(rnd.choices("abcdefgh", k=rnd.randrange(5)))) for _ in range(80)]
    schema = "customer_id long, birth_date date, first_name string, last_name string"
    records = [(i, d, "".join(((first or "") + last).lower().split())) for i, d, first, last in rows]
    records = [r for r in records if r[1] and r[2]]
    person = {i: {i} for i, *_ in records}
    for i, d, name in records:
        for j, other_day, other in records:
            if d == other_day and (name == other or one_error(name, other)) and person[i] is not person[j]:
                person[i] |= person[j]
                for k in person[j]:
                    person[k] = person[i]
    expected = {(i, max(p), len(p)) for i, p in person.items() if len(p) > 1}
    got = customer_matching.customer_duplicates(spark.createDataFrame(rows + rows[:9], schema).repartition(3))
    assert len(expected) > 5 and counted(got) == Counter(expected)
