"""Near-duplicate groups against a brute-force search over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from strata.llm import simhash

DOCS = "doc_id long, text string"


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints, distance):
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(ids[j] for j in range(len(ids)) if group[j] == g) for g in group]


def expected(rows):
    ids, prints = [r[0] for r in rows], [plain_fingerprint(r[1]) for r in rows]
    return sorted(zip(ids, [f"{p:016x}" for p in prints], plain_groups(ids, prints, 4)))


def test_documents_match_brute_force(spark, corpus_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()]
    got = simhash.near_duplicates_job(spark, corpus_dir).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_odd_rows(spark):
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    rows = [(5, None), (4, ""), (9, " \t\n"), (2, "Ünï Code"), (7, "ünï code"), (3, long), (8, long + " end"),
            (3, long), (1, "one"), (6, "a b c d e f"), (10, "A B C D E F")]
    df = spark.createDataFrame([(*r, 0) for r in rows], DOCS + ", fingerprint int")
    got = simhash.near_duplicates(df)
    assert sorted(map(tuple, got.select("doc_id", "fingerprint", "component_id").collect())) == expected(rows)
    kept = [r.doc_id for r in got.where("kept").collect()]
    assert sorted(set(kept)) == sorted({r.component_id for r in got.collect()})


def test_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_links_connect_what_is_near(spark):
    rnd = random.Random(3)
    prints = [0, (1 << 64) - 1]
    for _ in range(6):  # chains of small steps and dense groups around a centre
        at = rnd.getrandbits(64)
        for _ in range(60):
            at ^= sum(1 << b for b in rnd.sample(range(64), rnd.choice((1, 4, 5))))
            prints.append(at)
    centre = rnd.getrandbits(64)
    prints += [centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.choice((2, 3, 9)))) for _ in range(250)]
    prints = sorted(set(prints))
    for distance in (1, 3, 4):
        df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
        links = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(df, distance).distinct().collect()]
        assert all((a ^ b).bit_count() <= distance for a, b in links)
        group = {p: p for p in prints}

        def root(p):
            while group[p] != p:
                p = group[p]
            return p

        for a, b in links:
            group[max(root(a), root(b))] = min(root(a), root(b))
        assert [root(p) for p in prints] == plain_groups(prints, prints, distance)


def test_segments_leave_one_with_a_single_difference():
    for distance in range(1, 12):
        segments = simhash._segments(distance)
        assert distance // len(segments) <= 1 and sum(map(len, segments)) == 64
        assert len(segments) == 1 or distance // (len(segments) - 1) > 1
