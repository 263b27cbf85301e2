"""Personal data against plain regular expressions; all personal data here is made up."""

from __future__ import annotations

import hashlib
import random
import re

from strata.llm import pii

DOCS = "doc_id long, text string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain(doc_id, text):
    found = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
    counts = [sum(f[0] == k for f in found) for k in PLAIN]
    return (doc_id, *counts, hashlib.sha256(",".join("%s:%d:%d" % f for f in found).encode()).hexdigest())


def digests(df):
    return sorted((r.doc_id or 0, r.n_email, r.n_ip, r.n_card, r.n_phone,
                   hashlib.sha256(r.base_spans.encode()).hexdigest()) for r in df.collect())


def test_documents_match_plain_patterns(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    got = pii.personal_data_job(spark, corpus_dir).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(plain(r.doc_id, r.text) for r in docs)
    by_id = {r.doc_id: r for r in got}
    for doc in docs:
        for m in re.finditer(r'token = "([0-9a-f]{40})"', doc.text):
            assert f"secret:{m.start(1)}:{m.end(1)}" in by_id[doc.doc_id].spans.split(",")


def test_odd_texts(spark):
    rnd = random.Random(2)
    texts = [None, "", "a@b.com_c@d.org..e@f", "@x.y a@b a@b.c. é😀x.y%+z@a-b.c-d", "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.255",
             "4111 1111-1111 1111 4111111111111112 00000000000000000000", "+1 (555) 010-9999. +12 3 +1+1 555 555 5555",
             "a" * 3000, "1" * 3000, "a@" + "b." * 3000, "+1" + " " * 3000]
    texts += ["".join(rnd.choices("ab1234567890.@+- (é", k=60)) for _ in range(1500)]
    docs = list(enumerate(texts, 1)) + [(None, "x@y.zz"), (3, "x@y.zz"), (3, "x@y.zz")]
    df = spark.createDataFrame([(*d, 1) for d in docs], DOCS + ", row int")
    assert digests(pii.find_personal_data(df)) == sorted(plain(i or 0, t) for i, t in docs)


def test_long_runs_take_linear_time(spark):
    docs = [(1, "a" * 3_000_000), (2, "1" * 1_000_000), (3, "a@" + "b." * 500_000 + "c"), (4, "1." * 500_000)]
    got = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(docs, DOCS)).collect()}
    assert got[3].base_spans == "email:0:1000003" and got[4].n_ip == 125_000 and not got[1].spans + got[2].base_spans


def test_classifier_tells_secrets_from_harmless_strings(spark):
    rnd = random.Random(4)
    key = lambda: "".join(rnd.choices("0123456789abcdef", k=40))
    secrets = [(i, f'the token = "{key()}" is') for i in range(60)]
    harmless = [(100 + i, f"see page/chapter-{i % 10}-introduction-part here") for i in range(60)]
    got = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(secrets + harmless, DOCS)).collect()}
    assert all(got[i] == "secret:13:53" for i, _ in secrets) and not any(got[i] for i, _ in harmless)


def test_plan_holds_no_functions_that_only_the_driver_has(spark, corpus_dir):
    plan = pii.personal_data_job(spark, corpus_dir)._jdf.queryExecution().toString()
    assert "UDF" not in plan


def test_no_rows(spark):
    assert pii.find_personal_data(spark.createDataFrame([], DOCS)).collect() == []
