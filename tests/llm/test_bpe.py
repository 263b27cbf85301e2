"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from strata.llm import bpe

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(path):
    return tokenizers.Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    with open(path, encoding="utf-8") as file:
        return bpe.Encoder(file.read())


def plain(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    packed = np.array(ids, "<u4").tobytes()
    decoded = library.decode(ids, skip_special_tokens=False)
    return len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def test_documents_match_library(spark, corpus_dir, library):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    got = bpe.encode_documents_job(spark, corpus_dir).collect()
    assert sorted(map(tuple, got)) == sorted((r.doc_id, *plain(library, r.text)) for r in docs)


def test_odd_texts_match_library(encoder, library):
    rnd = random.Random(5)
    texts = ["", " ", "aaaaaaaaaaa aaaa", "It's WE'LL they'd can't", "ΣΑΣ ΟΔΟΣ. İstanbul ẞ", "é ẛ̣ ﬁ",
             "a\x1cb\x1fc\x85d\xa0e​f g　h", "<|startoftext|>Hi<|endoftext|><|ENDOFTEXT|>", "😀👍🏽 日本語",
             "१२३ ½ 42", "\x00\x7f�", "ab" * 3000, "z" * 5000]
    alphabet = "aabbcdeehilnorst  TH'.,-é😀9\n"
    texts += ["".join(rnd.choices(alphabet, k=rnd.randrange(200))) for _ in range(2000)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]


def test_odd_rows_keep_their_columns(spark, path, library):
    rows = [(1, None, b"x", 1), (None, "", None, 2), (3, "Two words", b"", None), (3, "Two words", b"", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, tokens binary, `odd name` int")
    got = bpe.decode(bpe.encode(df, path), path)
    assert got.columns == ["doc_id", "text", "odd name", "n_tokens", "decoded"]
    assert sorted((r["odd name"] or 0, r.n_tokens, r.decoded) for r in got.collect()) == [
        (0, 2, "two</w> words</w>")] * 2 + [(1, 0, ""), (2, 0, "")]
    assert bpe.encode(df.limit(0), path).collect() == []


def test_one_pass_equals_two(spark, path, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 1000)  # the cache is emptied again and again
    rows = [(i, t) for i, t in enumerate([None, "", "Two words", "Two words", "ab" * 3000, "<|endoftext|> É 😀"] * 5)]
    df = spark.createDataFrame(rows, "n_tokens int, text string").withColumnRenamed("n_tokens", "row")
    once = bpe.encode_and_check(df.selectExpr("*", "'kept' AS `odd name`", "1 AS decoded_sha256"), path)
    assert once.columns == ["row", "odd name", "n_tokens", "tokens", "decoded_sha256"]
    encoded = bpe.encode(df, path)
    decoded = {r.row: r.decoded for r in bpe.decode(encoded, path).collect()}
    assert sorted((r.row, r.n_tokens, bytes(r.tokens), r.decoded_sha256) for r in once.collect()) == sorted(
        (r.row, r.n_tokens, bytes(r.tokens), hashlib.sha256(decoded[r.row].encode()).hexdigest())
        for r in encoded.collect())
