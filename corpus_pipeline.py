"""Prepares a document corpus for language-model training.

Low-quality and toxic documents go first, then exact copies, near copies, and
documents that hold benchmark passages; what remains is encoded as token ids.
Each stage takes ``(spark, docs, folder)``: the rows its predecessor kept, and
the folder of the tables it looks things up in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.llm import bpe, decontaminate, exact_dedup, quality, simhash
from strata.llm.text import read_table
from strata.sources.workspace import stored


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably flawed or toxic, as learnt from the labelled ones."""
    return quality.good_documents(docs, docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.new_documents(docs, exact_dedup.new_index(spark), "corpus")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.distinct_documents(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages are a notable part."""
    return decontaminate.clean_documents(docs, read_table(spark, folder, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of each document and a digest of the text they decode to.

    The vocabulary is the file given or the one in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    return bpe.encode_and_check(docs.select("doc_id", "lang", "source", "text"), vocabulary)


STAGES = [
    ("quality classifier", select_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is stored before the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
