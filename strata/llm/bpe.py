"""Byte-pair encoding and decoding in batched numpy merge rounds.

Texts are cut into words, and each distinct word is encoded once.  The symbols
of many words lie in one flat array.  In every round each word's adjacent
pairs are looked up by binary search in the sorted pair keys of the merge
table, and its lowest-ranked pair is merged; words without a mergeable pair
are finished and leave the array.

Vocabularies are ``tokenizer.json`` files of word-end BPE models over bytes,
with NFC and lower-case normalisation, as the ``tokenizers`` library writes
them.  Token ids equal that library's.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from strata.llm.text import read_table, slices

VOCABULARY_FILE = "word_bpe_49k.json"
_WORD_END = "</w>"
_CACHE_BYTES = 48 << 20
_ENTRY_BYTES = 200  # about what a cached word takes besides its own bytes
_SLICE_BYTES = 1 << 20
_NO_RANK = np.iinfo(np.int64).max


def _byte_characters() -> list[str]:
    # Printable Latin-1 bytes stand for themselves, the rest for characters from U+0100 on.
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Encoder:
    """Encodes texts by the vocabulary in ``spec``, the text of a ``tokenizer.json`` file."""

    def __init__(self, spec: str):
        self.spec = spec
        self._cached = 0  # bytes, about

    def __reduce__(self):
        return Encoder, (self.spec,)

    @cached_property
    def _tables(self):
        spec = json.loads(self.spec)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # White space as Unicode defines it, without the separators U+001C to U+001F.
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        characters = _byte_characters()
        self.first = np.array([vocabulary[c] for c in characters])
        self.last = np.array([vocabulary[c + _WORD_END] for c in characters])
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64)
        keys = pairs[:, 0] * size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        # Merging all of a word's equal pairs at once is safe unless the new symbol has a merge of lower rank.
        ranks = np.arange(len(pairs))
        soonest = np.full(size, len(pairs))
        np.minimum.at(soonest, pairs[:, 0], ranks)
        np.minimum.at(soonest, pairs[:, 1], ranks)
        return size, keys[order], order, pairs[order, 2], soonest[pairs[:, 2]] > ranks

    def _normal(self, text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        if "Σ" in text:  # str.lower looks at the letters around a capital sigma
            text = text.replace("Σ", "σ")
        return text.lower()

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of each non-empty normalised word, as little-endian unsigned 32-bit integers."""
        size, keys, ranks, merged, together = self._tables
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data])
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.first[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        done = [b""] * len(words)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            pair = symbols * size + np.r_[symbols[1:], 0]
            at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
            known = (keys[at] == pair) & np.r_[word[1:] == word[:-1], False]
            rank = np.where(known, ranks[at], _NO_RANK)
            lowest = np.minimum.reduceat(rank, starts)
            counts = np.diff(np.r_[starts, len(symbols)])
            finished = np.flatnonzero(lowest == _NO_RANK)
            # Copies, as slices of an array would keep all of it in memory.
            ids = symbols.astype("<u4").tobytes()
            begins = starts[finished]
            for w, a, b in zip(word[begins].tolist(), (4 * begins).tolist(), (4 * (begins + counts[finished])).tolist()):
                done[w] = ids[a:b]
            best = np.repeat(lowest, counts)
            hits = np.flatnonzero(known & (rank == best))
            if len(hits):
                # Of overlapping hits (a run of one symbol) every second one merges, from the left;
                # of pairs that must merge one by one, a word's first.
                new_run = np.r_[True, np.diff(hits) > 1]
                run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
                first = np.r_[True, word[hits[1:]] != word[hits[:-1]]]
                hits = hits[((np.arange(len(hits)) - run_start) % 2 == 0) & (together[rank[hits]] | first)]
                symbols[hits] = merged[at[hits]]
            keep = best != _NO_RANK
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        return done

    @cached_property
    def _cache(self) -> dict[str, bytes]:
        return {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as :meth:`merge` gives them; strings of special tokens become those tokens."""
        self._tables
        special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")" if self.special else "(?!)")
        found = []
        for text in texts:
            parts = special.split(text) if any(s in text for s in self.special) else [text]
            found.append([w for i, part in enumerate(parts)
                          for w in ([part] if i % 2 else self.words.findall(self._normal(part)))])
        if self._cached > _CACHE_BYTES:
            self._cache.clear()
            self._cached = 0
        if not self._cache:
            self._cache.update({s: i.to_bytes(4, "little") for s, i in self.special.items()})
        new = [w for w in {w: None for part in found for w in part} if w not in self._cache]
        if new:
            merged = self.merge(new)
            self._cache.update(zip(new, merged))
            self._cached += sum(map(len, new)) + sum(map(len, merged)) + _ENTRY_BYTES * len(new)
        return [b"".join(map(self._cache.__getitem__, part)) for part in found]

    @cached_property
    def tokens(self) -> list[bytes]:
        """Text of each token id."""
        spec = json.loads(self.spec)
        vocabulary = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = [b""] * (max(vocabulary.values()) + 1)
        for name, i in vocabulary.items():
            names[i] = name.encode()
        return names

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the tokens, joined by spaces."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs (text, ...)`` with ``n_tokens`` and ``tokens``: ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a ``tokenizer.json`` file on the driver.
    NULL texts count as empty and have no tokens.  Other columns are kept;
    existing ones named ``n_tokens`` or ``tokens`` are replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        encoder = Encoder(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = encoder.encode([t or "" for t in part["text"].to_pylist()])
                columns = [*part.columns, pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "n_tokens", "tokens"])

    docs = docs.drop("n_tokens", "tokens")
    schema = StructType([*docs.schema, StructField("n_tokens", LongType()), StructField("tokens", BinaryType())])
    return docs.mapInArrow(run, schema)


def encode_and_check(docs: DataFrame, vocabulary: str) -> DataFrame:
    """:func:`encode`, with ``decoded_sha256``: the digest, in hex, of the text that the tokens decode to.

    Texts are encoded, decoded and digested in one pass, and neither the
    decoded texts nor the original ones leave it: ``text`` is dropped.
    """
    with open(vocabulary, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    added = [StructField("n_tokens", LongType()), StructField("tokens", BinaryType()),
             StructField("decoded_sha256", StringType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                ids = encoder.encode([t or "" for t in part["text"].to_pylist()])
                digests = [hashlib.sha256(encoder.decode(np.frombuffer(i, "<u4"))).hexdigest() for i in ids]
                rest = [n for n in part.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*(part[n] for n in rest), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(digests, pa.string())], [*rest, *(f.name for f in added)])

    docs = docs.drop(*(f.name for f in added))
    return docs.mapInArrow(run, StructType([*docs.drop("text").schema, *added]))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded (tokens, ...)`` with ``decoded``, the text of the tokens, in place of ``tokens``."""
    with open(vocabulary, encoding="utf-8") as file:
        encoder = Encoder(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "tokens"):
                texts = [encoder.decode(np.frombuffer(t or b"", "<u4")) for t in part["tokens"].to_pylist()]
                rest = [n for n in part.schema.names if n != "tokens"]
                yield pa.RecordBatch.from_arrays(
                    [*(part[n] for n in rest), pa.array(texts, pa.binary()).cast(pa.string())], [*rest, "decoded"])

    encoded = encoded.drop("decoded")
    schema = StructType([*encoded.drop("tokens").schema, StructField("decoded", StringType())])
    return encoded.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, folder: str, vocabulary: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    encoded = encode_and_check(read_table(spark, folder, "documents", "doc_id", "text"), vocabulary)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), "decoded_sha256")


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`encode_documents` with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return encode_documents(spark, folder, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
