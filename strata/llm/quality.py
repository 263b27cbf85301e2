"""Document selection by an ordinal quality grade.

Ratings such as 0 (bad), 1 (flawed) and 2 (good) are ordered, so one score per
document explains all of them: a cumulative-link model learns one weight per
hashed text feature, shared by all grades, and ordered thresholds that cut the
score's axis into grades.  A document then has an expected grade and, for
selection, the probability that its grade is at least a wanted one.

Features are the distinct words of the whole text, the beginnings of words
(which inflected forms share), the marks around words, and how common capitals
and repeated words are.  A penalty on the size of the weights leaves most of them
at zero, so that the many chance words of a long text don't drown the few telling
ones.  What counts is what a feature explains beyond the others, so a few rated
documents can be enough for one that only a small language has.  How strong the
penalty is, ratings that were held back decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from xxhash import xxh32_intdigest, xxh64_intdigest

from strata.llm.text import free_names, read_table, slices, utf8_batches

FEATURE_BITS = 20
PREFIXES = (4, 5, 6)  # bytes of a word's beginning
MIN_DOCUMENTS = 6  # rated documents a feature must occur in to get a weight
PENALTIES = (0.5, 0.25, 0.1)  # tried; in units of a sum over a feature's documents divided by their root
SAMPLE = 10_000  # rated documents the model is fitted on, at most
STEPS = 400
GRADES = 3
LEAST_TAIL = 0.7  # a selected document's chance of the best grade, at least

_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_LETTER_BYTES = bytes(c for c in range(256) if c >= 128 or chr(c).isalpha())


def _hashed(items: set[bytes], kind: int) -> np.ndarray:
    return np.fromiter(map(xxh32_intdigest, items, repeat(kind)), np.uint32, len(items))


def features(text: bytes) -> np.ndarray:
    """Distinct hashed features of one UTF-8 text."""
    raw = text.split()
    words = text.translate(_LETTERS).lower().split()
    distinct = set(words)
    prefixes = {w[:n] for n in PREFIXES for w in distinct if len(w) > n}
    marks = {w.strip(_LETTER_BYTES) for w in set(raw)}
    shares = (sum(map(bytes.isupper, raw)), sum(map(bytes.__eq__, words, words[1:])))
    # How common something is, by powers of two: one feature for each power reached.
    style = {b"%d %d" % (kind, power) for kind, n in enumerate(shares)
             for power in range((64 * n // max(1, len(raw))).bit_length())}
    found = np.concatenate([_hashed(items, kind) for kind, items in enumerate((distinct, prefixes, marks, style))])
    return np.unique(found & np.uint32((1 << FEATURE_BITS) - 1))


@dataclass
class OrdinalModel:
    """Weights of the features and the thresholds between grades, in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray
    learnt: bool = True  # False if there were no rated documents

    def tails(self, found: np.ndarray) -> np.ndarray:
        """Probabilities that a document with these features has a grade of at least 1, 2, ..."""
        return 1 / (1 + np.exp(self.thresholds - self.weights[found].sum()))

    def loss(self, found: list[np.ndarray], grades: np.ndarray) -> float:
        """Negative log-likelihood of the documents' grades."""
        chances = [-np.diff(np.r_[1, self.tails(f), 0])[grade] for f, grade in zip(found, grades)]
        return -np.log(np.maximum(chances, 1e-6)).sum()

    @classmethod
    def fit(cls, found: list[np.ndarray], grades: np.ndarray, levels: int) -> OrdinalModel:
        """The model with the penalty that explains a held-back fifth best, learnt from all documents."""
        # Equal documents are held back together.
        _, text = np.unique([xxh64_intdigest(f.tobytes()) for f in found], return_inverse=True)
        held = text % 5 == 4
        known, asked = ([found[i] for i in np.flatnonzero(side)] for side in (~held, held))
        best = min(PENALTIES, key=lambda p: cls.fit_penalised(known, grades[~held], levels, p).loss(asked, grades[held]))
        return cls.fit_penalised(found, grades, levels, best)

    @classmethod
    def fit_penalised(cls, found: list[np.ndarray], grades: np.ndarray, levels: int, penalty: float,
                      steps: int = STEPS, rate: float = 0.05) -> OrdinalModel:
        """Maximum likelihood with a penalty on the weights' absolute values, by Adam over all documents.

        A weight is the difference of two squares; a quadratic penalty on their
        roots is one on the weight's absolute value, and smooth.
        """
        rows = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
        columns = np.concatenate([np.zeros(0, np.uint32), *found])
        counts = np.bincount(columns, minlength=1 << FEATURE_BITS)
        common = counts >= MIN_DOCUMENTS
        rows, columns = rows[common[columns]], (np.cumsum(common) - 1)[columns[common[columns]]]
        size = int(common.sum())
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        filled = rows[row_starts]
        by_column = rows[np.argsort(columns, kind="stable")].astype(np.int64)
        del rows  # as long as all features together
        column_starts = np.cumsum(counts[common]) - counts[common]
        pull = penalty * np.sqrt(counts[common]) / len(found)
        # Thresholds start at the shares of the grades; each is kept above the one before by a positive gap.
        share = (np.bincount(grades, minlength=levels).cumsum()[:-1] + 0.5) / (len(grades) + 1)
        first = np.log(share / (1 - share)) + np.arange(levels - 1) * 1e-3
        values = np.concatenate([np.full(2 * size, 0.1), first[:1], np.log(np.diff(first))])
        up, down, edge = values[:size], values[size:2 * size], values[2 * size:]
        mean, square = np.zeros_like(values), np.zeros_like(values)
        score = np.zeros(len(found))
        for step in range(1, steps + 1):
            gaps = np.exp(edge[1:])
            edges = np.concatenate([[-np.inf], edge[0] + np.r_[0, np.cumsum(gaps)], [np.inf]])
            score[filled] = np.add.reduceat((up**2 - down**2)[columns], row_starts)
            below, above = (1 / (1 + np.exp(np.clip(score - edges[grades + i], -500, 500))) for i in (0, 1))
            chance = np.maximum(above - below, 1e-12)
            by_score = (1 - above - below) / len(found)
            by_edge = np.bincount(grades, below * (1 - below) / chance, levels)[1:] - np.bincount(
                grades, above * (1 - above) / chance, levels)[:-1]
            by_edge = np.cumsum(by_edge[::-1])[::-1] / len(found)  # a gap moves all later thresholds
            by_weight = np.add.reduceat(by_score[by_column], column_starts)
            slope = np.concatenate([
                2 * up * (pull + by_weight), 2 * down * (pull - by_weight), by_edge[:1], by_edge[1:] * gaps])
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            pace = rate * np.sqrt(1 - step / (steps + 1))
            values -= pace * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = np.zeros(len(common), np.float32)
        weights[common] = up**2 - down**2
        return cls(weights, edge[0] + np.r_[0, np.cumsum(np.exp(edge[1:]))])


def fit_grades(docs: DataFrame, grades: DataFrame, levels: int = GRADES, sample: int = SAMPLE) -> OrdinalModel:
    """The model for ``grades (doc_id, grade)`` of ``docs (doc_id, text)``, with grades ``0 .. levels - 1``.

    At most about ``sample`` rated documents, chosen by a hash of their ids,
    are used; their features come to the driver.  Rows with a NULL id or grade
    are ignored.  Without rated documents every grade is equally likely.
    """
    rated = grades.where(F.col("doc_id").isNotNull() & F.col("grade").isNotNull()).select("doc_id", "grade")
    total = max(1, rated.count())
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [features(t).astype("<u4").tobytes() for t in utf8_batches(batch["text"])]
            yield pa.record_batch([batch["grade"], pa.array(packed, pa.binary())], ["grade", "features"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("grade").cast("int"), "text").mapInArrow(
        run, "grade int, features binary").collect()
    if not rows:
        chances = np.arange(1, levels) / levels
        return OrdinalModel(np.zeros(1 << FEATURE_BITS, np.float32), np.log(chances / (1 - chances)), learnt=False)
    return OrdinalModel.fit([np.frombuffer(r.features, "<u4") for r in rows], np.array([r.grade for r in rows]), levels)


GRADE_COLUMNS = ("expected_grade", "tail")


def with_grade(docs: DataFrame, model: OrdinalModel, least: int) -> DataFrame:
    """``docs (text, ...)`` with ``expected_grade`` and ``tail``, the chance of a grade of at least ``least``.

    A NULL text counts as empty.  Other columns are kept; existing ones of
    these two names are replaced.
    """
    docs = docs.drop(*GRADE_COLUMNS)
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                tails = np.array([model.value.tails(features(t)) for t in utf8_batches(part["text"])])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, least - 1])],
                    [*part.schema.names, *GRADE_COLUMNS])

    schema = StructType([*docs.schema, *(StructField(c, DoubleType()) for c in GRADE_COLUMNS)])
    return docs.mapInArrow(run, schema)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from ``labels (doc_id, quality, toxic)``: one point for quality, one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def is_selected(model: OrdinalModel, least: float = LEAST_TAIL) -> Column:
    """Whether a row of ``with_grade`` is selected; all are if the model had no ratings to learn from."""
    return F.col("tail") >= least if model.learnt else F.lit(True)


def good_documents(docs: DataFrame, rated: DataFrame, labels: DataFrame, least: float = LEAST_TAIL) -> DataFrame:
    """The rows of ``docs`` that are probably of the best grade, with all their columns.

    The model is fitted on the documents of ``rated`` that ``labels`` covers.
    If it covers none, nothing speaks against any document, and all rows are kept.
    """
    model = fit_grades(rated, label_grades(labels))
    # Columns of the names that grades get are set aside, so that they keep their values.
    own = {name: free for name, free in zip(GRADE_COLUMNS, free_names(docs, *GRADE_COLUMNS)) if name != free}
    graded = with_grade(docs.withColumnsRenamed(own), model, GRADES - 1).where(is_selected(model, least))
    return graded.select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])


def document_grades_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the chance of the best grade, and whether it is selected."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    model = fit_grades(docs, label_grades(read_table(spark, folder, "labels")))
    graded = with_grade(docs, model, GRADES - 1)
    return graded.select("doc_id", "expected_grade", "tail", is_selected(model).alias("kept"))
