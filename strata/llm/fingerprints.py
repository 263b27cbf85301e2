"""Document fingerprints: bottom-k sketches of word shingles.

A text's shingles (runs of five words) are hashed to 48 bits, and the sketch
holds the smallest ``SIZE`` distinct hashes in ascending order.  Two sketches
estimate how much their texts share; a sketch of several parts together is
found from the sketches of the parts.  With fewer shingles than ``SIZE`` every
figure is exact; otherwise the standard error of a resemblance r is about
``sqrt(r * (1 - r) / SIZE)``, at most 0.045.

All functions build column expressions, so they run wherever Spark evaluates
columns.  ``text`` may be NULL: it counts as empty, and an empty text has an
empty sketch.  Words are parted by white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import ascii_lower

SIZE = 128
SHINGLE_WORDS = 5
_HASH_BITS = 48


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    # Evaluates ``value`` once, however often it is used.
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """48-bit hash of every run of ``words`` words, in order; a shorter text is one run."""
    parts = F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    run = lambda h, i: F.shiftrightunsigned(F.xxhash64(*[F.get(h, i + j) for j in range(words)]), 64 - _HASH_BITS)
    runs = lambda h: F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0))), lambda i: run(h, i))
    return _let(F.transform(parts, lambda w: F.xxhash64(w)),
                lambda h: F.when(F.size(h) > 0, runs(h)).otherwise(F.array().cast("array<bigint>")))


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, size)


def sketch(text: Column, size: int = SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest distinct shingle hashes of ``text``, ascending."""
    return _smallest(F.array_distinct(shingle_hashes(text, words)), size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of two parts together."""
    return _smallest(F.array_union(a, b), size)


def merge_groups(parts: DataFrame, keys: list[str], column: str = "sketch", size: int = SIZE) -> DataFrame:
    """Sketch of all ``parts`` with equal ``keys`` together: ``keys`` and ``column``.

    NULL keys are equal to each other.  Every task first keeps a group's
    smallest hashes among its own rows, so no group is ever gathered whole.
    Groups in which every sketch is empty or NULL get an empty one.
    """
    hashes = parts.select(*keys, F.explode_outer(column).alias("_hash")).distinct()
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last()))
    return hashes.withColumn("_nth", nth).where(F.col("_nth") <= size).groupBy(*keys).agg(
        F.sort_array(F.collect_list("_hash")).alias(column))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Number of distinct shingles: exact below ``size``, else estimated."""
    kth = F.element_at(a, -1) + 1
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        F.round((size - 1) * F.lit(2.0 ** _HASH_BITS) / kth))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Shared part of all shingles of both texts, 0 to 1; two empty sketches are alike (1)."""
    shared = lambda both: F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both)
    return _let(merge(a, b, size), lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared(both)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Part of the shingles of ``a`` that ``b`` has too, 0 to 1; an empty ``a`` is contained in anything."""
    both = distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, size) * both / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as base64 text, eight characters a hash."""
    packed = F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), _HASH_BITS // 4, "0")), ""))
    return F.translate(F.base64(packed), "\r\n", "")
