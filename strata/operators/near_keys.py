"""Keys that differ by one typing error, matched by equality joins.

One typing error is one character added, missing or replaced, or two
neighbouring characters swapped.  Two such keys always share a variant: the key
itself or the key without one of its characters.  So variants are joined on equality,
and only keys that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(text: Column, at: Column, count: int) -> Column:
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + count, F.length(text)))


def _variants(text: Column) -> Column:
    """The text and every text with one of its characters left out, each once."""
    shorter = F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: _without(text, i, 1)))
    return F.array_distinct(F.concat(F.array(text), F.coalesce(shorter, F.array().cast("array<string>"))))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one typing error turns ``a`` into ``b``; equal texts are not."""
    pair = lambda t, i: F.substring(t, i, F.lit(2))
    swapped = lambda i: (_without(a, i, 2) == _without(b, i, 2)) & (pair(a, i) == F.reverse(pair(b, i)))
    swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped)
    return (a != b) & ((F.levenshtein(a, b, 1) >= 0) | swap)


def one_error_pairs(left: DataFrame, right: DataFrame, within: list[str] | None = None) -> DataFrame:
    """``(left_key, right_key)``, each once, for keys of ``left (key)`` and ``right (key)`` one typing error apart.

    Characters compare exactly; NULL keys match nothing.  With ``within``, both
    sides have these columns too, only rows that agree in them are compared, and
    the result holds them.
    """
    within = within or []
    variants = lambda df, name: df.where("key IS NOT NULL").distinct().select(
        *within, F.col("key").alias(name), F.explode(_variants(F.col("key"))).alias("variant"))
    pairs = variants(left, "left_key").join(variants(right, "right_key"), [*within, "variant"]).select(
        *within, "left_key", "right_key").distinct()
    return pairs.where(one_error_apart(F.col("left_key"), F.col("right_key")))
