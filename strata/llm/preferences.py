"""Preference training examples from pairs of chosen and rejected conversations.

The two conversations of a pair share their first turns.  The longest common
prefix is rendered once, as the prompt; what follows is rendered as two
completions.  Only the words of the assistant count for the loss.

Conversations come and go as one row per turn, so a very long one is never
gathered in one task.  Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
SIDES = ("chosen", "rejected")


def _plain(text: Column) -> Column:
    # Markers inside a text must not open or close a turn.
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def preference_examples(turns: DataFrame) -> DataFrame:
    """Rendered parts of each pair in ``turns (pair_id, side, turn, role, text, ...)``.

    ``side`` is ``chosen`` or ``rejected``.  Returns one row per rendered turn:
    ``pair_id``; ``part`` (``prompt``, ``chosen`` or ``rejected``); ``turn``;
    ``rendered``; and ``loss_start`` and ``loss_end``, the characters of
    ``rendered`` that count for the loss (both NULL where none do: in the
    prompt and in turns of other roles).  The prompt's turns, then those of a
    side, in order of ``turn``, make up a whole conversation.

    Turns are equal if role and text are; NULLs equal each other and are
    rendered as empty.  NULL turn numbers come before all others.  Rows of one
    side that share a turn number make up one turn: they are equal to the other
    side's if both have the same rows.  Pairs with equal sides have only a
    prompt; pairs with one side have no prompt.  Other columns are ignored.
    """
    turns = turns.select("pair_id", "side", "turn", "role", "text").where(F.col("side").isin(*SIDES))
    place = F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62)))
    of = lambda side: F.when(F.col("side") == side, F.xxhash64(
        F.col("role").isNull(), "role", F.col("text").isNull(), "text").cast("decimal(20,0)"))
    # Sums, as the order of rows with one turn number means nothing.
    sums = turns.groupBy("pair_id", place.alias("place")).agg(*[F.sum(of(side)).alias(side) for side in SIDES])
    parted = sums.groupBy("pair_id").agg(
        F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("place"))).alias("parting"))

    common = F.col("parting").isNull() | (F.col("place") < F.col("parting"))
    head = F.concat(F.lit(OPEN), _plain(F.col("role")), F.lit("\n"))
    body = F.concat(_plain(F.col("text")), F.lit(CLOSE))
    trained = ~common & (F.col("role") == TRAINED_ROLE)
    split = turns.withColumn("place", place).alias("t").join(
        parted.alias("p"), F.col("t.pair_id").eqNullSafe(F.col("p.pair_id"))).where(~common | (F.col("side") == SIDES[0]))
    return split.select(
        "t.pair_id",
        F.when(common, "prompt").otherwise(F.col("side")).alias("part"),
        "turn",
        F.concat(head, body, F.lit("\n")).alias("rendered"),
        F.when(trained, F.length(head)).alias("loss_start"),
        F.when(trained, F.length(head) + F.length(body)).alias("loss_end"))
