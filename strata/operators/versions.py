"""Type-2 version histories: validity ranges and current versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.neighbours import with_neighbours


def with_rebuilt_end(df: DataFrame, key: str, start: str, end: str, tie_break: list[str] | None = None) -> DataFrame:
    """Set ``end`` to the day before the next version of ``key`` starts.

    Versions are ordered by ``start`` (NULL last); the last version, and one
    followed by a NULL start, stays open (NULL end).  Exported end dates are
    replaced.  The next version is found without gathering a whole key in
    one task (:func:`strata.operators.neighbours.with_neighbours`).
    """
    order = [F.col(start).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in (tie_break or [])]
    base = df.drop(end) if end in df.columns else df
    nxt = with_neighbours(base, key, order, [start], "next", "_next_")
    cols = [F.col(f"`{c}`") for c in base.columns]
    return nxt.select(*cols, F.date_sub(F.col("_next_" + start), 1).alias(end))


def current_only(df: DataFrame, end: str) -> DataFrame:
    """Keep open-ended versions."""
    return df.where(F.col(end).isNull())
