"""Table-level cleansing operators: column names in, DataFrame out.

Each applies one rule of :mod:`strata.functions.cleanse` to the named
columns of any table, as a single projection or filter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C


def _replace(df: DataFrame, exprs: Mapping[str, F.Column]) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(f"`{c}`") for c in df.columns])


def trim_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Leading and trailing spaces removed from ``cols``."""
    return _replace(df, {c: C.trimmed(c) for c in cols})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``bigint``/``int``, ``money`` (decimal(12,2)) or ``date`` from text or numbers."""
    def cast(c: str, t: str) -> F.Column:
        if t == "money":
            return C.as_money(df, c)
        if t == "date":
            return C.as_date(df, c)
        return C.as_integer(df, c, t)
    return _replace(df, {c: cast(c, t) for c, t in types.items()})


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows without a business key removed (pushed down to the scan where possible)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def decode_values(df: DataFrame, col: str, mapping: Mapping[str, str], default: str | None = C.UNKNOWN,
                  match: str = "exact") -> DataFrame:
    """Codes of ``col`` mapped to labels; ``default=None`` lets other values through."""
    if match == "prefix":
        expr = C.decode_by_prefix(col, mapping, default or C.UNKNOWN)
    else:
        expr = C.decode(col, mapping, F.col(col) if default is None else default)
    return _replace(df, {col: expr})


def normalize_country(df: DataFrame, col: str, null_label: str | None = C.UNKNOWN) -> DataFrame:
    return _replace(df, {col: C.normalize_country(col, null_label)})


def fill_defaults(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """NULL numbers get their default; NULL or blank text gets its default label."""
    exprs = {}
    for c, v in values.items():
        if isinstance(v, str):
            exprs[c] = F.when(C.blank_or_null(c), F.lit(v)).otherwise(F.col(c))
        else:
            exprs[c] = F.coalesce(F.col(c), F.lit(v))
    return _replace(df, exprs)


def conform_key(df: DataFrame, col: str, prefix: str | None = None, remove: str | None = None,
                name: str | None = None) -> DataFrame:
    """A key aligned across systems: a leading ``prefix`` dropped, then ``remove`` characters removed."""
    expr = F.col(col)
    if prefix:
        expr = C.strip_prefix(expr, prefix)
    if remove:
        expr = C.remove_char(expr, remove)
    return df.withColumn(name or col, expr)


def split_product_key(df: DataFrame, col: str, how: str = "fixed") -> DataFrame:
    """Category id and sales key of a full product key, by position or by hyphen parts."""
    if how == "fixed":
        return df.withColumn("cat_id", C.category_of_key(col)).withColumn("sls_prd_key", C.sales_key_of_key(col))
    return (df.withColumn("category_id", C.category_of_key_split(col))
            .withColumn("prd_sls_key", C.sales_key_of_key_split(col)))


def parse_int_dates(df: DataFrame, cols: list[str], eight_chars: bool = False) -> DataFrame:
    """``yyyymmdd`` numbers as dates (0 and wrong lengths NULL; impossible dates fail)."""
    parse = C.date_from_eight_chars if eight_chars else C.date_from_yyyymmdd
    return _replace(df, {c: parse(c) for c in cols})


def null_future_dates(df: DataFrame, col: str, cutoff: str) -> DataFrame:
    return _replace(df, {col: C.null_after(col, cutoff)})


def date_to_text(df: DataFrame, col: str) -> DataFrame:
    return _replace(df, {col: C.date_text(col)})


def absolute_measures(df: DataFrame, cols: list[str], fill: Mapping[str, int] | None = None) -> DataFrame:
    """Measures made non-negative; those named in ``fill`` have NULL replaced first."""
    fill = fill or {}
    return _replace(df, {c: F.abs(F.coalesce(F.col(c), F.lit(fill[c])) if c in fill else F.col(c))
                         for c in cols})


def resolve_attribute(df: DataFrame, cols: list[str], name: str, sentinel: str = C.UNKNOWN) -> DataFrame:
    """``name`` is the first of ``cols`` holding a real value, else ``sentinel``."""
    return df.withColumn(name, C.first_known(*[F.col(c) for c in cols], sentinel=sentinel))


def segment_by_threshold(df: DataFrame, col: str, bands: list[tuple[float, str]], default: str,
                         name: str) -> DataFrame:
    return df.withColumn(name, C.segment(col, bands, default))
