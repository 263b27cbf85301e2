"""Column expressions for cleansing and conforming source values.

Each function returns a native Spark ``Column`` so it runs inside whole-stage
code generation; none of them evaluates Python per row.  All take and return
columns, so jobs compose them inside a single ``select`` where every rule must
see the raw values of the line.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, NumericType

UNKNOWN = "Unknown"

# Code tables of the CRM and ERP systems (code after trimming and upper-casing
# -> label).
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
GENDER_CODES_AND_WORDS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Spellings of the United States in the location extract (upper-cased).
UNITED_STATES_SPELLINGS = ("US", "USA", "UNITED STATES")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Leading and trailing spaces removed; tabs and other white space stay."""
    return F.trim(col(c))


def code_of(c: str | Column) -> Column:
    """The comparison form of a code: space-trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def decode(c: str | Column, mapping: Mapping[str, str], default: str | Column | None = UNKNOWN) -> Column:
    """Map a code to its label by exact match on the trimmed, upper-cased value.

    Values outside the mapping (NULL and blank included) get ``default``; pass
    a column (such as the input itself) to let them through unchanged.
    """
    key = code_of(c)
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    other = default if isinstance(default, Column) else F.lit(default)
    return other if expr is None else expr.otherwise(other)


def decode_by_prefix(c: str | Column, prefixes: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a value by the first letter(s) of its trimmed, upper-cased form."""
    key = code_of(c)
    expr = None
    for prefix, label in prefixes.items():
        cond = key.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def blank_or_null(c: str | Column) -> Column:
    return col(c).isNull() | (F.trim(col(c)) == F.lit(""))


def unknown_if_blank(c: str | Column) -> Column:
    """``Unknown`` for NULL or blank text, otherwise the value unchanged."""
    return F.when(blank_or_null(c), F.lit(UNKNOWN)).otherwise(col(c))


def normalize_country(c: str | Column, null_label: str | None = UNKNOWN) -> Column:
    """Conform country spellings.

    The United States in any case and spacing becomes ``United States``;
    exactly ``DE`` (after trimming, case-sensitive) becomes ``Germany``; blank
    becomes ``Unknown``; NULL becomes ``null_label``; anything else is kept as
    typed, untrimmed.
    """
    c = col(c)
    expr = (
        F.when(code_of(c).isin(*UNITED_STATES_SPELLINGS), F.lit("United States"))
        .when(F.trim(c) == F.lit("DE"), F.lit("Germany"))
        .when(F.trim(c) == F.lit(""), F.lit(UNKNOWN))
    )
    if null_label is not None:
        expr = expr.when(c.isNull(), F.lit(null_label))
    return expr.otherwise(c)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Drop a leading, case-sensitive ``prefix``; other values unchanged."""
    c = col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def remove_char(c: str | Column, ch: str) -> Column:
    return F.replace(col(c), F.lit(ch), F.lit(""))


def conform_customer_id(c: str | Column) -> Column:
    """An ERP customer id in CRM form: leading ``NAS`` removed, then hyphens."""
    return remove_char(strip_prefix(c, "NAS"), "-")


def category_of_key(c: str | Column) -> Column:
    """Category id of a full product key by position: characters 1-5, ``-`` -> ``_``."""
    return F.replace(F.substring(col(c), 1, 5), F.lit("-"), F.lit("_"))


def sales_key_of_key(c: str | Column) -> Column:
    """Sales-side key of a full product key by position: character 7 on."""
    return F.substring(col(c), 7, 1 << 30)


def key_part(c: str | Column, n: int) -> Column:
    """The n-th hyphen-separated part (from 1); empty past the last part."""
    return F.split_part(col(c), F.lit("-"), F.lit(n))


def category_of_key_split(c: str | Column) -> Column:
    """Category id from hyphen parts 1 and 2 joined by ``_`` (NULL parts skipped)."""
    return F.concat_ws("", key_part(c, 1), F.lit("_"), key_part(c, 2))


def sales_key_of_key_split(c: str | Column) -> Column:
    """Sales key from hyphen parts 3, 4 and 5 joined by ``-``.

    A four-part key therefore keeps a trailing hyphen, as the star profile
    always produced it.
    """
    return F.concat_ws(
        "", key_part(c, 3), F.lit("-"), key_part(c, 4), F.lit("-"), key_part(c, 5))


def _date_of_number(n: Column) -> Column:
    # n is a positive eight-digit integer; an impossible calendar date stops
    # the job whatever the ANSI setting (make_date raises, or gives NULL).
    year = F.floor(n / 10000).cast("int")
    month = (F.floor(n / 100) % 100).cast("int")
    day = (n % 100).cast("int")
    failure = F.raise_error(F.concat(F.lit("not a calendar date: "), n.cast("string"))).cast("date")
    return F.coalesce(F.make_date(year, month, day), failure)


def date_from_yyyymmdd(c: str | Column) -> Column:
    """A ``yyyymmdd`` number as a date, computed arithmetically (no text parsing).

    NULL, 0 and values that are not eight digits give NULL; an eight-digit
    value that is no calendar date fails the job.
    """
    n = col(c).cast("bigint")
    return F.when(n.between(F.lit(10_000_000), F.lit(99_999_999)), _date_of_number(n))


def date_from_eight_chars(c: str | Column) -> Column:
    """A ``yyyymmdd`` number as a date when its decimal text has eight characters.

    Eight characters are eight digits, or a minus sign and seven digits; the
    latter is no calendar date and fails the job.  Other lengths give NULL.
    """
    n = col(c).cast("bigint")
    failure = F.raise_error(F.concat(F.lit("not a calendar date: "), n.cast("string"))).cast("date")
    return (
        F.when(n.between(F.lit(10_000_000), F.lit(99_999_999)), _date_of_number(n))
        .when(n.between(F.lit(-9_999_999), F.lit(-1_000_000)), failure)
    )


def iso_date(c: str | Column) -> Column:
    """A ``yyyy-MM-dd`` text (or a date) as a date; blank text gives NULL."""
    text = F.trim(col(c).cast("string"))
    return F.to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def date_text(c: str | Column) -> Column:
    """A date rendered as ``yyyy-MM-dd`` text; NULL, blank and zero dates give NULL."""
    text = F.trim(col(c).cast("string"))
    return F.when(~text.isin("", "0000-00-00"), text)


def as_date(df, c: str) -> Column:
    """Column ``c`` of ``df`` as a date, whether stored as a date or as ISO text."""
    return F.col(c) if isinstance(df.schema[c].dataType, DateType) else iso_date(c)


def as_money(df, c: str) -> Column:
    """Column ``c`` of ``df`` as ``decimal(12,2)``, from a number or from text."""
    if isinstance(df.schema[c].dataType, NumericType):
        return F.col(c).cast("decimal(12,2)")
    return money(c)


def as_integer(df, c: str, type_name: str = "bigint") -> Column:
    """Column ``c`` of ``df`` as an integer type, rounding exact decimals."""
    if isinstance(df.schema[c].dataType, IntegralType):
        return F.col(c).cast(type_name)
    return int_from_number(c, type_name)


def null_after(c: str | Column, cutoff: str) -> Column:
    """NULL for dates after the fixed ``cutoff`` (``yyyy-MM-dd``), else unchanged."""
    c = col(c)
    return F.when(c <= F.to_date(F.lit(cutoff)), c)


def int_from_number(c: str | Column, type_name: str = "bigint") -> Column:
    """Exact decimal to integer, rounding half away from zero like a SQL cast."""
    return F.round(col(c)).cast(type_name)


def money(c: str | Column) -> Column:
    """Text or number as ``decimal(12,2)``; blank text gives NULL."""
    c = col(c)
    return F.nullif(F.trim(c.cast("string")), F.lit("")).cast("decimal(12,2)")


def repaired_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Sales amount repaired from raw amount, quantity and price.

    First match wins: missing or zero amount gives ``|q| * |coalesce(p, 0)|``;
    a negative one its absolute value; an amount differing from ``|q| * |p|``
    is replaced by it; otherwise the amount stands.
    """
    a, q, p = col(amount), col(qty), col(price)
    product = F.abs(q) * F.abs(p)
    return (
        F.when(a.isNull() | (a == 0), F.abs(q) * F.abs(F.coalesce(p, F.lit(0))))
        .when(a < 0, F.abs(a))
        .when(product != a, product)
        .otherwise(a)
    )


def repaired_price(price: str | Column, amount: str | Column, qty: str | Column) -> Column:
    """Unit price repaired from raw price, amount and quantity.

    Negative gives its absolute value; zero gives NULL; missing gives the raw
    amount divided by ``|q|``, truncated toward zero (NULL when ``q`` is 0).
    """
    p, a, q = col(price), col(amount), col(qty)
    derived = F.when(q == 0, F.lit(None)).otherwise(
        F.try_divide(a.cast("bigint"), F.abs(q).cast("bigint")).cast("double"))
    return (
        F.when(p < 0, F.abs(p))
        .when(p == 0, F.lit(None).cast("int"))
        .when(p.isNull(), _truncate(derived).cast("int"))
        .otherwise(p)
    )


def _truncate(x: Column) -> Column:
    # Toward zero, for quotients of integers.
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))


def first_known(*values: Column, sentinel: str = UNKNOWN) -> Column:
    """The first value that is neither NULL nor ``sentinel``; else ``sentinel``."""
    return F.coalesce(*[F.nullif(v, F.lit(sentinel)) for v in values], F.lit(sentinel))


def segment(c: str | Column, bands: Iterable[tuple[float, str]], default: str) -> Column:
    """Label a measure by descending, inclusive thresholds; NULL gets ``default``."""
    c = col(c)
    expr = None
    for threshold, label in bands:
        cond = c >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double: the exact sum divided by the count.

    Summing exactly first avoids the rounding drift of a floating-point running
    mean, so results do not depend on how rows are partitioned.
    """
    c = col(c)
    n = F.count(c)
    return F.sum(c).cast("double") / F.when(n > 0, n)
