"""Lenient and strict readers for raw text columns.

Landed files carry every value as text, and much of it is dirty. These helpers turn
text into typed values with JVM-side expressions only (regular expressions, ``try_*``
casts and the strict date-time parser), so they stay inside whole-stage code generation and
never raise under ANSI mode: text that cannot be read becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then digits with an optional fraction, or a bare fraction.
INTEGER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# The same with an optional decimal exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Leading date and time digits of a lenient timestamp: y-M-d H:m:s, unpadded allowed, and any
# zeros before the year. Longer years would overflow a timestamp.
LENIENT_TIME = r"^0*(\d{1,4}-\d+-\d+ \d+:\d+:\d+)"
# The only layout a strict timestamp may have: yyyy-MM-dd HH:mm:ss and nothing else.
STRICT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# What most times look like: fields that a plain cast reads, and nothing after them.
PLAIN_TIME = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"
# A calendar date written yyyy-MM-dd.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters (not other white space)."""
    return F.trim(_col(c))


def lenient_int(c: str | Column) -> Column:
    """Read integer text the way a non-ANSI cast does: ``' 3 '`` is 3, ``'-3.7'`` is -3,
    ``'.5'`` is 0; exponents, separators, ``NaN``, empty text and values outside the
    32-bit range are NULL. A fraction is truncated toward zero.

    Text that a cast reads and writes back unchanged needs no regular expression."""
    t = trim_spaces(c)
    plain = t.try_cast("int")
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    whole = F.regexp_extract(t, r"^[+-]?(\d*)", 1)
    digits = F.when(whole == "", F.lit("0")).otherwise(whole)
    value = F.concat(sign, digits).try_cast("int")
    return F.when(plain.cast("string") == t, plain).when(t.rlike(INTEGER_TEXT), value)


def lenient_double(c: str | Column) -> Column:
    """Read decimal text, exponent allowed (``'1e3'`` is 1000.0); anything else,
    including ``NaN``, infinities, separators and currency signs, is NULL."""
    t = trim_spaces(c)
    value = t.try_cast("double")
    finite = value.isNotNull() & (F.abs(value) != F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_TEXT) & finite, value)


def parse_timestamp_lenient(c: str | Column) -> Column:
    """Read the leading ``y-M-d H:m:s`` digits of the text as a UTC time.

    Unpadded fields are accepted and trailing text (``.123``, `` IST``) is ignored, as a
    legacy lenient parser does. A bare date, junk, or an impossible calendar time
    (``2023-02-30 ...``, hour 24, second 60) is NULL. A cast reads plain times. Of other text
    a regular expression cuts the prefix and the JVM's strict date-time parser, which is
    slower, reads it; the session time zone is UTC."""
    t = _col(c)
    prefix = F.regexp_extract(t, LENIENT_TIME, 1)
    return F.when(t.rlike(PLAIN_TIME), t.try_cast("timestamp")).otherwise(F.try_to_timestamp(prefix, F.lit("y-M-d H:m:s")))


def parse_timestamp_strict(c: str | Column) -> Column:
    """Read text that is exactly ``yyyy-MM-dd HH:mm:ss`` as a UTC time, else NULL."""
    t = _col(c)
    return F.when(t.rlike(STRICT_TIME), t.try_cast("timestamp"))


def parse_iso_date(c: str | Column) -> Column:
    """Read text that is exactly a ``yyyy-MM-dd`` calendar date, else NULL."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def year_month_by_position(c: str | Column) -> tuple[Column, Column]:
    """Year from characters 1-4 and month from characters 6-7 of a date text, with no
    calendar check; NULL when the text is too short or those characters are not digits."""
    t = _col(c)
    year_text = F.substring(t, 1, 4)
    month_text = F.substring(t, 6, 2)
    year = F.when(year_text.rlike(r"^\d{4}$"), year_text.cast("int"))
    month = F.when(month_text.rlike(r"^\d{2}$"), month_text.cast("int"))
    return year, month


def line_total(quantity: str | Column, unit_price: str | Column) -> Column:
    """Items times unit price as a double; NULL when either factor is NULL."""
    return (_col(quantity).cast("double") * _col(unit_price).cast("double")).cast("double")


def fits_decimal(x: Column, as_decimal: Column) -> Column:
    """True where a double keeps its value, up to double rounding, as ``decimal(38,10)``."""
    return as_decimal.isNotNull() & (F.abs(as_decimal.cast("double") - x) <= F.abs(x) * 1e-12)


def exact_double_sum(c: str | Column) -> Column:
    """Sum of a double column that does not depend on the order rows are added in.

    Each value is held as ``decimal(38,10)`` and summed exactly, then returned as a double,
    so partial aggregates combined in any order give the same answer. If a value does not
    fit the decimal, because it is too large or has more than ten decimals, or the exact sum
    overflows, the plain double sum is returned instead.
    NULL when no value is present, as ``sum`` is."""
    x = _col(c)
    as_decimal = x.try_cast("decimal(38,10)")
    exact = F.try_sum(as_decimal)
    unfit = F.count_if(x.isNotNull() & ~fits_decimal(x, as_decimal))
    return F.when((unfit == 0) & exact.isNotNull(), exact.cast("double")).otherwise(F.sum(x))


def exact_sum_parts(c: str | Column) -> Column:
    """What :func:`exact_double_sum` sums up, as one struct, so that the sums of small groups
    can be merged into those of larger ones by :func:`merged_double_sum`."""
    x = _col(c)
    as_decimal = x.try_cast("decimal(38,10)")
    exact = F.try_sum(as_decimal)
    unfit = F.count_if(x.isNotNull() & ~fits_decimal(x, as_decimal))
    return F.struct(
        exact.alias("exact"), F.sum(x).alias("plain"), ((unfit > 0) | (exact.isNull() & (F.count(x) > 0))).alias("inexact")
    )


def merged_double_sum(parts: str) -> Column:
    """The sum over all rows behind a column of :func:`exact_sum_parts`."""
    exact = F.try_sum(F.col(f"{parts}.exact"))
    fits = ~F.bool_or(F.col(f"{parts}.inexact")) & exact.isNotNull()
    return F.when(fits, exact.cast("double")).otherwise(F.sum(F.col(f"{parts}.plain")))


def exact_double_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values, as :func:`exact_double_sum` over their count."""
    x = _col(c)
    return exact_double_sum(x) / F.count(x)
