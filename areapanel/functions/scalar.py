"""Scalar column functions.

Every function here builds a native Spark expression, so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Leading or trailing white space, Unicode-aware: tabs, non-breaking and
#: other Unicode spaces included, inner spaces untouched.
EDGE_SPACE = r"(?U)^\s+|\s+$"

#: A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

#: ISO-8601 date or date-time text, with optional fraction and offset.
ISO_DATETIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def null_nan(c) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_even(c, scale: int = 2) -> Column:
    """Round a double to ``scale`` places, ties to even.

    100·x is rounded to the nearest integer in binary floating point (ties
    to even) and divided back, which is what NumPy's ``round`` does; Spark's
    ``round`` and ``bround`` work in decimal and differ on many values.
    Adding 0.0 turns a negative zero into zero.
    """
    factor = F.lit(float(10**scale))
    return F.rint(_col(c).cast("double") * factor) / factor + F.lit(0.0)


def decimal_text(c) -> Column:
    """Parse raw text as a decimal number (double).

    Surrounding white space is ignored. Empty text, tokens such as ``NA`` or
    ``n.d.``, and anything else that is not a plain decimal number give null.
    """
    s = strip_text(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def whole_number_text(c) -> Column:
    """Parse raw decimal text as a whole number, truncating toward zero.

    ``'1216.0'`` gives 1216 and ``'-2.7'`` gives -2. The integer part is
    taken from the text itself, so large values do not pass through a
    double. Text that is not a decimal number gives null.
    """
    s = strip_text(c)
    sign = F.regexp_extract(s, r"^([+-]?)", 1)
    digits = F.regexp_extract(s, r"^[+-]?([0-9]*)", 1)
    whole = F.when(digits == "", F.lit("0")).otherwise(F.concat(sign, digits))
    return F.when(s.rlike(DECIMAL_TEXT), whole.try_cast("bigint"))


def iso_year(c) -> Column:
    """The calendar year written in ISO-8601 text.

    The offset never moves the year: ``2016-01-01T00:30:00+01:00`` is 2016.
    Null, malformed or impossible dates (month 13, ``n/d``) give null.
    """
    c = _col(c)
    return F.when(
        c.rlike(ISO_DATETIME_TEXT),
        F.year(c.try_cast("timestamp_ntz")).cast("bigint"),
    )


def active_years(created, modified, min_year: int) -> Column:
    """Years from ``max(created year, min_year)`` to the modified year.

    Returns ``array<bigint>``, or null when either year is missing or the
    range is empty (``sequence`` would otherwise count down).
    """
    return year_range(iso_year(created), iso_year(modified), min_year)


def year_range(start, end, min_year: int) -> Column:
    """Years from ``max(start, min_year)`` to ``end``, from year columns.

    Null when either year is null or the range is empty. Give it columns
    that already hold the years, so each timestamp is parsed once per row.
    """
    start, end = _col(start), _col(end)
    lo = F.greatest(start, F.lit(min_year).cast("bigint"))
    return F.when(
        start.isNotNull() & end.isNotNull() & (lo <= end),
        F.sequence(lo, end),
    )


def year_start_date(year) -> Column:
    """1 January of the given year, as a date."""
    return F.make_date(_col(year).cast("int"), F.lit(1), F.lit(1))


def percent_change(base, end, scale: int = 2) -> Column:
    """100·|end − base| / |base|, rounded half to even.

    Null when either value is null or the base is 0. The difference is scaled
    by 100 before it is divided, so that exact halves stay exact.
    """
    base = _col(base).cast("double")
    end = _col(end).cast("double")
    return round_half_even(F.when(base != 0, F.lit(100.0) * F.abs(end - base) / F.abs(base)), scale)


def change_label(base, end, pct) -> Column:
    """Signed percentage label such as ``+12.5%`` or ``-50.0%``.

    The sign is ``+`` when base <= end. The number is printed with two
    decimals less one trailing zero. Null when ``pct`` is null.
    """
    pct = _col(pct)
    digits = F.regexp_replace(F.format_string("%.2f", pct), "0$", "")
    sign = F.when(_col(base) <= _col(end), F.lit("+")).otherwise(F.lit("-"))
    return F.when(pct.isNotNull(), F.concat(sign, digits, F.lit("%")))
