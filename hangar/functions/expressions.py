"""Small column expressions with exactly defined semantics.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``trim_ws``: ASCII white space plus the Unicode space
# separators (no-break space, en/em spaces, ideographic space and friends).
WHITESPACE = (
    " \t\n\r\x0b\x0c\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WIDE_DECIMAL = "decimal(20,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, including no-break spaces."""
    return F.trim(_c(col), F.lit(WHITESPACE))


def norm_text(col: Column | str) -> Column:
    """Trimmed and upper-cased text, used for country names."""
    return F.upper(trim_ws(col))


def iso_date(col: Column | str) -> Column:
    """Read ``yyyy-mm-dd`` text as a date; NULL or unreadable text gives NULL."""
    return F.try_to_date(_c(col), "yyyy-MM-dd")


def month_start(col: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(col), "month")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` as bigint; negative if end is earlier."""
    return F.datediff(_c(end), _c(start)).cast("long")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Elapsed fractional hours between two zone-less timestamps.

    Counting microseconds avoids both truncation to whole hours and daylight
    saving shifts, which do not exist for zone-less timestamps.
    """
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(3.6e9)


def round2(col: Column | str) -> Column:
    """Round a double to 2 decimals, half away from zero on the scaled value.

    ``round(x * 100) / 100``: the scaled binary value decides, so 1.005 (stored
    as 1.00499999...) gives 1.0.  Adding 0.0 turns a negative zero into 0.0.
    """
    return F.round(_c(col) * F.lit(100.0), 0) / F.lit(100.0) + F.lit(0.0)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Division that gives NULL instead of failing when the divisor is 0."""
    return F.try_divide(_c(num), _c(den))


def pct(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` rounded half away from zero to 2 decimals, as double.

    The quotient is taken exactly in decimal arithmetic, so ties such as
    3.125 round up reliably; money keeps its cents; a zero or NULL ``whole`` gives NULL.
    """
    q = F.try_divide(_c(part).cast(_WIDE_DECIMAL) * F.lit(100), _c(whole).cast(_WIDE_DECIMAL))
    return F.round(q, 2).cast("double")


def sum_money(col: Column | str) -> Column:
    """Exact sum of a money column as decimal(38,2); NULL when all values are NULL."""
    return F.sum(_c(col)).cast("decimal(38,2)")


def mean_money(col: Column | str) -> Column:
    """Mean of a money column as double: the exact sum divided by the non-NULL count."""
    c = _c(col)
    return F.sum(c).cast("double") / F.count(c)


_EXACT = "decimal(38,10)"


def exact_sum_double(col: Column | str) -> Column:
    """Sum of a double column taken in fixed point, so that the result does not
    depend on how rows are split over partitions; NULL when all are NULL."""
    return F.sum(_c(col).cast(_EXACT)).cast("double")


def exact_mean_double(col: Column | str) -> Column:
    """Mean of the non-NULL values of a double column, summed in fixed point."""
    c = _c(col)
    return F.sum(c.cast(_EXACT)).cast("double") / F.count(c)
