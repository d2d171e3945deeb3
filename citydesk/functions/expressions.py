"""Scalar Column helpers.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trim_ws: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

# A wall-clock time as the source writes it: date, 'T', 24-hour time with
# seconds and an optional fraction. Anything else does not parse.
DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"
)

# A decimal number with an optional exponent, or NaN.
NUMBER_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan))\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing whitespace (not only spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL value that is empty after trimming whitespace."""
    return trim_ws(c) == F.lit("")


def is_missing(c: Column | str) -> Column:
    """NULL or blank. Never NULL itself."""
    c = _col(c)
    return c.isNull() | F.coalesce(is_blank(c), F.lit(False))


def parse_datetime(c: Column | str) -> Column:
    """Parse source time text to a zone-less timestamp, NULL when it does not parse.

    The text is trimmed, must match ``DATETIME_PATTERN`` and must name a real
    calendar time (the cast rejects 30 February). No session time zone is
    involved, so daylight-saving gaps do not move values.
    """
    t = trim_ws(c)
    return F.when(t.rlike(DATETIME_PATTERN), t.try_cast("timestamp_ntz"))


def parse_double(c: Column | str) -> Column:
    """Decimal text (exponent allowed) or NaN to double; NULL for anything else.

    Spark's own cast also accepts suffixes such as ``d`` and surrounding
    spaces, so the text is checked against ``NUMBER_PATTERN`` first.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def normalize_label(c: Column | str) -> Column:
    """Upper-case the whitespace-trimmed value; blank stays blank."""
    return F.upper(trim_ws(c))


def default_if_blank(c: Column | str, default: str = "UNKNOWN") -> Column:
    """Trimmed value, with NULL or blank replaced by ``default``."""
    return F.coalesce(F.nullif(trim_ws(c), F.lit("")), F.lit(default))


def day_of(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return _col(ts).cast("date")


def hour_of(ts: Column | str) -> Column:
    """Cut a zone-less timestamp to the start of its hour, staying zone-less.

    ``date_trunc`` would pass through the session time zone; building the
    value from its fields keeps 02:30 on a daylight-saving day at 02:00.
    """
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def hour_diff(end: Column | str, start: Column | str) -> Column:
    """Hour boundaries crossed between two zone-less times (10:59 to 11:01 is 1)."""
    end, start = _col(end), _col(start)
    return F.datediff(day_of(end), day_of(start)) * F.lit(24) + F.hour(end) - F.hour(start)


def ratio_half_up(n: Column | str, d: Column | str, places: int) -> Column:
    """``n / d`` rounded half up to ``places`` decimals, computed on integers.

    Both operands must be non-negative integers. Rounding the exact ratio
    avoids the binary-fraction ties of rounding a double (1.005 -> 1.0), and
    the result does not depend on summation order. NULL when ``d`` is 0 or
    NULL.
    """
    m = 10**places
    n = _col(n).cast("long")
    d = _col(d).cast("long")
    q = F.call_function("div", n * F.lit(2 * m) + d, d * F.lit(2))
    return F.when(d != F.lit(0), q / F.lit(float(m)))
