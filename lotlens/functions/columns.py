"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (Java regex classes: space, tab, line breaks, form feed).
_EDGE_SPACE = r"^\s+|\s+$"
# A whole number, optionally written with a fraction made only of zeros ("1200.00").
_WHOLE_NUMBER = r"^([+-]?[0-9]+)(\.0*)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or holds only white space."""
    c = col_of(c)
    return c.isNull() | ~c.rlike(r"\S")


def url_digits_id(url: str | Column, pattern: str = r"([0-9]+)\z") -> Column:
    """Lot id from a URL: the trailing ASCII digits of the part before the first ``?``.

    A house whose lot pages look different passes its own ``pattern``, with the digits as group 1.

    ``/lot/12?x=9`` gives 12; ``/lot/12/`` and ``/lot/12#top`` give NULL, as does a
    NULL URL. A digit run too long for a bigint gives NULL.
    """
    before_query = F.substring_index(col_of(url), "?", 1)
    digits = F.regexp_extract(before_query, pattern, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def url_last_segment(url: str | Column) -> Column:
    """Text after the last ``/``, query and fragment included; empty if it ends in ``/``."""
    return F.substring_index(col_of(url), "/", -1)


def whole_amount(value: str | Column) -> Column:
    """Read a bid amount written as text: a whole number, or one with a zero fraction.

    ``" 1200 "`` and ``"1200.00"`` give 1200; ``"1200 SEK"``, ``"12.5"`` and blanks give NULL.
    """
    text = strip_space(value)
    integral = F.regexp_extract(text, _WHOLE_NUMBER, 1)
    return F.when(text.rlike(_WHOLE_NUMBER), integral.try_cast("bigint"))


def month_of(ts: str | Column) -> Column:
    """Calendar month ``yyyy-MM`` of a timestamp in the session time zone (UTC)."""
    return F.date_format(col_of(ts), "yyyy-MM")


def in_period(ts: str | Column, start: str, end: str) -> Column:
    """Half-open period test; literal bounds keep the filter pushable into the scan."""
    c = col_of(ts)
    return (c >= F.lit(start).cast("timestamp")) & (c < F.lit(end).cast("timestamp"))


def report_month_filter(month: str | Column, first: str, last: str, excluded: Iterable[str]) -> Column:
    """Inclusive month range minus excluded months; NULL months never qualify."""
    m = col_of(month)
    return m.between(first, last) & ~m.isin(list(excluded))


def channel_of(attribution: str | Column, uncertain_label: str) -> Column:
    """Reporting channel: the attribution, or the uncertain label when it is NULL."""
    return F.coalesce(col_of(attribution), F.lit(uncertain_label))


def whole_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch with the fraction dropped (times are truncated, not rounded)."""
    return F.unix_seconds(col_of(ts))


def round_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Computed in exact integer arithmetic on non-negative whole numbers, so the result
    does not depend on how an engine rounds binary floating point. NULL when ``den``
    is 0 or NULL.
    """
    n = col_of(num).cast("bigint")
    d = F.nullif(col_of(den).cast("bigint"), F.lit(0).cast("bigint"))
    scale = 10 ** places
    scaled = F.call_function("div", n * (2 * scale) + d, d * 2)
    return (scaled / F.lit(scale)).cast("double")
