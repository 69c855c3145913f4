"""Column expressions for raw basket lines.

All of these are built-in Spark expressions, so they run inside whole-stage
generated code with no Python in the hot path.

The basket split rule follows the JVM's ``String.split(",")``: an empty line
is one empty item; otherwise trailing commas are dropped, a line of commas
only has no items, and the rest splits at every comma keeping empty fields in
between. Items are exact text: no trimming, case folding or Unicode
normalisation, and a final carriage return stays in the last item.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_commas(line: str | Column) -> Column:
    """The line without its trailing commas (a final carriage return is kept,
    so ``'a,\\r'`` is unchanged)."""
    return F.rtrim(_col(line), F.lit(","))


def basket_items(line: str | Column) -> Column:
    """The ordered items of a basket line, as ``array<string>``; never null.

    A null line is treated as having no items.
    """
    line = _col(line)
    body = strip_trailing_commas(line)
    empty = F.array().cast("array<string>")
    return (
        F.when(line.isNull(), empty)
        .when(line == F.lit(""), F.array(F.lit("")))
        .when(body == F.lit(""), empty)
        .otherwise(F.split(body, ",", -1))
    )


def without_final_cr(line: str | Column) -> Column:
    """The line without one final carriage return."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def comma_count(text: str | Column) -> Column:
    text = _col(text)
    return F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))


def pair_text(key: str | Column, count: str | Column) -> Column:
    """Render ``(key,count)`` with no space, quoting or escaping."""
    return F.concat(F.lit("("), _col(key), F.lit(","), _col(count).cast("string"), F.lit(")"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(day: str | Column) -> Column:
    """The Monday starting the ISO week of a date (no time zone involved)."""
    day = _col(day)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in hours, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def is_ascii(text: str | Column) -> Column:
    """True when the text holds only ASCII characters (always NFC): in UTF-8
    only ASCII characters take one byte each."""
    text = _col(text)
    return F.octet_length(text) == F.length(text)
