"""Text rendering helpers that keep null handling explicit.

``format_string('%.2f', NULL)`` and ``concat`` with a null both surprise, so
every renderer states what a null prints as.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(value, null_as: str | None = None) -> Column:
    """Two decimals, halves away from zero, no thousands separator."""
    v = _col(value)
    text = F.format_string("%.2f", F.round(v.cast("double"), 2))
    if null_as is None:
        return F.when(v.isNotNull(), text)
    return F.when(v.isNotNull(), text).otherwise(F.lit(null_as))


def or_none(value) -> Column:
    """Text of a value, with a null shown as 'None'."""
    return F.coalesce(_col(value).cast("string"), F.lit("None"))


def shortest_decimal(value) -> Column:
    """Shortest round-trip decimal text of a double ('0.07', '1.0'), null as 'None'.

    Doubles print in plain notation between 1e-4 and 1e16 and in scientific
    notation outside, with a two-digit exponent.
    """
    v = _col(value).cast("double")
    plain = v.cast("string")
    # Spark switches to scientific notation at 1e7 and below 1e-3; rewrite
    # those cases in plain notation through an exact decimal.
    as_decimal = F.regexp_replace(
        F.regexp_replace(v.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    needs_plain = (F.abs(v) >= 1e7) & (F.abs(v) < 1e16) | ((F.abs(v) >= 1e-4) & (F.abs(v) < 1e-3))
    return F.when(v.isNull(), F.lit("None")).when(needs_plain, as_decimal).otherwise(plain)


def clock_text(ts: Column | None = None) -> Column:
    """A wall-clock timestamp as 'yyyy-MM-dd HH:mm:ss' in the session time zone."""
    return F.date_format(ts if ts is not None else F.current_timestamp(), TIMESTAMP_TEXT)
