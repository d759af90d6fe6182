"""Column expressions for blanks, defaults, rounding and censored values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for null or the empty string."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def empty_to_null(c: str | Column) -> Column:
    """The empty string becomes null; other values are kept as typed."""
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def default_blank(c: str | Column, default: str | Column) -> Column:
    """Null or empty text becomes ``default``."""
    c = col(c)
    d = default if isinstance(default, Column) else F.lit(default)
    return F.when(is_blank(c), d).otherwise(c)


def is_titer(potency_type: str | Column) -> Column:
    """Titer types (NT*, NC*): higher values mean stronger neutralization."""
    t = col(potency_type)
    return t.startswith("NT") | t.startswith("NC")


def round_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` decimals; values that overflow become null."""
    return col(c).try_cast(f"decimal({precision},{scale})")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Exact decimal ratio; a zero or null divisor gives null."""
    return F.try_divide(col(num), col(den))


def months_from_days(days: str | Column) -> Column:
    """Whole months from a day count: ``max(round(days / 30), 1)``, halves up."""
    d = col(days)
    # floor((d + 15) / 30) is round-half-up of d / 30 for d >= 0, in integers.
    months = F.floor((d + F.lit(15)) / F.lit(30))
    return F.greatest(months, F.lit(1)).cast("decimal(4,0)")


def join_key(*cols: str | Column, sep: str = "|") -> Column:
    """Text key of several columns; a null part reads as the empty string."""
    return F.concat_ws(sep, *[F.coalesce(col(c).cast("string"), F.lit("")) for c in cols])
