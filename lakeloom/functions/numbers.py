"""Numeric Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: ColumnOrName, to: str) -> Column:
    """Cast that gives NULL for malformed input instead of failing under ANSI mode."""
    return _col(c).try_cast(to)


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL so that comparisons and NULL checks treat it as missing."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def parse_grouped_number(c: ColumnOrName) -> Column:
    """Text such as '1,250,500' or '1250.5' as a double.

    Every comma is removed; what remains must be digits with an optional
    '.' and digits. Signs, exponents and suffixes ('-3', '1.2E9', '2.1B') give NULL.
    """
    bare = F.regexp_replace(_col(c).cast("string"), ",", "")
    return F.when(bare.rlike(r"^[0-9]+(\.[0-9]+)?$"), try_cast(bare, "double"))


def parse_whole_number(c: ColumnOrName, to: str = "bigint") -> Column:
    """Text read as a decimal number with any fraction dropped ('12345.0' gives 12345).

    Anything that is not a plain decimal number gives NULL.
    """
    text = F.trim(_col(c).cast("string"))
    ok = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, try_cast(try_cast(text, "decimal(38,10)"), to))


def parse_int(c: ColumnOrName, to: str = "int") -> Column:
    """Text that is an integer (optional sign) in range of the target type; otherwise NULL.

    Under ANSI rules a text cast accepts only integer syntax, so text with a
    fraction or other characters gives NULL here.
    """
    return try_cast(F.trim(_col(c)), to)


def affine_clamp(c: ColumnOrName, m=1.0, b=0.0, lo=None, hi=None) -> Column:
    """m * x + b, limited to [lo, hi] when bounds are given; NULL stays NULL."""
    x = _col(c)
    y = x * m + b
    if lo is not None:
        y = F.when(y < lo, F.lit(lo)).otherwise(y)
    if hi is not None:
        y = F.when(y > hi, F.lit(hi)).otherwise(y)
    return F.when(x.isNotNull(), y)
