"""Date and time Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_strict(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text read strictly in one format; other shapes and impossible dates give NULL."""
    text = _col(c)
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$" if fmt == "yyyy-MM-dd" else None
    parsed = F.try_to_date(text, fmt)
    return F.when(text.rlike(shape), parsed) if shape else parsed


_DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def parse_timestamp_ntz(c: ColumnOrName, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text read as a timestamp without time zone; malformed text and impossible times give NULL.

    For the default format the text is checked against the exact shape and
    then cast straight to a timestamp without zone, so the result does not
    depend on the session time zone (a parse through a zoned timestamp would
    move wall-clock times that fall into a daylight-saving gap).
    """
    text = _col(c)
    if fmt == "yyyy-MM-dd HH:mm:ss":
        return F.when(text.rlike(_DATE_TIME), text.try_cast("timestamp_ntz"))
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")


def year_month(c: ColumnOrName) -> Column:
    """Integer month key YYYYMM."""
    d = _col(c)
    return F.year(d) * 100 + F.month(d)


_MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(c: ColumnOrName) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without time zone, read as wall-clock time.

    Built from the date and time fields, so it does not depend on the session
    time zone (zone-aware arithmetic would shift times inside a
    daylight-saving gap).
    """
    t = _col(c)
    day = F.unix_date(t.cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), t)  # seconds with their fraction
    return (
        day * _MICROS_PER_DAY
        + F.hour(t).cast("bigint") * 3_600_000_000
        + F.minute(t).cast("bigint") * 60_000_000
        + (seconds * 1_000_000).cast("bigint")
    )


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole 24-hour periods from start to end (36 hours gives 1), on wall-clock time."""
    diff = wall_clock_micros(end) - wall_clock_micros(start)
    return F.floor(diff / F.lit(_MICROS_PER_DAY)).cast("bigint")


def date_series(first: str, last: str) -> Column:
    """Array of every date from first to last, both included."""
    return F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 DAY"))


def in_period(ts: ColumnOrName, start: str, end: str | None = None) -> Column:
    """Half-open range start <= ts < end; the end is optional."""
    t = _col(ts)
    cond = t >= F.lit(start).cast("timestamp_ntz")
    if end is not None:
        cond = cond & (t < F.lit(end).cast("timestamp_ntz"))
    return cond
