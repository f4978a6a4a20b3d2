"""Date and time column expressions: short US dates, epochs, buckets and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_short_us_date(col: str | Column, pivot: int = 50) -> Column:
    """``M/d/yy`` text to a date; ``yy >= pivot`` is 19yy, otherwise 20yy; invalid gives null."""
    c = _c(col)
    month = F.regexp_extract(c, SHORT_US_DATE, 1)
    day = F.regexp_extract(c, SHORT_US_DATE, 2)
    yy = F.regexp_extract(c, SHORT_US_DATE, 3).try_cast("int")
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    text = F.concat_ws("-", year.cast("string"), month, day)
    return F.when(c.rlike(SHORT_US_DATE), F.try_to_date(text, "yyyy-M-d"))


def epoch_seconds_of_date(col: str | Column) -> Column:
    """Epoch seconds of midnight UTC of a date (time-zone independent)."""
    return F.unix_date(_c(col)).cast("bigint") * 86400


def iso_date(col: str | Column) -> Column:
    """``yyyy-MM-dd`` text with the calendar year (never the week-based year)."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def floor_epoch_millis(col: str | Column, seconds: int) -> Column:
    """Floor epoch milliseconds to a ``seconds``-wide bucket in exact integer arithmetic."""
    c = _c(col)
    return c - F.pmod(c, F.lit(seconds * 1000))


def utc_date_of_micros(col: str | Column) -> Column:
    """UTC calendar date of epoch microseconds, by floor division (no time zone lookup)."""
    return F.date_from_unix_date(F.floor(_c(col) / 86_400_000_000).cast("int"))


def reformat_date(col: str | Column, from_pattern: str, to_pattern: str) -> tuple[Column, Column]:
    """Parse with ``from_pattern``; return (epoch seconds, text in ``to_pattern``)."""
    ts = F.try_to_timestamp(_c(col), F.lit(from_pattern))
    return F.unix_seconds(ts), F.date_format(ts, to_pattern)
