"""Date and time expressions: month windows and the short formats used on printed reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from bobbin.functions.text import col_of

# Display patterns (English month abbreviations): statement date '05-Mar-25',
# move time '05-Mar 09:07', clock time '09:07', receipt minute '202503050907', day '20250305'.
STATEMENT_DATE = "dd-MMM-yy"
MOVE_TIME = "dd-MMM HH:mm"
CLOCK_TIME = "HH:mm"
RECEIPT_MINUTE = "yyyyMMddHHmm"
DAY_STAMP = "yyyyMMdd"


def month_window(year: int, month: int) -> tuple[Column, Column]:
    """A month's first midnight and the next month's, which the optimiser folds into literals."""
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return first.cast("timestamp_ntz"), F.add_months(first, 1).cast("timestamp_ntz")


def wall_clock(value: dt.datetime | Column) -> Column:
    """A timestamp_ntz literal with exactly this wall-clock time (no time-zone conversion)."""
    return value if isinstance(value, Column) else F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_window(c: Column | str, start: dt.datetime | Column, end: dt.datetime | Column) -> Column:
    """Half-open time window test on a timestamp_ntz column; pushes down to Parquet."""
    c = col_of(c)
    return (c >= wall_clock(start)) & (c < wall_clock(end))


def day_of(c: Column | str) -> Column:
    """Calendar date of a naive timestamp (``date_trunc`` would change the type)."""
    return F.to_date(col_of(c))
