"""Report formatting: turning numbers and dates into print-ready text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bobbin.functions.text import col_of


def money_text(c: Column | str) -> Column:
    """'1,234.50': rounded half-up to 2 places first, since format_number rounds half-even."""
    return F.format_number(F.round(col_of(c), 2), 2)


def serial(prefix: str, day_text: Column, n: Column) -> Column:
    """'<prefix>-<day>-<n>' with n written with at least three digits."""
    return F.concat(F.lit(prefix + "-"), day_text, F.lit("-"), F.format_string("%03d", n))
