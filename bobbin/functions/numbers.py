"""Parsing the dirty number text of upload feeds.

Spreadsheet cells carry currency signs, percent signs, thousands separators and typos.  An
unreadable cell counts as zero, as the catalog has always done, and the parse never throws
under ANSI mode: text is matched against a strict pattern before a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bobbin.functions.text import col_of, trim_ws

# A plain decimal: optional sign, digits with at most one point (one side may be empty),
# optional exponent.  Excludes inf, nan, underscores and inner spaces.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed whole number.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Characters removed from amount cells before parsing: percent, comma, rupee sign.
AMOUNT_NOISE = "[%,₹]"


def clean_amount(c: Column | str, precision: int = 14, scale: int = 2) -> Column:
    """Amount text -> decimal(precision, scale); blank, invalid or overflowing text gives 0.

    ``%``, ``,`` and ``₹`` are dropped, white space trimmed, then the text must be a plain
    decimal.  The cast rounds half-up to the column's scale.
    """
    t = trim_ws(F.regexp_replace(col_of(c), AMOUNT_NOISE, ""))
    dtype = f"decimal({precision},{scale})"
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))
    return F.coalesce(value, F.lit(0).cast(dtype))


def clean_count(c: Column | str) -> Column:
    """Count text -> bigint; drops ``,``, keeps the text before the first ``.``; else 0.

    ``1,200.75`` is 1200, ``-3.9`` is -3, ``.5`` is 0; ``₹`` and ``%`` are not removed, so
    ``₹12`` and ``18%`` are 0.
    """
    t = trim_ws(F.substring_index(F.regexp_replace(col_of(c), ",", ""), ".", 1))
    value = F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
    return F.coalesce(value, F.lit(0).cast("bigint"))
