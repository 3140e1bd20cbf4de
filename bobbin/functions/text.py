"""Text cleaning on columns.

Feeds and forms arrive with stray spaces, tabs, non-breaking spaces and the literal ``nan``
for blank cells.  These helpers stay inside Spark's JVM expressions so they run in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a Java regex class: TAB..CR, SPACE, NEL, NBSP,
# OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE SEPARATOR, PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITE_SPACE_CLASS = r"[\t\n\u000B\f\r \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

_EDGE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is null or empty after trimming Unicode white space."""
    c = col_of(c)
    return c.isNull() | (trim_ws(c) == "")


def present_token(c: Column | str) -> Column:
    """Trimmed text, or null when blank or the spreadsheet placeholder ``nan`` in any case."""
    t = trim_ws(c)
    return F.when((t != "") & (F.lower(t) != "nan"), t)


def filled(c: Column | str) -> Column:
    """True when the cell holds something other than white space (the raw value is kept)."""
    c = col_of(c)
    return c.isNotNull() & (trim_ws(c) != "")
