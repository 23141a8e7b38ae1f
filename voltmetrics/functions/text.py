"""Whitespace stripping that matches Python's ``str.strip``.

Spark's plain ``trim`` only removes spaces; the source data also carries tabs,
newlines and no-break spaces, so keys are stripped of the full set of
characters for which ``str.isspace()`` is true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true, in code-point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(col: Column | str) -> Column:
    """Remove whitespace at both ends; null stays null."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def rstrip_text(col: Column | str) -> Column:
    """Remove trailing whitespace only; null stays null."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def lowercase_headers(df):
    """Lower-case every column name (workbook headers come in any case)."""
    return df.toDF(*[c.lower() for c in df.columns])
