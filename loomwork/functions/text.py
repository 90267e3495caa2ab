"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end, Unicode spaces included (Java's white-space class
# plus the ASCII information separators that Python's str.strip also removes).
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def unicode_trim(c: Column) -> Column:
    """Remove white space, Unicode spaces included, from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)
