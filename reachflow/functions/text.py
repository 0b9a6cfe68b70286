"""Text predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value counts as present when it holds a character that is not Unicode
# white space; Java's \S under (?U) covers no-break and em spaces too.
NOT_BLANK_PATTERN = r"(?U)\S"


def is_present(col: Column | str) -> Column:
    """Non-NULL and holding at least one non-white-space character."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.rlike(NOT_BLANK_PATTERN)
