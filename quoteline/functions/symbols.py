"""Symbol spelling helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_symbol(c) -> Column:
    """A hand-typed or producer-sent symbol, trimmed of white space and upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
