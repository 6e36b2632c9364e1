"""Text normalisation used to spot near misses of exact keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fold(col: Column | str) -> Column:
    """Lower-case and strip: the loose form under which near-miss keys agree."""
    return F.lower(strip_ws(col))
