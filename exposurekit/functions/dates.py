"""Date and time expressions whose literals are typed to match their columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = str | dt.date | dt.datetime


def lookback_cutoff(days: int = 90, as_of: DateLike | None = None) -> Column:
    """The calendar date ``days`` days before ``as_of``.

    Without ``as_of`` the session's current date at run time is used, which is
    what a scheduled job does; pass ``as_of`` to make results reproducible.
    """
    base = F.current_date() if as_of is None else F.lit(str(as_of)[:10]).cast("date")
    return F.date_sub(base, int(days))


def literal_like(df: DataFrame, column: str, value: DateLike) -> Column:
    """``value`` as a literal of ``column``'s own type.

    Casting the literal rather than the column keeps the comparison a plain
    column-versus-constant predicate that Parquet scans can push down.
    """
    return F.lit(str(value)).cast(df.schema[column].dataType)


def calendar_day(col: Column | str) -> Column:
    """The calendar date of a timestamp, read in the column's own time."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)
