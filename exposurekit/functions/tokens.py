"""Tokens that stand for ids and that only the owner of a key can trace."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_token(column: Column | str, key: bytes, purpose: str) -> Column:
    """The HMAC-SHA256 of an id in hex; null for null.

    ``purpose`` keeps equal ids of different columns apart. The key travels inside the function: as a literal
    it would show in plans and event logs.
    """
    if len(key) < 16:
        raise ValueError("the key needs at least 16 bytes")

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        start = hmac.new(key, f"{purpose}:".encode(), hashlib.sha256)
        known = {None: None}
        for value in ids.unique():
            if value is not None:
                own = start.copy()
                own.update(value.encode())
                known[value] = own.hexdigest()
        return ids.map(known)

    return token((F.col(column) if isinstance(column, str) else column).cast("string"))
