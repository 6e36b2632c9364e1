"""Column expressions: JSON payload reading, date cutoffs and text helpers."""

from exposurekit.functions.dates import calendar_day, literal_like, lookback_cutoff
from exposurekit.functions.json import json_extract, json_root
from exposurekit.functions.text import fold, strip_ws

__all__ = [
    "calendar_day",
    "fold",
    "json_extract",
    "json_root",
    "literal_like",
    "lookback_cutoff",
    "strip_ws",
]
