"""Lenient JSON reading of schema-on-read payloads.

``get_json_object`` defines how payload values are read: it accepts single
quotes, ignores text after a complete value, takes the first non-null of a
repeated key, decodes escapes, returns numbers as their shortest text and
objects as compact JSON, and yields NULL for NULL, empty or unparseable text,
a missing key or a JSON null.  ``from_json``, ``json_tuple`` and variant
parsing disagree with it on repeated keys, so they are not used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def json_extract(col: ColumnOrName, path: str) -> Column:
    """The value at ``path`` (for example ``$.variant_id``) as text, or NULL."""
    return F.get_json_object(F.col(col) if isinstance(col, str) else col, path)


def json_root(col: ColumnOrName) -> Column:
    """The whole JSON value the lenient reader finds in the text, NULL if none.

    NULL here means the text holds no JSON value at all: NULL, empty,
    truncated or otherwise unparseable payloads.
    """
    return json_extract(col, "$")
