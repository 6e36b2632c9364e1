"""Fingerprints of ordered groups of rows of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurekit.llm.tables import id_type


def joined_sha256(rows: DataFrame, keys: list[str], order: list[str], value: Column, separator: str) -> DataFrame:
    """For each group, the SHA-256 (lowercase hex) of its values in UTF-8, joined in order: the keys and ``sha256``.

    Sorted rows stream through the hash, so no group is ever held whole. Null values count as empty.
    """
    schema = ", ".join(f"`{k}` {id_type(rows, k)}" for k in keys) + ", sha256 string"
    names = [*keys, "sha256"]

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, done = None, None, []
        for batch in batches:
            *own, values = [column.to_pylist() for column in batch.columns]
            for new, text in zip(zip(*own), values):
                if new != key:
                    if key is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = new, hashlib.sha256(text.encode())
                else:
                    state.update((separator + text).encode())
            if done:
                yield _batch(done)
                done = []
        if key is not None:
            yield _batch([(*key, state.hexdigest())])

    def _batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*done), kinds)], names)

    kinds = [_arrow_type(rows, k) for k in keys] + [pa.string()]
    values = rows.withColumn("_value", F.coalesce(value, F.lit("")))
    ordered = values.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.select(*keys, "_value").mapInArrow(hashes, schema)


def _arrow_type(rows: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema[column].dataType)
