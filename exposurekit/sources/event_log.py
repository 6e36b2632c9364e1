"""The event log's declared schema and row-level validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_properties", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Fields whose absence makes an event unusable, in the order they are checked.
REQUIRED_EVENT_FIELDS = ("event_id", "event_type", "event_time")


class SchemaMismatch(ValueError):
    """A source's columns or types differ from the declared schema."""


def check_schema(df: DataFrame, declared: T.StructType = EVENT_LOG_SCHEMA) -> DataFrame:
    """Fail, naming the column, unless ``df`` has exactly the declared columns and types.

    Only the schema is inspected, so no rows are read.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"column {field.name!r} is missing from the source")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column {field.name!r} has type {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    extra = [name for name in actual if name not in declared.fieldNames()]
    if extra:
        raise SchemaMismatch(f"column {extra[0]!r} is not in the declared schema")
    return df.select(*declared.fieldNames())


def rejection_reason(required: tuple[str, ...] = REQUIRED_EVENT_FIELDS) -> Column:
    """The first failing check as '<field> missing', or NULL for a usable row."""
    reason = F.lit(None).cast("string")
    for name in reversed(required):
        reason = F.when(F.col(name).isNull(), F.lit(f"{name} missing")).otherwise(reason)
    return reason


def split_valid(df: DataFrame, required: tuple[str, ...] = REQUIRED_EVENT_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected); rejected rows carry ``reason``.

    Both sides are lazy filters over the same scan, so together they hold
    every input row exactly once.
    """
    reason = rejection_reason(required)
    accepted = df.where(reason.isNull())
    rejected = df.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return accepted, rejected
