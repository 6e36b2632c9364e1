"""Inputs: datasets by path, catalog tables by name, SQL text, run-log folders."""

from exposurekit.sources.event_log import EVENT_LOG_SCHEMA, SchemaMismatch, check_schema, split_valid
from exposurekit.sources.run_logs import read_run_logs
from exposurekit.sources.tables import (
    create_scratch_database,
    dataset_path,
    read_dataset,
    register_table,
    scan_table,
    sql_query,
)

__all__ = [
    "EVENT_LOG_SCHEMA",
    "SchemaMismatch",
    "check_schema",
    "create_scratch_database",
    "dataset_path",
    "read_dataset",
    "read_run_logs",
    "register_table",
    "scan_table",
    "split_valid",
    "sql_query",
]
