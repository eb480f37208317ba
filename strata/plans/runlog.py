"""Run logs: one appended row per load call, on success and on failure."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import types as T

from strata.sources.store import TableStore, one_row

# Log of the gold type-2 dimension loads.
SCD2_LOG_SCHEMA = T.StructType(
    [
        T.StructField("RunId", T.StringType()),
        T.StructField("ProcessName", T.StringType()),
        T.StructField("TargetObject", T.StringType()),
        T.StructField("StagingObject", T.StringType()),
        T.StructField("StartTime", T.TimestampNTZType()),
        T.StructField("EndTime", T.TimestampNTZType()),
        T.StructField("CloseCount", T.LongType()),
        T.StructField("InsertCount", T.LongType()),
        T.StructField("FirstRunCTAS", T.BooleanType()),
        T.StructField("Status", T.StringType()),
        T.StructField("ErrorMessage", T.StringType()),
    ]
)

# Log of staging, snapshot-dimension and fact loads.
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("RunId", T.StringType()),
        T.StructField("ProcessName", T.StringType()),
        T.StructField("SourceObject", T.StringType()),
        T.StructField("TargetObject", T.StringType()),
        T.StructField("StartTime", T.TimestampNTZType()),
        T.StructField("EndTime", T.TimestampNTZType()),
        T.StructField("InsertCount", T.LongType()),
        T.StructField("ErrorMessage", T.StringType()),
        T.StructField("Status", T.StringType()),
    ]
)

# Default log tables.
SCD2_LOG_TABLE = "logs.scd2_runs"
LOAD_LOG_TABLE = "logs.load_runs"
# Files that a log table may have before an append writes them as one.
MOST_LOG_FILES = 20


def now() -> dt.datetime:
    """Wall-clock time without time zone, as the logs store it."""
    return dt.datetime.now()


def new_run_id() -> str:
    return str(uuid.uuid4())


def append_log(store: TableStore, table: str, schema: T.StructType, row: dict) -> None:
    """Append one log row as an all-or-nothing step; now and then the small files of earlier rows
    are written together."""
    entry = one_row(store.spark, tuple(row.get(f.name) for f in schema.fields), schema)
    state = store.state(table)
    if state is not None and len(state.parts) >= MOST_LOG_FILES:
        store.replace(table, store.read_commit(state).union(entry).coalesce(1))
    else:
        store.append(table, entry)
