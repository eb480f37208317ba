"""Silver to gold: staging with surrogate keys, type-2 dimensions, snapshot dimensions
and append-only facts.  Each load appends one run-log row, on success and on failure,
and raises after logging a failure; a failed load leaves its target unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.config import DEFAULT_SCD2, Scd2Columns
from strata.functions.keys import with_surrogate_key
from strata.operators.merge import MergeRefused, new_rows_by_hash
from strata.operators.scd import ACTION, current_rows, scd2_upsert
from strata.operators.snapshot import latest_snapshot
from strata.plans.runlog import (
    LOAD_LOG_SCHEMA,
    LOAD_LOG_TABLE,
    SCD2_LOG_SCHEMA,
    SCD2_LOG_TABLE,
    append_log,
    new_run_id,
    now,
)
from strata.plans.seen_hashes import SeenHashes
from strata.plans.silver import SEGMENT, closed_files, parse_keys
from strata.sources.store import TableNotFound, TableStore


@dataclass
class LoadResult:
    """Outcome of one gold load call."""

    run_id: str
    status: str
    inserted: int
    closed: int = 0
    first_run: bool = False
    error: str | None = None


def _source(store: TableStore, source: DataFrame | str) -> DataFrame:
    return store.read(source) if isinstance(source, str) else source


def _log_load(store, log_table, process, source_name, target, start, inserted, error) -> str:
    run_id = new_run_id()
    append_log(store, log_table, LOAD_LOG_SCHEMA, {
        "RunId": run_id, "ProcessName": process, "SourceObject": source_name, "TargetObject": target,
        "StartTime": start, "EndTime": now(), "InsertCount": inserted,
        "ErrorMessage": error, "Status": "Failure" if error else "Success",
    })
    return run_id


def refuse_load(store: TableStore, process: str, source: str, target: str, error: str) -> None:
    """Log a load that cannot start, and raise its error."""
    _log_load(store, LOAD_LOG_TABLE, process, source, target, now(), 0, error)
    raise ValueError(error)


def stage_dimension(
    store: TableStore,
    source: DataFrame | str,
    target: str,
    keys: Sequence[str] | str,
    valid_from: str = DEFAULT_SCD2.valid_from,
    cols: Scd2Columns = DEFAULT_SCD2,
    log_table: str = LOAD_LOG_TABLE,
    source_name: str | None = None,
) -> LoadResult:
    """Rebuild gold staging from the current silver rows plus a surrogate key (last
    column) of the natural key and valid-from.  Fails if the source is missing."""
    start = now()
    name = source_name or (source if isinstance(source, str) else "dataframe")
    try:
        keys = parse_keys(keys)
        if not keys:
            raise ValueError("stage_dimension needs natural key columns")
        staging = with_surrogate_key(current_rows(_source(store, source), cols), keys, valid_from, cols.surrogate)
        _, m = store.replace(target, staging)
    except Exception as exc:
        _log_load(store, log_table, "stage_dimension", name, target, start, 0, str(exc) or type(exc).__name__)
        raise
    run_id = _log_load(store, log_table, "stage_dimension", name, target, start, int(m["rows"]), None)
    return LoadResult(run_id, "Success", int(m["rows"]))


def load_scd2_dimension(
    store: TableStore,
    staging: DataFrame | str,
    target: str,
    keys: Sequence[str] | str,
    cols: Scd2Columns = DEFAULT_SCD2,
    log_table: str = SCD2_LOG_TABLE,
    staging_name: str | None = None,
    run_id: str | None = None,
    unique_first: bool = False,
) -> LoadResult:
    """Gold type-2 dimension: the first run copies staging; later runs close changed
    versions and insert new ones in one replacement of the table.  Closed versions are
    kept in segments of their own and never rewritten; each run reads and writes only
    the current versions, staging and the versions it closes.  Staging must match
    the dimension's column names and order and hold each natural key once (checked on
    the first run too with ``unique_first``)."""
    start = now()
    run_id = run_id or new_run_id()
    name = staging_name or (staging if isinstance(staging, str) else "dataframe")
    first, closed, inserted = False, 0, 0
    try:
        keys = parse_keys(keys)
        stg = _source(store, staging)
        if not store.exists(target):
            first = True
            if unique_first and keys:
                present = F.lit(True)
                for k in keys:
                    present = present & F.col(f"`{k}`").isNotNull()
                if not stg.filter(present).groupBy(*keys).count().filter("count > 1").isEmpty():
                    raise MergeRefused(f"staging holds a natural key {keys} more than once")
            store.replace(target, stg)
        else:
            state = store.state(target)
            kept = closed_files(state)
            current = store.read_commit(state, [f for f in state.files if f not in kept])
            merged = scd2_upsert(current, stg, keys, cols, with_action=True)
            segment = F.when(F.col(ACTION).isin("history", "close"), F.lit("closed")).otherwise(F.lit("current"))
            staged = store.stage(target, merged.withColumn(SEGMENT, segment), "replace", metrics={
                "closed": F.count_if(F.col(ACTION) == "close"),
                "inserted": F.count_if(F.col(ACTION) == "insert"),
            }, drop=[ACTION], keep=kept, split=SEGMENT, split_values=("closed", "current"))
            store.commit(staged)
            m = staged.metrics
            closed, inserted = int(m["closed"]), int(m["inserted"])
    except Exception as exc:
        append_log(store, log_table, SCD2_LOG_SCHEMA, {
            "RunId": run_id, "ProcessName": "load_scd2_dimension", "TargetObject": target,
            "StagingObject": name, "StartTime": start, "EndTime": now(), "CloseCount": 0, "InsertCount": 0,
            "FirstRunCTAS": first, "Status": "Failure", "ErrorMessage": str(exc) or type(exc).__name__,
        })
        raise
    append_log(store, log_table, SCD2_LOG_SCHEMA, {
        "RunId": run_id, "ProcessName": "load_scd2_dimension", "TargetObject": target, "StagingObject": name,
        "StartTime": start, "EndTime": now(), "CloseCount": closed, "InsertCount": inserted,
        "FirstRunCTAS": first, "Status": "Success", "ErrorMessage": None,
    })
    return LoadResult(run_id, "Success", inserted, closed, first)


def load_snapshot_dimension(
    store: TableStore,
    source: DataFrame | str,
    target: str,
    load_col: str,
    log_table: str = LOAD_LOG_TABLE,
    source_name: str | None = None,
) -> LoadResult:
    """Replace a snapshot dimension with the rows of the table-wide latest load."""
    start = now()
    name = source_name or (source if isinstance(source, str) else "dataframe")
    try:
        _, m = store.replace(target, latest_snapshot(_source(store, source), load_col))
    except Exception as exc:
        _log_load(store, log_table, "load_snapshot_dimension", name, target, start, 0, str(exc) or type(exc).__name__)
        raise
    run_id = _log_load(store, log_table, "load_snapshot_dimension", name, target, start, int(m["rows"]), None)
    return LoadResult(run_id, "Success", int(m["rows"]))


def load_fact(
    store: TableStore,
    source: DataFrame | str,
    target: str,
    on: Sequence[str] = (DEFAULT_SCD2.hash,),
    log_table: str = LOAD_LOG_TABLE,
    source_name: str | None = None,
    step: tuple[str, Sequence] | None = None,
    buckets: int | None = None,
) -> LoadResult:
    """Append-only fact: the first run copies the source; later runs append, as one
    all-or-nothing step, the source rows whose ``on`` values the fact does not hold
    (the change hash by default; add the business key to keep new keys with seen
    values).  Loaded rows never change.  A ``step`` of a stream that is already committed
    appends nothing.  With ``buckets``, the values seen are kept in a bucketed table beside the
    fact, so that an append shuffles its own rows only; worth it once the fact is much larger
    than a load."""
    start = now()
    name = source_name or (source if isinstance(source, str) else "dataframe")
    try:
        src = _source(store, source)
        if step is not None and store.is_done(target, *step):
            m = {"rows": 0}
        elif not store.exists(target):
            _, m = store.replace(target, src, step=step)
        else:
            seen = SeenHashes(store, target, on, buckets).read() if buckets else store.read(target)
            _, m = store.append(target, new_rows_by_hash(seen, src, list(on)), step=step)
    except Exception as exc:
        _log_load(store, log_table, "load_fact", name, target, start, 0, str(exc) or type(exc).__name__)
        raise
    run_id = _log_load(store, log_table, "load_fact", name, target, start, int(m["rows"]), None)
    return LoadResult(run_id, "Success", int(m["rows"]))


def materialize(spark: SparkSession, store: TableStore, source: str, target: str) -> bool:
    """Drop and recreate ``target`` from a named view or table of the catalog; returns False,
    changing nothing, when the source does not exist."""
    if not spark.catalog.tableExists(source):
        return False
    store.replace(target, spark.table(source))
    return True


def copy_current_tables(
    store: TableStore, source_namespace: str, prefix: str, target_namespace: str,
    cols: Scd2Columns = DEFAULT_SCD2,
) -> list[tuple[str, str, int]]:
    """For each catalog table whose name starts with the literal ``prefix``, reload its
    current rows into the target namespace under the name without the prefix."""
    spark, out = store.spark, []
    for table in sorted(t.name for t in spark.catalog.listTables(source_namespace) if not t.isTemporary):
        if not table.startswith(prefix) or len(table) == len(prefix):
            continue
        tgt = table[len(prefix):]
        _, m = store.replace(f"{target_namespace}.{tgt}", current_rows(spark.table(f"{source_namespace}.{table}"), cols))
        out.append((table, tgt, int(m["rows"])))
    return out


__all__ = [
    "LoadResult",
    "TableNotFound",
    "copy_current_tables",
    "load_fact",
    "load_scd2_dimension",
    "load_snapshot_dimension",
    "materialize",
    "refuse_load",
    "stage_dimension",
]
