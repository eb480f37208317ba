"""Bronze to silver: incremental type-2 loads of a change feed.

One run: read the silver high-water mark, keep bronze rows strictly after it, add the
change hash and validity columns, merge into history with the silver rule and replace
the table.  Only a missing silver table is a first load; an empty batch writes nothing;
a failing run leaves the table as it was and reports the watermark it held before.

A run has two phases: ``prepare_silver`` writes the new state as a staged, invisible
copy, and ``commit_silver`` makes it the table.  A run stopped between the two leaves
the old table intact; the next run marks the leftover copy abandoned and starts over.

Closed versions never change again, so each run writes two segments in one job:
``closed`` (closed copies made by the run) and ``current`` (current rows kept and the
batch).  The new version keeps the earlier closed segments as they are, so a run reads
and writes the current rows, the batch and its new closed copies, never the whole
history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F

from strata.config import DEFAULT_SCD2, Scd2Columns
from strata.functions.dates import LOAD_DATE_FORMAT
from strata.functions.hashing import with_row_hash
from strata.operators.incremental import filter_after_watermark
from strata.operators.scd import ACTION, latest_per_key, scd2_refresh, with_scd2_columns
from strata.plans.runlog import now
from strata.sources.store import Commit, Staged, TableStore

# Column naming the segment a row is written to; it is not stored.
SEGMENT = "strata_segment"


@dataclass
class SilverResult:
    """What one silver run returns to its caller."""

    status: str
    batch_rows: int
    table_rows: int
    elt_load_time: dt.datetime | None
    table_name: str
    error_message: str
    start_time: dt.datetime
    end_time: dt.datetime
    target: str
    abandoned: list[str] = field(default_factory=list)
    closed_added: int = 0
    rows_before: int = 0


@dataclass
class PreparedSilver:
    """A silver run whose new state is written but not yet committed."""

    staged: Staged | None
    result: SilverResult
    step: tuple[str, Sequence] | None


def parse_keys(key_field: str | Sequence[str] | None) -> list[str]:
    """Key columns from a comma-separated control field (spaces trimmed, blanks dropped)."""
    if key_field is None:
        return []
    items = key_field.split(",") if isinstance(key_field, str) else list(key_field)
    return [k.strip() for k in items if k and k.strip()]


def closed_files(state: Commit) -> list[str]:
    """Folders of a table's version that hold only closed rows, which no run changes again."""
    return [f for f in state.files if f.endswith(f"{SEGMENT}=closed")]


def midnight(d: dt.date | None) -> dt.datetime | None:
    """A date as the time it starts."""
    return dt.datetime.combine(d, dt.time()) if d is not None else None


def silver_watermark(store: TableStore, target: str, cols: Scd2Columns = DEFAULT_SCD2) -> dt.date | None:
    """Latest valid-from over all silver rows (closed ones included).  Each write records
    it, so reading it costs no scan; tables written otherwise are scanned."""
    c = store.state(target)
    if c is None:
        return None
    if "watermark" in c.meta:
        w = c.meta["watermark"]
        return dt.date.fromisoformat(w) if w else None
    return store.read_commit(c).agg(F.max(cols.valid_from)).first()[0]


def decorate(batch: DataFrame, keys: Sequence[str], load_col: str, fmt: str = LOAD_DATE_FORMAT,
             null_safe: bool = False, cols: Scd2Columns = DEFAULT_SCD2) -> DataFrame:
    """Batch rows with change hash and validity columns."""
    hashed = with_row_hash(batch, keys, load_col, null_safe=null_safe, out=cols.hash)
    return with_scd2_columns(hashed, load_col, fmt, cols)


def prepare_silver(
    store: TableStore,
    bronze: DataFrame,
    target: str,
    keys: Sequence[str] | str | None,
    load_col: str,
    fmt: str = LOAD_DATE_FORMAT,
    table_name: str | None = None,
    duplicates: str = "keep",
    null_safe: bool = False,
    step: tuple[str, Sequence] | None = None,
    cols: Scd2Columns = DEFAULT_SCD2,
    check_empty: bool = True,
) -> PreparedSilver:
    """Compute and stage one run's new silver state; raises on bad input.  Callers that
    know the batch holds rows after the watermark may skip the emptiness check."""
    start = now()
    keys = parse_keys(keys)
    name = table_name or target
    if step is not None and store.is_done(target, *step):
        c = store.state(target)
        w = silver_watermark(store, target, cols)
        return PreparedSilver(None, SilverResult("Success", 0, c.rows if c else 0, midnight(w), name, "",
                                                 start, now(), target), None)
    abandoned = store.pending(target)
    state = store.state(target)
    first = state is None
    before = silver_watermark(store, target, cols) if not first else None
    if load_col not in bronze.columns:
        raise ValueError(f"load-date column {load_col!r} is not in the source")
    missing = [k for k in keys if k not in bronze.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the source")
    batch = bronze if first else filter_after_watermark(bronze, load_col, before, fmt)
    if check_empty and batch.isEmpty():
        rows = state.rows if state else 0
        res = SilverResult("Success", 0, rows, midnight(before), name, "", start, now(), target, abandoned,
                           rows_before=rows)
        return PreparedSilver(None, res, None)
    if not first and not keys:
        raise ValueError(
            f"silver table {target} exists but the load names no key columns (KEY_FIELD is empty); "
            "an incremental run needs the key to merge changes"
        )
    hashed = with_row_hash(batch, keys, load_col, null_safe=null_safe, out=cols.hash)
    if duplicates == "latest":
        hashed = latest_per_key(hashed, keys, load_col, fmt, cols)
    elif duplicates == "error":
        if keys and not hashed.groupBy(*keys).count().filter("count > 1").isEmpty():
            raise ValueError(f"batch holds a key {keys} more than once")
    elif duplicates != "keep":
        raise ValueError("duplicates must be 'keep', 'latest' or 'error'")
    # Validity columns follow from the load date, so they are added after any shuffle.
    dec = with_scd2_columns(hashed, load_col, fmt, cols)
    metrics = {
        "batch": F.count_if(F.col(ACTION) == "batch"),
        "closed_added": F.count_if(F.col(ACTION) == "closed_copy"),
        "watermark": F.max(F.col(cols.valid_from)),
    }
    if first:
        staged = store.stage(target, dec.withColumn(ACTION, F.lit("batch")), "replace", metrics=metrics, drop=[ACTION])
        kept_rows = 0
    else:
        kept = closed_files(state)
        mixed = [f for f in state.files if f not in kept]
        history = store.read_commit(state, mixed)
        result = scd2_refresh(history, dec, keys, load_col, fmt, cols, with_action=True)
        segment = F.when(F.col(ACTION).isin("history", "closed_copy"), F.lit("closed")).otherwise(F.lit("current"))
        staged = store.stage(target, result.withColumn(SEGMENT, segment), "replace", metrics=metrics, drop=[ACTION],
                             keep=kept, split=SEGMENT, split_values=("closed", "current"))
        kept_rows = sum(state.parts[f].rows for f in kept)
    m = staged.metrics
    marks = [d for d in (before, m.get("watermark")) if d is not None]
    w = max(marks) if marks else None
    res = SilverResult("Success", int(m["batch"]), kept_rows + staged.rows, midnight(w), name, "", start, start,
                       target, abandoned, closed_added=int(m["closed_added"]), rows_before=state.rows if state else 0)
    return PreparedSilver(staged, res, step)


def commit_silver(store: TableStore, prepared: PreparedSilver) -> SilverResult:
    """Make a prepared run's state the silver table."""
    res = prepared.result
    if prepared.staged is not None:
        w = res.elt_load_time.date().isoformat() if res.elt_load_time else None
        store.commit(prepared.staged, {"watermark": w}, prepared.step)
    res.end_time = now()
    return res


def load_silver(
    store: TableStore,
    bronze: DataFrame,
    target: str,
    keys: Sequence[str] | str | None,
    load_col: str,
    fmt: str = LOAD_DATE_FORMAT,
    table_name: str | None = None,
    duplicates: str = "keep",
    null_safe: bool = False,
    step: tuple[str, Sequence] | None = None,
    cols: Scd2Columns = DEFAULT_SCD2,
    raise_errors: bool = False,
    check_empty: bool = True,
) -> SilverResult:
    """One incremental bronze-to-silver run.  Failures come back as a ``Failure`` result
    holding the previous watermark (or are raised with ``raise_errors``).

    ``duplicates``: ``"keep"`` lets every batch row become current; ``"latest"`` keeps
    one row per key (latest load date, then largest hash); ``"error"`` rejects a batch
    holding a key twice.  ``step`` makes the run idempotent: a step of a stream that
    is already committed changes nothing.
    """
    start = now()
    try:
        prepared = prepare_silver(store, bronze, target, keys, load_col, fmt, table_name, duplicates,
                                  null_safe, step, cols, check_empty)
        res = commit_silver(store, prepared)
        res.start_time = start
        return res
    except Exception as exc:
        if raise_errors:
            raise
        state = store.state(target)
        try:
            before = silver_watermark(store, target, cols)
        except Exception:
            before = None
        return SilverResult("Failure", 0, state.rows if state else 0, midnight(before), table_name or target,
                            str(exc) or type(exc).__name__, start, now(), target)


def compact_history(store: TableStore, target: str, cols: Scd2Columns = DEFAULT_SCD2) -> None:
    """Rewrite a type-2 table whose closed segments have piled up into one closed and
    one current segment (same rows), keeping its watermark."""
    state = store.state(target)
    if state is None:
        return
    rows = store.read_commit(state)
    segment = F.when(F.coalesce(F.col(cols.current) == 1, F.lit(False)), F.lit("current")).otherwise(F.lit("closed"))
    staged = store.stage(target, rows.withColumn(SEGMENT, segment), "replace", split=SEGMENT,
                         split_values=("closed", "current"))
    store.commit(staged, state.meta)
