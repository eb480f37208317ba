"""Control-table entry points: run the load each active control row names.

The loops are plain: no scheduling or retries.  A failing row is recorded and the loop
goes on.  Only the control rows (configuration, tens of rows) reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, functions as F
from pyspark.sql import types as T

from strata.config import DEFAULT_SCD2, Scd2Columns
from strata.functions.dates import load_date
from strata.operators.merge import update_by_key
from strata.plans.gold import load_fact, load_scd2_dimension, load_snapshot_dimension, refuse_load, stage_dimension
from strata.plans.silver import load_silver, parse_keys
from strata.sources.store import TableStore

# Result of one control-driven silver load.
SILVER_CONTROL_RESULT = T.StructType(
    [
        T.StructField("ELT_PIPELINE_DK", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("batch_rows", T.LongType()),
        T.StructField("elt_load_time", T.TimestampNTZType()),
        T.StructField("tgt_table", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

# Result of one control-driven gold load.
GOLD_CONTROL_RESULT = T.StructType(
    [
        T.StructField("ELT_PIPELINE_DK", T.LongType()),
        T.StructField("procedure", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def namespace(db: str | None, schema: str | None) -> str:
    """Store namespace of a ``db.schema``: the db alone for ``dbo``, else ``db_schema``."""
    db = (db or "default").strip()
    schema = (schema or "dbo").strip()
    return db if schema.lower() == "dbo" else f"{db}_{schema}"


def scd2_columns_of(row: Row) -> Scd2Columns:
    """The type-2 column names that a gold control row sets; empty ones keep their defaults."""
    return Scd2Columns(
        hash=row["HASH_COL"] or DEFAULT_SCD2.hash,
        valid_from=row["VALID_FROM_COL"] or DEFAULT_SCD2.valid_from,
        valid_to=row["VALID_TO_COL"] or DEFAULT_SCD2.valid_to,
        current=row["IS_CURRENT_COL"] or DEFAULT_SCD2.current,
        surrogate=row["SK_COL"] or DEFAULT_SCD2.surrogate,
    )


def load_from_control_silver(
    store: TableStore,
    control: DataFrame,
    sources: Callable[[str], DataFrame | None],
    control_table: str | None = "control.etl_control",
    duplicates: str = "keep",
    until: dt.date | None = None,
) -> list[tuple]:
    """Run ``load_silver`` for every active control row, in ``ELT_PIPELINE_DK`` order.

    ``sources`` maps a source table name to its bronze DataFrame (None when it does not
    exist).  Keys come from ``KEY_FIELD`` and the load-date column from
    ``INCREMENTAL_FIELD``.  Each new watermark is stored in ``SRC_LAST_EXTRACT_DTM`` of
    its row in ``control_table``, written back once after the loop.  ``duplicates`` is that of
    ``load_silver``; with ``until``, rows of later load dates are left for another run.
    """
    rows = control.filter(F.col("ELT_PIPELINE_ACTIVE_IND") == 1).orderBy("ELT_PIPELINE_DK").collect()
    results = []
    for r in rows:
        target = f"{namespace(r['TGT_DB_NAME'], r['TGT_SCHEMA_NAME'])}.{r['TGT_TABLE_NAME']}"
        try:
            src = sources(r["SRC_TABLE_NAME"])
            if src is None:
                raise LookupError(f"source table {r['SRC_TABLE_NAME']} does not exist")
            if not r["INCREMENTAL_FIELD"]:
                raise ValueError(f"control row {r['ELT_PIPELINE_DK']} names no load-date column")
            load_col = r["INCREMENTAL_FIELD"]
            if until is not None and load_col in src.columns:
                day = load_date(src, load_col)
                src = src.filter(day.isNull() | (day <= F.lit(until)))
            res = load_silver(store, src, target, parse_keys(r["KEY_FIELD"]), load_col,
                              table_name=r["SRC_TABLE_NAME"], duplicates=duplicates, raise_errors=True)
            results.append((r["ELT_PIPELINE_DK"], res.status, res.batch_rows, res.elt_load_time,
                            r["TGT_TABLE_NAME"], None))
        except Exception as exc:
            results.append((r["ELT_PIPELINE_DK"], "Failure", 0, None, r["TGT_TABLE_NAME"], str(exc) or type(exc).__name__))
    if control_table:
        marks = [(dk, t) for dk, status, _, t, _, _ in results if status == "Success" and t is not None]
        stored = store.read(control_table) if store.exists(control_table) else control
        if marks:
            updates = store.spark.createDataFrame(marks, "ELT_PIPELINE_DK bigint, SRC_LAST_EXTRACT_DTM timestamp_ntz")
            stored = update_by_key(stored, updates, ["ELT_PIPELINE_DK"], ["SRC_LAST_EXTRACT_DTM"])
        store.replace(control_table, stored)
    return results


def load_from_control_gold(store: TableStore, control: DataFrame) -> list[tuple]:
    """Dispatch every active gold control row, in ``ELT_PIPELINE_DK`` order, on its
    procedure name: ``merge_fact`` appends a fact, ``snapshot_dim`` replaces a snapshot
    dimension and ``stage_dim`` rebuilds staging and, when the row names a final
    type-2 table, upserts it.  Dispatch is on the procedure, not the table name.  Every load
    appends its run-log row, a failed one too, and leaves its target as it was.  The row
    also names the type-2 columns; ``rows`` counts what was inserted, a first copy whole."""
    rows = control.filter(F.col("ELT_PIPELINE_ACTIVE_IND") == 1).orderBy("ELT_PIPELINE_DK").collect()
    results = []
    for r in rows:
        proc = (r["SQL_PROCEDURE_NAME"] or "").strip().lower()
        source = f"{namespace(r['SRC_DB_NAME'], r['SRC_SCHEMA_NAME'])}.{r['SRC_TABLE_NAME']}"
        staged = f"{namespace(r['TGT_DB_NAME'], r['TGT_SCHEMA_NAME'])}.{r['TGT_TABLE_NAME']}"
        final = r["FIN_TABLE_NAME"] if proc == "stage_dim" else None
        target = f"{namespace(r['FIN_DB_NAME'], r['FIN_SCHEMA_NAME'])}.{final}" if final else staged
        try:
            if proc == "merge_fact":
                rows_done = load_fact(store, source, target).inserted
            elif proc == "snapshot_dim":
                rows_done = load_snapshot_dimension(store, source, target, r["LOAD_DATE_COL"]).inserted
            elif proc == "stage_dim" and (not final or (r["FIN_SQL_PROC_NAME"] or "scd2_dim").strip().lower() == "scd2_dim"):
                cols = scd2_columns_of(r)
                res = stage_dimension(store, source, staged, r["NATURAL_KEYS"], cols.valid_from, cols)
                rows_done = res.inserted
                if final:
                    dim = load_scd2_dimension(store, staged, target, r["NATURAL_KEYS"], cols)
                    rows_done = res.inserted if dim.first_run else dim.inserted
            else:
                unknown = r["FIN_SQL_PROC_NAME"] if proc == "stage_dim" else r["SQL_PROCEDURE_NAME"]
                refuse_load(store, proc, source, target, f"unknown procedure {unknown!r}")
            results.append((r["ELT_PIPELINE_DK"], proc, source, target, "Success", rows_done, None))
        except Exception as exc:
            results.append((r["ELT_PIPELINE_DK"], proc, source, target, "Failure", 0, str(exc) or type(exc).__name__))
    return results


def refresh_warehouse(
    store: TableStore, silver_control: DataFrame, gold_control: DataFrame, sources: Callable[[str], DataFrame | None],
    until: dt.date | None = None, control_table: str = "control.etl_control",
) -> list[tuple]:
    """One night of the whole warehouse: every silver load, then every gold load.

    The first night starts from ``silver_control``; later ones from the control table that the
    night before left, with its watermarks.  Silver keeps each key's latest delivery.  Returns
    (layer, ELT_PIPELINE_DK, target, status, rows written) per active control row.
    """
    control = store.read(control_table) if store.exists(control_table) else silver_control
    silver = load_from_control_silver(store, control, sources, control_table, "latest", until)
    gold = load_from_control_gold(store, gold_control)
    return [("silver", r[0], r[4], r[1], r[2]) for r in silver] + [("gold", r[0], r[3], r[4], r[5]) for r in gold]
