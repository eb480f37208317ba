"""Tables stored by month, whose date ranges are replaced without touching other months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from strata.operators.merge import replace_range
from strata.sources.store import Commit, TableStore

# Column naming the month folder of a row; it is not stored.
PERIOD = "strata_period"


def _month(day: dt.date) -> str:
    return f"m{day:%Y%m}"


def write_by_month(store: TableStore, name: str, df: DataFrame, date_col: str, keep: list[str] | None = None) -> Commit:
    """Replace a table with ``df``, one folder per month of ``date_col`` (NULL dates apart)."""
    month = F.coalesce(F.date_format(F.col(f"`{date_col}`"), "'m'yyyyMM"), F.lit("none"))
    # Rows of a month meet in one task, so that a month is one file and not one per task.
    rows = df.withColumn(PERIOD, month).repartition(PERIOD)
    return store.commit(store.stage(name, rows, keep=keep or [], split=PERIOD))


def replace_days(store: TableStore, name: str, rows: DataFrame, date_col: str, start: dt.date, end: dt.date) -> Commit:
    """Delete the days ``start..end`` of a stored table and insert ``rows`` for them.

    Only months that the range touches are read and written; the folders of all others, and of
    rows without a date, become part of the new version as they are.  A table that was not
    stored by month is rewritten once.  An empty replacement still deletes; a missing table is
    created."""
    state = store.state(name)
    if state is None:
        return write_by_month(store, name, rows, date_col)

    def untouched(folder: str) -> bool:
        month = folder.rpartition(f"{PERIOD}=")[2]
        return month != folder and not _month(start) <= month <= _month(end)

    keep = [f for f in state.files if untouched(f)]
    touched = store.read_commit(state, [f for f in state.files if f not in keep])
    return write_by_month(store, name, replace_range(touched, rows, date_col, start, end), date_col, keep)
