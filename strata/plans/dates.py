"""Stored date dimensions: regenerate one date range and leave the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from strata.operators.calendar import date_spine, fiscal_dim
from strata.plans.periods import replace_days
from strata.sources.store import TableStore


def refresh_date_dim(store: TableStore, target: str, start: dt.date, end: dt.date,
                     build=fiscal_dim, date_col: str = "Date") -> DataFrame:
    """Replace the days ``start..end`` of a stored date dimension with freshly generated
    rows (creating the table when it does not exist); months outside stay as they are stored."""
    replace_days(store, target, build(date_spine(store.spark, start, end)), date_col, start, end)
    return store.read(target)
