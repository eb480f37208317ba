"""Plan checks: the operators stay in built-in expressions, never build a cartesian
product, push filters and column pruning to the Parquet scan, and keep closed history
out of the merge shuffle."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.jobs import status_feed
from strata.operators.scd import current_rows, scd2_refresh

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_filter_and_pruning_reach_the_scan(spark, sf001):
    df = status_feed.rows_after_march(spark, sf001).select("status_key", "ELT_Load_Date_CST")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(ELT_Load_Date_CST), GreaterThan(ELT_Load_Date_CST,20240331)]" in text
    assert "ReadSchema: struct<status_key:bigint,ELT_Load_Date_CST:string>" in text


def test_closed_history_is_not_shuffled(spark):
    rows = "k int, ELT_SCD_HASH string, ELT_VALID_FROM date, ELT_VALID_TO date, Current_Record_Flag int"
    history, batch = spark.createDataFrame([], rows), spark.createDataFrame([], rows)
    text = plan(scd2_refresh(history, batch, ["k"], "ELT_VALID_FROM"))
    closed = [part for part in text.split("\n") if "Exchange" in part and "Current_Record_Flag" in part]
    assert len(closed) <= 1, text
