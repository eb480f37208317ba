"""Job-level behaviour over the sf0.01 tables that the reference SQL does not cover."""

from __future__ import annotations

import datetime as dt

from strata.jobs import  status_feed
from strata.jobs.common import read


def test_report_of_three_runs(spark, sf001):
    rows = status_feed.silver_run_report(spark, sf001).orderBy("run").collect()
    assert [r["status"] for r in rows] == ["Success"] * 3
    assert rows[2]["batch_rows"] == 0 and rows[2]["table_rows"] == rows[1]["table_rows"]
    assert rows[1]["elt_load_time"] >= rows[0]["elt_load_time"]
    assert all(r["start_time"] <= r["end_time"] and r["error_message"] == "" for r in rows)


def test_counts_law(spark, sf001):
    r = status_feed.silver_load_counts(spark, sf001).first()
    assert r["rows_after"] == r["rows_before"] - r["current_matched"] + r["closed_added"] + r["batch_rows"]
