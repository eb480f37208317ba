"""Validity joins, totals per day, snapshot differences and content checks on few rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.changes import apply_changes, changed_keys, content_check, snapshot_changes
from strata.operators.scd import history_of_deliveries
from tests.conftest import spark_rows


def d(day, month=1):
    return dt.date(2024, month, day)


END = dt.date(9999, 12, 31)
VERSIONS = "k int, name string, ELT_VALID_FROM date, ELT_VALID_TO date"


def test_history_of_late_and_repeated_deliveries(spark):
    rows = [(1, "a", "20240103", 1), (1, "b", "20240105", 1), (1, "a", "20240101", 1), (1, "a", "20240101", 1), (1, "c", "20240105", 2), (1, "a", "20240109", 1), (1, "z", None, 9)]
    df = spark.createDataFrame(rows, "k int, v string, day string, at int").withColumn("ELT_SCD_HASH", F.col("v"))
    history = history_of_deliveries(df, ["k"], "day", ["at"])
    found = sorted((r["ELT_VALID_FROM"], r["v"], r["ELT_VALID_TO"], r["Current_Record_Flag"]) for r in history.collect())
    assert found == [(d(1), "a", d(5), 0), (d(5), "c", d(9), 0), (d(9), "a", END, 1)]


def test_changes_turn_each_snapshot_into_the_next(spark):
    rows = [
        (1, "x", 1), (1, "x", 1), (2, None, 1), (3, "y", 1), (5, "same", 1),
        (1, "x", 2), (1, "w", 2), (2, None, 2), (4, "n", 2), (5, "same", 2),
        (2, "", 3), (3, "y", 3), (5, "same", 3),
    ]
    table = spark.createDataFrame([(k, v, d(day)) for k, v, day in rows], "k int, v string, load_date date")
    dates = [d(1), d(2), d(3)]
    changes = snapshot_changes(table, "load_date", dates)
    for before, after in zip(dates, dates[1:]):
        old, new = (table.filter(F.col("load_date") == day).drop("load_date").distinct() for day in (before, after))
        step = changes.filter(F.col("load_date") == after).drop("load_date")
        assert spark_rows(apply_changes(old, step)) == spark_rows(new)
    counts = changed_keys(table, changes, ["k"], "load_date", dates).orderBy("load_date").collect()
    assert [tuple(r) for r in counts] == [(d(2), 1, 1, 1, 2), (d(3), 1, 1, 2, 1)]


def test_content_check_names_the_range_of_one_changed_value(spark):
    source = spark.range(3000).select("id", (F.col("id") % 7).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    swapped = source.select("id", F.when(F.col("id") == 1500, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(F.col("id") == 1500, F.col("a")).otherwise(F.col("b")).alias("b"))
    moved = source.withColumn("a", F.when(F.col("id").isin(10, 11), F.lit("3")).otherwise(F.col("a")))
    pairs = {
        "same": (source, source.repartition(5).select("b", "id", "a")), "swapped": (source, swapped), "moved": (source, moved),
        "short": (source, source.filter("id <> 2999")), "none": (source.limit(0), source.limit(0)),
    }
    wrong = {(r["table"], r["range_start"]) for r in content_check(pairs).collect() if not r["matches"]}
    assert wrong == {("swapped", 1000), ("moved", 0), ("short", 2000)}
