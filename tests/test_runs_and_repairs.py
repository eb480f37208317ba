"""Several silver runs in one job, gold keys with two current rows, and stopped commits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.hashing import packed_hash, unpacked_hash
from strata.jobs import status_feed
from strata.operators.profile import row_count_check
from strata.operators.scd import latest_per_key, scd2_refresh, scd2_upsert
from strata.sources.store import TableStore
from tests.conftest import spark_rows

FEED = "k int, v string, loaded string, landed date"
DIM = "k int, v string, ELT_SCD_HASH string, ELT_VALID_FROM date, ELT_VALID_TO date, Current_Record_Flag int"


def feed(spark):
    """Made-up deliveries: changes, repeats, late rows, NULL keys and NULL load dates."""
    rows = [
        (1, "a", "20240101", 1), (1, "a", "20240101", 1), (2, "b", None, 1), (None, "n", "20240101", 1),
        (1, "c", "20240102", 2), (1, "d", "20240102", 2), (2, "b", "20240102", 2), (3, "late", "20240101", 2),
        (1, "d", "20240104", 4), (2, "x", "20240103", 4), (3, None, "20240104", 4), (4, "gone", None, 4),
        (3, "y", "20240105", 5), (1, "stale", "20240104", 5), (None, "n", "20240105", 5),
    ]
    return spark.createDataFrame([(k, v, d, dt.date(2024, 1, day)) for k, v, d, day in rows], FEED)


def written_plans(monkeypatch) -> list[str]:
    """The plans of all data that tables store from now on."""
    plans, stage = [], TableStore.stage

    def planned(self, name, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(self, name, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "stage", planned)
    return plans


def test_latest_delivery_keeps_its_own_key_text(spark):
    rows = spark.createDataFrame([("Ann", "20240101", "f" * 64), ("ANN", "20240102", "0" * 64), ("ann", "20240102", "a" * 64), (None, "20240101", "other")],
                                 "k string, d string, ELT_SCD_HASH string").withColumn("k", F.expr("k COLLATE UTF8_LCASE"))
    assert spark_rows(latest_per_key(rows, ["k"], "d")) == [("ann", "20240102", "a" * 64), (None, "20240101", "other")]


def test_rebuilt_history_shuffles_its_rows_once(spark, data_root, monkeypatch):
    plans = written_plans(monkeypatch)
    status_feed.rebuilt_status_history(spark, f"{data_root}/sf0.001")
    assert plans[-2].count("Exchange hashpartitioning") == 1


def test_packed_hashes_read_back(spark):
    texts = ["0" * 63 + "a", "F" * 64, "", "b" * 32, "é", None]
    rows = spark.createDataFrame([(t,) for t in texts], "h string").withColumn("p", packed_hash(F.col("h")))
    found = rows.select(unpacked_hash(F.col("p")), F.length("p")).collect()
    assert [r[0] for r in found] == texts
    assert found[0][1] == 33


def test_merge_shuffles_the_batch_once(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        rows = spark.createDataFrame([(1, "a", "a", dt.date(2024, 1, 1), dt.date(9999, 12, 31), 1)], DIM)
        merged = scd2_refresh(rows, rows, ["k"], "ELT_VALID_FROM")
        assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set(limit, before)


def test_gold_upsert_shuffles_its_rows_once(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        rows = spark.createDataFrame([(1, "a", "a", dt.date(2024, 1, 1), dt.date(9999, 12, 31), 1)], DIM)
        merged = scd2_upsert(rows, rows, ["k"])
        assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set(limit, before)


def test_gold_upsert_inserts_once_for_a_key_with_two_current_rows(spark):
    d, end = dt.date(2024, 1, 1), dt.date(9999, 12, 31)
    target = spark.createDataFrame([(1, "a", "a", d, end, 1), (1, "b", "b", d, end, 1), (None, "n", "n", d, end, 1)], DIM)
    later = dt.date(2024, 2, 1)
    both = scd2_upsert(target, spark.createDataFrame([(1, "c", "c", later, end, 1), (None, "n", "n", later, end, 1)], DIM), ["k"])
    assert sorted((r["v"], r["Current_Record_Flag"]) for r in both.collect()) == [("a", 0), ("b", 0), ("c", 1), ("n", 1), ("n", 1)]
    one = scd2_upsert(target, spark.createDataFrame([(1, "b", "b", later, end, 1)], DIM), ["k"])
    assert sorted((r["v"], r["Current_Record_Flag"]) for r in one.collect()) == [("a", 0), ("b", 1), ("n", 1)]


def test_tables_are_stored_with_zstd(spark, store):
    store.replace("s.t", spark.range(3))
    assert all(f.endswith(".zstd.parquet") for f in store.read("s.t").inputFiles())


def test_pair_of_empty_tables_is_checked(spark):
    none = spark.createDataFrame([], "a int")
    assert [tuple(r) for r in row_count_check([("t", none, none)]).collect()] == [("t", 0, 0, True)]


def test_commit_stopped_while_writing_its_record_is_repeated(spark, store):
    store.replace("s.t", spark.range(3))
    folder = store.path("s.t").replace("file:", "") + "/_log"
    for number in (1, 2):
        # What a commit leaves that stopped while it wrote its record.
        with open(f"{folder}/{number:09d}.json.1a2b.draft", "w") as file:
            file.write('{"version"')
        again = TableStore(spark, store.root)
        (again.replace if number == 1 else again.append)("s.t", spark.range(4))
    assert TableStore(spark, store.root).read("s.t").count() == 8
