"""Table store atomicity and restarts, and the load guards."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from strata.operators.scd import scd2_upsert
from strata.functions.hashing import with_row_hash
from strata.operators.scd import with_scd2_columns
from strata.plans.gold import load_fact, load_scd2_dimension, materialize
from strata.plans.runlog import LOAD_LOG_TABLE, SCD2_LOG_TABLE
from strata.plans.silver import closed_files, load_silver, prepare_silver
from strata.sources.store import TableNotFound, TableStore


def feed(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, d string")


def test_replace_reads_old_state_until_commit(spark, store):
    store.replace("s.t", spark.range(3))
    staged = store.stage("s.t", spark.range(10))
    assert store.read("s.t").count() == 3
    store.commit(staged)
    assert store.read("s.t").count() == 10
    assert [c.version for c in store.history("s.t")] == [0, 1]


def test_replace_may_read_its_own_target(spark, store):
    store.replace("s.t", spark.range(3))
    store.replace("s.t", store.read("s.t").union(store.read("s.t")))
    assert store.read("s.t").count() == 6


def test_half_done_write_is_found_by_a_new_store_and_set_aside(spark, store):
    store.replace("s.t", spark.range(3))
    store.stage("s.t", spark.range(100))
    fresh = TableStore(spark, store.root)
    assert len(fresh.pending("s.t")) == 1
    fresh.replace("s.t", spark.range(5))
    assert TableStore(spark, store.root).pending("s.t") == []
    assert TableStore(spark, store.root).read("s.t").count() == 5


def test_append_is_all_or_nothing_and_checks_columns(spark, store):
    store.append("s.f", spark.range(2))
    store.stage("s.f", spark.range(7), "append")
    assert store.read("s.f").count() == 2
    store.append("s.f", spark.range(3))
    assert store.read("s.f").count() == 5
    with pytest.raises(ValueError):
        store.append("s.f", spark.range(1).withColumn("x", F.lit(1)))


def test_drop_and_listing(spark, store):
    store.replace("ns.sf_a", spark.range(1))
    store.replace("ns.sfxb", spark.range(1))
    store.replace("ns.gone", spark.range(1))
    store.drop("ns.gone")
    assert store.tables("ns") == ["sf_a", "sfxb"]
    with pytest.raises(TableNotFound):
        store.read("ns.gone")
    assert store.read("ns.gone", missing_ok=True) is None


def test_silver_first_load_empty_batch_and_failure(spark, store):
    r1 = load_silver(store, feed(spark, [(1, "a", "20240101"), (2, "b", None)]), "silver.t", ["id"], "d")
    assert (r1.status, r1.batch_rows, r1.table_rows) == ("Success", 2, 2)
    assert r1.elt_load_time == dt.datetime(2024, 1, 1)
    same_day = feed(spark, [(1, "z", "20240101")])
    r2 = load_silver(store, same_day, "silver.t", ["id"], "d")
    assert (r2.status, r2.batch_rows) == ("Success", 0)
    assert len(store.history("silver.t")) == 1
    bad = feed(spark, [(1, "z", "20240105")]).withColumnRenamed("id", "other")
    r3 = load_silver(store, bad, "silver.t", ["id"], "d")
    assert r3.status == "Failure" and r3.elt_load_time == dt.datetime(2024, 1, 1)
    assert store.read("silver.t").count() == 2


def test_keyless_incremental_run_fails_and_keeps_history(spark, store):
    load_silver(store, feed(spark, [(1, "a", "20240101")]), "silver.k", None, "d")
    r = load_silver(store, feed(spark, [(1, "b", "20240102")]), "silver.k", "", "d")
    assert r.status == "Failure" and "key" in r.error_message
    assert store.read("silver.k").count() == 1


def test_restart_after_stop_equals_uninterrupted_run(spark, store):
    first = feed(spark, [(1, "a", "20240101"), (2, "b", "20240101")])
    second = feed(spark, [(1, "a", "20240101"), (2, "b", "20240101"), (1, "x", "20240102"), (3, "c", "20240102")])
    load_silver(store, first, "silver.r", ["id"], "d")
    prepare_silver(store, second, "silver.r", ["id"], "d")
    load_silver(store, second, "silver.r", ["id"], "d")
    clean = TableStore(spark, store.root + "_clean")
    load_silver(clean, first, "silver.r", ["id"], "d")
    load_silver(clean, second, "silver.r", ["id"], "d")
    assert sorted(store.read("silver.r").collect()) == sorted(clean.read("silver.r").collect())


def test_gold_loads_log_success_and_failure(spark, store):
    stg = with_scd2_columns(with_row_hash(feed(spark, [(1, "a", "20240101")]), ["id"], "d"), "d").drop("d")
    load_scd2_dimension(store, stg, "gold.dim", ["id"])
    with pytest.raises(ValueError):
        load_scd2_dimension(store, stg.unionByName(stg), "gold.dim", ["id"])
    log = store.read(SCD2_LOG_TABLE).orderBy("StartTime").collect()
    assert [(r["Status"], r["FirstRunCTAS"]) for r in log] == [("Success", True), ("Failure", False)]
    assert store.read("gold.dim").count() == 1
    fact = with_row_hash(feed(spark, [(1, "a", "20240101"), (2, "a", "20240101")]), ["id"], "d")
    load_fact(store, fact.limit(1), "gold.fact")
    load_fact(store, fact, "gold.fact")
    load_fact(store, fact, "gold.fact")
    assert [r["InsertCount"] for r in store.read(LOAD_LOG_TABLE).orderBy("StartTime").collect()] == [1, 0, 0]


def test_materialize_skips_missing_source(spark, store):
    spark.range(4).createOrReplaceTempView("four_rows_view")
    assert materialize(spark, store, "four_rows_view", "gold.m")
    assert not materialize(spark, store, "no_such_view_anywhere", "gold.m")
    assert store.read("gold.m").count() == 4


keys = st.lists(st.tuples(st.integers(1, 6), st.sampled_from("abc")), min_size=1, max_size=8,
                unique_by=lambda t: t[0])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(first=keys, second=keys)
def test_gold_upsert_laws(spark, first, second):
    def stage(rows, day):
        df = spark.createDataFrame([(k, v, day) for k, v in rows], "id long, name string, d string")
        return with_scd2_columns(with_row_hash(df, ["id"], "d"), "d").drop("d")

    gold = scd2_upsert(stage(first, "20240101"), stage(second, "20240201"), ["id"])
    rows = gold.collect()
    current = [r["id"] for r in rows if r["Current_Record_Flag"] == 1]
    assert len(current) == len(set(current))
    again = scd2_upsert(gold, stage(second, "20240201"), ["id"]).collect()
    assert sorted(again) == sorted(rows)
    for r in rows:
        if r["Current_Record_Flag"] == 0:
            nxt = [x for x in rows if x["id"] == r["id"] and x["ELT_VALID_FROM"] == r["ELT_VALID_TO"]]
            assert len(nxt) == 1


def test_closed_history_is_kept_not_rewritten(spark, store):
    load_silver(store, feed(spark, [(1, "a", "20240101"), (2, "b", "20240101")]), "silver.c", ["id"], "d")
    load_silver(store, feed(spark, [(1, "x", "20240102")]), "silver.c", ["id"], "d")
    second = store.state("silver.c")
    closed = closed_files(second)
    assert len(closed) == 1 and closed[0] in second.files
    load_silver(store, feed(spark, [(1, "y", "20240103"), (2, "z", "20240103")]), "silver.c", ["id"], "d")
    third = store.state("silver.c")
    assert closed[0] in third.files and len(closed_files(third)) == 2
    rows = sorted((r["name"], r["Current_Record_Flag"]) for r in store.read("silver.c").collect())
    assert rows == [("a", 0), ("b", 0), ("x", 0), ("y", 1), ("z", 1)]
    assert third.rows == 5


def test_compaction_keeps_rows_and_watermark(spark, store):
    from strata.plans.silver import compact_history, silver_watermark

    for i, name in enumerate("abcd"):
        load_silver(store, feed(spark, [(1, name, f"2024010{i + 1}")]), "silver.z", ["id"], "d")
    before = sorted(store.read("silver.z").collect())
    compact_history(store, "silver.z")
    state = store.state("silver.z")
    assert len(state.files) == 2 and len(closed_files(state)) == 1
    assert sorted(store.read("silver.z").collect()) == before
    assert silver_watermark(store, "silver.z") == dt.date(2024, 1, 4)
    load_silver(store, feed(spark, [(1, "e", "20240105")]), "silver.z", ["id"], "d")
    assert store.read("silver.z").count() == 5


def test_stopped_segmented_run_is_found_after_a_restart(spark, store):
    load_silver(store, feed(spark, [(1, "a", "20240101")]), "silver.s", ["id"], "d")
    prepare_silver(store, feed(spark, [(1, "b", "20240102")]), "silver.s", ["id"], "d")
    fresh = TableStore(spark, store.root)
    assert len(fresh.pending("silver.s")) == 1
    r = load_silver(fresh, feed(spark, [(1, "b", "20240102")]), "silver.s", ["id"], "d")
    assert len(r.abandoned) == 1 and fresh.read("silver.s").count() == 2


def test_file_inventory_of_a_version(spark, store):
    from strata.operators.profile import file_health, file_inventory
    from strata.plans.silver import compact_history

    for i in range(1, 7):
        load_silver(store, feed(spark, [(1, f"v{i}", f"2024010{i}"), (2, f"w{i}", f"2024010{i}")]), "silver.f", ["id"], "d")
    before = store.state("silver.f").files
    compact_history(store, "silver.f")
    after = store.state("silver.f").files
    inv = file_inventory(spark, {"before": before, "after": after})
    counts = {r["table"]: r["num_files"] for r in file_health(inv).collect()}
    assert counts["after"] < counts["before"]
    assert inv.filter("table = 'after'").count() == counts["after"]
