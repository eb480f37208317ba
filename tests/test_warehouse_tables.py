"""Tables by name, months replaced on their own, bucketed hashes, nights, and feed reports in SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.jobs import market
from strata.operators.merge import upsert
from strata.plans.control import refresh_warehouse
from strata.plans.periods import replace_days, write_by_month
from strata.plans.runlog import LOAD_LOG_TABLE
from strata.plans.silver import load_silver
from strata.sources.store import TableStore
from tests.conftest import duck, duck_rows, spark_rows
from tests.test_runs_and_repairs import feed


def test_the_catalog_follows_every_commit_and_no_failure(spark, store):
    rows = spark.createDataFrame([(1, "a", "20240101"), (2, None, "20240101")], "id long, name string, d string")
    load_silver(store, rows, "named.t", ["id"], "d")
    assert spark.table("named.t").count() == 2
    wider = spark.createDataFrame([(1, "b", "20240102", 5)], "id long, name string, d string, extra int")
    load_silver(store, wider, "named.t", ["id"], "d")
    load_silver(store, wider.withColumn("d", F.lit("20240103")).withColumn("name", F.lit("c")), "named.t", ["id"], "d")
    assert spark_rows(spark.table("named.t")) == spark_rows(store.read("named.t"))
    assert spark.table("named.t").filter("extra = 5").count() == 2
    assert load_silver(store, wider.drop("id"), "named.t", ["id"], "d").status == "Failure"
    assert spark.table("named.t").count() == 4
    store.stage("named.t", spark.range(3))
    assert spark.table("named.t").count() == 4
    store.drop("named.t")
    assert not spark.catalog.tableExists("named.t")
    store.replace("named.u", spark.range(2))
    spark.sql("DROP VIEW named.u")
    TableStore(spark, store.root).publish("named")
    assert spark.table("named.u").count() == 2


def test_replaced_days_leave_other_months_as_they_are(spark, store):
    days = spark.sql("SELECT explode(sequence(DATE'2024-01-01', DATE'2024-06-30')) AS day, 1 AS n").union(spark.sql("SELECT CAST(NULL AS date), 1"))
    write_by_month(store, "months.t", days, "day")
    before = store.state("months.t")
    start, end = dt.date(2024, 2, 10), dt.date(2024, 3, 5)
    replace_days(store, "months.t", spark.sql("SELECT DATE'2024-02-11' AS day, 2 AS n"), "day", start, end)
    after = store.state("months.t")
    assert len(set(before.files) & set(after.files)) == 5 and len(before.files) == 7
    assert after.rows == store.read("months.t").count() == 183 - 25 + 1
    replace_days(store, "months.t", days.limit(0), "day", dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    assert store.read("months.t").filter("month(day) = 6").count() == 0
    assert store.read("months.t").filter("day IS NULL").count() == 1


SILVER_CONTROL = """ELT_PIPELINE_DK long, ELT_PIPELINE_ACTIVE_IND int, SRC_TABLE_NAME string, TGT_DB_NAME string, TGT_SCHEMA_NAME string,
TGT_TABLE_NAME string, KEY_FIELD string, INCREMENTAL_FIELD string, SRC_LAST_EXTRACT_DTM timestamp_ntz"""


def test_second_night_starts_from_what_the_first_left(spark, store):
    from tests.test_gold_control import CONTROL

    never = dt.datetime(1900, 1, 1)
    silver = spark.createDataFrame([
        (1, 1, "keyed", "night", "dbo", "keyed", " id ", "d", never), (2, 1, "loose", "night", "dbo", "loose", None, "at", never),
        (3, 1, "missing", "night", "dbo", "missing", "id", "d", never), (4, 0, "keyed", "night", "dbo", "idle", "id", "d", never),
        (5, 1, "still", "night", "dbo", "still", "id", "d", never)], SILVER_CONTROL)
    blank = (None,) * 10
    gold = spark.createDataFrame([
        (1, 1, "merge_fact", "night", "dbo", "keyed", "gold_n", "dbo", "keyed", *blank, None),
        (2, 1, "snapshot_dim", "night", "dbo", "loose", "gold_n", "dbo", "loose", None, None, None, None, "at", *blank[:6]),
        (3, 1, "merge_fact", "night", "dbo", "missing", "gold_n", "dbo", "missing", *blank, None),
        # The dimension's final table is a fact already, so the last step of this load fails.
        (4, 1, "stage_dim", "night", "dbo", "keyed", "stage_n", "dbo", "keyed", "gold_n", "dbo", "keyed", "id", None, *blank[:6])], CONTROL)
    tables = {
        "keyed": spark.createDataFrame([(1, "a", "20240101"), (1, "b", "20240102"), (2, "c", None), (1, "d", "20240201")], "id long, v string, d string"),
        "loose": spark.createDataFrame([(1, dt.datetime(2024, 1, 3, 9)), (2, dt.datetime(2024, 2, 3, 9))], "id long, at timestamp_ntz"),
        "still": spark.createDataFrame([(1, "x", "20240101")], "id long, v string, d string"),
    }
    first = refresh_warehouse(store, silver, gold, tables.get, dt.date(2024, 1, 31))
    assert [(r[1], r[3], r[4]) for r in first] == [
        (1, "Success", 2), (2, "Success", 1), (3, "Failure", 0), (5, "Success", 1),
        (1, "Success", 2), (2, "Success", 1), (3, "Failure", 0), (4, "Failure", 0)]
    fact = spark_rows(spark.table("gold_n.keyed"))
    second = refresh_warehouse(store, silver, gold, tables.get)
    assert [(r[1], r[3], r[4]) for r in second] == [
        (1, "Success", 1), (2, "Failure", 0), (3, "Failure", 0), (5, "Success", 0),
        (1, "Success", 1), (2, "Success", 1), (3, "Failure", 0), (4, "Failure", 0)]
    assert second[-1][2] == "gold_n.keyed"
    assert set(fact) < set(spark_rows(spark.table("gold_n.keyed"))) and spark.table("night.loose").count() == 1
    marks = {r["ELT_PIPELINE_DK"]: r["SRC_LAST_EXTRACT_DTM"] for r in spark.table("control.etl_control").collect()}
    assert marks == {1: dt.datetime(2024, 2, 1), 2: dt.datetime(2024, 1, 3), 3: never, 4: never, 5: dt.datetime(2024, 1, 1)}
    assert store.read(LOAD_LOG_TABLE).filter("Status = 'Failure'").count() == 2


def test_upsert_keeps_rows_without_a_key(spark):
    target = spark.createDataFrame([(None, "t1"), (None, "t1"), (1, "old")], "k int, v string")
    source = spark.createDataFrame([(None, "s"), (1, None), (2, "new")], "k int, v string")
    found = upsert(target, source, ["k"]).collect()
    assert sorted((r["k"] or 0, r["v"] or "") for r in found) == [(0, "s"), (0, "t1"), (0, "t1"), (1, ""), (2, "new")]


def test_rent_survey_counts_each_listing_once(spark, sf001):
    found = market.comp_rent_survey(spark, sf001)
    con = duck(sf001)
    con.register("history", market.unit_history(spark, sf001).toArrow())
    rows = spark_rows(found)
    assert rows == duck_rows(con, market.COMP_RENT_SURVEY_SQL, found.columns) and rows
