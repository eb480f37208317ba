"""Hand-worked cases of the operators on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.hashing import row_hash, with_row_hash
from strata.operators.calendar import calendar_dim, date_spine, fiscal_dim, with_relative_dates
from strata.operators.conform import entity_name, normalize_types, union_sources, union_with_drift
from strata.operators.merge import new_rows_by_hash, replace_range, src, update_by_key, upsert
from strata.operators.profile import change_volume, file_health
from strata.operators.scd import latest_per_key, scd2_refresh, scd2_upsert, with_scd2_columns

D = dt.date
OPEN = D(9999, 12, 31)


def decorate(df):
    return with_scd2_columns(with_row_hash(df, ["id"], "d"), "d")


@pytest.fixture()
def history_and_batch(spark):
    h = spark.createDataFrame([(1, "a", "20240101"), (2, "b", "20240101"), (3, "c", "20240101")],
                              "id long, name string, d string")
    b = spark.createDataFrame([(1, "a", "20240110"), (2, "x", "20240110"), (4, "d", "20240110")],
                              "id long, name string, d string")
    return decorate(h), decorate(b)


def triples(df):
    return sorted((r["id"], r["name"], r["ELT_VALID_FROM"], r["ELT_VALID_TO"], r["Current_Record_Flag"])
                  for r in df.collect())


def test_silver_refresh_worked_case(history_and_batch):
    h, b = history_and_batch
    assert triples(scd2_refresh(h, b, ["id"], "d")) == [
        (1, "a", D(2024, 1, 10), OPEN, 1),
        (2, "b", D(2024, 1, 1), D(2024, 1, 2), 0),
        (2, "x", D(2024, 1, 10), OPEN, 1),
        (3, "c", D(2024, 1, 1), OPEN, 1),
        (4, "d", D(2024, 1, 10), OPEN, 1),
    ]


def test_gold_upsert_worked_case(history_and_batch):
    h, b = history_and_batch
    out = scd2_upsert(h.drop("d"), b.drop("d"), ["id"], with_action=True)
    actions = {r["_scd_action"] for r in out.collect()}
    assert actions <= {"keep", "close", "insert", "history"}
    assert triples(out.drop("_scd_action")) == [
        (1, "a", D(2024, 1, 1), OPEN, 1),
        (2, "b", D(2024, 1, 1), D(2024, 1, 10), 0),
        (2, "x", D(2024, 1, 10), OPEN, 1),
        (3, "c", D(2024, 1, 1), OPEN, 1),
        (4, "d", D(2024, 1, 10), OPEN, 1),
    ]
    assert out.filter("_scd_action = 'close'").count() == 1
    assert out.filter("_scd_action = 'insert'").count() == 2


def test_silver_refresh_two_changes_close_twice(spark, history_and_batch):
    h, b = history_and_batch
    extra = decorate(spark.createDataFrame([(2, "y", "20240110")], "id long, name string, d string"))
    out = triples(scd2_refresh(h, b.unionByName(extra), ["id"], "d"))
    assert out.count((2, "b", D(2024, 1, 1), D(2024, 1, 2), 0)) == 2
    assert [t for t in out if t[0] == 2 and t[4] == 1] == [(2, "x", D(2024, 1, 10), OPEN, 1),
                                                           (2, "y", D(2024, 1, 10), OPEN, 1)]


def test_gold_upsert_rejects_duplicates_and_drift(spark, history_and_batch):
    h, b = history_and_batch
    extra = decorate(spark.createDataFrame([(2, "y", "20240110")], "id long, name string, d string"))
    with pytest.raises(ValueError):
        scd2_upsert(h.drop("d"), b.unionByName(extra).drop("d"), ["id"])
    with pytest.raises(ValueError):
        scd2_upsert(h.drop("d"), b.drop("d").withColumn("city", F.lit("x")), ["id"])


def test_null_keys_never_match(spark):
    h = decorate(spark.createDataFrame([(None, "a", "20240101")], "id long, name string, d string"))
    b = decorate(spark.createDataFrame([(None, "b", "20240102")], "id long, name string, d string"))
    assert len(scd2_refresh(h, b, ["id"], "d").filter("Current_Record_Flag = 1").collect()) == 2
    assert scd2_upsert(h.drop("d"), b.drop("d"), ["id"]).filter("Current_Record_Flag = 1").count() == 2


def test_silver_refresh_adds_new_columns_last(spark, history_and_batch):
    h, _ = history_and_batch
    b = decorate(spark.createDataFrame([(1, "z", "20240110", "Paris")], "id long, name string, d string, city string"))
    out = scd2_refresh(h, b, ["id"], "d")
    assert out.columns[-1] == "city"
    assert out.filter("city IS NULL").count() == 3


def test_latest_per_key_keeps_one_row(spark):
    rows = decorate(spark.createDataFrame(
        [(1, "a", "20240101"), (1, "b", "20240102"), (1, "b", "20240102"), (None, "n", None), (None, "m", None)],
        "id long, name string, d string"))
    out = latest_per_key(rows, ["id"], "d").collect()
    assert sorted((r["id"] is None, r["name"]) for r in out) == [(False, "b"), (True, "m"), (True, "n")]


def test_row_hash_examples(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), (None, "a"), (None, None)], "p string, q string")
    got = [r[0] for r in df.select(row_hash(df, ["p", "q"])).collect()]
    assert got[0].startswith("2da7c51df05ca62b")
    assert got[1] == got[2] and got[1].startswith("ca978112ca1bbdca")
    assert got[3] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    safe = [r[0] for r in df.select(row_hash(df, ["p", "q"], null_safe=True)).collect()]
    assert safe[1] != safe[2]
    swapped = df.select("q", "p")
    assert [r[0] for r in swapped.select(row_hash(swapped, ["q", "p"], null_safe=True)).collect()] == safe


def test_row_hash_text_forms(spark):
    df = spark.createDataFrame(
        [(7, Decimal("12.50"), D(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5), bytearray(b"\x00\xab"))],
        "i int, m decimal(12,2), d date, t timestamp_ntz, b binary")
    text = df.select(F.concat_ws("||", *[
        F.hex("b") if c == "b" else F.col(c).cast("string") for c in df.columns])).first()[0]
    assert text == "7||12.50||2024-01-02||2024-01-02 03:04:05||00AB"


def test_new_rows_by_hash_loses_seen_values(spark):
    target = spark.createDataFrame([(1, "h1")], "k long, ELT_SCD_HASH string")
    source = spark.createDataFrame([(1, "h1"), (2, "h1"), (3, "h2"), (3, "h2"), (4, None)], "k long, ELT_SCD_HASH string")
    assert sorted(new_rows_by_hash(target, source).collect(), key=lambda r: r[0]) == [(3, "h2"), (3, "h2"), (4, None)]


def test_upsert_variants(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    target = spark.createDataFrame([("1", "a", t1), ("2", "b", t1)], "k string, v string, w timestamp_ntz")
    source = spark.createDataFrame([("1", None, t2), ("3", "c", t2)], "k string, v string, w timestamp_ntz")
    assert sorted(upsert(target, source, ["k"]).collect()) == [("1", None, t2), ("2", "b", t1), ("3", "c", t2)]
    trimmed = spark.createDataFrame([(" 1 ", "x", t2), ("3", "c", t2)], "k string, v string, w timestamp_ntz")
    got = upsert(target, trimmed, ["k"], trim_keys=True, preserve=["w"], unique_source="matched")
    assert sorted(got.collect()) == [(" 1 ", "x", t1), ("2", "b", t1), ("3", "c", t2)]
    twice = spark.createDataFrame([("1", "x", t2), ("1", "y", t2)], "k string, v string, w timestamp_ntz")
    with pytest.raises(ValueError):
        upsert(target, twice, ["k"])
    mapped = upsert(target, source, ["k"], update_only=["w"], insert={"v": F.upper(src("v"))})
    assert sorted(mapped.collect()) == [("1", "a", t2), ("2", "b", t1), ("3", "C", t2)]


def test_update_by_key_never_inserts(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    target = spark.createDataFrame([("1", "a", t1), ("2", "b", t1)], "k string, v string, w timestamp_ntz")
    updates = spark.createDataFrame([("1", t2), ("9", t2)], "k string, w timestamp_ntz")
    assert sorted(update_by_key(target, updates, ["k"], ["w"]).collect()) == [("1", "a", t2), ("2", "b", t1)]


def test_replace_range_keeps_nulls_and_deletes_on_empty(spark):
    t = spark.createDataFrame([(1, D(2024, 3, 1)), (2, D(2024, 4, 1)), (3, None), (3, None)], "k int, d date")
    empty = t.limit(0)
    assert sorted(replace_range(t, empty, "d", D(2024, 3, 1), D(2024, 3, 31)).collect(), key=repr) == sorted(
        [(2, D(2024, 4, 1)), (3, None), (3, None)], key=repr)


@pytest.mark.parametrize("day,week,week_of_month,end_of_week,end_of_quarter", [
    (D(2024, 1, 1), 1, 1, D(2024, 1, 5), D(2024, 3, 31)),
    (D(2024, 1, 6), 1, 1, D(2024, 1, 5), D(2024, 3, 31)),
    (D(2024, 1, 7), 2, 2, D(2024, 1, 12), D(2024, 3, 31)),
    (D(2024, 12, 31), 53, 5, D(2025, 1, 3), D(2024, 12, 31)),
    (D(2028, 12, 31), 54, 6, D(2029, 1, 5), D(2028, 12, 31)),
])
def test_calendar_weeks(spark, day, week, week_of_month, end_of_week, end_of_quarter):
    days = date_spine(spark, day, day)
    c = calendar_dim(days).first()
    f = fiscal_dim(days).first()
    assert (c["WeekNum"], c["EndofWeek"], c["EOQuarter"]) == (week, end_of_week, end_of_quarter)
    assert (f["Week Of Year"], f["Week Of Month"]) == (week, week_of_month)


def test_calendar_columns_and_default_span(spark):
    days = date_spine(spark, D(2024, 1, 1), D(2040, 12, 31))
    assert days.count() == 6210
    c = calendar_dim(date_spine(spark, D(2024, 2, 29), D(2024, 2, 29))).first().asDict()
    assert c["DateKey"] == "20240229" and c["MonthYear"] == "Feb 2024" and c["WeekDaySort"] == 4
    assert c["EndofWeek"] == D(2024, 3, 1) and c["WeekSort"] == 202409 and len(c) == 18
    f = fiscal_dim(date_spine(spark, D(2024, 2, 29), D(2024, 2, 29))).first().asDict()
    assert f["Date SK"] == 20240229 and f["Day of Week"] == 5 and f["Fiscal Year Month"] == "2024-2"
    assert f["Fiscal Month Full Name"] == "Feb-FY2024" and f["Fiscal Quarter"] == "1" and len(f) == 30
    r = with_relative_dates(calendar_dim(date_spine(spark, D(1998, 6, 15), D(1998, 6, 16))), D(1998, 6, 15)).collect()
    assert [(x["FutureDateFlag"], x["RelativeDays"], x["Month_Display"]) for x in r] == [
        ("No", 0, "Current Month"), ("Yes", 1, "Current Month")]


def test_change_volume_and_thresholds(spark):
    big = spark.range(1_000_000)
    small = spark.range(199)
    rows = {r["TableName"]: r for r in change_volume({"big": big, "small": small, "none": spark.range(0)}).collect()}
    assert rows["big"]["DailyChangeRows"] == 10000 and rows["big"]["EstimatedLogGrowthMB"] == 3.814697265625
    assert rows["small"]["DailyChangeRows"] == 1 and rows["none"]["Row_Count"] == 0
    mb = 1024 * 1024
    inv = spark.createDataFrame(
        [("frag", f"f{i}", mb) for i in range(11)] + [("ten", f"t{i}", mb) for i in range(10)]
        + [("edge", "e", 2048 * mb), ("over", "o", 2049 * mb)],
        "table string, path string, length bigint")
    flags = {r["table"]: r["health_flag"] for r in file_health(inv).collect()}
    assert flags == {"frag": "FRAGMENTED", "ten": "OK", "edge": "OK", "over": "OVERSIZED FILES"}


def test_union_drift_types_and_collation(spark):
    a = spark.createDataFrame([(1, "A@X.COM", 5)], "Id long, Email string, n int")
    b = spark.createDataFrame([("a@x.com", 7, 2)], "email string, ID int, n long")
    u = union_sources([("east", a), ("west", b)])
    assert u.columns == ["source_system", "Id", "Email", "n"]
    assert dict((f.name, f.dataType.simpleString()) for f in u.schema.fields)["n"] == "bigint"
    assert u.select("Email").distinct().count() == 1
    assert sorted(r["Email"] for r in u.collect()) == ["A@X.COM", "a@x.com"]
    d = union_with_drift(a, spark.createDataFrame([(2, "x", "9", "Paris")], "Id long, Email string, n string, city string"))
    assert d.columns == ["Id", "Email", "n", "city"] and d.schema["n"].dataType.simpleString() == "string"


def test_entity_name_rules():
    assert entity_name(" Guest_Cards_East ", remove=["_east", "_west"]) == "guest_cards"
    assert entity_name("qad_us__ac_mstr", split="__", remove=["qad_"]) == "ac_mstr"
    assert entity_name("orders", suffix="_base") == "orders_base"


def test_normalize_types_hex_and_drops(spark):
    df = spark.createDataFrame([(1, bytearray(b"\x0a\xff"), "n", "x")], "k int, rv binary, note string, geo string")
    out = normalize_types(df, {"note": "ntext", "geo": "geography"})
    assert out.columns == ["k", "rv_Hex", "note"] and out.first()["rv_Hex"] == "0AFF"


def test_refresh_date_dim_replaces_only_its_range(spark, store):
    from strata.plans.dates import refresh_date_dim

    refresh_date_dim(store, "gold.d", D(2024, 1, 1), D(2024, 1, 10))
    out = refresh_date_dim(store, "gold.d", D(2024, 1, 5), D(2024, 1, 20))
    days = sorted(r["Date"] for r in out.collect())
    assert days == [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(20)]


def test_new_rows_by_hash(spark):
    target = spark.createDataFrame([(i, f"h{i % 7}") for i in range(50)], "k long, ELT_SCD_HASH string")
    source = spark.createDataFrame([(i, f"h{i % 11}") for i in range(40)] + [(99, None)], "k long, ELT_SCD_HASH string")
    new = new_rows_by_hash(target, source)
    assert {r["ELT_SCD_HASH"] for r in new.collect()} == {"h7", "h8", "h9", "h10", None} and new.count() == 13


def test_watermark_and_snapshot_on_empty_or_null_dates(spark):
    from strata.operators.incremental import filter_after_watermark, high_watermark
    from strata.operators.snapshot import latest_snapshot

    nulls = spark.createDataFrame([(1, None), (2, None)], "k int, d string")
    assert high_watermark(nulls, "d").first().asDict() == {"watermark": None, "rows": 2}
    assert high_watermark(nulls.limit(0), "d").first().asDict() == {"watermark": None, "rows": 0}
    assert filter_after_watermark(nulls, "d", None).count() == 2
    assert filter_after_watermark(nulls, "d", D(2024, 1, 1)).count() == 0
    dated = spark.createDataFrame([(1, None), (2, None)], "k int, load_date date")
    assert latest_snapshot(dated, "load_date").count() == 0
    assert latest_snapshot(dated.limit(0), "load_date").count() == 0


def test_normalize_types_image_and_user_types(spark):
    df = spark.createDataFrame([(1, bytearray(b"\x01"), "t", None)], "k int, pic binary, legacy string, rv binary")
    out = normalize_types(df, {"pic": "image", "legacy": "text", "k": "MyIdType"}, user_types=["myidtype"])
    assert out.columns == ["pic", "legacy", "rv_Hex"]
    assert out.first()["rv_Hex"] is None and bytes(out.first()["pic"]) == b"\x01"
