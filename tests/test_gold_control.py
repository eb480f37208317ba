"""Gold loads that take their column names from control rows, and the occupancy fact on few rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.jobs.market import unit_history
from strata.plans.control import load_from_control_gold

D = dt.date
NAMED = "k int, v string, row_hash string, from_day date, to_day date, is_live int"
CONTROL = """ELT_PIPELINE_DK long, ELT_PIPELINE_ACTIVE_IND int, SQL_PROCEDURE_NAME string, SRC_DB_NAME string,
SRC_SCHEMA_NAME string, SRC_TABLE_NAME string, TGT_DB_NAME string, TGT_SCHEMA_NAME string, TGT_TABLE_NAME string,
FIN_DB_NAME string, FIN_SCHEMA_NAME string, FIN_TABLE_NAME string, NATURAL_KEYS string, LOAD_DATE_COL string,
VALID_FROM_COL string, VALID_TO_COL string, IS_CURRENT_COL string, HASH_COL string, SK_COL string, FIN_SQL_PROC_NAME string"""


def test_control_row_names_its_type_2_columns(spark, store):
    end = D(9999, 12, 31)
    control = spark.createDataFrame([(
        1, 1, "stage_dim", "silver", "dbo", "t", "stage", "dbo", "t", "gold", "dbo", "t", "k", None,
        "from_day", "to_day", "is_live", "row_hash", "sk", "scd2_dim")], CONTROL)
    store.replace("silver.t", spark.createDataFrame([(1, "a", "a", D(2024, 1, 1), end, 1), (2, "b", "b", D(2024, 1, 1), end, 1)], NAMED))
    first = load_from_control_gold(store, control)
    assert [(r[4], r[5]) for r in first] == [("Success", 2)], first
    store.replace("silver.t", spark.createDataFrame([(1, "c", "c", D(2024, 2, 1), end, 1), (2, "b", "b", D(2024, 2, 1), end, 1)], NAMED))
    second = load_from_control_gold(store, control)
    assert [(r[4], r[5]) for r in second] == [("Success", 1)], second
    gold = store.read("gold.t")
    assert gold.columns[-1] == "sk"
    assert sorted((r["k"], r["v"], r["to_day"], r["is_live"]) for r in gold.collect()) == [
        (1, "a", D(2024, 2, 1), 0), (1, "c", end, 1), (2, "b", end, 1)]


def test_unknown_final_procedure_is_recorded_as_failure(spark, store):
    control = spark.createDataFrame([(
        1, 1, "stage_dim", "silver", "dbo", "t", "stage", "dbo", "t", "gold", "dbo", "t", "k", None,
        None, None, None, None, None, "other")], CONTROL)
    store.replace("silver.t", spark.range(1))
    (result,) = load_from_control_gold(store, control)
    assert result[4] == "Failure" and "other" in result[6]


def test_unit_history_worked_case(spark, tmp_path):
    day, m = D(2024, 6, 30), Decimal
    tables = {
        "mkt_periods": ([
            (1, 10, day, None, None, None, None, m(100), m(90)),  # two segments, two subjects
            (2, 20, day, None, D(2024, 5, 1), D(2024, 12, 1), None, m(100), m(90)),  # leaves later, no history, no area
            (3, 30, day, None, D(2024, 5, 1), D(2024, 5, 11), None, m(100), m(90)),  # no unit row
            (1, 9, D(2024, 5, 31), None, None, None, None, m(1), m(1)),  # older snapshot
        ], "building_availability_id long, period_id long, load_date date, deposit decimal(12,2), enter_market date,"
           "exit_market date, days_on_market int, max_price decimal(12,2), max_effective_price decimal(12,2)"),
        "mkt_prices": ([(1, 10, day, D(2024, 6, 1), D(2024, 6, 10), m(100), m(90)), (1, 10, day, D(2024, 6, 11), D(2024, 6, 21), m(80), m(70)),
                        (1, 10, D(2024, 5, 31), D(2020, 1, 1), None, m(1), m(1))],
                       "building_availability_id long, period_id long, load_date date, from_date date, to_date date,"
                       "price decimal(12,2), effective_price decimal(12,2)"),
        "mkt_units": ([(1, 7, "Comp", 50, day), (2, 8, "Subject", 0, day)], "unit_id long, property_id long, property_type string, sqft int, load_date date"),
        "mkt_comps": ([(7, 8, day), (7, 8, day), (7, 9, day)], "comp_id long, subject_id long, load_date date"),
        "mkt_properties": ([(7, "A", day), (8, "B", day)], "property_id long, building_name string, load_date date"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "mkt_properties":
            df = df.withColumns({c: F.lit(None).cast("string") for c in ("street_address", "city", "state", "zip")})
            df = df.withColumns({c: F.lit(None).cast("double") for c in ("lat", "lon")})
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = unit_history(spark, str(tmp_path)).collect()
    short = sorted((r["UnitID"], r["subject_id"] or 0, r["From Date"] or day, r["Enter Market"], r["Days On Market"]) for r in found)
    first = [(1, s, f, D(2024, 6, 1), 20) for s in (8, 9) for f in (D(2024, 6, 1), D(2024, 6, 11))]
    assert short == [*first, (2, 8, day, D(2024, 5, 1), 214), (3, 0, day, D(2024, 5, 1), 10)]
    assert all(r["Price per sqft"] is None for r in found if r["UnitID"] != 1)
