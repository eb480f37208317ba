"""Jobs over the rental-market snapshot feeds (``mkt_*``): snapshot operators, the gold
property dimension and the unit-history fact."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.config import DEFAULT_SCD2, OPEN_END
from strata.functions.hashing import with_row_hash
from strata.functions.keys import with_surrogate_key
from strata.jobs.common import HISTORY_UNTIL, job_store, read
from strata.operators.calendar import calendar_dim, date_spine_between, fiscal_dim, with_relative_dates
from strata.operators.changes import changed_keys, log_growth_mb, snapshot_changes
from strata.operators.intervals import interval_changes, merged_intervals, totals_per_day
from strata.operators.merge import MergeRefused
from strata.operators.scd import scd2_upsert
from strata.operators.snapshot import (
    distinct_bridge,
    fill_period_bounds,
    latest_snapshot,
    snapshot_join,
    with_occupancy_measures,
)
from strata.plans.gold import load_scd2_dimension, load_snapshot_dimension, materialize
from strata.plans.periods import replace_days, write_by_month
from strata.plans.runlog import SCD2_LOG_TABLE, new_run_id
from strata.plans.silver import load_silver
from strata.sources.store import TableStore

PERIOD_KEYS = ["building_availability_id", "period_id", "load_date"]
PROPERTY_KEYS = ["property_id"]
GOLD_PROPERTIES = "gold.dim_properties"
# Tables delivered as monthly snapshots, with their keys within one.
SNAPSHOT_KEYS = {
    "mkt_properties": ["property_id"],
    "mkt_units": ["unit_id"],
    "mkt_periods": ["period_id"],
    "mkt_prices": ["period_id", "from_date"],
    "mkt_comps": ["comp_id", "subject_id"],
}


def property_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys of every distinct (property, zip, load date)."""
    props = read(spark, data_dir, "mkt_properties").select("property_id", "zip", "load_date").distinct()
    return with_surrogate_key(props, ["property_id", "zip"], "load_date")


def latest_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the table-wide latest property snapshot."""
    return latest_snapshot(read(spark, data_dir, "mkt_properties"), "load_date")


def comp_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subject-to-comparable links per snapshot."""
    return distinct_bridge(read(spark, data_dir, "mkt_comps"), ["comp_id", "subject_id", "load_date"])


def periods_in_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing periods joined to the unit and property rows of their own snapshot."""
    a = read(spark, data_dir, "mkt_periods").alias("a")
    u = read(spark, data_dir, "mkt_units").alias("u")
    p = read(spark, data_dir, "mkt_properties").alias("p")
    j = snapshot_join(a, [
        (u, [(F.col("u.unit_id"), F.col("a.building_availability_id")), (F.col("u.load_date"), F.col("a.load_date"))]),
        (p, [(F.col("p.property_id"), F.col("u.property_id")), (F.col("p.load_date"), F.col("u.load_date"))]),
    ])
    return j.select("a.building_availability_id", "a.period_id", "a.load_date", "u.property_id", "u.sqft",
                    "p.building_name", "p.property_type")


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing period (all snapshots) with its price history rows, the missing
    market entry and days on market filled from the history's bounds."""
    a = read(spark, data_dir, "mkt_periods")
    b = read(spark, data_dir, "mkt_prices").select(*PERIOD_KEYS, "from_date", "to_date")
    j = a.join(b, PERIOD_KEYS, "left")
    filled = fill_period_bounds(j, PERIOD_KEYS, "enter_market", "days_on_market", "exit_market", "from_date",
                                "to_date", "enter_market_filled", "days_on_market_filled", b.dropna(subset=PERIOD_KEYS))
    return filled.select(*PERIOD_KEYS, "from_date", "to_date", "enter_market_filled", "days_on_market_filled")


def property_staging(props: DataFrame, load_date: dt.date) -> DataFrame:
    """Gold staging of one property snapshot: its distinct rows without the load date,
    with change hash, validity columns and surrogate key."""
    snap = props.filter(F.col("load_date") == F.lit(load_date)).distinct().drop("load_date")
    hashed = with_row_hash(snap, PROPERTY_KEYS, None)
    dated = hashed.withColumns({
        DEFAULT_SCD2.valid_from: F.lit(load_date),
        DEFAULT_SCD2.valid_to: F.lit(OPEN_END),
        DEFAULT_SCD2.current: F.lit(1),
    })
    return with_surrogate_key(dated, PROPERTY_KEYS, DEFAULT_SCD2.valid_from)


def _dimension_runs(spark, data_dir, store, dates, run_ids=None, unique_first=False):
    props = read(spark, data_dir, "mkt_properties")
    for i, d in enumerate(dates):
        try:
            load_scd2_dimension(store, property_staging(props, d), GOLD_PROPERTIES, PROPERTY_KEYS,
                                staging_name=f"gold_staging.stg_dim_properties_{d:%Y%m%d}",
                                run_id=run_ids[i] if run_ids else None, unique_first=unique_first)
        except MergeRefused:
            continue


def property_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold type-2 property dimension from the January and June snapshots."""
    store = job_store(spark, "load_scd2_dimension")
    _dimension_runs(spark, data_dir, store, [dt.date(2024, 1, 31), dt.date(2024, 6, 30)])
    return store.read(GOLD_PROPERTIES)


def property_dimension_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run log of three dimension runs: January, June, and June again."""
    store = job_store(spark, "scd2_run_log")
    ids = [new_run_id() for _ in range(3)]
    _dimension_runs(spark, data_dir, store, [dt.date(2024, 1, 31), dt.date(2024, 6, 30), dt.date(2024, 6, 30)], ids)
    runs = spark.createDataFrame([(i + 1, r) for i, r in enumerate(ids)], "run int, RunId string")
    return runs.join(store.read(SCD2_LOG_TABLE), "RunId").select(
        "run", "RunId", "ProcessName", "TargetObject", "StagingObject", "StartTime", "EndTime",
        F.col("CloseCount").cast("int"), F.col("InsertCount").cast("int"), "FirstRunCTAS", "Status", "ErrorMessage")


def property_dimension_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold property dimension built by applying every monthly snapshot in order."""
    store = job_store(spark, "load_scd2_dimension_replay")
    build_property_dimension(spark, data_dir, store)
    return store.read(GOLD_PROPERTIES)


def load_dates(table: DataFrame) -> list[dt.date]:
    """The load dates of a snapshot series, oldest first."""
    return sorted(r[0] for r in table.select("load_date").where("load_date IS NOT NULL").distinct().collect())


def build_property_dimension(spark: SparkSession, data_dir: str, store: TableStore) -> None:
    """Apply every property snapshot to the gold dimension of a store, oldest first."""
    _dimension_runs(spark, data_dir, store, load_dates(read(spark, data_dir, "mkt_properties")), unique_first=True)


def property_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold upsert of the April staging into the February staging taken as gold.
    An upsert refused (drifted columns, a key twice in staging) returns no rows."""
    props = read(spark, data_dir, "mkt_properties")
    target = property_staging(props, dt.date(2024, 2, 29))
    staging = property_staging(props, dt.date(2024, 4, 30))
    try:
        return scd2_upsert(target, staging, PROPERTY_KEYS)
    except MergeRefused:
        return target.limit(0)


def unit_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold snapshot dimension of units: the latest unit snapshot."""
    store = job_store(spark, "load_snapshot_dimension")
    load_snapshot_dimension(store, read(spark, data_dir, "mkt_units"), "gold.dim_units", "load_date",
                            source_name="mkt_units")
    return store.read("gold.dim_units")


def materialized_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table recreated from a view of the June unit snapshot; a second call naming a
    missing source leaves it alone."""
    store = job_store(spark, "materialize")
    units = read(spark, data_dir, "mkt_units")
    view = f"units_june_{uuid.uuid4().hex[:8]}"
    units.filter(F.col("load_date") == F.lit(dt.date(2024, 6, 30))).createOrReplaceTempView(view)
    store.replace("gold.units_june", units.limit(0))
    materialize(spark, store, view, "gold.units_june")
    materialize(spark, store, f"missing_{uuid.uuid4().hex[:8]}", "gold.units_june")
    return store.read("gold.units_june")


def units_range_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units after replacing March-April by its distinct rows and emptying June; the table is
    stored by month, so other months are not rewritten."""
    store = job_store(spark, "replace_range")
    units = read(spark, data_dir, "mkt_units")
    write_by_month(store, "gold.units", units, "load_date")
    spring = dt.date(2024, 3, 1), dt.date(2024, 4, 30)
    rows = units.filter(F.col("load_date").between(*map(F.lit, spring))).distinct()
    replace_days(store, "gold.units", rows, "load_date", *spring)
    replace_days(store, "gold.units", units.limit(0), "load_date", dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    return store.read("gold.units")


def keyless_property_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of the property feed, whose control row names no key: the first load works,
    the incremental one fails and leaves the table as it was."""
    store = job_store(spark, "load_silver_keyless")
    props = read(spark, data_dir, "mkt_properties")
    load_silver(store, props.filter(F.col("load_date") <= F.lit(HISTORY_UNTIL)), "silver.mkt_dim_properties",
                None, "load_date", table_name="mkt_properties")
    second = load_silver(store, props, "silver.mkt_dim_properties", None, "load_date", table_name="mkt_properties")
    if second.status != "Failure":
        raise RuntimeError("an incremental run without keys must fail")
    return store.read("silver.mkt_dim_properties")


def unit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy fact of the latest snapshot: each listing period with its price history,
    unit, comparable subject and property, filled period bounds and price measures.

    Periods without history keep one row with NULL history columns; a property that is a
    comparable of several subjects yields one row per subject (distinct links only)."""
    a = latest_snapshot(read(spark, data_dir, "mkt_periods"), "load_date").alias("a")
    b = read(spark, data_dir, "mkt_prices").alias("b")
    u = read(spark, data_dir, "mkt_units").alias("u")
    c = distinct_bridge(read(spark, data_dir, "mkt_comps"), ["comp_id", "subject_id", "load_date"]).alias("c")
    p = read(spark, data_dir, "mkt_properties").alias("p")
    j = snapshot_join(a, [
        (b, [(F.col("b.building_availability_id"), F.col("a.building_availability_id")),
             (F.col("b.period_id"), F.col("a.period_id")), (F.col("b.load_date"), F.col("a.load_date"))]),
        (u, [(F.col("u.unit_id"), F.col("a.building_availability_id")), (F.col("u.load_date"), F.col("a.load_date"))]),
        (c, [(F.col("c.comp_id"), F.col("u.property_id")), (F.col("c.load_date"), F.col("u.load_date"))]),
        (p, [(F.col("p.property_id"), F.col("u.property_id")), (F.col("p.load_date"), F.col("u.load_date"))]),
    ])
    flat = j.select(
        F.col("a.building_availability_id").alias("unit_key"), F.col("a.period_id").alias("period_key"),
        F.col("a.load_date").alias("load_date"), F.col("a.deposit"), F.col("a.enter_market"), F.col("a.exit_market"),
        F.col("a.days_on_market"), F.col("a.max_price"), F.col("a.max_effective_price"),
        F.col("b.load_date").alias("history_load_date"), F.col("b.period_id").alias("history_period_id"),
        F.col("b.from_date"), F.col("b.to_date"), F.col("b.price"), F.col("b.effective_price"),
        F.col("u.unit_id"), F.col("u.property_id"), F.col("u.property_type"), F.col("u.sqft"),
        F.col("c.subject_id"), F.col("p.building_name"), F.col("p.lat"), F.col("p.lon"),
        F.col("p.street_address"), F.col("p.city"), F.col("p.state"), F.col("p.zip"),
    )
    period = ["unit_key", "period_key", "load_date"]
    segments = b.select(F.col("building_availability_id").alias("unit_key"), F.col("period_id").alias("period_key"),
                        "load_date", "from_date", "to_date").dropna(subset=period)
    filled = fill_period_bounds(flat, period, "enter_market", "days_on_market", "exit_market", "from_date", "to_date",
                                "Enter Market", "Days On Market", segments)
    m = with_occupancy_measures(filled)
    return m.select(
        F.col("unit_key").alias("UnitID"), F.col("property_id").alias("PropertyID"),
        F.when(F.col("property_type") == "Comp", F.col("subject_id")).otherwise(F.col("property_id")).alias("subject_id"),
        F.col("building_name").alias("Building Name"), F.col("lat").alias("Latitude"), F.col("lon").alias("Longitude"),
        F.col("street_address").alias("Street Address"), F.col("city").alias("City"), F.col("state").alias("State"),
        F.col("zip").alias("Zip"), F.col("deposit").alias("Deposit"), "Enter Market",
        F.col("exit_market").alias("Exit Market"), "Days On Market", "Effective Price", "Price",
        "Effective Price per sqft", "Price per sqft", F.col("sqft").alias("Sqft"),
        F.col("from_date").alias("From Date"), F.col("to_date").alias("To Date"), "Leased Up", "Vacant",
        F.col("property_type").alias("Property Type"), F.col("history_load_date").alias("LoadDate"),
        F.col("history_period_id").alias("PeriodID"),
    )


def comp_rent_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking rent per square foot of each subject property against that of its comparables,
    over the listings still on the market at their open price."""
    fact = unit_history(spark, data_dir).withColumnsRenamed({"Property Type": "kind", "Effective Price per sqft": "rent"})
    open_listings = fact.filter(F.col("Exit Market").isNull() & F.col("To Date").isNull() & F.col("kind").isin("Subject", "Comp"))
    listings = open_listings.select("subject_id", "kind", "UnitID", "rent").dropna(subset=["subject_id", "rent"]).distinct()

    def side(kind: str) -> tuple:
        return F.count_if(F.col("kind") == kind), F.avg(F.when(F.col("kind") == kind, F.col("rent").cast("double")))

    (own, own_rent), (comps, comp_rent) = side("Subject"), side("Comp")
    survey = listings.groupBy("subject_id").agg(
        own.alias("own_listings"), comps.alias("comp_listings"), own_rent.alias("own_rent_per_sqft"), comp_rent.alias("comp_rent_per_sqft"))
    return survey.withColumn("rent_ratio", F.try_divide("own_rent_per_sqft", "comp_rent_per_sqft"))


def daily_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units on the market per property and day, from the first to the last snapshot.

    Each listing period counts as its latest snapshot shows it: from its market entry to the day
    before it leaves, or up to that snapshot while it is still listed.  Entries and exits are
    summed up as running totals, so no row per unit and day is made."""
    periods = read(spark, data_dir, "mkt_periods")
    first, last = periods.agg(F.min("load_date"), F.max("load_date")).first()
    latest = periods.groupBy("period_id").agg(F.max_by(F.struct("building_availability_id", "load_date", "enter_market", "exit_market"), "load_date").alias("p"))
    latest = latest.select("period_id", "p.*")
    starts = read(spark, data_dir, "mkt_prices").groupBy(*PERIOD_KEYS).agg(F.min("from_date").alias("first_price"))
    entered = latest.join(starts, PERIOD_KEYS, "left").select(
        F.col("building_availability_id").alias("unit_id"), "load_date", F.coalesce("enter_market", "first_price").alias("start"),
        F.coalesce("exit_market", F.date_add("load_date", 1)).alias("end")).filter("start < end")
    owners = read(spark, data_dir, "mkt_units").select("unit_id", "load_date", "property_id").distinct()
    listed = merged_intervals(entered.join(owners, ["unit_id", "load_date"], "left"), ["property_id", "unit_id"], "start", "end")
    # Intervals count from the first day on; the empty one keeps a property listed outside the series.
    day_after = F.lit(last + dt.timedelta(days=1))
    within = listed.withColumns({c: F.least(F.greatest(c, F.lit(first)), day_after) for c in ("start", "end")})
    changes = interval_changes(within, ["property_id"], "start", "end", {"units": F.lit(1)})
    opening = listed.select("property_id", F.lit(first).alias("day"), F.lit(0).cast("long").alias("units")).distinct()
    changes = changes.union(opening.select(changes.columns)).groupBy("property_id", "day").agg(F.sum("units").alias("units"))

    def days(start, end):
        until = F.coalesce(end, day_after)
        return F.when(start < until, F.sequence(start, F.date_sub(until, 1))).otherwise(F.array().cast("array<date>"))

    return totals_per_day(changes, ["property_id"], ["units"], days).select("property_id", "day", F.col("units").alias("units_on_market"))


def measured_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between successive snapshots of every market table, and the change-log
    growth that follows; the changed rows are kept in ``changes.<table>``."""
    store = job_store(spark, "measured_change_volume")
    parts = []
    for name, keys in SNAPSHOT_KEYS.items():
        table = read(spark, data_dir, name)
        dates = load_dates(table)
        if len(dates) < 2:
            continue
        store.replace(f"changes.{name}", snapshot_changes(table, "load_date", dates))
        counts = changed_keys(table, spark.table(f"changes.{name}"), keys, "load_date", dates)
        parts.append(counts.select(F.lit(name).alias("TableName"), "load_date", "inserted", "changed", "removed", "unchanged"))
    if not parts:
        return spark.createDataFrame([], "TableName string, load_date date, inserted long, changed long, removed long, unchanged long, EstimatedLogGrowthMB double")
    counted = reduce(DataFrame.union, parts)
    return counted.withColumn("EstimatedLogGrowthMB", log_growth_mb(F.col("inserted") + F.col("changed") + F.col("removed")))


def listing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension spanning the listing periods' market entries and exits, with
    day flags relative to the latest snapshot."""
    periods = read(spark, data_dir, "mkt_periods")
    days = date_spine_between(periods, "enter_market", "exit_market")
    as_of = periods.agg(F.max("load_date")).first()[0]
    return with_relative_dates(calendar_dim(days), as_of=as_of)


def lease_fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal date dimension spanning every lease start and end of the lease feed."""
    leases = read(spark, data_dir, "lease_raw")
    return fiscal_dim(date_spine_between(leases, "lease_start", "lease_end"))


# Reference SQL (DuckDB) for the surrogate keys of (property, zip, load date): the first
# 8 bytes of the SHA-256 as a signed integer, then its absolute value.
SURROGATE_KEY_SQL = """
WITH k AS (SELECT DISTINCT property_id, zip, load_date FROM mkt_properties),
h AS (
  SELECT *, ('0x' || substr(sha256(concat_ws('|', coalesce(property_id::VARCHAR, ''), coalesce(zip, ''))
             || '|' || strftime(load_date, '%Y-%m-%d')), 1, 16))::UBIGINT::HUGEINT AS u
  FROM k
)
SELECT property_id, zip, load_date,
       abs(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END)::BIGINT AS SurrogateKey
FROM h
"""

# Reference SQL (DuckDB) for the latest unit snapshot.
LOAD_SNAPSHOT_DIMENSION_SQL = """
SELECT * FROM mkt_units WHERE load_date = (SELECT max(load_date) FROM mkt_units)
"""

# Reference SQL (DuckDB) for the units on the market per property and day, day by day.
DAILY_VACANCY_SQL = """
WITH p AS (
  SELECT building_availability_id AS unit_id, period_id, load_date, enter_market, exit_market FROM mkt_periods
  QUALIFY row_number() OVER (PARTITION BY period_id ORDER BY load_date DESC) = 1
), e AS (
  SELECT p.*, coalesce(enter_market, (SELECT min(from_date) FROM mkt_prices b WHERE b.building_availability_id = p.unit_id
         AND b.period_id = p.period_id AND b.load_date = p.load_date)) AS s, coalesce(exit_market, load_date + 1) AS x FROM p
), o AS (
  SELECT DISTINCT u.property_id, e.unit_id, e.s, e.x FROM e
  LEFT JOIN mkt_units u ON u.unit_id = e.unit_id AND u.load_date = e.load_date WHERE e.s < e.x
), d AS (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS day FROM mkt_periods)
SELECT q.property_id, d.day, count(DISTINCT o.unit_id)::BIGINT AS units_on_market
FROM (SELECT DISTINCT property_id FROM o) q CROSS JOIN d
LEFT JOIN o ON o.property_id IS NOT DISTINCT FROM q.property_id AND o.s <= d.day AND d.day < o.x
GROUP BY q.property_id, d.day
"""


def _changes_sql(table: str, keys: list[str]) -> str:
    """Key counts of one snapshot table, each snapshot against the one before."""
    same = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    return f"""
  SELECT '{table}' AS TableName, n.d AS load_date,
         count(*) FILTER (b.k IS NULL)::BIGINT AS inserted, count(*) FILTER (a.k AND b.k AND a.r <> b.r)::BIGINT AS changed,
         count(*) FILTER (a.k IS NULL)::BIGINT AS removed, count(*) FILTER (a.k AND b.k AND a.r = b.r)::BIGINT AS unchanged
  FROM (SELECT load_date AS d, lag(load_date) OVER (ORDER BY load_date) AS e FROM (SELECT DISTINCT load_date FROM {table})) n,
  LATERAL (SELECT true AS k, {', '.join(keys)}, list_sort(list(DISTINCT t::VARCHAR)) AS r
           FROM (SELECT * EXCLUDE (load_date) FROM {table} WHERE load_date = n.d) t GROUP BY ALL) a
  FULL JOIN LATERAL (SELECT true AS k, {', '.join(keys)}, list_sort(list(DISTINCT t::VARCHAR)) AS r
           FROM (SELECT * EXCLUDE (load_date) FROM {table} WHERE load_date = n.e) t GROUP BY ALL) b ON {same}
  WHERE n.e IS NOT NULL GROUP BY n.d"""


# Reference SQL (DuckDB) for the measured changes of all snapshot tables.
MEASURED_CHANGE_VOLUME_SQL = f"""
SELECT *, (inserted + changed + removed) * 200 * 2.0 / 1048576 AS EstimatedLogGrowthMB
FROM ({" UNION ALL ".join(_changes_sql(table, keys) for table, keys in SNAPSHOT_KEYS.items())})
"""

# Reference SQL (DuckDB) for the rent survey; ``history`` is the occupancy fact.
COMP_RENT_SURVEY_SQL = """
WITH l AS (
  SELECT DISTINCT subject_id, "Property Type" AS kind, UnitID, "Effective Price per sqft"::DOUBLE AS rent FROM history
  WHERE "Exit Market" IS NULL AND "To Date" IS NULL AND rent IS NOT NULL AND subject_id IS NOT NULL AND kind IN ('Subject', 'Comp')
), s AS (
  SELECT subject_id, count(*) FILTER (kind = 'Subject')::BIGINT AS own_listings, count(*) FILTER (kind = 'Comp')::BIGINT AS comp_listings,
         avg(rent) FILTER (kind = 'Subject') AS own_rent_per_sqft, avg(rent) FILTER (kind = 'Comp') AS comp_rent_per_sqft
  FROM l GROUP BY subject_id
)
SELECT *, own_rent_per_sqft / nullif(comp_rent_per_sqft, 0) AS rent_ratio FROM s
"""
