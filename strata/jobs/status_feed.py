"""Jobs over the unit status change feed (``unit_status_raw``): the bronze-to-silver
load in its variants, and the gold dimension chain built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from strata.functions.dates import load_date
from strata.functions.hashing import with_row_hash
from strata.operators.conform import normalize_types
from strata.operators.incremental import filter_after_watermark, high_watermark
from strata.operators.profile import file_health, file_inventory
from strata.operators.intervals import interval_changes, merged_intervals, totals_per_day
from strata.operators.scd import current_rows, history_of_deliveries, scd2_refresh, with_scd2_columns
from strata.jobs.common import HISTORY_UNTIL, SECOND_RUN_FROM, job_store, read
from strata.plans.gold import load_scd2_dimension, stage_dimension
from strata.plans.silver import decorate, load_silver
from strata.plans.silver_runs import replay_silver
from strata.sources.store import ADDED, CLOSED, TableStore

FEED = "unit_status_raw"
KEYS = ["status_key"]
LOAD_COL = "ELT_Load_Date_CST"
LANDED_COL = "ingested_at"
SILVER = "silver.pms_fact_unitstatus"
UNDATED = "silver.pms_fact_unitstatus_undated"
STAGING = "gold_staging.stg_fact_unitstatus"
GOLD = "gold.fact_unitstatus"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("batch_rows", T.LongType()),
        T.StructField("table_rows", T.LongType()),
        T.StructField("elt_load_time", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
    ]
)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as the silver load sees it: without its landing time."""
    return read(spark, data_dir, FEED).drop(LANDED_COL)


def first_run_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that had landed before the second run's first day."""
    raw = read(spark, data_dir, FEED)
    return raw.filter(F.col(LANDED_COL) < F.lit(SECOND_RUN_FROM)).drop(LANDED_COL)


def two_runs(spark: SparkSession, data_dir: str, store: TableStore, duplicates: str = "keep"):
    """Run 1 into an absent silver table, then run 2 over the whole feed."""
    r1 = load_silver(store, first_run_bronze(spark, data_dir), SILVER, KEYS, LOAD_COL, table_name=FEED,
                     duplicates=duplicates)
    r2 = load_silver(store, bronze(spark, data_dir), SILVER, KEYS, LOAD_COL, table_name=FEED,
                     duplicates=duplicates)
    return r1, r2


def silver_after_two_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver history after the two incremental runs."""
    store = job_store(spark, "load_silver")
    two_runs(spark, data_dir, store)
    return store.read(SILVER)


def silver_latest_after_two_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the two-run load, keeping only each key's latest delivery in every batch."""
    store = job_store(spark, "scd2_refresh_latest")
    two_runs(spark, data_dir, store, duplicates="latest")
    return store.read(SILVER)


def silver_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result records of three runs: the two-run load and a rerun with nothing new."""
    store = job_store(spark, "load_silver_report")
    r1, r2 = two_runs(spark, data_dir, store)
    r3 = load_silver(store, bronze(spark, data_dir), SILVER, KEYS, LOAD_COL, table_name=FEED)
    rows = [
        (i, r.status, r.batch_rows, r.table_rows, r.elt_load_time, r.table_name, r.error_message,
         r.start_time, r.end_time)
        for i, r in enumerate([r1, r2, r3], start=1)
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def silver_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the second run: rows before, batch, matched current rows, closed copies
    added and rows after."""
    store = job_store(spark, "load_counts")
    r1, r2 = two_runs(spark, data_dir, store)
    before = store.read_commit(store.history(SILVER)[0])
    w = r1.elt_load_time.date() if r1.elt_load_time else None
    batch_keys = filter_after_watermark(bronze(spark, data_dir), LOAD_COL, w).select(*KEYS).distinct()
    matched = current_rows(before).join(batch_keys, KEYS, "left_semi").count()
    row = [(r1.table_rows, r2.batch_rows, matched, r2.closed_added, r2.table_rows)]
    schema = "rows_before bigint, batch_rows bigint, current_matched bigint, closed_added bigint, rows_after bigint"
    return spark.createDataFrame(row, schema)


def current_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions of the silver history."""
    return current_rows(silver_after_two_runs(spark, data_dir))


def current_rent_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market rent by current unit status after two silver runs: current rows, distinct
    units and total rent per status exactly as stored (NULL is a group of its own)."""
    cur = current_rows(silver_after_two_runs(spark, data_dir))
    return cur.groupBy("unit_status").agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.countDistinct("unit_id").alias("units"),
        F.sum("market_rent").cast("decimal(18,2)").alias("total_rent"),
    )


def status_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold staging rebuilt from the current silver rows, with surrogate keys."""
    store = job_store(spark, "stage_dimension")
    two_runs(spark, data_dir, store)
    stage_dimension(store, SILVER, STAGING, KEYS)
    return store.read(STAGING)


def status_dimension_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver (latest delivery per key), staging and the gold type-2 upsert, run after
    each of the two silver runs; returns gold after the second."""
    store = job_store(spark, "silver_to_gold_dimension")
    for part in (first_run_bronze(spark, data_dir), bronze(spark, data_dir)):
        load_silver(store, part, SILVER, KEYS, LOAD_COL, table_name=FEED, duplicates="latest", raise_errors=True)
        stage_dimension(store, SILVER, STAGING, KEYS)
        load_scd2_dimension(store, STAGING, GOLD, KEYS)
    return store.read(GOLD)


def status_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load date over the whole feed, and the rows read."""
    return high_watermark(read(spark, data_dir, FEED), LOAD_COL)


def rows_after_march(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose load date is after the 2024-03-31 watermark."""
    return filter_after_watermark(read(spark, data_dir, FEED), LOAD_COL, HISTORY_UNTIL)


def status_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with its change hash (all columns but key and load date)."""
    return with_row_hash(read(spark, data_dir, FEED), KEYS, LOAD_COL)


def status_row_hash_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with the NULL-aware, order-free change hash."""
    return with_row_hash(read(spark, data_dir, FEED), KEYS, LOAD_COL, null_safe=True)


def status_scd2_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with type-2 validity columns."""
    return with_scd2_columns(read(spark, data_dir, FEED), LOAD_COL)


def status_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One silver merge: history of rows dated up to 2024-03-31 with the April rows as
    the batch."""
    rows = decorate(bronze(spark, data_dir), KEYS, LOAD_COL)
    d = load_date(rows, LOAD_COL)
    history = rows.filter(d <= F.lit(HISTORY_UNTIL))
    batch = rows.filter((d >= F.lit(dt.date(2024, 4, 1))) & (d <= F.lit(dt.date(2024, 4, 30))))
    return scd2_refresh(history, batch, KEYS, LOAD_COL)


def status_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed made storable: the row version as hex text, the note as plain text."""
    return normalize_types(read(spark, data_dir, FEED), {"status_note": "ntext", "row_version": "binary"})


def status_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of the silver history, one run per load date, oldest first."""
    store = job_store(spark, "load_silver_replay")
    replay_silver(store, bronze(spark, data_dir), SILVER, KEYS, LOAD_COL, table_name=FEED)
    return store.read(SILVER)


def missed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that the two silver runs skipped for good: they landed behind the watermark or
    carry no load date, and silver holds their content for that key in no other row."""
    silver = silver_after_two_runs(spark, data_dir).select(*KEYS, "ELT_SCD_HASH").distinct()
    delivered = with_row_hash(bronze(spark, data_dir), KEYS, LOAD_COL).groupBy(*KEYS, LOAD_COL, "ELT_SCD_HASH").agg(F.count("*").alias("deliveries"))
    missed = delivered.join(silver, [*KEYS, "ELT_SCD_HASH"], "left_anti")
    reason = F.when(F.col(LOAD_COL).isNull(), "no load date").otherwise("late")
    return missed.select(*KEYS, LOAD_COL, "ELT_SCD_HASH", "deliveries", reason.alias("reason"))


def rebuilt_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rebuilt from all deliveries, late ones included; it replaces the table that
    incremental loads left, and rows without a load date go to a table of their own."""
    store = job_store(spark, "rebuild_status_history")
    two_runs(spark, data_dir, store)
    rows = bronze(spark, data_dir)
    # Rows of a key meet before they are hashed: one shuffle serves the whole history.
    together = with_row_hash(rows.repartition(*KEYS), KEYS, LOAD_COL)
    store.replace(SILVER, history_of_deliveries(together, KEYS, LOAD_COL, ["modified_ts"]))
    store.replace(UNDATED, with_row_hash(rows.filter(load_date(rows, LOAD_COL).isNull()), KEYS, LOAD_COL))
    return store.read(SILVER)


def rent_by_status_and_day(store: TableStore, target: str = SILVER) -> DataFrame:
    """Current rent by unit status as every run of a silver table left it.

    Rows count from the run that added them until the one that closed them; their changes are
    summed up per run, so no version is read on its own."""
    runs = [c.as_of for c in store.history(target) if c.as_of]
    rows = store.read_commit(store.state(target), runs=True).filter("Current_Record_Flag = 1")
    status = ["unit_status"]
    amounts = {"current_rows": F.lit(1), "priced": F.col("market_rent").isNotNull().cast("int"), "total_rent": F.coalesce("market_rent", F.lit(0))}
    changes = interval_changes(rows, status, ADDED, CLOSED, amounts)
    # A unit counts once however many rows of it are current under a status.
    units = merged_intervals(rows.filter("unit_id IS NOT NULL"), [*status, "unit_id"], ADDED, CLOSED)
    unit_changes = interval_changes(units, status, ADDED, CLOSED, {"units": F.lit(1)})
    names = [*amounts, "units"]
    both = changes.unionByName(unit_changes, allowMissingColumns=True).groupBy(*status, "day").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    landed = F.array(*[F.lit(r).cast("date") for r in runs])
    totals = totals_per_day(both, status, names, lambda start, end: F.filter(landed, lambda d: (d >= start) & (end.isNull() | (d < end))))
    rent = F.when(F.col("priced") > 0, F.col("total_rent")).cast("decimal(18,2)")
    return totals.filter("current_rows > 0").select(F.col("day").alias("landing_day"), *status, "current_rows", "units", rent.alias("total_rent"))


# Reference SQL (DuckDB): the change hash of a status row, all columns but key and load
# date, values as text joined by '||' with NULLs skipped.
_STATUS_HASH = """sha256(concat_ws('||', property_id::VARCHAR, unit_id::VARCHAR, unit_status,
    market_rent::VARCHAR, available_date::VARCHAR, modified_ts::VARCHAR, status_note, hex(row_version),
    make_ready_days::VARCHAR{extra}))"""

# Reference SQL (DuckDB) for the feed with its change hash.
ROW_HASH_SQL = f"""
SELECT *, {_STATUS_HASH.format(extra=", ingested_at::VARCHAR")} AS ELT_SCD_HASH FROM unit_status_raw
"""

# Reference SQL (DuckDB) for the feed with validity columns.
SCD2_COLUMNS_SQL = """
SELECT *, strptime(ELT_Load_Date_CST, '%Y%m%d')::DATE AS ELT_VALID_FROM,
       DATE '9999-12-31' AS ELT_VALID_TO, 1 AS Current_Record_Flag
FROM unit_status_raw
"""

_SILVER_COLS = """status_key, property_id, unit_id, unit_status, market_rent, available_date, modified_ts,
  status_note, row_version, make_ready_days, ELT_Load_Date_CST"""

_DECORATED = f"""
  SELECT {_SILVER_COLS}, {_STATUS_HASH.format(extra="")} AS ELT_SCD_HASH,
         strptime(ELT_Load_Date_CST, '%Y%m%d')::DATE AS ELT_VALID_FROM,
         DATE '9999-12-31' AS ELT_VALID_TO, 1 AS Current_Record_Flag, ingested_at
  FROM unit_status_raw
"""


def _silver_merge_sql(history: str, batch: str) -> str:
    """Closed form of one silver merge of an all-current history with a batch."""
    return f"""
WITH r AS ({_DECORATED}),
h AS (SELECT * FROM r WHERE {history}),
b AS (SELECT * FROM r WHERE {batch})
SELECT {_SILVER_COLS}, ELT_SCD_HASH, ELT_VALID_FROM, ELT_VALID_TO, Current_Record_Flag FROM h
WHERE status_key IS NULL OR status_key NOT IN (SELECT status_key FROM b WHERE status_key IS NOT NULL)
UNION ALL
SELECT {', '.join('h.' + c.strip() for c in _SILVER_COLS.split(','))}, h.ELT_SCD_HASH, h.ELT_VALID_FROM,
       (h.ELT_VALID_FROM + INTERVAL 1 DAY)::DATE, 0
FROM h JOIN b ON h.status_key = b.status_key AND h.ELT_SCD_HASH <> b.ELT_SCD_HASH
UNION ALL
SELECT {_SILVER_COLS}, ELT_SCD_HASH, ELT_VALID_FROM, ELT_VALID_TO, Current_Record_Flag FROM b
"""


# Reference SQL (DuckDB) for silver after the two runs.
LOAD_SILVER_SQL = _silver_merge_sql(
    "ingested_at < TIMESTAMP '2024-04-01'",
    "ELT_VALID_FROM > (SELECT max(ELT_VALID_FROM) FROM r WHERE ingested_at < TIMESTAMP '2024-04-01')",
)

# Reference SQL (DuckDB) for the current versions after the two runs.
CURRENT_ROWS_SQL = f"SELECT * FROM ({LOAD_SILVER_SQL}) WHERE Current_Record_Flag = 1"

# Reference SQL (DuckDB) for rent by current status.
CURRENT_RENT_BY_STATUS_SQL = f"""
SELECT unit_status, count(*)::BIGINT AS current_rows, count(DISTINCT unit_id)::BIGINT AS units,
       sum(market_rent)::DECIMAL(18,2) AS total_rent
FROM ({CURRENT_ROWS_SQL}) GROUP BY unit_status
"""

# Reference SQL (DuckDB) for one merge of the April rows into history up to March.
SCD2_REFRESH_SQL = _silver_merge_sql(
    "ELT_VALID_FROM <= DATE '2024-03-31'",
    "ELT_VALID_FROM BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'",
)

# Reference SQL (DuckDB) for the backfill, one run per load date: per key, each row of a
# delivery date is closed (own date + 1 day) once per row of the key's next delivery
# date with another hash; the rows of its last delivery date stay current; NULL keys
# never match; NULL dates never load.
LOAD_SILVER_REPLAY_SQL = f"""
WITH r AS (SELECT * FROM ({_DECORATED}) WHERE ELT_VALID_FROM IS NOT NULL),
kd AS (SELECT DISTINCT status_key, ELT_VALID_FROM AS d FROM r WHERE status_key IS NOT NULL),
nx AS (SELECT status_key, d, lead(d) OVER (PARTITION BY status_key ORDER BY d) AS nd FROM kd)
SELECT {', '.join('r.' + c.strip() for c in _SILVER_COLS.split(','))}, r.ELT_SCD_HASH, r.ELT_VALID_FROM,
       r.ELT_VALID_TO, r.Current_Record_Flag
FROM r JOIN nx ON r.status_key = nx.status_key AND r.ELT_VALID_FROM = nx.d WHERE nx.nd IS NULL
UNION ALL
SELECT {_SILVER_COLS}, ELT_SCD_HASH, ELT_VALID_FROM, ELT_VALID_TO, Current_Record_Flag FROM r WHERE status_key IS NULL
UNION ALL
SELECT {', '.join('h.' + c.strip() for c in _SILVER_COLS.split(','))}, h.ELT_SCD_HASH, h.ELT_VALID_FROM,
       (h.ELT_VALID_FROM + INTERVAL 1 DAY)::DATE, 0
FROM r h JOIN nx ON h.status_key = nx.status_key AND h.ELT_VALID_FROM = nx.d
JOIN r b ON b.status_key = h.status_key AND b.ELT_VALID_FROM = nx.nd AND b.ELT_SCD_HASH <> h.ELT_SCD_HASH
"""


def silver_storage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """File health of the status tables of all layers after the dimension chain, each by the
    files that its catalog entry reads."""
    status_dimension_chain(spark, data_dir)
    return file_health(file_inventory(spark, {t: spark.table(t).inputFiles() for t in (SILVER, STAGING, GOLD)}))


# Reference SQL (DuckDB) for the deliveries that the two silver runs skipped for good.
MISSED_FEED_ROWS_SQL = f"""
SELECT r.status_key, r.ELT_Load_Date_CST, r.ELT_SCD_HASH, count(*)::BIGINT AS deliveries,
       CASE WHEN r.ELT_Load_Date_CST IS NULL THEN 'no load date' ELSE 'late' END AS reason
FROM ({_DECORATED}) r
WHERE NOT EXISTS (SELECT 1 FROM ({LOAD_SILVER_SQL}) s WHERE s.status_key = r.status_key AND s.ELT_SCD_HASH = r.ELT_SCD_HASH)
GROUP BY ALL
"""

# Reference SQL (DuckDB) for the history rebuilt from all deliveries.
REBUILD_STATUS_HISTORY_SQL = f"""
WITH s AS (
  SELECT * EXCLUDE (ingested_at, ELT_VALID_TO, Current_Record_Flag) FROM ({_DECORATED}) WHERE ELT_VALID_FROM IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY status_key, ELT_VALID_FROM ORDER BY modified_ts DESC, ELT_SCD_HASH DESC) = 1
), v AS (
  SELECT * FROM s QUALIFY lag(ELT_SCD_HASH) OVER (PARTITION BY status_key ORDER BY ELT_VALID_FROM) IS DISTINCT FROM ELT_SCD_HASH
)
SELECT *, coalesce(lead(ELT_VALID_FROM) OVER w, DATE '9999-12-31') AS ELT_VALID_TO,
       (lead(ELT_VALID_FROM) OVER w IS NULL)::INT AS Current_Record_Flag
FROM v WINDOW w AS (PARTITION BY status_key ORDER BY ELT_VALID_FROM)
"""
