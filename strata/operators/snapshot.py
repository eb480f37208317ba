"""Snapshot series: tables holding full copies stamped with a load date.

Rows of one snapshot only meet rows of the same snapshot, so every join is on the
business key and the load date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def latest_snapshot(df: DataFrame, load_col: str) -> DataFrame:
    """Rows at the table-wide latest load date (not the latest row per key).  Empty when
    the table is empty or every date is NULL.  The maximum is a scalar subquery of the
    same plan, so it can prune partitions of a table partitioned by load date."""
    latest = df.select(F.max(_c(load_col))).scalar()
    return df.filter(_c(load_col) == latest)


def distinct_bridge(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per distinct combination of a many-to-many bridge (NULLs equal), so
    repeated links do not multiply the rows they are joined to."""
    return df.select(*[_c(c) for c in cols]).distinct()


def snapshot_join(
    base: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[tuple[Column, Column]]]],
) -> DataFrame:
    """Chain of left joins: ``lookups`` holds (frame, [(left, right), ...]) pairs of
    equal columns, which should include the load date so snapshots never mix.  Every
    match is kept (fan-out stays); NULL keys never match."""
    out = base
    for frame, pairs in lookups:
        cond = None
        for left, right in pairs:
            eq = left == right
            cond = eq if cond is None else cond & eq
        out = out.join(frame, cond, "left")
    return out


def fill_period_bounds(
    df: DataFrame,
    partition_by: Sequence[str],
    start_col: str,
    duration_col: str,
    end_col: str,
    from_col: str,
    to_col: str,
    start_out: str | None = None,
    duration_out: str | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Fill a missing start from the group's earliest ``from_col`` and a missing
    duration with the days from that start to ``end_col``, or to the group's latest
    ``to_col`` when the end is missing.  Negative durations stay; the end column is not
    changed.

    The group bounds are a partial aggregate joined back on the group keys (NULL keys
    form a group, as in a window), so a group holding a large share of the rows is
    combined map-side instead of being buffered in one task.  Where ``df`` is itself a join
    with the segments of each group, pass those as ``history`` (group, ``from_col`` and
    ``to_col`` under the same names), so that the join is not computed a second time.
    """
    names = [f"_g{i}" for i in range(len(partition_by))]
    bounds = (df if history is None else history).groupBy(*[_c(p).alias(n) for p, n in zip(partition_by, names)]).agg(
        F.min(_c(from_col)).alias("_lo"), F.max(_c(to_col)).alias("_hi")
    )
    cond = None
    for p, n in zip(partition_by, names):
        eq = _c(p).eqNullSafe(F.col(n))
        cond = eq if cond is None else cond & eq
    j = df.join(bounds, cond, "left")
    start = F.coalesce(_c(start_col), F.col("_lo"))
    end = F.coalesce(_c(end_col), F.col("_hi"))
    duration = F.coalesce(_c(duration_col), F.datediff(end, start))
    out = j.withColumns({start_out or start_col: start, duration_out or duration_col: duration.cast("int")})
    return out.drop(*names, "_lo", "_hi")


def with_occupancy_measures(
    df: DataFrame,
    load_col: str = "load_date",
    exit_col: str = "exit_market",
    to_col: str = "to_date",
    sqft_col: str = "sqft",
    leased_days: int = 30,
) -> DataFrame:
    """Listing measures: prices fall back to their ``max_`` counterparts, price per
    square foot as ``DECIMAL(10,2)`` (NULL for zero area), a ``Leased Up`` flag (exit at
    most ``leased_days`` before the load date, future exits included) and a ``Vacant``
    flag (no exit yet, or the price segment ends before the exit)."""
    price = F.coalesce(_c("price"), _c("max_price"))
    eff = F.coalesce(_c("effective_price"), _c("max_effective_price"))
    area = _c(sqft_col).cast("decimal(10,2)")

    def per(p: Column) -> Column:
        return F.try_divide(p.cast("decimal(10,2)"), area).cast("decimal(10,2)")

    leased = F.when(_c(exit_col).isNull(), 0).when(F.datediff(_c(load_col), _c(exit_col)) <= leased_days, 1).otherwise(0)
    vacant = F.when(_c(exit_col).isNull() | (_c(to_col) < _c(exit_col)), 1).otherwise(0)
    return df.withColumns(
        {
            "Effective Price": eff,
            "Price": price,
            "Effective Price per sqft": per(eff),
            "Price per sqft": per(price),
            "Leased Up": leased,
            "Vacant": vacant,
        }
    )


# Reference SQL (DuckDB) for the bridge of distinct comparable links.
DISTINCT_BRIDGE_SQL = "SELECT DISTINCT comp_id, subject_id, load_date FROM mkt_comps"

# Reference SQL (DuckDB) for the latest property snapshot.
LATEST_SNAPSHOT_SQL = """
SELECT * FROM mkt_properties WHERE load_date = (SELECT max(load_date) FROM mkt_properties)
"""

# Reference SQL (DuckDB) for the listing periods joined to their own snapshot.
SNAPSHOT_JOIN_SQL = """
SELECT a.building_availability_id, a.period_id, a.load_date, u.property_id, u.sqft,
       p.building_name, p.property_type
FROM mkt_periods a
LEFT JOIN mkt_units u ON u.unit_id = a.building_availability_id AND u.load_date = a.load_date
LEFT JOIN mkt_properties p ON p.property_id = u.property_id AND p.load_date = u.load_date
"""

# Reference SQL (DuckDB) for the filled market-entry date and days on market.
FILL_PERIOD_BOUNDS_SQL = """
WITH j AS (
  SELECT a.building_availability_id, a.period_id, a.load_date, a.enter_market, a.exit_market,
         a.days_on_market, b.from_date, b.to_date
  FROM mkt_periods a
  LEFT JOIN mkt_prices b ON b.building_availability_id = a.building_availability_id
   AND b.period_id = a.period_id AND b.load_date = a.load_date
), g AS (
  SELECT *, min(from_date) OVER w AS lo, max(to_date) OVER w AS hi FROM j
  WINDOW w AS (PARTITION BY building_availability_id, period_id, load_date)
)
SELECT building_availability_id, period_id, load_date, from_date, to_date,
       coalesce(enter_market, lo) AS enter_market_filled,
       coalesce(days_on_market,
                date_diff('day', coalesce(enter_market, lo), coalesce(exit_market, hi)))::INT
         AS days_on_market_filled
FROM g
"""
