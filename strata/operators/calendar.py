"""Date dimensions generated by Spark from a day spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.functions.dates import week_of_year

# Default span of the calendar dimension.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2040, 12, 31)


def date_spine(spark: SparkSession, start, end, col: str = "Date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.  ``start``/``end`` are
    dates or date Columns of a one-row DataFrame's scalar subqueries."""
    lo = F.lit(start) if not isinstance(start, Column) else start
    hi = F.lit(end) if not isinstance(end, Column) else end
    days = spark.range(1).select(F.explode(F.sequence(lo.cast("date"), hi.cast("date"))).alias(col))
    return days


def date_spine_between(df: DataFrame, lo_col: str, hi_col: str, col: str = "Date") -> DataFrame:
    """Day spine spanning the dates of a table: from its earliest ``lo_col`` to its
    latest ``hi_col``, computed by Spark from the table itself."""
    bounds = df.agg(F.min(lo_col).cast("date").alias("lo"), F.max(hi_col).cast("date").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(col))


def calendar_dim(days: DataFrame, col: str = "Date") -> DataFrame:
    """The 18-column calendar: keys and sort numbers for month, quarter and week.
    Weeks start on Sunday with week 1 holding 1 January; ``EndofWeek`` is the Friday
    (for a Saturday, the day before)."""
    d = F.col(col)
    y, m, q = F.year(d), F.month(d), F.quarter(d)
    wk = week_of_year(d)
    return days.select(
        F.date_format(d, "yyyyMMdd").alias("DateKey"),
        d.alias("Date"),
        y.alias("Year"),
        (y * 100 + m).alias("MonthSort"),
        m.alias("MonthNum"),
        F.date_format(d, "MMMM").alias("Month"),
        F.date_format(d, "MMM yyyy").alias("MonthYear"),
        F.last_day(d).alias("EOMonth"),
        q.alias("QuarterNum"),
        F.concat(F.lit("Q"), q.cast("string")).alias("Quarter"),
        F.concat(F.lit("Q"), q.cast("string"), F.lit(" "), y.cast("string")).alias("QuarterYear"),
        (y * 100 + q).alias("QuarterSort"),
        F.last_day(F.add_months(F.trunc(d, "quarter"), 2)).alias("EOQuarter"),
        (F.weekday(d) + 1).alias("WeekDaySort"),
        F.date_format(d, "EEEE").alias("WeekDay"),
        F.date_add(d, 6 - F.dayofweek(d)).alias("EndofWeek"),
        wk.alias("WeekNum"),
        (y * 100 + wk).alias("WeekSort"),
    )


def fiscal_dim(days: DataFrame, col: str = "Date") -> DataFrame:
    """The 30-column calendar with fiscal labels; the fiscal year is the calendar year.
    ``Is Holiday`` repeats ``Is Weekend``, as in the source layout."""
    d = F.col(col)
    y, m, q = F.year(d), F.month(d), F.quarter(d)
    dow = F.dayofweek(d)
    wk = week_of_year(d)
    weekend = dow.isin(1, 7)
    ys, qs = y.cast("string"), q.cast("string")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("Date SK"),
        d.alias("Date"),
        F.dayofmonth(d).alias("Day"),
        dow.alias("Day of Week"),
        F.date_format(d, "EEEE").alias("Day of Week Full Name"),
        F.date_format(d, "EEE").alias("Day of Week Short Name"),
        F.dayofmonth(d).alias("Day Of Month"),
        F.dayofyear(d).alias("Day Of Year"),
        (wk - week_of_year(F.trunc(d, "month")) + 1).alias("Week Of Month"),
        wk.alias("Week Of Year"),
        m.alias("Month"),
        F.date_format(d, "MMMM").alias("Month Full Name"),
        F.date_format(d, "MMM").alias("Month Short Name"),
        q.alias("Quarter"),
        F.concat(F.lit("Q"), qs).alias("Quarter Short Name"),
        F.concat(F.lit("Quarter "), qs).alias("Quarter Full Name"),
        y.alias("Year"),
        (y * 100 + m).alias("Year Month"),
        F.date_format(d, "MMM yyyy").alias("Month Year Name"),
        y.alias("Fiscal Year"),
        F.concat(F.lit("FY"), ys).alias("Fiscal Year Name"),
        m.alias("Fiscal Month"),
        F.concat(ys, F.lit("-"), m.cast("string")).alias("Fiscal Year Month"),
        F.concat(F.date_format(d, "MMM"), F.lit("-FY"), ys).alias("Fiscal Month Full Name"),
        F.when(m > 6, F.lit("HY2")).otherwise(F.lit("HY1")).alias("Fiscal Half Year Name"),
        qs.alias("Fiscal Quarter"),
        F.concat(F.lit("Q"), qs).alias("Fiscal Quarter Short Name"),
        F.concat(F.lit("Quarter "), qs).alias("Fiscal Quarter Full Name"),
        weekend.alias("Is Weekend"),
        weekend.alias("Is Holiday"),
    )


def with_relative_dates(dim: DataFrame, as_of: dt.date | None = None, col: str = "Date") -> DataFrame:
    """Add ``FutureDateFlag``, ``RelativeDays``, ``Month_Display`` and ``Year_Display``
    relative to ``as_of`` (today when None)."""
    today = F.lit(as_of) if as_of is not None else F.current_date()
    d = F.col(f"`{col}`")
    same_month = (F.year(d) == F.year(today)) & (F.month(d) == F.month(today))
    return dim.withColumns(
        {
            "FutureDateFlag": F.when(d <= today, F.lit("No")).otherwise(F.lit("Yes")),
            "RelativeDays": F.datediff(d, today),
            "Month_Display": F.when(same_month, F.lit("Current Month")).otherwise(F.date_format(d, "MMM yyyy")),
            "Year_Display": F.when(F.year(d) == F.year(today), F.lit("Current Year")).otherwise(F.year(d).cast("string")),
        }
    )
