"""High-water marks and the strict day-level watermark filter of incremental loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from strata.functions.dates import LOAD_DATE_FORMAT, load_date


def high_watermark(df: DataFrame, col: str, fmt: str = LOAD_DATE_FORMAT) -> DataFrame:
    """One row: ``watermark``, the latest load date over all rows (closed history
    included, NULLs ignored, NULL when there is none), and ``rows``, the rows read."""
    return df.agg(
        F.max(load_date(df, col, fmt)).alias("watermark"),
        F.count(F.lit(1)).alias("rows"),
    )


def high_watermark_value(df: DataFrame, col: str, fmt: str = LOAD_DATE_FORMAT) -> dt.date | None:
    """The watermark as a Python date (one aggregate job)."""
    return df.agg(F.max(load_date(df, col, fmt)).alias("w")).first()["w"]


def filter_after_watermark(
    df: DataFrame, col: str, watermark: dt.date | None, fmt: str = LOAD_DATE_FORMAT
) -> DataFrame:
    """Rows whose load date is strictly after ``watermark``; every row when it is None.

    The watermark is a whole day, so later rows of that day and NULL dates are dropped.
    Date and timestamp columns are compared directly so the filter reaches the Parquet
    scan; ``yyyyMMdd`` text also gets an equivalent text comparison for the same reason.
    """
    if watermark is None:
        return df
    dtype = df.schema[col].dataType
    c = F.col(f"`{col}`")
    if isinstance(dtype, T.DateType):
        return df.filter(c > F.lit(watermark))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        next_day = watermark + dt.timedelta(days=1)
        return df.filter(c >= F.lit(dt.datetime.combine(next_day, dt.time())).cast(dtype))
    cond = load_date(df, col, fmt) > F.lit(watermark)
    if isinstance(dtype, T.StringType) and fmt == LOAD_DATE_FORMAT:
        cond = (c > F.lit(watermark.strftime("%Y%m%d"))) & cond
    return df.filter(cond)


def filter_on_day(df: DataFrame, col: str, day: dt.date, fmt: str = LOAD_DATE_FORMAT) -> DataFrame:
    """Rows whose load date is ``day``.  The comparison is on the stored column (date,
    timestamp range or ``yyyyMMdd`` text), so it reaches the Parquet scan and row groups
    of other days are skipped."""
    dtype = df.schema[col].dataType
    c = F.col(f"`{col}`")
    if isinstance(dtype, T.DateType):
        return df.filter(c == F.lit(day))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        lo = dt.datetime.combine(day, dt.time())
        hi = lo + dt.timedelta(days=1)
        return df.filter((c >= F.lit(lo).cast(dtype)) & (c < F.lit(hi).cast(dtype)))
    cond = load_date(df, col, fmt) == F.lit(day)
    if isinstance(dtype, T.StringType) and fmt == LOAD_DATE_FORMAT:
        cond = (c == F.lit(day.strftime("%Y%m%d"))) & cond
    return df.filter(cond)


# Reference SQL (DuckDB) for the watermark over the unit status feed.
HIGH_WATERMARK_SQL = """
SELECT max(strptime(ELT_Load_Date_CST, '%Y%m%d')::DATE) AS watermark,
       count(*)::BIGINT AS rows
FROM unit_status_raw
"""

# Reference SQL (DuckDB) for the rows after the 2024-03-31 watermark.
FILTER_AFTER_WATERMARK_SQL = """
SELECT * FROM unit_status_raw
WHERE strptime(ELT_Load_Date_CST, '%Y%m%d')::DATE > DATE '2024-03-31'
"""
