"""Load-date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

# Default text layout of load dates held as strings.
LOAD_DATE_FORMAT = "yyyyMMdd"


def load_date(df: DataFrame, col: str, fmt: str = LOAD_DATE_FORMAT) -> Column:
    """A load-date column read as a date: text through ``fmt``, integers as their digits,
    timestamps truncated to their day, dates as they are."""
    dtype = df.schema[col].dataType
    c = F.col(f"`{col}`")
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    if isinstance(dtype, T.StringType):
        return F.to_date(c, fmt)
    return F.to_date(c.cast("string"), fmt)


def week_of_year(d: Column) -> Column:
    """Week number with weeks starting on Sunday and week 1 holding 1 January (1..54)."""
    jan1 = F.trunc(d, "year")
    return F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7).cast("int") + 1
