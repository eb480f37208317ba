"""Canonical text form of a column value, the input of change hashes and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T


def value_text(col: Column, dtype: T.DataType) -> Column:
    """Text of a value as the hashes see it; NULL stays NULL.

    Integers are written in decimal, decimals with their declared scale, dates as
    ``yyyy-MM-dd``, timestamps as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it is
    non-zero, binary as upper-case hex and strings as stored.  Doubles use Spark's
    shortest round-trip text; nested values are written as JSON.
    """
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")
