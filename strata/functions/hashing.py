"""Change hashes: one SHA-256 over a row's business columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from strata.config import DEFAULT_SCD2
from strata.functions.text import value_text

# Separator between the column values of the default change hash.
HASH_SEPARATOR = "||"


def hashed_columns(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Columns in schema order, minus the exclusions (matched by exact name)."""
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def row_hash(df: DataFrame, columns: Sequence[str], null_safe: bool = False) -> Column:
    """Lower-case hex SHA-256 of the given columns.

    Default form: the non-NULL values in the given order joined by ``||``, so NULLs are
    skipped and ``('a', NULL)`` equals ``(NULL, 'a')``.  With ``null_safe`` the text is a
    compact JSON object of the non-NULL columns sorted by name (case-insensitive, then
    exact), which separates NULLs by position and ignores column order.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if null_safe:
        ordered = sorted(columns, key=lambda c: (c.lower(), c))
        body = F.to_json(
            F.struct(*[value_text(F.col(f"`{c}`"), types[c]).alias(c) for c in ordered]),
            {"ignoreNullFields": "true"},
        )
        if not ordered:
            body = F.lit("{}")
    else:
        parts = [value_text(F.col(f"`{c}`"), types[c]) for c in columns]
        body = F.concat_ws(HASH_SEPARATOR, *parts) if parts else F.lit("")
    return F.sha2(body, 256)


def packed_hash(text: Column) -> Column:
    """A change hash as bytes, which take half the space in a shuffle.  Any other text is kept
    whole, so two packed values are equal only where the texts are."""
    as_bytes = F.concat(F.unhex(F.lit("01")), F.unhex(text))
    return F.when(text.rlike("^[0-9a-f]{64}$"), as_bytes).otherwise(F.concat(F.unhex(F.lit("00")), F.encode(text, "UTF-8")))


def unpacked_hash(packed: Column) -> Column:
    """The text that ``packed_hash`` was given."""
    body = F.substring(packed, 2, 2**31 - 1)
    is_hash = F.substring(packed, 1, 1) == F.unhex(F.lit("01"))
    return F.when(is_hash, F.lower(F.hex(body))).otherwise(F.decode(body, "UTF-8"))


def with_row_hash(
    df: DataFrame,
    keys: Sequence[str],
    load_col: str | None,
    null_safe: bool = False,
    out: str = DEFAULT_SCD2.hash,
    extra_exclude: Iterable[str] = (),
) -> DataFrame:
    """Add (or replace) the change hash over every column except keys, load date and
    the four type-2 system columns."""
    exclude = {*keys, *DEFAULT_SCD2.system, DEFAULT_SCD2.surrogate, out, *extra_exclude}
    if load_col:
        exclude.add(load_col)
    cols = hashed_columns(df, exclude)
    return df.withColumn(out, row_hash(df, cols, null_safe=null_safe))
