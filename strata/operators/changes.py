"""Differences between tables: row changes between successive snapshots, contents of copies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.operators.profile import LOG_OVERHEAD, ROW_BYTES

_MB = 1024 * 1024


def snapshot_changes(table: DataFrame, load_col: str, dates: Sequence[dt.date]) -> DataFrame:
    """The rows that turn each snapshot of a series into the next one.

    ``dates`` are the series' load dates, oldest first.  A row of a snapshot that the one before
    lacks is ``added``, one that it no longer holds is not (``added`` is false); ``load_col``
    holds the later snapshot's date.  Repeated rows count once, NULLs are equal, text is compared
    as stored.  All snapshots are compared in one grouping of the rows, without a join.
    """
    names = [c for c in table.columns if c != load_col]
    place = F.array_position(F.array(*map(F.lit, dates)), F.col(load_col)).cast("int")
    held = table.groupBy(*[F.col(f"`{c}`") for c in names]).agg(F.collect_set(place).alias("_at"))
    at, last = F.col("_at"), F.lit(len(dates))
    came = F.filter(at, lambda k: (k > 1) & ~F.array_contains(at, k - 1))
    went = F.filter(at, lambda k: (k < last) & ~F.array_contains(at, k + 1))
    steps = F.concat(
        F.transform(came, lambda k: F.struct(k.alias("step"), F.lit(True).alias("added"))),
        F.transform(went, lambda k: F.struct((k + 1).alias("step"), F.lit(False).alias("added"))),
    )
    changed = held.select(*[F.col(f"`{c}`") for c in names], F.inline(steps))
    return changed.select(F.element_at(F.array(*map(F.lit, dates)), F.col("step")).alias(load_col), "added", *[F.col(f"`{c}`") for c in names])


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The next snapshot (each row once), from a snapshot and its ``changes`` of one step."""
    rows = changes.select("added", *[F.col(f"`{c}`") for c in snapshot.columns])
    kept = snapshot.exceptAll(rows.filter("NOT added").drop("added")) if snapshot.columns else snapshot
    return kept.union(rows.filter("added").drop("added"))


def changed_keys(table: DataFrame, changes: DataFrame, keys: Sequence[str], load_col: str, dates: Sequence[dt.date]) -> DataFrame:
    """Per snapshot after the first: keys ``inserted``, ``changed``, ``removed`` and ``unchanged``.

    A key is changed when both snapshots hold it and any row of it was added or taken away."""
    seen = table.select(*keys, load_col, F.lit(1).alias("_held"), F.lit(0).alias("_moved"))
    moved = changes.select(*keys, load_col, F.lit(0).alias("_held"), F.lit(1).alias("_moved"))
    place = F.array_position(F.array(*map(F.lit, dates)), F.col(load_col)).cast("int")
    per_key = seen.union(moved).groupBy(*keys, place.alias("_at")).agg(F.max("_held").alias("_held"), F.max("_moved").alias("_moved"))
    # A key's row of the step before is its previous one only if no snapshot lies between.
    order = Window.partitionBy(*keys).orderBy("_at")
    before = (F.lag("_at").over(order) == F.col("_at") - 1) & (F.lag("_held").over(order) == 1)
    states = per_key.withColumn("_before", F.coalesce(before, F.lit(False))).filter("_at > 1")
    now, was, moved_now = F.col("_held") == 1, F.col("_before"), F.col("_moved") == 1
    counts = states.groupBy("_at").agg(
        F.count_if(now & ~was).alias("inserted"), F.count_if(now & was & moved_now).alias("changed"),
        F.count_if(~now & was).alias("removed"), F.count_if(now & was & ~moved_now).alias("unchanged"),
    )
    return counts.select(F.element_at(F.array(*map(F.lit, dates)), F.col("_at")).alias(load_col), "inserted", "changed", "removed", "unchanged")


def log_growth_mb(changes: Column, row_bytes: int = ROW_BYTES, overhead: float = LOG_OVERHEAD) -> Column:
    """Growth of a change log in MB for a number of changed rows."""
    return changes * F.lit(float(row_bytes)) * F.lit(float(overhead)) / F.lit(float(_MB))


def _fingerprint(df: DataFrame) -> list[Column]:
    """Four numbers per row below 2 ** 32 whose sums tell sets of rows apart, in any order.

    NULLs leave a row hash as it is, so whether each value is NULL is hashed as well."""
    values = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    hashes = [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]
    return [part for h in hashes for part in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]


def content_check(pairs: Mapping[str, tuple[DataFrame, DataFrame]], width: int = 1000) -> DataFrame:
    """Per table and range of its first column: row counts of source and copy, and whether both
    hold the same rows equally often.

    A range spans ``width`` whole numbers from a multiple of it.  Each side is summed up to a few
    numbers per range before anything moves; 128 bits of hashes stand for the rows.
    """
    parts = []
    for name, (source, copy) in pairs.items():
        for df, sign in ((source, 1), (copy.select(*source.columns), -1)):
            first = F.col(f"`{df.columns[0]}`")
            start = (F.floor(first / width) * width).cast("long").alias("range_start")
            parts.append(df.select(F.lit(name).alias("table"), start, F.lit(sign).alias("side"), *[(sign * f).alias(f"h{i}") for i, f in enumerate(_fingerprint(df))]))
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.union(part)
    sums = tagged.groupBy("table", "range_start").agg(
        F.count_if(F.col("side") == 1).alias("source_rows"), F.count_if(F.col("side") == -1).alias("copy_rows"),
        *[F.sum(f"h{i}").alias(f"h{i}") for i in range(4)],
    )
    same = (F.col("source_rows") == F.col("copy_rows")) & (F.greatest(*[F.abs(F.col(f"h{i}")) for i in range(4)]) == 0)
    return sums.select("table", "range_start", "source_rows", "copy_rows", same.alias("matches"))
