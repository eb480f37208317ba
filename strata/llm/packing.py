"""Packing of token pieces into as few sequences as possible.

The plan needs only the number of pieces of each length, so the driver handles at most
``capacity`` numbers whatever the size of the data; each piece then finds its place from
its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import written


class Run(NamedTuple):
    """Pieces of one length, from ``first`` on, laid ``each`` to a sequence from ``offset`` on."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def packing_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place every piece, given the number of pieces of each length.

    Pieces above a third of the capacity meet at most twice in a sequence: from the longest
    down, each is matched with the longest other that still fits.  Shorter pieces then go,
    longest first, where the smallest sufficient gap is left, and into new sequences at last.
    """
    left, placed, runs = Counter({k: n for k, n in counts.items() if n}), Counter(), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0

    def lay(length: int, n: int, each: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, placed[length], each, sequence, offset))
        placed[length] += n
        left[length] -= n

    large = sorted((k for k in left if 3 * k > capacity), reverse=True)
    for length in large:
        for other in large:
            if other > length or length + other > capacity or not left[other]:
                continue
            pairs = left[length] // 2 if other == length else min(left[length], left[other])
            if pairs:
                lay(length, pairs, 1, sequences, 0)
                lay(other, pairs, 1, sequences, length)
                gaps[capacity - length - other].append((sequences, pairs))
                sequences += pairs
        if n := left[length]:
            lay(length, n, 1, sequences, 0)
            gaps[capacity - length].append((sequences, n))
            sequences += n
    for length in sorted((k for k in left if 3 * k <= capacity), reverse=True):
        for gap in range(length, capacity + 1):
            if not left[length]:
                break
            if gap == capacity:
                needed = -(-left[length] // (capacity // length))
                gaps[gap].append((sequences, needed))
                sequences += needed
            each, waiting = gap // length, gaps.pop(gap, [])
            while waiting and left[length]:
                sequence, n = waiting.pop()
                full = min(n, left[length] // each)
                if full:
                    lay(length, full * each, each, sequence, capacity - gap)
                    gaps[gap - each * length].append((sequence, full))
                if full < n and (some := left[length]):
                    lay(length, some, some, sequence + full, capacity - gap)
                    gaps[gap - some * length].append((sequence + full, 1))
                    full += 1
                if full < n:
                    waiting.append((sequence + full, n - full))
            if waiting:
                gaps[gap] += waiting
    return runs


def pack(pieces: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in every sequence.

    Lengths must be NULL or 0 (both columns are NULL then) or at most ``capacity``; a longer
    piece raises an error.  All other columns pass through, so keep the rows narrow.
    """
    length, part = F.col(length_col), F.shiftright("_row", 33)
    kept = written(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces").withColumn("_part", part)
    counts = kept.groupBy(length_col, "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(length_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(length_col, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    totals = counts.filter(length > 0).groupBy(F.least(length, F.lit(capacity + 1)).alias("length")).agg(F.sum("_n").alias("n"))
    totals = {r["length"]: r["n"] for r in totals.collect()}
    if capacity + 1 in totals:
        raise ValueError(f"{totals[capacity + 1]} pieces are longer than {capacity}")

    runs = sorted(packing_plan(totals, capacity))
    lengths, firsts, each, sequences, offsets = (np.array(x, dtype=np.int64) for x in (zip(*runs) if runs else [()] * 5))
    by_length = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, rank = length.to_numpy(dtype=np.int64), rank.to_numpy(dtype=np.int64)
        run = np.zeros(len(n), dtype=np.int64)
        for k in np.unique(n):
            low, high = by_length[k], by_length[k + 1]
            run[n == k] = low + np.searchsorted(firsts[low:high], rank[n == k], side="right") - 1
        rank = rank - firsts[run]
        return pd.DataFrame({"sequence_id": sequences[run] + rank // each[run], "offset": offsets[run] + rank % each[run] * n})

    order = Window.partitionBy(length_col, "_part").orderBy("_row")
    ranked = kept.filter(length > 0).withColumn("_rank", F.row_number().over(order) - 1).join(before, [length_col, "_part"])
    placed = ranked.withColumn("_at", place(length, F.col("_rank") + F.col("_before")))
    nowhere = kept.filter(length.isNull() | (length <= 0)).withColumn("_at", F.lit(None).cast("struct<sequence_id: bigint, offset: bigint>"))
    columns = [*pieces.columns, "_at.sequence_id", "_at.offset"]
    return placed.select(columns).union(nowhere.select(columns))
