"""Removal of passages that repeat across a corpus, by windows of consecutive sentences."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import texts_of, written
from strata.llm.words import mix, shingles, text_slices

SPACE = " \t\x0b\f\r"
BLANKS = np.frombuffer(f"{SPACE}\n".encode(), np.uint8)
STOPS = np.frombuffer(b".!?", np.uint8)
# Ends of sentences that need no white space behind them, three bytes each.
WIDE_STOPS = ["。", "！", "？"]
UNIT_WORDS = 16

_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _wide_stops(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a wide stop."""
    found = np.zeros(len(data), dtype=bool)
    for stop in WIDE_STOPS:
        a, b, c = stop.encode()
        at = np.flatnonzero(data[:-2] == a)
        at = at[(data[at + 1] == b) & (data[at + 2] == c)]
        found[at] = found[at + 1] = found[at + 2] = True
    return found


def units(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the units of a slice and, per row, the index of its first unit (one more at the end).

    A unit is a sentence, or 16 words of a longer one; never more than a line.
    """
    solid, wide = ~np.isin(data, BLANKS), _wide_stops(data)
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | (wide[:-1] & ~wide[1:])
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[heads] = solid[heads]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | opens[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(starts):
        return starts, ends, np.zeros(len(offsets), np.int64)
    line = np.searchsorted(np.union1d(np.flatnonzero(data == ord("\n")), offsets), starts, side="right")
    final = wide[ends - 1] | np.isin(data[ends - 1], STOPS)
    final[:-1] |= line[1:] != line[:-1]
    word = np.arange(len(starts))
    sentence = np.maximum.accumulate(np.where(np.append(True, final[:-1]), word, 0))
    first = np.flatnonzero((word - sentence) % UNIT_WORDS == 0)
    starts, ends = starts[first], ends[np.append(first[1:], len(word)) - 1]
    return starts, ends, np.searchsorted(starts, offsets)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end, by sums of powers."""
    powers = np.cumprod(np.full(len(data), _BASE, dtype=np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(_VALUES[data] * powers))
    back = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), dtype=np.uint64))
    return mix((sums[ends] - sums[starts]) * back[starts])


def _windows(batches: Iterator[pa.RecordBatch], width: int, least: int) -> Iterator[pa.RecordBatch]:
    """Every window of ``width`` units that holds ``least`` bytes, with its first unit's number in the text."""
    for batch in batches:
        for top, offsets, data in text_slices(batch.column("text")):
            starts, ends, bounds = units(offsets, data)
            hashes, rows = shingles(_hashes(data, starts, ends), bounds, width)
            place = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(offsets)))[rows]
            at, total = bounds[rows] + place, np.append(0, np.cumsum(ends - starts))
            long = total[np.minimum(at + width, bounds[rows + 1])] - total[at] >= least
            row = pa.array(top + rows[long])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("key").take(row), pa.array(place[long], pa.int32()), pa.array(hashes[long].view(np.int64))],
                ["doc_id", "key", "start", "window"],
            )


def _line_without(line: bytes, starts: list[int], gone: list[bool]) -> bytes:
    """A line without some of its units, which begin at ``starts``."""
    kept = [line[a:b] for a, b, out in zip(starts, [*starts[1:], len(line)], gone) if not out]
    line = line[: starts[0]] + b"".join(kept)
    return line.rstrip(SPACE.encode()) if gone[-1] else line


def _text_without(text: bytes, starts: list[int], covered: set[int]) -> bytes:
    """A text without its covered units, and without lines that lose all of theirs."""
    lines, at, unit = [], 0, 0
    for line in text.split(b"\n"):
        after = bisect_left(starts, at + len(line), unit)
        gone = [k in covered for k in range(unit, after)]
        if not any(gone):
            lines.append(line)
        elif not all(gone):
            lines.append(_line_without(line, [x - at for x in starts[unit:after]], gone))
        at, unit = at + len(line) + 1, after
    return b"\n".join(lines)


def _without(texts: pa.Array, windows: pa.Array, width: pa.Array) -> pa.Array:
    """Texts without the units that the windows at the given places cover."""
    kept, found, width = texts.to_pylist(), windows.to_pylist(), width.to_pylist()
    hit = [i for i, places in enumerate(found) if places]
    for top, offsets, data in text_slices(texts.take(pa.array(hit, pa.int64()))):
        starts, _, bounds = units(offsets, data)
        for row, i in enumerate(hit[top : top + len(offsets) - 1]):
            covered = {place + k for place in found[i] for k in range(width[i])}
            own = starts[bounds[row] : bounds[row + 1]] - offsets[row]
            kept[i] = _text_without(data[offsets[row] : offsets[row + 1]].tobytes(), own.tolist(), covered).decode()
    return pa.array(kept, pa.string())


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, least: int = 30) -> DataFrame:
    """One row per document with its text less the passages that stand earlier in the corpus.

    A passage is ``width`` consecutive sentences, compared without the white space around them.
    Sentences end with their line at the latest, and those of more than 16 words count as
    several, so 50 words from the start of a sentence always hold a passage of three.  A text
    of fewer sentences is one passage, which only equal texts share.  Blank lines are passed
    over and always stay, and so do passages of fewer than ``least`` bytes, such as list numbers
    and initials.  The first occurrence by document id and place stays, the sentences
    that later ones cover go, so every distinct sentence is kept somewhere.  Empty and NULL
    texts become or stay empty.  Rows that repeat an id and its text are alike.  Returns
    ``doc_id``, ``text``, ``n_lines`` (that are not blank) and ``n_removed`` (of them, those
    that went whole).
    """
    texts = texts_of(docs, id_col, text_col).withColumn("key", F.xxhash64("text"))
    solid = f"filter(transform(split(text, '\n'), x -> btrim(x, '{SPACE}')), x -> x <> '')"
    kind = texts.schema["doc_id"].dataType.simpleString()
    windows = texts.mapInArrow(partial(_windows, width=width, least=least), f"doc_id {kind}, key long, start int, window long")
    windows = written(windows, "windows")
    cleaned = F.arrow_udf(_without, "string")
    place = F.struct("doc_id", "start", "key")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last")
    # Written, so that the join below reads both sides from shuffles and a common passage can be split over tasks.
    first = written(first.select("window", "first"), "repeated")
    later = windows.join(first, "window").filter(place != F.col("first"))
    covered = later.groupBy("doc_id", "key").agg(F.collect_set("start").alias("starts"))
    covered = written(covered, "covered")
    found = texts.hint("merge").join(covered, ["doc_id", "key"], "left")
    count = F.expr(f"size({solid})")
    found = found.select("doc_id", cleaned("text", "starts", F.lit(width)).alias("cleaned"), count.alias("n_lines"))
    return found.select("doc_id", F.col("cleaned").alias("text"), "n_lines", (F.col("n_lines") - F.expr(f"size({solid.replace('text', 'cleaned')})")).alias("n_removed"))
