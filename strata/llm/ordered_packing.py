"""Packing in reading order: consecutive documents fill each sequence.

The ids of all documents form one line per input partition, which is cut into sequences where
padding and broken texts cost least.  Cuts fall between documents or sentences wherever that
is cheap enough.  No row leaves its partition, and a task holds one stretch of the line at a
time, so the work grows with the input alone.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import texts_of
from strata.llm.tokens import encoder

# Ids that are cut at once; the last, unfinished sequence waits for the next stretch.
STRETCH = 1 << 20
# Distance of the places offered inside text without sentence ends.
STEP = 64
SENTENCE_ENDS = frozenset(".!?…。！？؟।")
CLOSING = " \"'”’»)]"
OUTPUT = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Costs(NamedTuple):
    """What a cut is worth, in tokens of padding; a cut between documents is free."""

    sentence: int = 8
    inside: int = 64
    sequence: int = 16


@lru_cache(maxsize=4)
def ends_sentence(path: str) -> np.ndarray:
    """For every id of a vocabulary, whether its text closes a sentence."""
    tokenizer = encoder(path, "ids").tokenizer
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    return np.array([t.rstrip(CLOSING)[-1:] in SENTENCE_ENDS for t in texts], dtype=bool)


def cheapest_cuts(places: np.ndarray, prices: np.ndarray, capacity: int, each: int, open_end: bool) -> list[int]:
    """The places that end a sequence so that padding and prices add up to the least.

    ``places`` ascend from 0 by at most ``capacity``.  A sequence is padded to the capacity
    unless its length is a power of two.  The last place ends one too, or with ``open_end`` the
    cheapest place within a sequence of it.  A queue holds the starts still in reach whose cost
    no later start undercuts, so every place is queued and dropped once.
    """
    starts, ends = [], []
    for power in (1 << k for k in range(capacity.bit_length())):
        at = np.searchsorted(places, places - power)
        hit = np.flatnonzero((places >= power) & (places[at] == places - power))
        starts.append(at[hit])
        ends.append(hit)
    exact_ends = np.concatenate(ends)
    order = np.argsort(exact_ends, kind="stable")
    exact_starts, exact_ends = np.concatenate(starts)[order].tolist(), [*exact_ends[order].tolist(), -1]
    line, price = places.tolist(), prices.tolist()
    cost, back = [0] * len(line), [0] * len(line)
    # Padding up to the capacity costs the start's place plus the capacity less the end's place.
    queue, nth = deque([(0, 0)]), 0
    for end in range(1, len(line)):
        place = line[end]
        while line[queue[0][1]] < place - capacity:
            queue.popleft()
        least, start = queue[0]
        least += capacity - place
        while exact_ends[nth] == end:
            if cost[exact_starts[nth]] < least:
                start = exact_starts[nth]
                least = cost[start]
            nth += 1
        cost[end], back[end] = least + price[end] + each, start
        reach = cost[end] + place
        while queue and queue[-1][0] >= reach:
            queue.pop()
        queue.append((reach, end))
    end = len(line) - 1
    if open_end:
        near = int(np.searchsorted(places, places[-1] - capacity, side="right"))
        end = min(range(max(near, 1), len(line)), key=cost.__getitem__)
    cuts = []
    while end:
        cuts.append(line[end])
        end = back[end]
    return cuts[::-1]


class Line:
    """Documents in order whose ids are not all laid into sequences yet."""

    def __init__(self, path: str, capacity: int, costs: Costs):
        self.closes, self.capacity, self.costs = ends_sentence(path), capacity, costs
        self.docs: list[tuple[int, int, int]] = []  # id, ids before the waiting ones, all ids
        self.ids: list[bytes] = []
        self.waiting = self.sequences = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, 0, len(ids) // 4))
        self.ids.append(ids)
        self.waiting += len(ids) // 4

    def cut(self, part: int, last: bool) -> pa.RecordBatch:
        """Lay the waiting ids into sequences; all of them if no more will follow."""
        data = b"".join(self.ids)
        ids, n = np.frombuffer(data, "<u4"), self.waiting
        doc_ids, before, totals = (np.array(x, dtype=object if k == 0 else np.int64) for k, x in enumerate(zip(*self.docs)))
        doc_starts = np.concatenate([[0], np.cumsum(totals - before)])
        price = np.full(n + 1, -1, dtype=np.int64)
        price[::STEP] = self.costs.inside
        if last:
            # Every place near the end, so that powers of two can take up the remainder.
            price[-self.capacity :] = self.costs.inside
        price[1:][self.closes[ids]] = self.costs.sentence
        price[doc_starts] = 0
        places = np.flatnonzero(price >= 0)
        cuts = np.array([0, *cheapest_cuts(places, price[places], self.capacity, self.costs.sequence, not last)])
        bounds = np.union1d(cuts, doc_starts[doc_starts < cuts[-1]])
        starts, lengths = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(doc_starts, starts, side="right") - 1
        sequence = np.searchsorted(cuts, starts, side="right") - 1
        columns = [
            pa.array(doc_ids[doc], pa.int64()),
            pa.array(starts - doc_starts[doc] + before[doc]),
            pa.array(lengths),
            pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), bounds[1:].tolist())], pa.binary()),
            pa.array(totals[doc]),
            pa.array((part << 33) + self.sequences + sequence),
            pa.array(starts - cuts[sequence]),
        ]
        self._keep_from(int(cuts[-1]), data, doc_starts)
        self.sequences += len(cuts) - 1
        return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in OUTPUT.split(", ")])

    def _keep_from(self, end: int, data: bytes, doc_starts: np.ndarray) -> None:
        first = int(np.searchsorted(doc_starts, end, side="right")) - 1
        rest = self.docs[first:]
        if rest:
            doc_id, before, total = rest[0]
            rest[0] = (doc_id, before + end - int(doc_starts[first]), total)
        self.docs, self.ids, self.waiting = rest, [data[4 * end :]], self.waiting - end


def _laid(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int, costs: Costs, stretch: int) -> Iterator[pa.RecordBatch]:
    parts, close = encoder(path, "ids"), end_id.to_bytes(4, "little")
    line, part = Line(path, capacity, costs), 0
    for batch in batches:
        for doc_id, text, part in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("part").to_pylist()):
            line.add(doc_id, b"".join(parts.encode(text.as_py())) + close)
            if line.waiting >= stretch:
                yield line.cut(part, last=False)
    if line.waiting:
        yield line.cut(part, last=True)


def pack_in_order(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2, costs: Costs = Costs(),
    id_col: str = "doc_id", text_col: str = "text", stretch: int = STRETCH,
) -> DataFrame:
    """The token ids of all documents, each closed by ``end_id``, laid into sequences in order.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (gapless from 0).  Sequences hold at most ``capacity`` ids and are meant to be
    padded to it unless their length is a power of two.  Documents keep the order in which
    ``docs`` stores them, within each partition.  A NULL or empty text gives the end id alone;
    rows with equal or NULL ids are packed as documents of their own; an empty table gives no
    rows.
    """
    rows = texts_of(docs, id_col, text_col).withColumn("part", F.spark_partition_id())
    return rows.mapInArrow(partial(_laid, path=tokenizer_path, capacity=capacity, end_id=end_id, costs=costs, stretch=stretch), OUTPUT)
