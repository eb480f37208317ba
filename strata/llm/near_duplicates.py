"""Near-duplicate documents by the Jaccard similarity of their word shingles.

SuperMinHash signatures are cut into bands; documents that share a band meet in a cell,
where links are confirmed on the full shingle sets.  Documents with equal sets are one
node from the start, and a cell reports only the links that join its groups, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import with_component
from strata.llm.tables import texts_of, written
from strata.llm.words import hash_words, mix, shingles, text_slices

# Most documents of a block; a cell of more documents is compared block by block.
BLOCK = 1000


def super_minhash(hashes: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signature of a non-empty set of 64-bit hashes.

    Every element deals the positions 0..size-1 a random permutation of ranks; a position
    keeps the lowest rank plus a random fraction.  All elements deal one rank at a time, and
    the dealing stops when every position is filled, since later ranks are higher.
    """
    signature = np.full(size, np.inf)
    places = None
    for rank in range(size):
        draw = mix(hashes + np.uint64(0xD1B54A32D192ED03 * (rank + 1) % 2**64))
        fraction = (draw >> np.uint64(32)) * 2.0**-32
        pick = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - rank) >> np.uint64(32)).astype(np.int64)
        if rank == 0:
            place, first = pick, pick
        else:
            if places is None:
                places = np.tile(np.arange(size, dtype=np.int16), (len(hashes), 1))
                rows = np.arange(len(hashes))
                places[rows, first], places[:, 0] = 0, first
            place = places[rows, pick].astype(np.int64)
            places[rows, pick] = places[:, rank]
        np.minimum.at(signature, place, rank + fraction)
        if np.isfinite(signature).all():
            break
    return signature


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, offsets, data in text_slices(texts):
        hashes, rows = shingles(*hash_words(offsets, data), width)
        for part in np.split(hashes, np.searchsorted(rows, np.arange(1, len(offsets) - 1))):
            yield np.unique(part)


def _sign(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, keys = [], [], []
        for found in _sets(batch.column("text"), width):
            sizes.append(len(found))
            prints.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            if len(found):
                ranks = super_minhash(found, bands * rows).view(np.uint64).reshape(bands, rows)
                key = np.arange(1, bands + 1, dtype=np.uint64)
                for k in range(rows):
                    key = mix(key * np.uint64(3) + ranks[:, k])
                keys.append(key.view(np.int64))
            else:
                keys.append([])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "print", "bands"],
        )


def _joined(cell: pa.Table, width: int, percent: int) -> pa.Table:
    """Links that join the documents of a cell into its groups of similar ones.

    Each document that has joined a group is compared with all documents that are in none
    yet, so the groups are those of all pairs, while most documents are met only once.
    """
    ids = cell.column("doc_id").to_numpy()
    sets = list(_sets(cell.column("text").combine_chunks(), width))
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marks = np.zeros(int(codes.max()) + 1, dtype=bool)
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    alone, links = np.arange(len(ids)), []
    while len(alone) > 1:
        queue, alone = [alone[0]], alone[1:]
        flat = np.concatenate([sets[i] for i in alone])
        while queue and len(alone):
            x = queue.pop()
            marks[sets[x]] = True
            common = np.add.reduceat(marks[flat], np.cumsum(sizes[alone]) - sizes[alone], dtype=np.int64)
            marks[sets[x]] = False
            near = 100 * common >= percent * (sizes[alone] + sizes[x] - common)
            if near.any():
                links += [(ids[x], ids[y]) for y in alone[near]]
                queue += list(alone[near])
                alone = alone[~near]
                flat = np.concatenate([sets[i] for i in alone]) if len(alone) else flat
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links found among the documents of each (cell, part) of ``members``."""

    def joined(cell: pa.Table) -> pa.Table:
        return _joined(cell, width, percent)

    # The members grow with the corpus, so they are merged, never broadcast.
    return members.join(texts.hint("merge"), "doc_id").groupBy("cell", "part").applyInArrow(joined, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, bands: int = 16, rows: int = 4, block: int = BLOCK
) -> DataFrame:
    """One row per document with its near-duplicate group.

    Two documents are linked when ``100 * intersection >= percent * union`` of their sets of
    ``width`` consecutive words; a text of fewer words is one shingle, and a NULL, empty or
    blank text has no shingles and no links.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether it is the row's
    own).  Rows that repeat an id share its group.  With 16 bands of 4 rows a pair at 85 %
    similarity is missed with a probability below 1e-5, at 80 % below 3e-4.

    A cell of more than ``block`` documents is split: its first block meets every other one,
    then documents outside the cell's main group meet all blocks, so no link is lost and no
    task holds more than two blocks.
    """
    texts = texts_of(docs, id_col, text_col)
    signed = written(
        texts.mapInArrow(partial(_sign, width=width, bands=bands, rows=rows), "doc_id long, n_shingles long, print binary, bands array<long>"),
        "signatures",
    )
    filled = signed.filter("n_shingles > 0")
    first = filled.groupBy("print").agg(F.min("doc_id").alias("a"))
    equal = filled.select("print", F.col("doc_id").alias("b")).join(first, "print").filter("a <> b").select("a", "b")
    distinct = filled.join(first.select(F.col("a").alias("doc_id"), "print"), ["doc_id", "print"], "left_semi")

    keys = distinct.select("doc_id", F.explode("bands").alias("cell"))
    cells = keys.groupBy("cell").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
    # Copies of a text tend to meet in several bands; of cells with the same documents one is enough.
    cells = cells.filter("n > 1").groupBy("n", "low", "who").agg(F.min("cell").alias("cell"))
    members = keys.join(cells.select("cell", F.ceil(F.col("n") / block).alias("blocks")), "cell")
    members = written(members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")), "cells")

    everywhere = F.expr("CASE WHEN block = 0 AND blocks > 1 THEN sequence(1L, blocks - 1) ELSE array(block) END")
    found = written(_links(members.select("doc_id", "cell", F.explode(everywhere).alias("part")), texts, width, percent).union(equal), "links")
    split = members.filter("blocks > 1")
    if not split.isEmpty():
        found = found.union(_rest(split, found, texts, width, percent, block))
    return with_component(signed.select("doc_id", "n_shingles"), found, "doc_id")


def _rest(split: DataFrame, found: DataFrame, texts: DataFrame, width: int, percent: int, block: int) -> DataFrame:
    """Links of documents outside the main group of a split cell, compared with the whole cell."""
    grouped = written(with_component(split, found, "doc_id"), "groups")
    groups = grouped.groupBy("cell", "component_id").agg(F.count("*").alias("n"))
    main = groups.groupBy("cell").agg(F.max_by("component_id", F.struct("n", "component_id")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    main = main.filter("all > most").withColumn("others", F.ceil((F.col("all") - F.col("most")) / block))
    grouped = grouped.join(main, "cell")
    outside = grouped.filter("component_id <> main").withColumn("other", F.pmod(F.xxhash64("doc_id", F.lit(1)), "others"))
    # Part (i, j) holds block i of the outside documents and block j of the cell.
    parts = outside.select("doc_id", "cell", F.explode(F.expr("transform(sequence(0L, blocks - 1), j -> other * blocks + j)")).alias("part"))
    whole = grouped.select("doc_id", "cell", F.explode(F.expr("transform(sequence(0L, others - 1), i -> i * blocks + block)")).alias("part"))
    return _links(parts.union(whole).distinct(), texts, width, percent)
