"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree halves its nodes at the median of a random projection until they are small;
vectors close to a cut go to both sides.  The cuts are fitted to a bounded sample, and one pass
sends every vector to its leaves.  Vectors are compared within leaves, and a pair that shares
several leaves counts in the first of them only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import with_component
from strata.llm.tables import written

# Vectors that the cuts are fitted to, fewer where they are long: 128 MB at most.
SAMPLE, SAMPLE_NUMBERS = 20_000, 1 << 24
# Sampled vectors that a median needs; smaller nodes take the cuts of the node above them.
ENOUGH = 32
# Made-up pairs at the least cosine that measure the forest, the share that it has to find, and
# the trees after which it stays as it is.
PAIRS, FOUND, MOST_TREES = 4000, 0.999, 48
# Levels that fit into the number of a leaf.
DEEPEST = 40


class Node(NamedTuple):
    """A cut with what lies below it, or the ``rest`` of the cuts, alike for both sides."""

    cut: float | None = None
    low: Node | None = None
    high: Node | None = None
    rest: tuple[float, ...] = ()


class Tree(NamedTuple):
    """The cuts for vectors of one length along directions drawn from ``seed``."""

    seed: tuple[int, ...]
    top: Node
    levels: int

    def places(self, units: np.ndarray) -> np.ndarray:
        """Places along one random direction per level; unit vectors spread by about 1."""
        drawn = np.random.default_rng(self.seed).normal(size=(units.shape[1], self.levels))
        return units @ (drawn / np.linalg.norm(drawn, axis=0) * np.sqrt(units.shape[1]))

    def leaves(self, units: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``units`` and the leaves they lie in, one pair for each."""
        places, rows, codes = self.places(units), [], []

        def descend(node: Node, at: np.ndarray, level: int, code: int) -> None:
            if not len(at):
                return
            cut, (low, high) = node.cut, (node.low, node.high)
            if cut is None:
                if not node.rest:
                    rows.append(at)
                    codes.append(np.full(len(at), code))
                    return
                cut, low = node.rest[0], Node(rest=node.rest[1:])
                high = low
            descend(low, at[places[at, level] <= cut + spill], level + 1, 2 * code)
            descend(high, at[places[at, level] >= cut - spill], level + 1, 2 * code + 1)

        descend(self.top, np.arange(len(units)), 0, 1)
        return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(codes or [np.zeros(0, int)])


def _fitted(units: np.ndarray, seed: tuple[int, ...], total: int, leaf: int, spill: float) -> Tree:
    """A tree whose leaves hold about ``leaf`` of ``total`` vectors like the sampled ``units``."""
    levels = min(DEEPEST, 2 * int(np.ceil(np.log2(max(2.0, total / leaf)))))
    places = Tree(seed, Node(), levels).places(units)

    def grow(at: np.ndarray, level: int, held: float) -> Node:
        if held <= leaf or level == levels:
            return Node()
        if len(at) < ENOUGH:
            left = min(levels - level, int(np.ceil(np.log2(held / leaf))))
            return Node(rest=tuple(np.median(places[at, level : level + left], axis=0)))
        first, cut, last = np.quantile(places[at, level], [0.25, 0.5, 0.75])
        # Where half the node lies beside the cut, as in a dense cluster, a split gains nothing.
        if last - first <= 2 * spill:
            return Node()
        sides = (at[places[at, level] <= cut + spill], at[places[at, level] >= cut - spill])
        return Node(cut, *(grow(s, level + 1, held * len(s) / len(at)) for s in sides))

    return Tree(seed, grow(np.arange(len(units)), 0, float(total)), levels)


def fit_forest(units: np.ndarray, total: int, least: float, leaf: int, spill: float, seed: int = 0) -> list[Tree]:
    """Trees for unit vectors of one length, as many as it takes to find close pairs.

    Every tree is tried on made-up pairs of a sampled vector and a neighbour at exactly the
    ``least`` cosine; trees are added until nearly all pairs have shared a leaf.  So deep forests
    and vectors that lie on one side of the origin get more trees, not more misses."""
    size = units.shape[1]
    rng = np.random.default_rng((seed, size))
    own = units[rng.integers(len(units), size=PAIRS)]
    away = rng.normal(size=own.shape)
    away -= (away * own).sum(axis=1, keepdims=True) * own
    partner = least * own + np.sqrt(1 - least**2) * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    trees, met = [], np.zeros(PAIRS, dtype=bool)
    while met.mean() < FOUND and len(trees) < MOST_TREES:
        tree = _fitted(units, (seed, size, len(trees)), total, leaf, spill)
        trees.append(tree)
        (a, x), (b, y) = tree.leaves(own, spill), tree.leaves(partner, spill)
        pairs = np.intersect1d(np.rec.fromarrays([a, x]), np.rec.fromarrays([b, y]))
        met[np.asarray(pairs["f0"], dtype=int)] = True
        if tree.top == Node():
            break
    return trees


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors of the rows that hold finite numbers only, not all zero."""
    for batch in batches:
        ids, units = [], []
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not vector or None in vector:
                continue
            vector = np.array(vector, dtype=np.float64)
            most = np.abs(vector).max()
            if 0 < most < np.inf:
                vector /= most
                ids.append(vec_id)
                units.append((vector / np.linalg.norm(vector)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], ["vec_id", "unit"])


def _matrix(units: pa.Array) -> np.ndarray:
    """Unit vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(units.to_pylist()), dtype=np.float64).reshape(len(units), -1)


def _leaves(classes: DataFrame, least: float, leaf: int, spill: float, seed: int) -> DataFrame:
    """The leaves of every vector, as rows of ``vec_id`` and ``leaf``."""
    length = (F.octet_length("unit") / 8).cast("int")
    totals = dict(classes.groupBy(length).count().collect())
    most = min(SAMPLE, SAMPLE_NUMBERS // max(totals, default=1))
    sample = classes.select("unit", F.xxhash64("vec_id").alias("order")).orderBy("order", "unit").limit(most).toPandas()["unit"]
    forests = {}
    for size, total in totals.items():
        own = [u for u in sample if len(u) == 8 * size]
        if own and total > leaf:
            forests[size] = fit_forest(_matrix(pa.array(own, pa.binary())), total, least, leaf, spill, seed)
    # Every tree of every length has numbers of its own.
    first = dict(zip(sorted(totals), np.cumsum([0, *(max(1, len(forests.get(s, []))) for s in sorted(totals))]).tolist()))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, units = batch.column("vec_id").to_numpy(), batch.column("unit")
            sizes = np.array([len(u) // 8 for u in units.to_pylist()], dtype=int)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                matrix = _matrix(units.take(pa.array(rows)))
                found = [tree.leaves(matrix, spill) for tree in forests.get(size, [])] or [(np.arange(len(rows)), np.ones(len(rows), int))]
                for tree, (at, code) in enumerate(found, first[int(size)]):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[rows[at]]), pa.array((tree << DEEPEST + 1) + code)], ["vec_id", "leaf"])

    return classes.select("vec_id", "unit").mapInArrow(route, "vec_id long, leaf long")


def _compare(cell: pa.Table, least: float) -> pa.Table:
    """Links of a cell: how many each vector has, and enough of them to join its groups.

    Pairs of the same ``side`` are left to other cells, unless the cell has side 0 alone;
    pairs that share an earlier leaf are left to that leaf.
    """
    ids, side, copies = (cell.column(x).to_numpy() for x in ("vec_id", "side", "copies"))
    vectors = _matrix(cell.column("unit"))
    near = vectors @ vectors.T >= least
    np.fill_diagonal(near, False)
    if side.any():
        near &= side[:, None] != side[None, :]
    if near.any():
        leaves = cell.column("leaves").to_pylist()
        codes, code = np.unique(np.concatenate(leaves), return_inverse=True)
        member = np.zeros((len(ids), len(codes)), dtype=np.float32)
        member[np.repeat(np.arange(len(ids)), [len(x) for x in leaves]), code] = 1
        member = member[:, (codes < cell.column("leaf")[0].as_py()) & (member.sum(axis=0) > 1)]
        near &= member @ member.T == 0
    count, links = near @ copies, []
    alone = count > 0
    while alone.any():
        queue = [int(np.argmax(alone))]
        alone[queue[0]] = False
        while queue:
            x = queue.pop()
            new = np.flatnonzero(near[x] & alone)
            alone[new] = False
            links += [(ids[x], 0, ids[y]) for y in new]
            queue += new.tolist()
    rows = [(i, n, None) for i, n in zip(ids[count > 0], count[count > 0])] + links
    columns = zip(*rows) if rows else [()] * 3
    return pa.table({k: pa.array(x, pa.int64()) for k, x in zip(("a", "n", "b"), columns)})


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9, leaf: int = 2000, spill: float = 0.16, seed: int = 0
) -> DataFrame:
    """One row per vector with its links and near-duplicate group.

    Vectors are linked when the forest finds them in one leaf and their cosine, in double
    precision, is at least ``least``.  Returns ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``.  Vectors are
    compared with those of their own length.  NULL, empty and zero vectors and those with a NULL
    or non-finite component have no links.  Equal vectors are compared once and count as links
    of each other; an empty table gives no rows.

    ``spill`` is the width of a cut; the projections of unit vectors spread by about 1.  The
    forest grows until it finds 99.9 % of pairs at the least cosine; closer pairs are missed far
    less often.  A leaf of more than ``leaf`` vectors, such as a dense cluster, is compared
    block by block in separate tasks.
    """
    vectors = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    units = written(vectors.mapInArrow(_units, "vec_id long, unit binary"), "units")
    classes = written(units.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "classes")

    leaves = written(_leaves(classes, least, leaf, spill, seed), "leaves")
    blocks = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / leaf).alias("blocks"))
    own = leaves.groupBy("vec_id").agg(F.sort_array(F.collect_set("leaf")).alias("leaves"))
    other = F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other")
    cells = leaves.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).select("*", other)
    cells = cells.withColumn("part", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
    cells = cells.withColumn("side", (F.col("block") > F.col("other")).cast("int"))

    def compare(cell: pa.Table) -> pa.Table:
        return _compare(cell, least)

    members = cells.select("vec_id", "leaf", "part", "side").join(classes.join(own, "vec_id"), "vec_id")
    found = written(members.groupBy("leaf", "part").applyInArrow(compare, "a long, n long, b long"), "links")
    linked = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    counts = classes.join(linked, "vec_id", "left").select("unit", F.col("vec_id").alias("first"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    counts = written(units.join(counts, "unit").select("vec_id", "first", "n_links"), "counts")
    links = found.filter("b IS NOT NULL").select("a", "b").union(counts.filter("vec_id <> first").select("vec_id", "first"))
    rows = vectors.select("vec_id").join(counts.select("vec_id", "n_links").distinct(), "vec_id", "left")
    return with_component(rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links")), links, "vec_id")
