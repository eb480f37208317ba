"""Merkle manifest of a dataset: one digest names the whole, and a short proof ties each row to it.

Rows are leaves.  In every group of rows (a language, a source) runs of ``width`` nodes become
their common digest until one is left, the group's root; the roots of all groups are joined
into one in the same way.  Blocks of ``width ** DIGITS`` nodes are rolled up at a time, each as
one nested struct, so no task holds more than a block whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.mixing import running_totals
from strata.llm.tables import written

# Levels of the tree that are rolled up within one block.
DIGITS = 3
PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts written one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along its path; another root means another row."""
    return F.aggregate(path, leaf, lambda value, run: digest(run["before"], value, run["after"]))


def proof_text(path: Column) -> Column:
    """All sibling digests of a path, from the leaf's run up to the root's, left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")


def _hashes(kids: Column) -> Column:
    return F.transform(kids, lambda kid: kid["node"]["hash"])


def _rolled_up(nodes: DataFrame, width: int) -> DataFrame:
    """One row per block of nodes: ``group``, ``rank`` of the block, ``node`` with all below it.

    The digits of a node's rank are grouped away one after the other; as the rows of a block
    already lie together, only the first step moves them.
    """
    digits = [f"digit{k}" for k in range(DIGITS)]
    places = [F.expr(f"rank div {width**k} % {width}").alias(d) for k, d in enumerate(digits)]
    rows = nodes.select("group", F.expr(f"rank div {width**DIGITS}").alias("block"), *places, "node").repartition("group", "block")
    for k, digit in enumerate(digits):
        kept = ["block", *digits[k + 1 :]]
        rows = rows.groupBy("group", *kept).agg(F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("kids"))
        # Only the first run of a level can be a level of one node, which is a root already.
        root = (F.size("kids") == 1) & (F.greatest(F.lit(0), *kept) == 0)
        joint = F.when(root, F.col("kids")[0]["node"]["hash"]).otherwise(digest(F.array_join(_hashes(F.col("kids")), "")))
        rows = rows.select("group", *kept, F.struct(joint.alias("hash"), "kids").alias("node"))
    return rows.withColumnRenamed("block", "rank")


def _spread(blocks: DataFrame, carried: list[str]) -> DataFrame:
    """The nodes that went into the blocks, each with its path to the root."""
    rows = blocks
    for _ in range(DIGITS):
        hashes = _hashes(F.col("node.kids"))

        def with_siblings(kid: Column, at: Column) -> Column:
            before = F.array_join(F.slice(hashes, F.lit(1), at), "")
            after = F.array_join(F.slice(hashes, at + 2, F.size(hashes)), "")
            return F.struct(kid["node"].alias("node"), F.struct(before.alias("before"), after.alias("after")).alias("run"))

        root = (F.size("node.kids") == 1) & (F.col("node.kids")[0]["node"]["hash"] == F.col("node.hash"))
        rows = rows.select(*carried, "path", root.alias("root_below"), F.explode(F.transform("node.kids", with_siblings)).alias("kid"))
        path = F.when(F.col("root_below"), F.col("path")).otherwise(F.concat(F.array("kid.run"), "path"))
        rows = rows.select(*carried, path.alias("path"), "kid.node")
    return rows


def _with_paths(nodes: DataFrame, width: int, crown: Callable[[DataFrame], DataFrame], carried: list[str]) -> DataFrame:
    """``node``, ``path`` and the ``carried`` columns that ``crown`` gives to the roots of the groups."""
    blocks = written(_rolled_up(nodes, width), "manifest-blocks")
    tops = blocks.select("group", "rank", F.struct("node.hash").alias("node"))
    if blocks.filter("rank > 0").isEmpty():
        tops = crown(tops)
    else:
        above = _with_paths(tops.withColumn("node", F.struct("node.hash", "group", "rank")), width, crown, carried)
        tops = above.select("node.group", "node.rank", *carried, "path")
    return _spread(blocks.join(tops, ["group", "rank"]), carried)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``group``, ``rank`` from 0 within it and all other columns as ``node``."""
    ranked = running_totals(rows.withColumn("_one", F.lit(1)), ["group"], order, "_one")
    return ranked.select("group", F.col("before").alias("rank"), F.struct([c for c in rows.columns if c != "group"]).alias("node"))


def merkle_manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf", width: int = 8) -> DataFrame:
    """``leaves`` with ``subroot`` (of its group), ``root`` (of all) and ``path`` (its proof).

    Leaves stand in the order of their id within a group, groups in code-point order, NULL
    first in both; rows with equal ids stand in the order of their digests.  A path lists the
    digests ``before`` and ``after`` a node in its run, from the leaf up; ``folded`` recomputes
    the root from it.  A lone leaf is the root of its group, a lone group that of all.  No leaf
    is joined to anything: only blocks of ``width ** 3`` nodes meet the path above them.  Other
    columns of ``leaves`` pass through (keep them narrow); an empty table gives an empty one.
    """
    # A prefix keeps the code-point order and puts NULL before every name.
    group = F.coalesce(F.concat(F.lit("a"), F.col(group_col).cast("string")), F.lit(""))
    fields = [F.col(c).alias(f"c{i}") for i, c in enumerate(leaves.columns)]
    names = dict(zip(leaves.columns, (f"c{i}" for i in range(len(fields)))))
    rows = written(leaves.select(group.alias("group"), F.col(leaf_col).alias("hash"), *fields), "leaves")

    def single(tops: DataFrame) -> DataFrame:
        return tops.select("group", "rank", F.col("node.hash").alias("root"), F.array().cast(PATH).alias("path"))

    def of_groups(tops: DataFrame) -> DataFrame:
        roots = tops.select(F.lit("").alias("group"), "node.hash", F.col("group").alias("name"))
        joined = _with_paths(_ranked(roots, ["name"]), width, single, ["root"])
        return joined.select(F.col("node.name").alias("group"), F.lit(0).cast("long").alias("rank"), F.col("node.hash").alias("subroot"), "root", "path")

    found = _with_paths(_ranked(rows, [names[id_col], "hash"]), width, of_groups, ["subroot", "root"])
    return found.select(*[F.col(f"node.{n}").alias(c) for c, n in names.items()], "subroot", "root", "path")
