"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import written


def connected(links: DataFrame) -> DataFrame:
    """One row per linked node with the smallest node it can reach.

    ``links`` holds undirected links in two long columns ``a`` and ``b``; repeated links,
    links of a node to itself and an empty table are fine.  Returns ``node`` and ``root``
    for every node except the roots themselves.  Every round points each node at the
    smallest neighbour it knows, so the rounds grow with the logarithm of the longest chain;
    minima are combined before they are shuffled, which keeps hubs cheap.
    """
    stars = written(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    while not _settled(stars):
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = both.filter("root > node").join(lowest, "node")
        larger = larger.select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
        larger = written(larger.distinct(), "links")
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").filter("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = written(smaller.union(lowest).distinct(), "links")
    return stars


def _settled(stars: DataFrame) -> bool:
    """Whether every node points at one root, and no root points further."""
    roles = stars.select("node", F.lit(1).alias("up")).union(stars.select("root", F.lit(0)).distinct())
    return roles.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).filter("up > 1 OR (up = 1 AND n > 1)").isEmpty()


def with_component(nodes: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """``nodes`` with ``component_id``, the smallest id reachable by links, and ``kept``, whether it is the row's own."""
    roots = connected(links).select(F.col("node").alias(id_col), F.col("root").alias("_root"))
    return (
        nodes.join(roots, id_col, "left")
        .withColumn("component_id", F.coalesce("_root", id_col))
        .withColumn("kept", F.col("component_id") == F.col(id_col))
        .drop("_root")
    )
