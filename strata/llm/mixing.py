"""Mixing of sources to target weights by exact word budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"


def running_totals(df: DataFrame, by: list[str], order: list[str], value: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over the earlier rows of its ``by`` group.

    Rows are range-sorted by group and order; sums within a partition and over the
    partitions of a group are taken apart, so a group of any size is spread over many tasks.
    """
    ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    kept = written(ordered.withColumn("_row", F.monotonically_increasing_id()), "ordered").withColumn("_part", F.shiftright("_row", 33))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = kept.groupBy(*by, "_part").agg(F.sum(value).alias("_sum"))
    parts = parts.select(*by, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    summed = kept.withColumn("before", F.coalesce(F.sum(value).over(within), F.lit(0))).join(parts, [*by, "_part"])
    return summed.withColumn("before", F.col("before") + F.col("_before")).drop("_row", "_part", "_before")


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """``target`` words per source, for ``source`` keys and their ``source_size``.

    Sources take the weights in turn, in the order of their keys, and share the total size by
    weight; a target stops at ``most`` times its source's size and the excess is shared anew.
    """
    numbered = running_totals(sizes.withColumn("_one", F.lit(1)), ["_one"], ["source"], "_one")
    place = F.pmod("before", F.lit(len(weights))).cast("int") + 1
    weighted = written(numbered.select("source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), place).alias("weight")), "sources")
    limit, level, last = F.col("source_size") * float(most), 0.0, None
    while level != last:
        last = level
        full = limit <= F.col("weight") * level
        total, fixed, open_weight = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if open_weight:
            level = (total - (fixed or 0.0)) / open_weight
    return weighted.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", size: Column | None = None,
    key_col: str | None = None,
) -> DataFrame:
    """What the mix takes of each document, so that every source meets its target.

    Sources in code-point order (NULL last) take ``weights`` in turn and share the size of the
    whole corpus; none exceeds ``most`` times its own size.  A source is repeated in whole
    epochs, then cut in the order of a hash of the id (or of ``key_col``) where the rest of its
    budget ends.  ``size`` is the number of words unless another column is given; a NULL text has
    size 0.  Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` (its
    share of the exact budget, so the document at the cut gives a part) and ``copies`` (how often
    to take it as a whole, the cut being at the nearest document).  Rows with equal ids count as
    documents of their own; equal inputs give equal results; an empty table gives no rows.
    """
    size = F.regexp_count(text_col, F.lit(WORD)) if size is None else size
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        # A prefix keeps the code-point order and puts NULL behind every name.
        F.coalesce(F.concat(F.lit("a"), F.col(source_col)), F.lit("b")).alias("source"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key_col or id_col)).alias("_key"),
    )
    ordered = running_totals(sized, ["source"], ["_key", "doc_id", "size"], "size")
    ordered = written(ordered, "sized")
    targets = source_targets(ordered.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    epochs = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - epochs * F.col("source_size")
    part = F.greatest(F.lit(0).cast("double"), F.least(F.col("size").cast("double"), F.round(rest) - F.col("before")))
    taken = F.when(F.col("source_size") == 0, 0).otherwise(epochs * F.col("size") + part)
    copies = F.when(F.col("source_size") == 0, 1).otherwise(epochs + (F.col("before") + F.col("size") / 2 < rest).cast("long"))
    return ordered.join(targets, "source").select(
        "doc_id", F.when(F.col("source") != "b", F.expr("substr(source, 2)")).alias("source"), "size", "source_size", "target", taken.cast("long").alias("taken"), copies.cast("long").alias("copies")
    )
