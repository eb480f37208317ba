"""Licence notices in documents, found by MinHash bands over overlapping word windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import texts_of, written

# Usual notices of common licences: name, text, and the words that tell it from its relatives.
NOTICES = [
    ("All-Rights-Reserved", "All rights reserved", None),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license", "governed by a BSD-style license"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0", None),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", None),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0", None),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", None),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2", "the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3", "the GNU General Public License, version 3"),
    ("GPL-2.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; "
     "either version 2 of the License, or (at your option) any later version", "terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
     "either version 3 of the License, or (at your option) any later version", "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1-or-later", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
     "either version 2.1 of the License, or (at your option) any later version", "terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("MIT", "Released under the MIT License", None),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", None),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", "the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "the Mozilla Public License, v. 2.0"),
]
SCHEMA = "license string, text string, telling string"
WIDTH = 5


def _words(text: str) -> str:
    """SQL of the words of a text: letters and digits in lower case."""
    return f"filter(split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}]+'), x -> x <> '')"


def _shingles(text: str, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order."""
    run = ", ".join(f"w[i + {k}]" for k in range(width))
    found = f"CASE WHEN size(w) >= {width} THEN transform(sequence(0, size(w) - {width}), i -> xxhash64({run})) ELSE array() END"
    # The one-element transform gives the words a name, so that they are split once.
    return F.expr(f"transform(array({_words(text)}), w -> {found})[0]")


def _bands(shingles: str, bands: int) -> Column:
    """The lowest hash of the shingles under each of ``bands`` hash functions."""
    return F.expr(f"transform(sequence(1, {bands}), k -> array_min(transform({shingles}, s -> xxhash64(s, k))))")


def known_notices(notices: DataFrame) -> DataFrame:
    """The shingles of each notice: all of them (``own``), and those of its telling words (``must``)."""
    widths = notices.withColumn("width", F.least(F.lit(WIDTH), F.size(F.expr(_words("text"))))).filter("width > 0")

    def shingles(text: str) -> Column:
        return F.coalesce(*[F.when(F.col("width") == k, F.array_distinct(_shingles(text, k))) for k in range(1, WIDTH + 1)])

    known = widths.select(F.monotonically_increasing_id().alias("notice"), "license", "width", shingles("text").alias("own"), shingles("coalesce(telling, '')").alias("must"))
    # A window of twice this reach, moved on by one reach at a time, holds the notice whole.
    return known.withColumn("reach", F.expr("CAST(pow(2, ceil(log2(size(own) + width - 1))) AS INT)"))


def license_notices(docs: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, bands: int = 128) -> DataFrame:
    """One row per document and licence whose notice it holds.

    ``notices`` is a table of ``license``, ``text`` (a notice or a whole licence text) and
    ``telling`` (words of it, five or more, that must stand unchanged, such as name and version;
    NULL for none); without it, ``NOTICES`` are sought.  A notice is found where a window of the
    text holds at least ``percent`` of its five-word shingles and all of its telling ones; a
    notice of fewer words is one shingle.  Notices are grouped by length, and the windows of a
    group are twice its length and overlap by half, so every notice lies whole in one.  Bands of
    one MinHash each retrieve the notices of a window: with 128 bands the least similar match,
    one shingle of 12, is missed with a probability of 2e-5.  Windows that share no shingle with
    any notice are left out beforehand, since they hold none.  Returns ``doc_id``, ``license``,
    ``word`` (number of the first word of the first window) and ``held`` (largest share of a
    notice's shingles).  NULL and empty texts have no rows; rows with equal ids count as one
    document.
    """
    spark: SparkSession = docs.sparkSession
    known = written(known_notices(spark.createDataFrame(NOTICES, SCHEMA) if notices is None else notices), "notices")
    groups = sorted(known.select("width", "reach").distinct().collect())
    if not groups:
        return texts_of(docs, id_col, text_col).filter("false").selectExpr("doc_id", "'' AS license", "0 AS word", "0D AS held")

    def shingles_of(condition: Column) -> Column:
        return known.filter(condition).select(F.array_distinct(F.flatten(F.collect_list("own")))).scalar()

    found, windows = {}, None
    for width in sorted({g["width"] for g in groups}):
        texts = texts_of(docs, id_col, text_col).select("doc_id", _shingles("text", width).alias("shingles"))
        found[width] = written(texts.filter(F.arrays_overlap("shingles", shingles_of(F.col("width") == width))), "candidates")
    for width, reach in groups:
        own = shingles_of((F.col("width") == width) & (F.col("reach") == reach))
        starts = F.explode(F.expr(f"sequence(0, greatest(0, size(shingles) - 1), {reach})")).alias("word")
        part = found[width].select("doc_id", "shingles", starts)
        part = part.select("doc_id", "word", F.lit(width).alias("width"), F.lit(reach).alias("reach"), F.expr(f"slice(shingles, word + 1, {2 * reach - width + 1})").alias("window"))
        part = part.filter(F.arrays_overlap("window", own))
        windows = part if windows is None else windows.union(part)
    signed = windows.select("*", F.posexplode(_bands("window", bands)).alias("band", "low"))
    templates = known.select("notice", "width", "reach", F.posexplode(_bands("own", bands)).alias("band", "low"))
    matched = signed.join(templates, ["width", "reach", "band", "low"]).join(known.select("notice", "license", "own", "must"), "notice")
    held = F.size(F.array_intersect("window", "own")) / F.size("own")
    whole = F.size(F.array_except("must", "window")) == 0
    matched = matched.filter(whole).select("doc_id", "license", "word", held.alias("held")).filter(F.col("held") * 100 >= percent)
    return matched.groupBy("doc_id", "license").agg(F.min("word").alias("word"), F.max("held").alias("held"))
