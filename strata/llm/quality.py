"""Quality scores of documents from simple statistics of their text.

Random Fourier features approximate a Gaussian kernel over the statistics, a ridge model is
fitted by normal equations that every partition sums on its own, and isotonic regression on
labelled documents it has not seen turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import texts_of, written
from strata.llm.words import hash_words, mix, text_slices

# Kinds of bytes: other, upper case, lower case, digit, symbol, white space, part of a non-ASCII character.
_KINDS = np.full(256, 0)
_KINDS[33:127] = 4
_KINDS[ord("A") : ord("Z") + 1] = 1
_KINDS[ord("a") : ord("z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[[9, 10, 11, 12, 13, 32]] = 5
_KINDS[128:] = 6
_SYMBOL = _KINDS == 4
N_STATISTICS = 13


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: its length, kinds of characters, word lengths and repetition.

    Every statistic is finite; a NULL, empty or blank text has zeros throughout.
    """
    found = np.zeros((len(texts), N_STATISTICS))
    for first, offsets, data in text_slices(texts):
        words, bounds = hash_words(offsets, data)
        for i, (a, b, c, d) in enumerate(zip(offsets, offsets[1:], bounds, bounds[1:])):
            own, text = words[c:d], data[a:b]
            n = len(own)
            if not n:
                continue
            kinds = np.bincount(_KINDS[text], minlength=7)
            solid = len(text) - kinds[5]
            letters = max(1, kinds[1] + kinds[2])
            counts = np.unique(own, return_counts=True)[1]
            pairs = len(np.unique(mix(own[:-1]) + own[1:]))
            space = _KINDS[text[1:]] == 5
            symbol = _SYMBOL[text[:-1]]
            lines = np.count_nonzero(text == 10) + 1
            found[first + i] = (
                np.log1p(n), np.log1p(solid / n), kinds[1] / letters, kinds[3] / solid, kinds[4] / solid, kinds[6] / solid, kinds[0] / solid,
                np.log1p(n / lines), len(counts) / n**0.8, counts.max() / n, (pairs + 1) / n, np.count_nonzero(own[1:] == own[:-1]) / n,
                np.count_nonzero(space & symbol) / n,
            )
    return found


class QualityModel(NamedTuple):
    """A fitted classifier: scaling, random features, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        waves = np.cos((statistics - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(statistics), 1))])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for rows of statistics."""
        output = self.features(statistics) @ self.weights
        # A small share of the ridge output keeps the order within the steps of the calibration.
        return 0.98 * np.interp(output, self.raw, self.chance) + 0.02 * np.clip(output, 0, 1)

    def score(self, text: Column) -> Column:
        """The probability as a column over texts."""
        model = self

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array(model.scores(text_statistics(texts)))

        return scored(text)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the non-decreasing fit of ``y`` over ``x`` (pooled neighbours)."""
    x, where = np.unique(x, return_inverse=True)
    blocks: list[list[float]] = []
    for place, total, n in zip(x, np.bincount(where, y), np.bincount(where)):
        blocks.append([total, n, place * n])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[2] / b[1] for b in blocks]), np.array([b[0] / b[1] for b in blocks])


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    most: int = 100_000, waves: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 0,
) -> QualityModel:
    """Fit a classifier to 0/1 labels of documents.

    At most ``most`` labelled documents, chosen by a hash of their id, are used: four fifths
    for the ridge model, the rest for its calibration.  Labels other than 0 and 1 are ignored.
    ``width`` is the width of the kernel over standardised statistics.  Without labels of both
    kinds every document scores the share of label 1, or 0.5 without any label.
    """

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        found = text_statistics(texts)
        return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))

    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
    order = F.xxhash64("doc_id", F.lit(seed))
    known = written(known.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(order, "doc_id").limit(most), "labels")
    # At most ``most`` ids go to every task, so that only labelled texts are measured and none moves.
    labelled = texts_of(docs, id_col, text_col).join(F.broadcast(known), "doc_id")
    known = labelled.select("doc_id", "label", statistics("text").alias("statistics")).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(5)))
    known = written(known.repartition(8, "doc_id"), "training")

    spread = [f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]
    share, kinds, *spread = known.agg(F.avg("label"), F.countDistinct("label"), *spread).first()
    rng = np.random.default_rng(seed)
    directions, phases = rng.normal(size=(N_STATISTICS, waves)) / width, rng.uniform(0, 2 * np.pi, waves)
    spread = np.array([x or 0.0 for x in spread]).reshape(2, N_STATISTICS)
    model = QualityModel(spread[0], np.maximum(spread[1], 1e-3), directions, phases, np.zeros(waves + 1), np.zeros(1), np.full(1, 0.5 if share is None else share))
    if kinds < 2:
        return model

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            x = model.features(np.array(batch.column("statistics").to_pylist()).reshape(-1, N_STATISTICS))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = known.filter("part > 0").select("statistics", "label").mapInArrow(sums, "sums binary").collect()
    total = sum(np.frombuffer(r["sums"]).reshape(waves + 1, waves + 2) for r in parts)
    weights = np.linalg.solve(total[:, :-1] + ridge * max(1.0, total[-1, -2]) / waves * np.eye(waves + 1), total[:, -1])
    model = model._replace(weights=weights)
    unseen = known.filter("part = 0").select("statistics", "label").toPandas()
    if len(unseen):
        raw, chance = isotonic(model.features(np.stack(unseen["statistics"])) @ weights, unseen["label"].to_numpy())
        return model._replace(raw=raw, chance=chance)
    return model._replace(raw=np.array([0.0, 1.0]), chance=np.array([0.0, 1.0]))
