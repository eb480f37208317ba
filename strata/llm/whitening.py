"""Whitening of embeddings: projections on the leading principal axes, each with variance one.

The covariance is summed in the tasks and has a fixed size, so its spectrum is taken on the
driver: inertia counts of the shifted matrix isolate one eigenvalue after the other, Rayleigh
quotient iteration finds it, and the counts on both sides of it prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import written

EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of symmetric ``a``."""
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size == 0:
            continue
        x /= size
        a[k + 1 :, k:] -= 2 * np.outer(x, x @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted LDLᵀ."""
    tiny = EPS * EPS * max(np.abs(diagonal).max(), 1e-300)
    pivots = diagonal[0] - shifts
    above = (pivots > 0).astype(int)
    for a, b in zip(diagonal[1:], off):
        pivots = a - shifts - b * b / np.where(np.abs(pivots) < tiny, -tiny, pivots)
        above += pivots > 0
    return above


def _isolated(diagonal: np.ndarray, off: np.ndarray, number: int, low: float, high: float, width: float) -> tuple[float, float, int, int]:
    """An interval with eigenvalue ``number`` (from 1) alone, or narrower than ``width``.

    Returns its ends and the eigenvalues above each of them."""
    above_low, above_high = len(diagonal), 0
    while above_low - above_high > 1 and high - low > width:
        shifts = np.linspace(low, high, 34)[1:-1]
        above = np.array([above_low, *count_above(diagonal, off, shifts), above_high])
        edges = np.array([low, *shifts, high])
        k = int(np.flatnonzero(above >= number)[-1])
        low, high, above_low, above_high = edges[k], edges[k + 1], int(above[k]), int(above[k + 1])
    return low, high, above_low, above_high


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit eigenvectors (rows).

    Eigenvalues that rounding cannot tell from zero are left out.  Those too close to be told
    apart share one interval; their vectors are an orthogonal basis of the common space.
    """
    scale = float(np.abs(matrix).sum(axis=1).max()) if matrix.size else 0.0
    if not scale:
        return np.zeros(0), np.zeros((0, len(matrix)))
    unit = matrix / scale
    diagonal, off = tridiagonal(unit)
    same = 4 * len(unit) * EPS
    values, vectors = [], np.zeros((0, len(unit)))
    random = np.random.default_rng(0)
    while len(values) < min(most, len(unit)):
        number = len(values) + 1
        low, high, above_low, above_high = _isolated(diagonal, off, number, -same, 1 + same, same)
        block = random.standard_normal((len(unit), above_low - above_high))
        if above_low - above_high == 1:
            value, vector = _rayleigh(unit, (diagonal, off), number, low, high, block[:, 0], vectors)
            found = vector[None]
        else:
            for _ in range(4):
                block = np.linalg.solve(unit - (low + high) / 2 * np.eye(len(unit)) + EPS * np.eye(len(unit)), block)
                block, _ = np.linalg.qr(block - vectors.T @ (vectors @ block))
            found = block.T
        sizes = [float(v @ unit @ v) for v in found]
        if min(sizes) <= len(unit) * same:
            break
        vectors = np.vstack([vectors, found])
        values += sizes
    order = np.argsort(-np.array(values), kind="stable")[:most] if values else []
    return np.array(values)[order] * scale, vectors[order]


def _rayleigh(matrix: np.ndarray, reduced: tuple, number: int, low: float, high: float, vector: np.ndarray, known: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair alone in an interval, which narrows until the iteration stays inside."""
    eye = np.eye(len(matrix))
    while True:
        shift = (low + high) / 2
        for step in range(24):
            try:
                solved = np.linalg.solve(matrix - shift * eye, vector)
            except np.linalg.LinAlgError:
                solved = np.linalg.solve(matrix - (shift + EPS) * eye, vector)
            solved -= known.T @ (known @ solved)
            vector = solved / np.linalg.norm(solved)
            value = float(vector @ matrix @ vector)
            error = np.linalg.norm(matrix @ vector - value * vector)
            if error <= 8 * EPS and step:
                break
            # The fixed shift leads towards the one eigenvalue inside before the quotient takes over.
            shift = value if step >= 2 and low < value < high else (low + high) / 2
        margin = max(error, len(matrix) * EPS)
        below, above = count_above(*reduced, np.array([value - 4 * margin, value + 4 * margin]))
        if (below >= number > above) or high - low <= 8 * margin:
            return value, vector
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(*reduced, np.array([middle]))[0] >= number else (low, middle)


class Whitening(NamedTuple):
    """The fit for vectors of one length."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of ``x``, one column each."""
        # Whole parts are taken off exactly before anything is rounded.
        whole, rest = np.divmod(self.sums, self.n)
        return ((x - whole) - rest / self.n) @ self.axes.T


def _matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch by length: row numbers and a matrix."""
    lists = batch.column(column)
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(ends)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        yield rows, values[ends[rows][:, None] + np.arange(size)]


def _summed(vectors: DataFrame, value: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Sums of ``value(matrix)`` over all vectors ``x``, per vector length.

    Every task sends one number per entry; Spark adds them up, and what reaches the driver has
    the size of the result."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in _matrices(batch, "x"):
                part = value(matrix)
                size = matrix.shape[1]
                totals[size] = totals[size] + part if size in totals else part
        for size, total in totals.items():
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(flat), size)), pa.array(np.arange(len(flat))), pa.array(flat)], ["size", "at", "value"])

    parts = vectors.select("x").mapInArrow(partial, f"size long, at long, value {kind}")
    rows = parts.groupBy("size", "at").agg(F.sum("value").alias("value")).toPandas().sort_values(["size", "at"])
    return {int(size): part["value"].to_numpy() for size, part in rows.groupby("size")}


def fit_whitening(vectors: DataFrame, components: int = 16) -> tuple[dict[int, Whitening], dict[int, float]]:
    """The whitening of the integer vectors ``x``, and how far it misses unit covariance.

    Each length of vector has a fit of its own.  Sums are exact; the covariance is taken of
    centred values in a second pass, and that of the whitened values in a third."""
    totals = _summed(vectors, lambda m: np.append(m.sum(axis=0), len(m)), "long")
    centre = {size: Whitening(int(t[-1]), t[:-1], np.eye(size), np.zeros(size)) for size, t in totals.items()}
    squares = _summed(vectors, lambda m: (c := centre[m.shape[1]].apply(m)).T @ c, "double")
    fits = {}
    for size, total in squares.items():
        n, sums = centre[size][:2]
        covariance = total.reshape(size, size) / n
        values, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
        fits[size] = Whitening(n, sums, axes / np.sqrt(values)[:, None], values / np.trace(covariance) if len(values) else values)

    def products(m: np.ndarray) -> np.ndarray:
        w = fits[m.shape[1]].apply(m)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    errors = dict.fromkeys(fits, 0.0)
    for size, total in _summed(vectors, products, "double").items():
        n, k = fits[size].n, len(fits[size].axes)
        mean, second = total[:k] / n, total[k:].reshape(k, k) / n
        errors[size] = float(np.abs(second - np.outer(mean, mean) - np.eye(k)).max(initial=0.0))
    return fits, errors


def grid_vectors(table: DataFrame, id_col: str, vector_col: str, scale: float, shift: int) -> DataFrame:
    """``vec_id`` and ``x``: entries as whole numbers ``floor(scale * entry) + shift``.

    Vectors that are NULL or hold NULL or non-finite entries are left out."""
    vector = F.col(vector_col)
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift)
    return table.filter(vector.isNotNull() & whole).select(F.col(id_col).alias("vec_id"), grid.alias("x"))


def whitened(
    table: DataFrame, components: int = 16, scale: float = 64.0, shift: int = 0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every valid vector with its ``whitened`` components, most telling first.

    The fit takes each distinct vector on a grid of ``1 / scale`` once, so copies carry no
    weight.  Also returned: ``n`` (distinct vectors of that length), ``deviation`` (exact sum
    over the entries of ``(n * x - S) ** 2``, S their sum), ``explained`` (share of the total
    variance per component) and ``identity_error`` (largest entry by which the covariance of
    the whitened fit misses the identity).  Vectors of different lengths are fitted apart;
    empty ones are left out.  There are fewer components where the vectors span fewer
    dimensions, none for a single distinct vector.  Repeated ids are rows of their own; an
    empty table gives none.
    """
    rows = grid_vectors(table, id_col, vector_col, scale, shift)
    fits, errors = fit_whitening(written(rows.select("x").distinct(), "fit-vectors"), components)
    number = pa.list_(pa.float64())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in _matrices(batch, "x"):
                fit, size = fits[matrix.shape[1]], len(at)
                away = fit.n * matrix - fit.sums
                if float(np.abs(away).max()) ** 2 * matrix.shape[1] >= 2.0**63:
                    away = away.astype(object)
                columns = [
                    batch.column("vec_id").take(pa.array(at)),
                    pa.array(np.full(size, fit.n)),
                    pa.array((away**2).sum(axis=1), pa.int64()),
                    pa.array(list(fit.apply(matrix)), number),
                    pa.array([fit.explained] * size, number),
                    pa.array(np.full(size, errors[matrix.shape[1]])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    return rows.mapInArrow(project, schema)
