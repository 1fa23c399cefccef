"""Whiten vectors: turn and scale them so that their covariance is the identity.

Covariances come from sums of squares alone. For every dimension and every sum of
two dimensions, tasks add up the squares of the centred values as whole numbers;
half of what the variance of a sum has over the two single variances is their
covariance. All of it is exact until the matrix goes to the eigenvalue solver, so
the result does not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.llm.tables import read_table
from skyglow.llm.vector_tiles import matrix

_STEPS = 64
_SHIFT = 1_000_000
_MOST = float(1 << 40)
_ROWS = 4096


class Fit(NamedTuple):
    """What rows are whitened with: their number, the sums of their whole-number
    entries, unit eigenvectors as columns by falling eigenvalue, and the trace."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    values: np.ndarray
    trace: float

    @property
    def middle(self) -> np.ndarray:
        """Whole numbers next to the means; entries less these stay small."""
        return np.array([s // self.rows for s in self.sums], np.int64)


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows whose vector is neither null
    nor empty and holds finite entries only, up to 2**40 in size. Vectors shorter
    than the longest are left out. Repeated rows stay, each counts."""
    sound = lambda x: F.coalesce(F.abs(x.cast("double")) <= _MOST, F.lit(False))
    kept = vectors.where("size(embedding) > 0").where(F.forall("embedding", sound))
    kept = kept.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    length = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    return kept.where(F.size("embedding") == length)


def _whole(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and entries as whole numbers, a few thousand rows at a time."""
    for batch in batches:
        for low in range(0, len(batch), _ROWS):
            part = batch.slice(low, _ROWS)
            entries = matrix(part.column("embedding"), len(part))
            yield part.column("vec_id"), np.floor(_STEPS * entries).astype(np.int64) + _SHIFT


def _exact_sum(values: np.ndarray, bound: int) -> np.ndarray:
    """Column sums as Python integers; ``bound`` is the largest possible entry."""
    if bound * len(values) >= 1 << 63:
        values = values.astype(object)
    return values.sum(axis=0).astype(object)


def _totals(rows: DataFrame, add: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact totals of ``add`` over all rows, one row a place from each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _whole(batches):
            total = add(x) if total is None else total + add(x)
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total))), pa.array([str(t) for t in total])], ["place", "total"])

    parts = rows.mapInArrow(run, "place long, total string")
    summed = parts.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return [int(row.total) for row in summed.orderBy("place").collect()]


def _squares(middle: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums and sums of squares of each centred dimension and each sum of two:
    for dimension i, those of i with i, i + 1, and so on (i with i is i doubled)."""

    def add(x: np.ndarray) -> np.ndarray:
        x = x - middle
        most = 2 * int(np.abs(x).max(initial=0))
        x = x if most < 1 << 31 else x.astype(object)
        pairs = [_exact_sum(np.square(x[:, i:] + x[:, i : i + 1]), most * most) for i in range(x.shape[1])]
        return np.concatenate([_exact_sum(x, most), *pairs])

    return add


def covariance(rows: int, left: list[int], squares: list[int]) -> np.ndarray:
    """Covariance matrix from the sums and squares above (divisor ``rows``).

    ``left`` is what the dimensions sum to after the whole-number means are taken
    off; the rest of the centring is made up for here, exactly.
    """
    d, out, place = len(left), np.zeros((len(left), len(left))), 0
    spread = np.zeros((d, d), object)  # variance of each sum of two, times rows squared
    for i in range(d):
        for j in range(i, d):
            spread[i, j] = rows * squares[place] - (left[i] + left[j]) ** 2
            place += 1
    for i in range(d):
        for j in range(i, d):
            # A dimension added to itself has four times its variance.
            both = 4 * spread[i, j] - spread[i, i] - spread[j, j]
            out[i, j] = out[j, i] = spread[i, i] / (4 * rows * rows) if i == j else both / (8 * rows * rows)
    return out


def fit_whitening(rows: DataFrame) -> Fit | None:
    """Means and components of all ``rows``; None if they do not vary.

    The driver gets one number for each two dimensions, whatever the number of
    rows. Components without variance are left out."""
    first = _totals(rows, lambda x: np.append(_exact_sum(x, int(np.abs(x).max(initial=0))), len(x)))
    if not first:
        return None
    *sums, count = first
    middle = np.array([s // count for s in sums], np.int64)
    found = _totals(rows, _squares(middle))
    matrix_ = covariance(count, found[: len(sums)], found[len(sums) :])
    values, axes = np.linalg.eigh(matrix_)
    values, axes = values[::-1], axes[:, ::-1]
    real = values > max(values[0], 0) * len(values) * np.finfo(float).eps
    return Fit(count, sums, axes[:, real], values[real], float(np.trace(matrix_))) if real.any() else None


def _project(fit: Fit, most: int, x: np.ndarray) -> np.ndarray:
    left = np.array([s % fit.rows / fit.rows for s in fit.sums])
    return ((x - fit.middle) - left) @ (fit.axes[:, :most] / np.sqrt(fit.values[:most]))


def identity_error(rows: DataFrame, fit: Fit, most: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at most."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for _, x in _whole(batches):
            white = _project(fit, most, x)
            total = total + white.T @ white
        if np.ndim(total):
            yield pa.record_batch([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "total"])

    summed = rows.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    covered = np.array([row.total for row in summed.orderBy("place").collect()]) / fit.rows
    size = round(len(covered) ** 0.5)
    return float(np.abs(covered.reshape(size, size) - np.eye(size)).max())


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """``vec_id, n, deviation, whitened`` for every usable row of ``vectors``
    (``vec_id``, ``embedding``), with ``explained`` and ``identity_error``.

    Entries are rounded down to 64ths. ``whitened`` lists the row's values on up to
    ``most`` components, by falling variance; ``explained`` gives each one's share
    of all variance. ``deviation`` is the squared distance from the mean times
    ``n`` squared, exact: null where it is beyond 64 bits. See ``usable_rows`` for
    what is left out. Rows that are all alike have no components: no rows come back.
    """
    rows = usable_rows(vectors)
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, n long, deviation long, whitened array<double>"
    fit = fit_whitening(rows)
    if fit is None:
        none = rows.sparkSession.createDataFrame([], schema)
        return none.withColumns({"explained": F.array().cast("array<double>"), "identity_error": F.lit(0.0)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.array([s % fit.rows for s in fit.sums], object)
        for ids, x in _whole(batches):
            centred = x - fit.middle
            most_apart = fit.rows * (int(np.abs(centred).max(initial=0)) + 1)
            small = most_apart**2 * x.shape[1] < 1 << 63
            centred = fit.rows * centred.astype(np.int64 if small else object) - rest.astype(np.int64 if small else object)
            apart = np.square(centred).sum(axis=1).tolist()
            white = _project(fit, most, x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            yield pa.record_batch(
                [ids, pa.array(np.full(len(x), fit.rows)), pa.array([a if a < 1 << 63 else None for a in apart], pa.int64()), lists],
                ["vec_id", "n", "deviation", "whitened"],
            )

    shares = F.array(*(F.lit(float(v / fit.trace)) for v in fit.values[:most]))
    white = rows.mapInArrow(run, schema)
    return white.withColumns({"explained": shares, "identity_error": F.lit(identity_error(rows, fit, most))})


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest components, one row for each."""
    white = whiten(read_table(spark, tables_dir, "embeddings"), 32)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on")
    listed = white.select("vec_id", "n", "deviation", "identity_error", each)
    return listed.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "on.whitened", "on.explained", "identity_error")
