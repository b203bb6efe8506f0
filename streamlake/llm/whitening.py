"""Whitening of embeddings: principal components of unit variance, from the distinct vectors of a table.

The scatter matrix of the centred vectors is summed up in Spark. Its pivoted Cholesky factor is
then turned by one-sided Jacobi rotations until its columns are orthogonal: their squared
lengths are the eigenvalues and their directions the components, both exact even for small eigenvalues.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.llm.shared import stored

#: Vectors are rounded down to this fraction before they are compared and summed.
STEPS = 256
#: Entries from here on are no embeddings, and sums over them would not be exact.
_LIMIT = 2.0**40


class Whitening(NamedTuple):
    """``count`` distinct vectors with their ``sums``; a component per row of ``directions``, its eigenvalue and share of all variance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    shares: np.ndarray


def _stepped(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)``: whole numbers of steps, for vectors whose entries are all finite."""
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LIMIT))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    return vectors.where(fine & (F.size("embedding") > 0)).select("vec_id", steps.alias("x"))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count * x - sums`` without rounding, as Python's integers where 64 bits are too few."""
    if len(x) and count * max(float(np.abs(x).max()), 1.0) * 2 > 2**62:
        x = x.astype(object)
    return x * count - sums.astype(x.dtype)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, largest pivots first; it ends where only rounding errors are left."""
    rest, factor = np.diag(matrix).astype(float), np.zeros_like(matrix, dtype=float)
    least = rest.max(initial=0.0) * len(matrix) * np.finfo(float).eps
    for column in range(len(matrix)):
        pivot = int(np.argmax(rest))
        if rest[pivot] <= least:
            return factor[:, :column]
        own = (matrix[:, pivot] - factor[:, :column] @ factor[pivot, :column]) / np.sqrt(rest[pivot])
        own[rest == 0] = 0.0
        factor[:, column] = own
        rest = np.maximum(rest - own**2, 0.0)
        rest[pivot] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The columns turned against each other, a half of all disjoint pairs at a time, until all are orthogonal."""
    turned = factor.copy()
    size = turned.shape[1] + turned.shape[1] % 2
    if turned.shape[1] < size:
        turned = np.hstack([turned, np.zeros((len(turned), 1))])
    ring = np.arange(size)
    for _ in range(60):
        largest = 0.0
        for _ in range(size - 1):
            one, two = ring[: size // 2], ring[size // 2 :][::-1]
            a, b = turned[:, one], turned[:, two]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            lengths = np.sqrt(aa * bb)
            off = np.divide(np.abs(ab), lengths, out=np.zeros_like(ab), where=lengths > 0)
            largest = max(largest, off.max(initial=0.0))
            turn = off > 1e-16
            ratio = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            tangent = np.where(turn, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            turned[:, one], turned[:, two] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            ring[1:] = np.roll(ring[1:], 1)
        if largest < 1e-15:
            break
    return turned


def components(scatter: np.ndarray, count: int, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions (one per row), eigenvalues and shares of variance of the ``top`` largest components above zero."""
    turned = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((turned**2).sum(0))
    order = np.argsort(-lengths, kind="stable")[:top]
    order = order[lengths[order] > 0]
    values = lengths[order] ** 2 / count
    return (turned[:, order] / lengths[order]).T, values, values * count / max(np.trace(scatter), np.finfo(float).tiny)


def fit(fit_list: DataFrame, size: int, top: int = 4) -> Whitening:
    """The whitening of all rows of ``fit_list``, whose column ``x`` holds vectors of ``size`` whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict({"at": np.arange(size), "total": _rows(batch["x"]).sum(0), "rows": np.full(size, len(batch))})

    summed = fit_list.mapInArrow(add, "at long, total long, rows long").groupBy("at")
    totals = summed.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("rows").alias("rows")).orderBy("at").collect()
    count = totals[0]["rows"]
    sums = np.array([int(row["total"]) for row in totals], object)
    sums = sums.astype(np.int64) if max(map(abs, sums)) < 2**62 else sums

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((size, size))
        for batch in batches:
            centred = _centred(_rows(batch["x"]), count, sums).astype(float) / count
            scatter += centred.T @ centred
        one, two = np.triu_indices(size)
        yield pa.RecordBatch.from_pydict({"one": one, "two": two, "value": scatter[one, two]})

    parts = fit_list.mapInArrow(multiply, "one long, two long, value double").groupBy("one", "two").agg(F.sum("value").alias("value")).toPandas()
    scatter = np.zeros((size, size))
    scatter[parts["one"], parts["two"]] = scatter[parts["two"], parts["one"]] = parts["value"]
    return Whitening(count, sums, *components(scatter, count, top))


def project(rows: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)``: each row's values on all components, and its squared distance from the mean times ``count`` squared."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            centred = _centred(_rows(batch["x"]), model.count, model.sums)
            if centred.dtype != object and float(np.abs(centred).max()) ** 2 * centred.shape[1] < 2**62:
                deviation = pa.array((centred**2).sum(1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(int(value)) for value in (centred.astype(object) ** 2).sum(1)], pa.decimal128(38, 0))
            whitened = centred.astype(float) / model.count @ (model.directions / np.sqrt(model.eigenvalues)[:, None]).T
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "deviation": deviation, "whitened": pa.array(list(whitened), pa.list_(pa.float64()))})

    return rows.mapInArrow(apply, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, top: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity matrix."""
    pairs = [(i, j) for i in range(top) for j in range(i, top)]
    if not pairs:
        return 0.0
    entries = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs]
    return float(max(whitened.agg(*entries).first()))


def whiten(vectors: DataFrame, top: int = 4) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, a row per vector and component up to ``top``.

    Vectors that are null or empty or hold null or non-finite entries leave. Each length of vectors is a space with a
    whitening of its own. Copies count once in it, but every row gets its values. Components without
    variance have no rows, so equal vectors alone give none.
    """
    steps = _stepped(vectors)
    distinct = stored(steps.select("x").distinct(), "distinct-vectors")
    sizes = [row[0] for row in distinct.select(F.size("x").alias("size")).distinct().orderBy("size").collect()]

    def one_size(size: int) -> DataFrame:
        own = distinct.where(F.size("x") == size)
        model = fit(own, size, top)
        found = len(model.eigenvalues)
        error = identity_error(project(own.select(F.lit(0).alias("vec_id"), "x"), model), found)
        each = project(steps.where(F.size("x") == size), model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        shares = F.array(*[F.lit(float(share)) for share in model.shares]) if found else F.array().cast("array<double>")
        return each.select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
            shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
        )

    if not sizes:
        kind = vectors.schema["vec_id"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        )
    return reduce(DataFrame.union, map(one_size, sizes))
