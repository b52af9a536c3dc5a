"""Whitening of embeddings with eigenvectors from a block Jacobi-Davidson method.

Vectors hold whole numbers (quantised embeddings), so that their sums, and their
distances from the mean, are exact. The covariance matrix is never formed: all the
solver asks for is its product with a few columns, one pass over the centred vectors
in which every task adds up its own part.

Each step takes the best eigenvectors in a search space (Rayleigh-Ritz). Those with a
residual near the rounding error are locked. For all others at once, a few steps of
MINRES solve the correction equation, projected away from what is known, and the
corrections widen the space. A space that grows too wide starts again from its best
part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.caching import persist_adaptive


#: A product of the covariance with the columns of a matrix.
Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """``count`` vectors with the exact ``sums``; unit ``components`` (columns) with falling ``variances``; the ``total`` variance."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def _task() -> Column:
    return F.spark_partition_id().cast("bigint").alias("task")


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added_up(vectors: DataFrame, tasks: int, of_batch: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], fan_in: int = 64) -> np.ndarray:
    """The sum of ``of_batch`` over all ``vectors`` (``vector``, ``task``): within ``tasks``, then of ``fan_in`` tasks at a time, always in the same order."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, task = np.zeros(shape), None
        for batch in batches:
            if batch.num_rows:
                task = batch.column(1)[0].as_py() if task is None else task
                total += of_batch(_matrix(batch.column(0)))
        if task is not None:
            yield pa.record_batch([pa.array([task], pa.int64()), pa.array([total.tobytes()])], names=["part", "total"])

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values("part")
        total = sum(np.frombuffer(t) for t in rows["total"])
        return pd.DataFrame({"part": [rows["part"].iloc[0] // fan_in], "total": [total.tobytes()]})

    schema = "part bigint, total binary"
    parts = vectors.select("vector", "task").mapInArrow(part, schema)
    while tasks > fan_in:
        parts = parts.groupBy(F.floor(F.col("part") / fan_in)).applyInPandas(merged, schema)
        tasks = -(-tasks // fan_in)
    return sum((np.frombuffer(r.total) for r in sorted(parts.collect())), np.zeros(int(np.prod(shape)))).reshape(shape)


def _minres(product: Product, shifts: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``(A - shift) t = b`` for every column ``b`` of ``right``, by MINRES in lockstep."""
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    v_old, v = np.zeros_like(right), right / np.maximum(beta, tiny)
    found, w_old, w = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    # The last two rotations, and what is left of the right-hand side.
    cos_old = cos = np.ones_like(beta)
    sin_old = sin = np.zeros_like(beta)
    rest, between = beta.copy(), np.zeros_like(beta)
    for _ in range(steps):
        u = product(v) - shifts * v - between * v_old
        alpha = (v * u).sum(axis=0)
        u -= alpha * v
        following = np.linalg.norm(u, axis=0)
        far, near = sin_old * between, cos_old * between
        above, here = cos * near + sin * alpha, cos * alpha - sin * near
        length = np.maximum(np.hypot(here, following), tiny)
        cos_old, sin_old, cos, sin = cos, sin, here / length, following / length
        w_old, w = w, (v - far * w_old - above * w) / length
        found += cos * rest * w
        rest = -sin * rest
        v_old, v, between = v, u / np.maximum(following, tiny), following
    return found


def _new_directions(columns: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``known``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        columns = columns - known @ (known.T @ columns)
        basis, sizes, _ = np.linalg.svd(columns, full_matrices=False)
        columns = basis[:, sizes > 1e-10]
    return columns


def eigenvectors(
    product: Product, size: int, wanted: int, spare: int = 8, inner_steps: int = 4, precision: float = 1e-14, most_steps: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    A residual counts as nothing below ``precision`` times the largest eigenvalue and the square root of ``size``.
    """
    wanted = min(wanted, size)
    width = min(size, wanted + spare)
    space = np.linalg.qr(np.random.default_rng(1).normal(size=(size, width)))[0]
    images = product(space)
    for _ in range(most_steps):
        inside = space.T @ images
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        best, theta = space[:, :wanted], values[:wanted]
        residuals = images[:, :wanted] - best * theta
        noise = precision * max(abs(values[0]), np.finfo(float).tiny) * np.sqrt(size)
        loose = np.linalg.norm(residuals, axis=0) > noise
        if not loose.any():
            return theta, best
        if space.shape[1] + loose.sum() > 3 * width:
            space, images = space[:, :width], images[:, :width]

        def projected(columns: np.ndarray) -> np.ndarray:
            return columns - best @ (best.T @ columns)

        corrections = _minres(lambda v: projected(product(projected(v))), theta[loose], -projected(residuals[:, loose]), inner_steps)
        new = _new_directions(corrections, space)
        if not new.shape[1]:
            return theta, best
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"eigenvectors did not settle in {most_steps} steps")


def fit(vectors: DataFrame, components: int = 32, vector_col: str = "vector") -> Whitening | None:
    """The whitening of all ``vectors`` (arrays of whole numbers, all of one length), or None if there are none.

    Directions in which the vectors don't differ have no component.
    """
    vectors = persist_adaptive(vectors.select(F.col(vector_col).cast("array<bigint>").alias("vector"), _task()))
    try:
        lengths = F.min(F.size("vector")), F.max(F.size("vector"))
        size, longest, count, last_task = vectors.agg(*lengths, F.count("*"), F.max("task")).first()
        if not count:
            return None
        if size != longest:
            raise ValueError(f"vectors have from {size} to {longest} entries")
        places = vectors.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.sum(F.col("x").cast("decimal(19,0)")).alias("sum"))
        sums = [int(r["sum"]) for r in places.orderBy("place").collect()]
        centre = _Centre(count, sums)
        total = float(_added_up(vectors, last_task + 1, lambda rows: np.square(centre.of(rows)).sum(), (1,))[0]) / count

        def product(columns: np.ndarray) -> np.ndarray:
            def of_batch(rows: np.ndarray) -> np.ndarray:
                centred = centre.of(rows)
                return centred.T @ (centred @ columns)

            return _added_up(vectors, last_task + 1, of_batch, columns.shape) / count

        values, found = eigenvectors(product, size, components)
    finally:
        vectors.unpersist()
    # Signs are free; the largest entry of each component is positive.
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    real = values > 1e-12 * max(total, np.finfo(float).tiny)
    return Whitening(count, sums, found[:, real], values[real], total)


class _Centre:
    """Subtracts the mean without rounding it: its whole part first, then the fraction."""

    def __init__(self, count: int, sums: list[int]):
        self.whole = np.array([s // count for s in sums], "int64")
        self.fraction = np.array([s % count / count for s in sums])

    def of(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.whole) - self.fraction


def whitened(vectors: DataFrame, model: Whitening, vector_col: str = "vector", out_col: str = "whitened", deviation_col: str = "deviation") -> DataFrame:
    """``vectors`` with ``out_col``, their centred projections on the components, each of variance one, and with
    ``deviation_col``, their squared distance from the mean times the squared number of vectors, exactly."""
    centre, scaled, sums = _Centre(model.count, model.sums), model.components / np.sqrt(model.variances), np.array(model.sums)
    at = vectors.columns.index(vector_col)

    def deviations(rows: np.ndarray) -> list[Decimal]:
        apart = model.count * rows - sums
        if int(np.abs(apart).max(initial=0)) ** 2 * rows.shape[1] >= 1 << 63:
            apart = apart.astype(object)
        return [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(at))
            offsets = np.arange(batch.num_rows + 1, dtype="int32") * scaled.shape[1]
            white = pa.ListArray.from_arrays(pa.array(offsets), pa.array((centre.of(rows) @ scaled).ravel()))
            yield batch.append_column(out_col, white).append_column(deviation_col, pa.array(deviations(rows), pa.decimal128(38, 0)))

    added = F.array().cast("array<double>").alias(out_col), F.lit(0).cast("decimal(38,0)").alias(deviation_col)
    return vectors.mapInArrow(run, vectors.select("*", *added).schema)


def identity_error(white: DataFrame, column: str = "whitened") -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    rows = white.select(F.col(column).alias("vector"), _task())
    size, count, last_task = rows.agg(F.max(F.size("vector")), F.count("*"), F.max("task")).first()
    if not size:
        return 0.0
    mean = _added_up(rows, last_task + 1, lambda batch: batch.sum(axis=0), (size,)) / count

    def moments(batch: np.ndarray) -> np.ndarray:
        return (batch - mean).T @ (batch - mean)

    return float(np.abs(_added_up(rows, last_task + 1, moments, (size, size)) / count - np.eye(size)).max())


def whitened_components(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """One row per vector and component: identifier, ``component`` (from 1, by falling variance), ``n`` vectors, the exact
    ``deviation`` of the vector from the mean, its ``whitened`` value, the share of the variance that the component
    ``explained``, and the ``identity_error`` of all whitened vectors.

    Repeated rows count as often as they occur. Without vectors, or with equal ones only, there are no rows.
    """
    schema = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit(vectors, components, vector_col)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    white = whitened(vectors.select(id_col, vector_col), model, vector_col, "_white")
    error = identity_error(white, "_white")
    rows = white.select(id_col, "deviation", F.posexplode("_white").alias("_place", "whitened"))
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.variances))
    return rows.select(
        id_col, (F.col("_place") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation", "whitened",
        shares[F.col("_place")].alias("explained"), F.lit(error).alias("identity_error"),
    )
