"""Whitening of embeddings: their leading principal components at unit variance.

The components are found by the Jacobi-Davidson method.  The covariance is never formed:
vectors are multiplied with it by passes over the centred rows, which Spark adds up.  Each
round solves a projected correction equation for every component that is not yet exact by an
inner MINRES, whose steps share one pass, and takes the best components (Ritz vectors) from
the space of all directions seen so far.  Components whose residual reaches double precision
are locked.

Entries are cut to whole 64ths first, so sums over rows are exact and equal vectors are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipster.session import ensure_checkpoint_dir

UNITS = 64  # steps from one whole number to the next
ROWS = 4096
PARTS = 64  # partial sums added in one place
GUARDS = 8  # components beyond those asked for, so that close ones are told apart
INNER_STEPS = 6
ROUNDS = 500
EPS = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def minres(apply: Product, wanted: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of apply(x) = wanted for symmetric operators, one per column."""
    size = np.linalg.norm(wanted, axis=0)
    left = size.copy()
    old, new = np.zeros_like(wanted), wanted / np.where(size > 0, size, 1)
    older_way, old_way, found = (np.zeros_like(wanted) for _ in range(3))
    beta, cos_old, cos, sin_old, sin = (np.full(len(size), v) for v in (0.0, 1.0, 1.0, 0.0, 0.0))
    for _ in range(steps):
        ahead = apply(new)
        alpha = (new * ahead).sum(0)
        ahead = ahead - alpha * new - beta * old
        next_beta = np.linalg.norm(ahead, axis=0)
        turned = cos * alpha - cos_old * sin * beta
        length = np.hypot(turned, next_beta)
        safe = np.where(length > 0, length, 1)
        way = (new - sin_old * beta * older_way - (sin * alpha + cos_old * cos * beta) * old_way) / safe
        cos_old, cos, sin_old, sin = cos, turned / safe, sin, next_beta / safe
        found = found + cos * left * way
        left = -sin * left
        old, new = new, ahead / np.where(next_beta > 0, next_beta, 1)
        older_way, old_way, beta = old_way, way, next_beta
    return found


def _apart(new: np.ndarray, base: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``base``."""
    for _ in range(2):
        new = new - base @ (base.T @ new)
        length = np.linalg.norm(new, axis=0)
        new = new[:, length > 0] / length[length > 0]
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-8]
    return new


def leading_eigenvectors(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive operator.

    ``product`` multiplies a block of columns of length ``size``.  Once all are exact, a round
    with random directions makes sure that none was missed.  Fails if rounds run out.
    """
    random = np.random.default_rng(7)
    width = min(size, count + GUARDS)
    base = np.linalg.qr(random.standard_normal((size, width)))[0]
    image, checked = product(base), False
    for _ in range(ROUNDS):
        within = base.T @ image
        values, turn = np.linalg.eigh((within + within.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, image_of = base @ turn[:, :width], image @ turn[:, :width]
        theta = values[:width]
        residual = image_of - ritz * theta
        exact = np.linalg.norm(residual, axis=0) <= max(size, 64) * EPS * abs(values[0])  # locked
        open_ = np.flatnonzero(~exact[:count])
        if base.shape[1] == size or (not len(open_) and checked):
            return theta[:count], ritz[:, :count]
        if base.shape[1] + width > 6 * width:
            base, image = base @ turn[:, : 2 * width], image @ turn[:, : 2 * width]
        checked = not len(open_)
        if checked:
            ahead = random.standard_normal((size, width))
            for _ in range(INNER_STEPS):
                ahead = np.linalg.qr(product(ahead - ritz @ (ritz.T @ ahead)))[0]
        else:
            away = lambda block: block - ritz @ (ritz.T @ block)
            shift = theta[open_]
            ahead = minres(lambda block: away(product(block) - shift * block), -away(residual[:, open_]), INNER_STEPS)
        ahead = _apart(ahead, base)[:, : size - base.shape[1]]
        if ahead.shape[1] == 0:
            ahead = _apart(random.standard_normal((size, 1)), base)
        base, image = np.hstack([base, ahead]), np.hstack([image, product(ahead)])
    raise ArithmeticError(f"{len(open_)} components are not exact after {ROUNDS} rounds")


def summed(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray:
    """The sum of ``part`` over all blocks of rows; partial sums are added in groups before they reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cells in batch.column(0):
                own = np.asarray(part(np.frombuffer(cells.as_buffer(), np.int64).reshape(-1, size)), kind)
                total = own if total is None else total + own
        if total is not None:
            yield row(TaskContext.get().partitionId() // PARTS, total)

    def row(group: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([total.tobytes()])], ["group", "total"])

    def add(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([row(table.column(0)[0].as_py(), sum(np.frombuffer(t.as_buffer(), kind) for t in table.column(1)))])

    found = blocks.mapInArrow(run, "`group` int, total binary")
    if blocks.rdd.getNumPartitions() > PARTS:
        found = found.groupBy("group").applyInArrow(add, "`group` int, total binary")
    return sum(np.frombuffer(r.total, kind) for r in found.collect())


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with sums ``sums`` (in 64ths), and their components as columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviation(self, cells: np.ndarray) -> np.ndarray:
        """n * x - sums for each row, exactly."""
        return self.n * cells - self.sums


def cells_of(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is whole and finite, with its entries as whole 64ths in ``cells``.

    Where vectors differ in length, only those of the most frequent length stay (of equally
    frequent ones the shortest).
    """
    entry = F.col(vector).cast("array<double>")
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    whole = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(entry, bad))
    length = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    kept = whole.where(F.size(vector) == (length["length"] if length else 0))
    return kept.withColumn("cells", F.transform(entry, lambda c: F.floor(c * UNITS)))


def _matrix(cells: pa.Array) -> np.ndarray:
    flat = cells.flatten().to_numpy()
    return flat.reshape(len(cells), -1) if len(cells) else flat.reshape(0, 1)


def fit(cells: DataFrame, count: int = 16) -> Whitening | None:
    """The whitening of the distinct vectors in ``cells``; None where they don't differ.

    Components without variance are left out.
    """
    ensure_checkpoint_dir(cells.sparkSession)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(0))
            for at in range(0, len(rows), ROWS):
                part = rows[at: at + ROWS]
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]), pa.array([part.shape[1]])], ["rows", "size"])

    blocks = cells.select("cells").distinct().mapInArrow(block, "rows binary, size long").checkpoint()
    first = blocks.select("size").first()
    if first is None:
        return None
    size = first["size"]
    n, *sums = summed(blocks, size, lambda x: np.append(len(x), x.sum(0)), np.int64).tolist()
    sums = np.array(sums)
    centred = lambda x: (n * x - sums) / n
    total = float(summed(blocks, size, lambda x: np.square(centred(x)).sum(keepdims=True).ravel())[0]) / n
    if total == 0:
        return None

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            return (rows.T @ (rows @ columns)).ravel()
        return summed(blocks, size, part).reshape(columns.shape) / n

    values, vectors = leading_eigenvectors(product, size, min(count, size))
    real = values > size * EPS * values[0]
    values, vectors = values[real], vectors[:, real]
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max()
    return Whitening(n, sums, values, vectors, values / total, float(error))


WHITENED = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", count: int = 16) -> DataFrame:
    """Each vector's coordinates on the leading components of all distinct vectors, at unit variance.

    One row per vector and ``component`` (from 1, by falling variance): ``whitened``, the
    component's share of the variance (``explained``), ``n`` distinct vectors, the exact
    ``deviation`` (sum of squares of n * entry - sum, in 64ths) and ``identity_error``, the
    largest error in the whitened covariance.  Vectors that are null, empty or hold null or
    non-finite entries give no rows, nor do vectors that are all equal.  Repeated rows each
    give theirs.  Fails where a deviation exceeds 64 bits.
    """
    cells = cells_of(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")), "vector")
    model = fit(cells, count)
    if model is None:
        return vectors.sparkSession.createDataFrame([], WHITENED).withColumnRenamed("id", id_column)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        kept, scaled = len(own.values), own.vectors / np.sqrt(own.values)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                apart = own.deviation(_matrix(part.column(1)))
                if np.square(apart.astype(float)).sum(1).max() >= 2.0**63:
                    raise OverflowError("a vector's deviation exceeds 64 bits")
                repeat = lambda column: pa.array(np.repeat(column, kept))
                turn = lambda column: pa.array(np.tile(column, len(apart)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(repeat(np.arange(len(apart)))), turn(np.arange(1, kept + 1, dtype=np.int32)),
                     repeat(np.full(len(apart), own.n)), repeat(np.square(apart).sum(1)),
                     pa.array((apart / own.n @ scaled).ravel()), turn(own.explained),
                     turn(np.full(kept, own.identity_error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return cells.select("id", "cells").mapInArrow(run, WHITENED).withColumnRenamed("id", id_column)
