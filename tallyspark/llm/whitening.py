"""Whitening of embeddings through Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never multiplied into a covariance matrix. Products X v and Xᵀ u alternate over the
rows, each pass in parallel, and build orthonormal bases U and V in which X is a small upper
bidiagonal matrix. Its singular vectors, seen through V, are the principal components of X, and its
singular values their deviations.

Entries are first read as whole numbers on a fixed grid, so distances from the mean are exact. A left
vector u = X c is as long as the table; what is kept of it is c, which has the length of one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import ship_package, staging_path
from tallyspark.sources.tables import read

#: The grid: an entry c becomes floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 64, 1_000_000
#: Components kept.
COMPONENTS = 16
#: Vectors multiplied in one pass over the rows.
BLOCK = 16

#: Entries of this size or more are no coordinates, and don't fit the grid.
_LARGEST_ENTRY = float(1 << 40)
#: Components whose variance is below this part of the largest are rounding, not data.
_LEAST_VARIANCE = 1e-10
_CONVERGED = 1e-14
_TINY = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What whitens a row: rows fitted on, sums of their entries, components (as columns), variances and their total."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def on_grid(embeddings: DataFrame) -> DataFrame:
    """vec_id and the entries ``x`` on the grid, of rows that hold nothing but finite numbers.

    Rows whose vector is NULL, empty, or holds NULL, non-finite or absurdly large entries are
    dropped, and so are rows that are not as long as most (of equally common lengths, the longest).
    """
    good = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < _LARGEST_ENTRY, F.lit(False)))
    rows = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & good)
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.col("count").desc(), F.col("length").desc()).limit(1).select("length").scalar()
    return rows.where(F.size("embedding") == usual).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The entries of a batch, one row per vector."""
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean; subtracted as whole numbers, so only the division rounds."""
    return (x * rows - sums) / rows


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of an array that ``measure`` finds for a batch of them."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["entry", "part"])

    sums = vectors.mapInArrow(parts, f"entry int, part {kind}").groupBy("entry").agg(F.sum("part")).collect()
    return np.array([value for _, value in sorted(map(tuple, sums))])


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], width: int, wanted: int, block: int = BLOCK,
                  seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors (as columns) and singular values of a matrix X with ``width`` columns.

    ``product(p)`` returns (X p)ᵀ(X p) and Xᵀ(X p). ``block`` vectors advance together, so X is read at most
    ``width / block`` times; with one vector this is the plain method. Every new vector of either
    basis is made orthogonal to all earlier ones, so the coefficients outside the two diagonals are mere rounding. Once the wanted
    triplets stand still, the search starts again at right angles to all that it has seen, since
    one start may miss some of many equal values; it ends when that changes nothing, or when the bases are complete.
    """
    random = np.random.default_rng(seed)
    right, left, images = (np.zeros((width, 0)) for _ in range(3))  # V, C with U = X C, and Xᵀ U
    small, settled = np.zeros((0, 0)), None  # X V = U small
    ahead = random.standard_normal((width, min(block, width)))
    while True:
        known = right.shape[1]
        v = np.linalg.qr(np.column_stack((right, ahead)))[0][:, known:]
        square, image = product(v)
        above = left.T @ image
        p, image, square = v - left @ above, image - images @ above, square - above.T @ above
        lengths, axes = np.linalg.eigh(square)
        lengths = np.sqrt(np.maximum(lengths, 0))
        lengths[lengths <= _TINY * max(lengths[-1], np.abs(small).max(initial=0))] = 0
        scale = np.divide(1, lengths, out=np.zeros_like(lengths), where=lengths > 0)
        small = np.block([[small, above], [np.zeros((v.shape[1], known)), lengths[:, None] * axes.T]])
        right, left, images = (np.column_stack(x) for x in ((right, v), (left, p @ axes * scale), (images, image @ axes * scale)))
        ends, values, turns = np.linalg.svd(small)
        if right.shape[1] == width:
            break
        ahead = images[:, known:]
        for _ in range(2):
            ahead = ahead - right @ (right.T @ ahead)
        open_ends = np.linalg.norm(ahead @ ends[known:, :wanted], axis=0)
        if len(values) >= wanted and open_ends.max() <= _CONVERGED * values[0]:
            if settled is not None and np.allclose(values[:wanted], settled, rtol=1e-12, atol=0):
                break
            settled, ahead = values[:wanted], random.standard_normal(ahead.shape)
        ahead = ahead[:, :width - right.shape[1]]
    return right @ turns[:wanted].T, values[:wanted]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components and variances of the different vectors ``x`` among the rows; None if there are none.

    Copies count once. Components without variance are left out, so there may be fewer than asked for.
    """
    ship_package(vectors.sparkSession)
    path = staging_path(vectors.sparkSession, "different-vectors")
    vectors.select("x").distinct().write.parquet(path)
    vectors = vectors.sparkSession.read.parquet(path)
    counted = _total(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(counted):
        return None
    rows, sums = int(counted[-1]), counted[:-1]

    def product(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, rows, sums)
            u = centred @ v
            return np.vstack((u.T @ u, centred.T @ u)).ravel()
        found = _total(vectors, both, "double").reshape(-1, v.shape[1])
        return found[:v.shape[1]], found[v.shape[1]:]

    total = _total(vectors, lambda x: np.array([(_centred(x, rows, sums) ** 2).sum()]), "double")[0] / rows
    axes, values = bidiagonalise(product, len(sums), min(components, len(sums)))
    variances = values ** 2 / rows
    real = variances > _LEAST_VARIANCE * max(total, variances[0])
    axes = axes[:, real]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    return Whitening(rows, sums, axes, variances[real], total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened different vectors is from the identity, at its worst entry."""
    count = len(model.variances)

    def products(x: np.ndarray) -> np.ndarray:
        white = _centred(x, model.rows, model.sums) @ model.components / np.sqrt(model.variances)
        return (white.T @ white).ravel()

    covariance = _total(vectors.select("x").distinct(), products, "double").reshape(count, count) / model.rows
    return float(np.abs(covariance - np.eye(count)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each row's vec_id, whitened coordinates, and squared distance from the mean, times rows squared.

    That ``deviation`` is exact; it is NULL where it doesn't fit 64 bits.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            away = x * model.rows - model.sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            white = away / model.rows @ model.components / np.sqrt(model.variances)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array((away ** 2).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))],
                names=["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(rows, "vec_id long, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings whitened, one row per vector and component."""
    path = staging_path(spark, "vectors-on-grid")
    on_grid(read(spark, tables, "embeddings", "vec_id", "embedding")).write.parquet(path)
    vectors = spark.read.parquet(path)
    model = fit_whitening(vectors)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error"))
