"""Whitening of embeddings along the principal components of their distinct vectors.

Vectors are rounded down to whole numbers, ``PARTS`` to a unit. So counts, sums
and products over the corpus are exact, whatever order Spark adds them in. The
covariance is centred on whole numbers next to the mean before multiplying.

Its eigenvectors are found in single precision and then corrected by matrix
products in extended precision, each round about squaring the error. That
correction divides by the distance of two eigenvalues, so eigenvalues too close
for it form a cluster, whose vectors are turned by the solution of the small
problem within the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.session import checkpoint_dir
from tatami.sources.tables import read_table

PARTS = 64
ORIGIN = 1_000_000      # the whole number that stands for zero
COMPONENTS = 16
ROUNDS = 20
LARGEST = 2.0**40       # beyond this, entries don't count as finite
ROWS = 4096             # vectors multiplied at once


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x, width) for every vector without null or non-finite entries; ``x`` holds little-endian 64-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [np.floor(PARTS * np.array(v, np.float64)).astype("<i8") + ORIGIN for v in batch.column(1).to_numpy(zero_copy_only=False)]
            yield pa.record_batch([batch.column(0), pa.array([v.tobytes() for v in x], pa.binary()), pa.array([len(v) for v in x], pa.int32())],
                                  names=[id_col, "x", "width"])

    fine = F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(
        vector_col, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.where(fine).select(id_col, vector_col).mapInArrow(run, f"`{id_col}` {kind}, x binary, width int")


def _matrix(column, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, width)


def sums_and_products(fit: DataFrame, width: int, centre: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and summed products of ``x - centre`` over all vectors.

    Exact as long as entries lie within 2**20 of the centre. Each task sends one row per dimension.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(width, np.int64), np.zeros((width, width), np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                y = _matrix(batch.column(0).slice(at, ROWS), width) - centre
                n, sums = n + len(y), sums + y.sum(axis=0)
                y = y.astype(np.float64)
                products += (y.T @ y).astype(np.int64)
        if n:
            yield pa.record_batch({"row": pa.array(range(width), pa.int32()), "n": pa.array([n] * width, pa.int64()),
                                   "total": pa.array(sums), "products": pa.array(list(products), pa.list_(pa.int64()))})

    def add(parts: pa.Table) -> pa.Table:
        products = np.sum([np.array(p) for p in parts.column("products").to_pylist()], axis=0)
        total = lambda name: int(parts.column(name).to_numpy().sum())
        return pa.table({"row": parts.column("row")[:1], "n": pa.array([total("n")]), "total": pa.array([total("total")]),
                         "products": pa.array([products], pa.list_(pa.int64()))})

    schema = "row int, n long, total long, products array<long>"
    rows = fit.select("x").mapInArrow(run, schema).groupBy("row").applyInArrow(add, schema).orderBy("row").collect()
    if not rows:
        return 0, np.zeros(width, np.int64), np.zeros((width, width), np.int64)
    return rows[0].n, np.array([r.total for r in rows], np.int64), np.array([r.products for r in rows], np.int64)


def _solve_cluster(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Vectors ``x`` of one cluster, turned to the eigenvectors within the space they span."""
    inner = x.T @ a @ x
    middle = np.trace(inner) / len(inner)
    apart = (inner + inner.T) / 2 - middle * np.eye(len(inner))
    size = np.abs(apart).max()
    if not size:
        return x
    return x @ np.linalg.eigh((apart / size).astype(np.float64))[1].astype(np.longdouble)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit vectors as columns, to double precision.

    Single-precision vectors X are corrected to X + XE, where E comes from how
    far X'X is from the identity and X'AX from a diagonal matrix, until the
    correction is below what a double can hold.
    """
    a = np.asarray(a, np.longdouble)
    scale = np.abs(a).max() or np.longdouble(1)
    a, one = a / scale, np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(ROUNDS):
        r, s = one - x.T @ x, x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        off = np.linalg.norm((s - np.diag(values)).astype(np.float64), 2) + np.linalg.norm(a.astype(np.float64), 2) * np.linalg.norm(r.astype(np.float64), 2)
        gaps = values - values[:, None]
        apart = np.abs(gaps) > max(2 * off, 1e-17)
        correction = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ correction
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        joined = values[:-1] - values[1:] <= 2 * off
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(~joined) + 1):
            if len(cluster) > 1:
                x[:, cluster] = _solve_cluster(a, x[:, cluster])
        if np.abs(correction).max() < 1e-17 and not joined.any():
            break
    values = np.diag(x.T @ a @ x) * scale
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64), (x / np.sqrt((x * x).sum(axis=0)))[:, order].astype(np.float64)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) for each vector.

    ``whitened`` holds the vector's first ``components`` coordinates, each with
    mean 0 and variance 1 over the ``n`` distinct vectors, and ``explained``
    each one's share of the variance. ``deviation`` is the squared distance
    from the mean times n squared, null where 64 bits can't hold it.
    ``identity_error`` is how far the covariance of the whitened distinct
    vectors is from the identity.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, and so are vectors of another length than most. Components without
    variance have no coordinate. Rows that share an id are whitened each.
    Other columns are ignored. An empty table gives no rows.
    """
    checkpoint_dir(vectors.sparkSession)
    found = whole_numbers(vectors, id_col, vector_col)
    distinct = found.select("width", "x").distinct().checkpoint()
    common = distinct.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    width = common.width if common else 1
    fit = distinct.where(F.col("width") == width)

    n, sums, _ = sums_and_products(fit, width, np.full(width, ORIGIN))
    near = ORIGIN + np.rint(sums / max(n, 1)).astype(np.int64)
    n, sums, products = sums_and_products(fit, width, near)
    mean = sums.astype(np.longdouble) / max(n, 1)
    covariance = products.astype(np.longdouble) / max(n, 1) - np.outer(mean, mean)
    values, axes = eigenvectors(covariance)
    whole = float(np.trace(covariance))
    held = np.flatnonzero(values > 1e-14 * whole)[:components] if whole > 0 else np.zeros(0, np.int64)
    explained, turn, mean = (values[held] / whole).tolist(), axes[:, held] / np.sqrt(values[held]), mean.astype(np.float64)

    def coordinates(x: np.ndarray) -> np.ndarray:
        return (x - near - mean) @ turn

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(held), len(held)))
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                z = coordinates(_matrix(batch.column(0).slice(at, ROWS), width))
                total += z.T @ z
        yield pa.record_batch({"place": pa.array(np.arange(total.size)), "product": pa.array(total.ravel())})

    measured = fit.select("x").mapInArrow(measure, "place long, product double").groupBy("place").agg(F.sum("product").alias("p"))
    target = F.when(F.col("place") % (len(held) + 1) == 0, 1.0).otherwise(0.0)
    error = measured.agg(F.max(F.abs(F.col("p") / max(n, 1) - target))).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                x = _matrix(part.column("x"), width)
                apart = n * (x - near) - sums
                if len(x) and width * float(np.abs(apart).max())**2 < 2.0**62:
                    deviation = pa.array((apart * apart).sum(axis=1))
                else:
                    exact = (sum(d * d for d in row) for row in (n * (x - near).astype(object) - sums).tolist())
                    deviation = pa.array([d if d < 2**63 else None for d in exact], pa.int64())
                yield pa.record_batch([part.column(0), pa.array([n] * len(x), pa.int64()), deviation,
                                       pa.array(list(coordinates(x)), pa.list_(pa.float64())), pa.array([explained] * len(x), pa.list_(pa.float64())),
                                       pa.array([error] * len(x), pa.float64())],
                                      names=[id_col, "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return found.where(F.col("width") == width).mapInArrow(
        run, f"`{id_col}` {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")


def whitened_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's first whitened coordinates, one a row."""
    found = whiten(read_table(spark, root, "embeddings"))
    each = F.arrays_zip("whitened", "explained")
    return found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(each).alias("k", "c")).select(
        "vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
