"""Near duplicates among embeddings, found through a pivot-permutation index.

A vector is described by its nearest pivots in order of their distance. Two
vectors at a small angle have most of them in common. So each vector is entered
in the lists of its nearest pivots. In a list, shared pivots are counted, and
only pairs that share enough of them are compared by their exact cosine. A pair
that meets in several lists is taken in the list of the lowest pivot it shares,
so links are counted once.

Pivots lie well apart from each other. A large group of near copies so has one
pivot that is the nearest of all its members, and all its pairs meet there.
With many pivots inside the group, small differences would decide which of them
are nearest, and most pairs would share none.

The number of pivots grows with the square root of the number of vectors, up to
a bound, so lists stay short. Equal vectors are one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.llm.links import smallest_ids, spanning_labels, tiles
from tatami.sources.tables import read_table

SIMILARITY = 0.95
MOST_PIVOTS = 4096      # vectors that the index is fitted on, at most
NEAREST = 8             # pivots that describe a vector
SHARED = 2              # least number of them that compared vectors share, or all if one has fewer
TILE = 1024


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _matrix(column, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, width).astype(np.float64)


def pivots_apart(sample: np.ndarray, similarity: float) -> np.ndarray:
    """Unit vectors of ``sample`` more than twice the linking angle apart, chosen from the densest places first."""
    near = sample @ sample.T > 2 * similarity**2 - 1
    free, kept = np.ones(len(sample), bool), []
    for k in np.argsort(-near.sum(axis=1), kind="stable"):
        if free[k]:
            kept.append(k)
            free &= ~near[k]
    return sample[kept]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, similarity: float) -> list[list[int]]:
    """The numbers of each unit vector's nearest pivots, the nearest first.

    Pivots farther than the nearest one by more than twice the linking angle are
    left out. That loses no pair: of two linked vectors that share such a pivot,
    each also has the other's nearest one.
    """
    angles = np.arccos(np.clip(vectors @ pivots.T, -1, 1))
    order = np.argsort(angles, axis=1, kind="stable")[:, :NEAREST]
    angles = np.take_along_axis(angles, order, axis=1)
    near = angles <= angles[:, :1] + 2 * np.arccos(similarity) + 1e-6
    return [row[some].tolist() for row, some in zip(order, near)]


def _candidates(lists: list[list[int]], here: int, rows: slice) -> np.ndarray:
    """Which vectors share enough pivots with those of ``rows``, and none below ``here``."""
    size = np.array([len(near) for near in lists])
    pivots, column = np.unique(np.concatenate(lists), return_inverse=True)
    held = np.zeros((len(lists), len(pivots)), np.float32)
    held[np.repeat(np.arange(len(lists)), size), column] = 1
    lower = held[:, :np.searchsorted(pivots, here)]
    enough = held[rows] @ held.T >= np.minimum(SHARED, np.minimum(size[rows, None], size))
    return enough & (lower[rows] @ lower.T == 0)


def _close(vectors: np.ndarray, rows: slice, wanted: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` pairs (row, other) whose cosine is at least ``similarity``."""
    if wanted.mean() > 0.1:
        return np.nonzero(wanted & (vectors[rows] @ vectors.T >= similarity))
    i, j = np.nonzero(wanted)
    cosines = np.einsum("ij,ij->i", vectors[rows][i], vectors[j])
    return i[cosines >= similarity], j[cosines >= similarity]


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable by links, and one row of each component is kept, the
    one with that id. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and vectors of different lengths
    don't link. Rows that share an id are counted each. Input columns with the
    names of the new ones are replaced. An empty table gives no rows.
    """
    new = [c for c in ("n_links", "component_id", "kept") if c not in (id_col, vector_col)]
    vectors = vectors.drop(*new)
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fine = F.coalesce(~bad & F.exists(vector_col, lambda x: x != 0), F.lit(False))
    marked = vectors.withColumn("key", F.when(fine, F.xxhash64(vector_col, F.size(vector_col))))
    classes = marked.where("key is not null").groupBy("key").agg(
        F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("copies"), F.any_value(vector_col).alias("v")).checkpoint()

    links = [_links_of_width(classes.where(F.size("v") == width), width, similarity)
             for (width,) in classes.select(F.size("v")).distinct().collect()]
    if not links:
        return vectors.withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col(id_col), "kept": F.lit(True)})
    found = links[0]
    for more in links[1:]:
        found = found.unionAll(more)
    found = found.checkpoint()
    counts = found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    roots = smallest_ids(classes.select("key", "first_id"), found)
    summary = classes.join(counts, "key", "left").join(roots, "key").select(
        "key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id")
    out = marked.join(summary, "key", "left").drop("key")
    out = out.withColumns({"n_links": F.coalesce("n_links", F.lit(0)), "component_id": F.coalesce("component_id", id_col)})
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def _links_of_width(classes: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links between distinct vectors of one length: (a, b, n).

    A row says that ``a`` has ``n`` links more, counted in copies, and is
    connected with ``b``.
    """
    many = min(MOST_PIVOTS, 16 + int(classes.count() ** 0.5))
    sample = classes.select("v", F.xxhash64("key").alias("h")).orderBy("h").limit(many).collect()
    pivots = pivots_apart(_unit(np.array([row.v for row in sample], np.float64).reshape(-1, width)), similarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.array(batch.column("v").to_pylist(), np.float32).reshape(-1, width)
            for at in range(0, len(raw), 2048):
                part = raw[at:at + 2048]
                near = nearest_pivots(_unit(part.astype(np.float64)), pivots, similarity)
                yield pa.record_batch({"key": batch.column("key").slice(at, 2048), "copies": batch.column("copies").slice(at, 2048),
                                       "pivots": pa.array(near, pa.list_(pa.int32())),
                                       "v": pa.array([x.tobytes() for x in part], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        keys, copies, part = (table.column(c).to_numpy() for c in ("key", "copies", "part"))
        here, vectors = table.column("pivot")[0].as_py(), _unit(_matrix(table.column("v"), width))
        lists, whole = table.column("pivots").to_pylist(), table.column("low")[0].as_py() == table.column("high")[0].as_py()
        none = np.zeros(0, np.int64)
        left, right = [none], [none]
        for at in range(0, len(keys), 512):
            rows = slice(at, at + 512)
            wanted = _candidates(lists, here, rows) & (np.arange(len(keys))[rows, None] < np.arange(len(keys)))
            if not whole:
                wanted &= part[rows, None] != part
            i, j = _close(vectors, rows, wanted, similarity)
            left.append(i + at)
            right.append(j)
        left, right = np.concatenate(left), np.concatenate(right)
        more = np.bincount(left, copies[right], len(keys)) + np.bincount(right, copies[left], len(keys))
        label, linked = spanning_labels(len(keys), left, right), more > 0
        return pa.table({"a": keys[linked], "b": keys[label[linked]], "n": more[linked].astype(np.int64)})

    rows = classes.select("key", "copies", "v").mapInArrow(describe, "key long, copies long, pivots array<int>, v binary")
    rows = tiles(rows.withColumn("pivot", F.explode("pivots")), ["pivot"], "key", TILE)
    return rows.groupBy("pivot", "low", "high").applyInArrow(compare, "a long, b long, n long")


def linked_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all embeddings, whatever their labels."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return link_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")
