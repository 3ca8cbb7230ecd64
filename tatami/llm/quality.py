"""Text quality by the votes of the nearest labelled documents.

A text is described by its shape: every letter counts as the same letter, every
capital as the same capital and every digit as the same digit, and hashed
groups of three such bytes are counted. So the words and the language matter
little. How many words repeat the one before counts too. Latent semantic analysis of labelled texts turns those counts into a short
vector. Each document is compared with every labelled vector, exactly and in
blocks, and the labels of the nearest ones vote with their similarity as
weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.llm.words import text_bytes, word_hashes
from tatami.sources.tables import read_table

FEATURES = 1024         # hashed groups of three bytes, the last one for repeated words
DIMENSIONS = 48         # length of the latent vectors
LABELLED = 5_000        # most labelled documents that the model is fitted on and keeps
NEIGHBOURS = 25
THRESHOLD = 0.7
CHUNK_BYTES = 1 << 20


def _shapes() -> np.ndarray:
    shapes = np.arange(256, dtype=np.uint32)
    shapes[97:123] = shapes[128:] = ord("a")
    shapes[65:91], shapes[48:58], shapes[[9, 11, 12, 13]] = ord("A"), ord("0"), ord(" ")
    return shapes


SHAPES = _shapes()


def describe(texts) -> Iterator[np.ndarray]:
    """Square roots of the shares of each feature, a few rows at a time."""
    data, offsets = text_bytes(texts)
    hashes, bounds = word_hashes(texts)
    same = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])
    row, n = 0, len(offsets) - 1
    while row < n:
        last = min(n, row + 256, max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1))
        raw = SHAPES[data[offsets[row]:offsets[last]]]
        groups = (raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D)) if len(raw) > 2 else raw[:0]
        groups = (groups ^ (groups >> np.uint32(15))) % np.uint32(FEATURES - 1)
        counts = np.zeros((last - row, FEATURES), np.float32)
        for k in range(last - row):
            low = offsets[row + k] - offsets[row]
            high = max(low, offsets[row + k + 1] - offsets[row] - 2)
            counts[k] = np.bincount(groups[low:high], minlength=FEATURES)
        counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
        first, end = bounds[row:last], bounds[row + 1:last + 1]
        counts[:, -1] = np.where(end > first + 1, same[np.maximum(end - 1, 0)] - same[first], 0) / np.maximum(end - first, 1)
        yield np.sqrt(counts)
        row = last


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """A latent space and the labelled documents in it."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, texts, labels: np.ndarray) -> NeighbourModel:
        counts = np.concatenate([*describe(texts), np.zeros((0, FEATURES), np.float32)])
        centre = counts.mean(axis=0) if len(counts) else np.zeros(FEATURES, np.float32)
        counts -= centre
        _, axes = np.linalg.eigh(counts.T @ counts)
        axes = axes[:, -DIMENSIONS:].astype(np.float32)
        return cls(centre, axes, _unit(counts @ axes), labels.astype(np.float32))

    def scores(self, texts) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        k, out = min(NEIGHBOURS, len(self.labels)), []
        for counts in describe(texts):
            cosines = _unit((counts - self.centre) @ self.axes) @ self.vectors.T
            near = np.argpartition(cosines, -k, axis=1)[:, -k:]
            weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6).astype(np.float64)
            out.append((weights * self.labels[near]).sum(axis=1) / weights.sum(axis=1))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def held_out(id_col: str = "doc_id"):
    """True for the quarter of documents whose labels the model never sees."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = LABELLED) -> NeighbourModel:
    """Fit on at most ``limit`` labelled documents, taken by a hash of their ids.

    Held-out documents, null labels and labels of unknown documents are left
    out. Without any label, every text scores 0.5.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id", "quality", "text").toArrow()
    return NeighbourModel.fit(rows.column("text"), rows.column("quality").to_numpy())


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for better text), from the text alone.

    Null and empty texts are compared like any other. An input column named
    ``score`` is replaced. An empty table gives no rows.
    """
    docs = docs.drop("score")
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(held.value.scores(batch.column("text")))], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
