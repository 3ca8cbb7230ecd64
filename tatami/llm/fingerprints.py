"""Order MinHash fingerprints, whose likeness falls with the edits between two texts.

A text is taken as its runs of ``RUN`` characters, each numbered among its
equals. For each component of the fingerprint, a hash function of its own picks
the two smallest runs; they are put in the order they have in the text and
hashed together. Texts agree in a component when they share both runs in the
same order, so moving passages about lowers the likeness, which a set of runs
would not notice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.llm.blocks import LAST_ID
from tatami.sources.tables import read_table

RUN = 10            # characters to a run
COMPONENTS = 64
TILE = 1 << 16      # hash values computed at once

_RANDOM = np.random.default_rng(7)
_ODD = _RANDOM.integers(0, 2**31, (COMPONENTS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _RANDOM.integers(0, 2**32, (COMPONENTS, 1), dtype=np.uint32)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def numbered_runs(text: str) -> np.ndarray:
    """Hashes of a text's runs in order, equal runs numbered; a text shorter than a run is one run."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    run = min(RUN, len(codes))
    if not run:
        return codes
    size = len(codes) - run + 1
    runs = np.full(size, run, np.uint32)
    for k in range(run):
        runs *= np.uint32(0x9E3779B1)
        runs += codes[k:k + size]
    runs = _scramble(runs)
    order = np.sort(runs.astype(np.uint64) << np.uint64(32) | np.arange(size, dtype=np.uint64))
    value, place = order >> np.uint64(32), order & np.uint64(0xFFFFFFFF)
    first = np.concatenate([[True], value[1:] != value[:-1]])
    number = np.arange(size) - np.maximum.accumulate(np.where(first, np.arange(size), 0))
    again = number > 0
    if again.any():
        at = place[again].astype(np.int64)
        runs[at] = _scramble(runs[at] + number[again].astype(np.uint32) * np.uint32(0x85EBCA77))
    return runs


def fingerprint(text: str) -> np.ndarray:
    """The components of a text's fingerprint; zeros for an empty text."""
    runs, out = numbered_runs(text), np.zeros(COMPONENTS, np.uint32)
    if not len(runs):
        return out
    rows = max(1, TILE // len(runs))
    for low in range(0, COMPONENTS, rows):
        values = (runs ^ _FLIP[low:low + rows]) * _ODD[low:low + rows]
        each, one = np.arange(len(values)), values.argmin(axis=1)
        values[each, one] = np.uint32(0xFFFFFFFF)
        two = values.argmin(axis=1)
        out[low:low + rows] = _scramble(_scramble(runs[np.minimum(one, two)]) + runs[np.maximum(one, two)])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal components, 0 to 1."""
    return float((a == b).mean())


def fingerprints_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, hexadecimal text. Null is an empty text; a column of that name is replaced."""
    docs = docs.drop("fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text or "").tobytes().hex() for text in batch.column(text_col).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(prints, pa.string())], names=[*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(run, docs.withColumn("fingerprint", F.lit("")).schema)


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to edits, measured on the corpus itself.

    The edit replaces the last half of a text by the beginning of the next
    document's, by ascending id (after the last comes the first). Each document
    is compared with its edited text and with the next document. Documents are
    dealt into ranges of ids; the first one of each range also goes to the
    range before. Null texts are empty, null ids come last, and rows that share
    an id follow each other in order of their texts.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = np.unique(np.array(docs.approxQuantile("id", [k / ranges for k in range(1, ranges)], 0.1 / ranges) or [], np.float64)).astype(np.int64)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            yield pa.record_batch([pa.array(np.searchsorted(edges, ids, side="right"), pa.int32()), *batch.columns], names=["part", *batch.schema.names])

    firsts = docs.select("id").mapInArrow(number, "part int, id long").groupBy("part").agg(F.min("id").alias("id")).orderBy("part").collect()
    before = {row.id: firsts[k - 1].part for k, row in enumerate(firsts)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in number(batches):
            yield pa.record_batch([*batch.columns, pa.array(np.zeros(len(batch), bool))], names=[*batch.schema.names, "follows"])
            rows = [k for k, i in enumerate(batch.column("id").to_pylist()) if i in before]
            extra = batch.take(pa.array(rows, pa.int64()))
            parts = pa.array([before[i] for i in extra.column("id").to_pylist()], pa.int32())
            yield pa.record_batch([parts, *extra.columns[1:], pa.array(np.ones(len(rows), bool))], names=[*batch.schema.names, "follows"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("follows", "ascending"), ("id", "ascending"), ("text", "ascending")])
        own = len(table) - sum(table.column("follows").to_pylist())
        texts, prints, rows = table.column("text").slice(0, own + 1).to_pylist(), None, []
        for k in range(own):
            mine = fingerprint(texts[k]) if prints is None else prints
            prints, half = fingerprint(texts[k + 1]), len(texts[k]) // 2
            edited = texts[k][:len(texts[k]) - half] + texts[k + 1][:half]
            changed = fingerprint(edited)
            rows.append((len(texts[k]), hashlib.sha256(edited.encode()).hexdigest(), mine.tobytes().hex(), changed.tobytes().hex(),
                         likeness(mine, changed), likeness(mine, prints)))
        ids = table.column("id").slice(0, own).to_numpy()
        return pa.table([pa.array(ids, mask=ids == LAST_ID), *map(pa.array, zip(*rows))],
                        names=[id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    dealt = docs.mapInArrow(deal, "part int, id long, text string, follows boolean")
    return dealt.groupBy("part").applyInArrow(compare, f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint string, "
                                                       "edited_fingerprint string, near_edited double, near_next double")


def fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, of its edited text, and how alike they are."""
    return compare_with_next(read_table(spark, root, "documents"))
