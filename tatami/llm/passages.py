"""Removal of passages that an earlier document already holds.

A window is ``window`` consecutive words of one document. A word goes when a
window that covers it also starts in a document with a smaller id. Windows are
judged on the documents as given, so the result doesn't depend on any order of
work.

Most windows of a corpus occur once, and shuffling them all would cost several
times the corpus. So a count-min sketch comes first: each partition counts
hashed cells, the counts are merged, and a cell counted at most once proves
that its window is not repeated. Collisions only raise counts, so no repeated
window is lost. Only windows estimated repeated are then grouped exactly.

In the sketch a window stands by the smallest of its runs of eight words.
Neighbouring windows share that run, which makes for about a third of the
entries, and equal windows always have equal runs.

The sketch has a fixed size. On a corpus with many more windows than cells it
lets more windows through to the exact grouping; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tatami.llm.blocks import ask, how_many, ids_of, pack, told, unpack
from tatami.llm.words import rolling_hashes, rows_of_words, starts_within_rows, word_hashes
from tatami.sources.tables import read_table

WINDOW = 13
ROW_BITS = 27       # cells of each of the sketch's two rows: 2**27, one bit each once merged
RANGE_BITS = 23     # cells that one task merges: 2**23


def _cells(runs: np.ndarray) -> np.ndarray:
    """The cell of each run in the first and the second row of the sketch."""
    mask = np.uint64((1 << ROW_BITS) - 1)
    return np.stack([runs & mask, ((runs >> np.uint64(ROW_BITS)) & mask) | np.uint64(1 << ROW_BITS)]).astype(np.uint32)


def _smallest_runs(hashes: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest run of words of each window, once for neighbours that share it, and how many do."""
    run = min(8, window)
    runs = rolling_hashes(hashes, run)
    least = runs[:max(0, len(runs) - window + run)].copy()
    for k in range(1, window - run + 1):
        np.minimum(least, runs[k:k + len(least)], out=least)
    least = least[starts]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    return least[at], np.diff(np.append(at, len(least)))


def repeat_sketch(docs: DataFrame, text_col: str, window: int) -> np.ndarray:
    """Bits of the cells that partitions together counted more than once (32 MB)."""
    blocks = 1 << (RANGE_BITS - 16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column(0))
            runs, _ = _smallest_runs(hashes, starts_within_rows(bounds, window), window)
            cells = np.sort(_cells(runs).ravel())
            pages = np.searchsorted(cells, np.arange(0, (2 << ROW_BITS) + 1, 1 << 16, dtype=np.uint64))
            low, full = cells.astype(np.uint16), []
            for k in range(0, len(pages) - 1, blocks):
                if pages[k + blocks] > pages[k]:
                    full.append((k // blocks, np.diff(pages[k:k + blocks + 1]).astype(np.int32).tobytes(),
                                 low[pages[k]:pages[k + blocks]].tobytes()))
            part, sizes, lows = zip(*full) if full else ((), (), ())
            yield pa.record_batch({"part": pa.array(part, pa.int32()), "sizes": pa.array(sizes, pa.binary()),
                                   "cells": pa.array(lows, pa.binary())})

    def merge(sent: pa.Table) -> pa.Table:
        counts = np.zeros(1 << RANGE_BITS, np.uint8)
        for sizes, low in zip(sent.column("sizes"), sent.column("cells")):
            page = np.repeat(np.arange(blocks, dtype=np.int64) << 16, np.frombuffer(sizes.as_buffer(), np.int32))
            cells = page + np.frombuffer(low.as_buffer(), np.uint16)
            again = cells[1:][cells[1:] == cells[:-1]]
            counts[cells] = np.minimum(counts[cells] + 1, 2)
            counts[again] = 2
        return pa.table({"part": sent.column("part")[:1], "bits": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})

    sketches = docs.select(text_col).mapInArrow(count, "part int, sizes binary, cells binary")
    merged = sketches.groupBy("part").applyInArrow(merge, "part int, bits binary")
    bits, size = np.zeros(2 << (ROW_BITS - 3), np.uint8), 1 << (RANGE_BITS - 3)
    for row in merged.toLocalIterator():
        bits[row.part * size:(row.part + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return bits


def _estimated_repeated(hashes: np.ndarray, starts: np.ndarray, window: int, bits: np.ndarray) -> np.ndarray:
    runs, shared = _smallest_runs(hashes, starts, window)
    first, second = _cells(runs)
    test = lambda cells: (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1
    return starts[np.repeat((test(first) & test(second)).astype(bool), shared)]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by a space.

    A null or blank text has no words and an empty ``kept_text``. Rows that
    share an id are one document and remove nothing from each other; rows
    without an id come after all others. Input columns with the names of the
    three new ones are replaced. An empty table gives no rows.
    """
    new = ["n_words", "n_removed", "kept_text"]
    docs = docs.drop(*[c for c in docs.columns if c in new and c not in (id_col, text_col)])
    bits = docs.sparkSession.sparkContext.broadcast(repeat_sketch(docs, text_col, window))
    n_blocks, n_buckets = how_many(docs)
    fields = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    schema = StructType([*docs.schema.fields, *fields])

    def windows(table: pa.Table):
        """Estimated repeated windows in order of their hash, in a document's order of ids for each."""
        hashes, bounds = word_hashes(table.column(text_col))
        starts = _estimated_repeated(hashes, starts_within_rows(bounds, window), window, bits.value)
        keys = rolling_hashes(hashes, window)[starts]
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        owner = ids_of(table, id_col)[rows_of_words(bounds)[starts]]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        return keys, starts, owner, first, bounds

    def request(table: pa.Table):
        keys, _, owner, first, _ = windows(table)
        return keys[first], owner[first]

    def answer(keys, owners, first):
        least = np.repeat(np.minimum.reduceat(owners, first), np.diff(np.append(first, len(keys))))
        return least < owners

    def resolve(packed: pa.Table, replies: pa.Table) -> pa.Table:
        table = unpack(packed, id_col)
        keys, starts, owner, first, bounds = windows(table)
        times = np.diff(np.append(first, len(keys)))
        earlier = np.repeat(told(replies, keys[first], n_buckets, bool), times)
        gone = starts[earlier | (owner > np.repeat(owner[first], times))]
        change = np.zeros(bounds[-1] + window + 1, np.int32)
        np.add.at(change, gone, 1)
        np.add.at(change, gone + window, -1)
        keep = np.cumsum(change)[:bounds[-1]] == 0
        removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[bounds])
        kept = [b" ".join(compress((text or "").encode().split(), keep[low:high].tolist())).decode()
                for text, low, high in zip(table.column(text_col).to_pylist(), bounds[:-1], bounds[1:])]
        out = [*table.columns, pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        return pa.table(out, names=schema.names)

    packs = pack(docs, n_blocks, id_col)
    replies = ask(packs, n_buckets, id_col, request, answer)
    return packs.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(resolve, schema)


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words that stay when repeated passages go, as counts and a digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kept = remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
