"""Benchmark passages inside documents, found by a prefix-filtered set join.

Every run of ``window`` words of a benchmark item is a window, and a document
that holds one has leaked it. A window is a set of shingles, each of three
words. A document's window contains it only if it has all of its shingles, so
any one of them is a necessary prefix. The shingles of a window are ordered by
how often the corpus holds them, and the rarest one is looked up in the
documents. Where it stands tells where the whole window would begin and end.
Places that reach beyond their document are ruled out, and the others are
compared word by word.

Items are taken in blocks of at most ``BLOCK`` words, so what is broadcast has
a fixed bound however large the benchmark is. Documents never move: each block
reads them twice where they lie, once to count and once to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tatami.llm.words import PLAIN_WORDS, ranks, rolling_hashes, word_hashes
from tatami.sources.tables import read_table

WINDOW = 10
SHINGLE = 3
BLOCK = 1 << 20     # words of benchmark items that are broadcast at once: some 50 MB with their index
ROWS = 1000         # documents hashed at once


class KeySet:
    """Sorted distinct hashes, and a table of their last bits that rules most others out."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.mask = np.uint64((1 << max(10, int(8 * len(self.keys)).bit_length())) - 1)
        self.table = np.zeros(int(self.mask) + 1, bool)
        self.table[self.keys & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are keys, and which key each one is."""
        at = np.flatnonzero(self.table[hashes & self.mask])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words at each place; sizes never share a hash."""
    return rolling_hashes(hashes, size) + np.uint64(size)


@dataclass
class Windows:
    """The distinct windows of a block of items."""

    words: np.ndarray       # hashes of the items' words, one item after the other
    begin: np.ndarray       # a window's first word in ``words``, and its number of words
    length: np.ndarray
    item: np.ndarray        # numbers of the items that hold a window, window by window
    item_bounds: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, bounds: np.ndarray, window: int) -> Windows:
        sizes = np.diff(bounds)
        length = np.minimum(sizes, window)
        many = np.where(sizes > 0, sizes - length + 1, 0)
        begin, length, item = np.repeat(bounds[:-1], many) + ranks(many), np.repeat(length, many), np.repeat(np.arange(len(sizes)), many)
        content = np.zeros(len(begin), np.uint64)
        for size in np.unique(length):
            some = length == size
            content[some] = shingles(words, int(size))[begin[some]]
        _, first, number = np.unique(content, return_index=True, return_inverse=True)
        held = np.unique(number * np.int64(len(sizes)) + item)
        return cls(words, begin[first], length[first], held % len(sizes), np.searchsorted(held // len(sizes), np.arange(len(first) + 1)))

    def shingle_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All shingles of all windows: (window, place in the window, hash)."""
        size = np.minimum(self.length, SHINGLE)
        many = self.length - size + 1
        window, place, keys = np.repeat(np.arange(len(many)), many), ranks(many), np.zeros(many.sum(), np.uint64)
        for k in np.unique(size):
            some = size[window] == k
            keys[some] = shingles(self.words, int(k))[self.begin[window[some]] + place[some]]
        return window, place, keys


@dataclass
class PrefixIndex:
    """Windows by their rarest shingle."""

    windows: Windows
    prefixes: KeySet
    window: np.ndarray      # windows in order of their prefix, where in them it stands, and where each prefix begins
    place: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, windows: Windows, every: KeySet, counts: np.ndarray) -> PrefixIndex:
        window, place, keys = windows.shingle_keys()
        order = np.lexsort((keys, counts[np.searchsorted(every.keys, keys)], window))
        rarest = order[np.searchsorted(window[order], np.arange(len(windows.begin)))]
        prefixes = KeySet(keys[rarest])
        number = np.searchsorted(prefixes.keys, keys[rarest])
        order = np.argsort(number, kind="stable")
        return cls(windows, prefixes, order, place[rarest[order]], np.searchsorted(number[order], np.arange(len(prefixes.keys) + 1)))

    def matches(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that rows of words hold: (row, first word, window)."""
        found = []
        for size in np.unique(np.minimum(self.windows.length, SHINGLE)):
            at, prefix = self.prefixes.find(shingles(hashes, int(size)))
            many = self.bounds[prefix + 1] - self.bounds[prefix]
            entry = np.repeat(self.bounds[prefix], many) + ranks(many)
            row = np.repeat(np.searchsorted(bounds, at, side="right") - 1, many)
            start, window = np.repeat(at, many) - self.place[entry], self.window[entry]
            fits = (start >= bounds[row]) & (start + self.windows.length[window] <= bounds[row + 1])
            row, start, window = row[fits], start[fits], window[fits]
            for k in range(int(self.windows.length.max())):
                here = self.windows.length[window] > k
                same = np.ones(len(window), bool)
                same[here] = hashes[start[here] + k] == self.windows.words[self.windows.begin[window[here]] + k]
                row, start, window = row[same], start[same], window[same]
            found.append((row, start, window))
        return tuple(np.concatenate(x) for x in zip(*found))


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids and word hashes of items, as many at a time as ``BLOCK`` words allow. A longer item is a block of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column(1), codes=PLAIN_WORDS)
            words = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.record_batch([batch.column(0), words], names=["id", "words"])

    kind = items.schema[id_col].dataType.simpleString()
    hashed = items.select(id_col, text_col).mapInArrow(run, f"id {kind}, words binary")
    ids, parts, held = [], [], 0

    def block():
        return ids, np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    for row in hashed.where("length(words) > 0").toLocalIterator():
        words = np.frombuffer(row.words, np.uint64)
        if ids and held + len(words) > BLOCK:
            yield block()
            ids, parts, held = [], [], 0
        ids.append(row.id)
        parts.append(words)
        held += len(words)
    if ids:
        yield block()


def corpus_counts(docs: DataFrame, text_col: str, keys: KeySet, sizes: list[int]) -> np.ndarray:
    """How often all documents together hold each key."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                hashes, _ = word_hashes(batch.column(0).slice(at, ROWS), codes=PLAIN_WORDS)
                for size in sizes:
                    counts += np.bincount(shared.value.find(shingles(hashes, size))[1], minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.record_batch({"key": pa.array(held), "n": pa.array(counts[held])})

    counted = docs.select(text_col).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(keys.keys), np.int64)
    counts[counted.column("key").to_numpy()] = counted.column("n").to_numpy()
    return counts


def spans(row: np.ndarray, item: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping and touching passages of one item in one row as one: (row, item, start, length)."""
    order = np.lexsort((start, item, row))
    row, item, start, end = row[order], item[order], start[order], (start + length)[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1 if len(first) else first
    return row[first], item[first], start[first], end[last] - start[first]


def find_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``leaks``, the passages that benchmark items share with them.

    Words are runs of letters and digits, without regard to the case of A-Z. A
    leak has the item's id, its first word's place in the document (from 0) and
    its number of words. ``n_hit`` counts the words inside any leak. An item
    shorter than ``window`` leaks as a whole. Null and blank texts have no
    words; items without words never leak. Rows that share an id are judged
    each, and items that share one are listed each. Input columns with the names of the
    new ones are replaced. An empty table of documents gives no rows.
    """
    docs = docs.drop(*[c for c in ("n_words", "n_hit", "leaks") if c != text_col])
    kind = items.schema[item_col].dataType
    leak = StructType([StructField("item_id", kind), StructField("start", LongType()), StructField("length", LongType())])
    fields = [StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("leaks", ArrayType(leak))]
    schema = StructType([*docs.schema.fields, *fields])
    found, context = docs.withColumns({f.name: F.lit(None).cast(f.dataType) for f in fields}), docs.sparkSession.sparkContext

    def mark(docs: DataFrame, ids: list, words: np.ndarray, bounds: np.ndarray) -> DataFrame:
        """``docs`` with the leaks of a block of items added to those found before."""
        index = None
        if len(words):
            windows = Windows.of(words, bounds, window)
            every = KeySet(windows.shingle_keys()[2])
            sizes = np.unique(np.minimum(windows.length, SHINGLE)).tolist()
            index = PrefixIndex.of(windows, every, corpus_counts(docs, text_col, every, sizes))
        shared = context.broadcast((ids, index))

        def look(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, index = shared.value
            hashes, bounds = word_hashes(batch.column(text_col), codes=PLAIN_WORDS)
            row = item = start = length = np.zeros(0, np.int64)
            if index is not None:
                row, start, held = index.matches(hashes, bounds)
                first, many = index.windows.item_bounds[held], np.diff(index.windows.item_bounds)[held]
                item, entry = index.windows.item[np.repeat(first, many) + ranks(many)], np.repeat(np.arange(len(held)), many)
                row, item, start, length = spans(row[entry], item, start[entry], index.windows.length[held[entry]])
                start = start - bounds[row]
            leaks = [list(x or ()) for x in batch.column("leaks").to_pylist()]
            for r, i, s, n in zip(row.tolist(), item.tolist(), start.tolist(), length.tolist()):
                leaks[r].append({"item_id": ids[i], "start": s, "length": n})
            hit = np.zeros(len(batch), np.int64)
            for r in [k for k, x in enumerate(leaks) if x]:
                inside = np.zeros(bounds[r + 1] - bounds[r], bool)
                for x in leaks[r]:
                    inside[x["start"]:x["start"] + x["length"]] = True
                hit[r] = inside.sum()
            new = [pa.array(np.diff(bounds)), pa.array(hit), pa.array(leaks, batch.schema.field("leaks").type)]
            return pa.record_batch([*batch.columns[:-3], *new], schema=batch.schema)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    yield look(batch.slice(at, ROWS))

        return docs.mapInArrow(run, schema)

    blocks = 0
    for ids, words, bounds in _blocks(items, item_col, item_text_col):
        found = mark(found.checkpoint() if blocks else found, ids, words, bounds)
        blocks += 1
    return found if blocks else mark(found, [], np.zeros(0, np.uint64), np.zeros(1, np.int64))


def leaked_items_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, root, "benchmark"))
    ids = F.array_sort(F.array_distinct(F.col("leaks.item_id").cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
