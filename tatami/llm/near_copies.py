"""Documents that share most of their five-word shingles, found by an exact Jaccard join.

1. Each document becomes a set of hashed shingles. Equal sets are one class.
2. Classes are dealt into tiles by a smallest shingle under one of several hash
   functions and by size band. Sets with Jaccard similarity s share such a
   shingle with probability s under each function, so at 0.8 ten functions miss
   one link in ten million. Only neighbouring bands can link.
3. In a tile, bitmaps of hashed shingles rule pairs out: bits that only one side
   has bound the overlap from above.
4. What may link makes candidate groups. There sorted shingle arrays decide
   exactly. Members already connected aren't compared again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.llm.links import connected_components, smallest_ids, spanning_labels, tiles
from tatami.llm.words import ranks, rolling_hashes, scramble, word_hashes
from tatami.sources.tables import read_table

SHINGLE = 5
PERCENT = 80        # least similarity of linked documents
FUNCTIONS = 10
TILE = 1024

_SEEDS = np.random.default_rng(11).integers(0, 2**62, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than a shingle has are one shingle."""
    hashes, bounds = word_hashes(texts, fold_case=True)
    runs = rolling_hashes(hashes, SHINGLE)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= SHINGLE:
            found = np.sort(runs[low:high - SHINGLE + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif high > low:
            yield rolling_hashes(hashes[low:high], high - low) + np.uint64(high - low)
        else:
            yield hashes[:0]


def bitmap(shingles: np.ndarray) -> bytes:
    """Hashed bitmap with two to four bits for each shingle."""
    size = 64 << max(0, math.ceil(math.log2(len(shingles) / 32)))
    bits = np.zeros(size, bool)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _folded(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, longer ones folded to the shortest."""
    least = min(map(len, bitmaps))
    return np.stack([np.bitwise_or.reduce(np.frombuffer(x, np.uint64).reshape(-1, least // 8), axis=0) for x in bitmaps])


def may_link(bits: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose bitmaps allow an overlap large enough."""
    left, right, step = [], [], max(1, (1 << 18) // bits.size)
    for at in range(0, len(bits), step):
        some = bits[at:at + step, None]
        alone = np.bitwise_count(some & ~bits).sum(axis=2, dtype=np.int64)
        other = np.bitwise_count(~some & bits).sum(axis=2, dtype=np.int64)
        overlap = np.minimum(sizes[at:at + step, None] - alone, sizes - other)
        i, j = np.nonzero((100 + percent) * overlap >= percent * (sizes[at:at + step, None] + sizes))
        left.append(i[i + at < j] + at)
        right.append(j[i + at < j])
    return np.concatenate(left), np.concatenate(right)


def exact_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that links of at least ``percent`` similarity connect it with."""
    sizes, label = np.array([len(s) for s in sets]), np.arange(len(sets))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    begins, seen = np.cumsum(sizes) - sizes, np.zeros(codes.max() + 1, bool)
    for k in range(len(sets)):
        rest = np.flatnonzero(label != label[k])
        rest = rest[(100 * np.minimum(sizes[rest], sizes[k]) >= percent * np.maximum(sizes[rest], sizes[k]))]
        if not len(rest):
            continue
        own = codes[begins[k]:begins[k] + sizes[k]]
        seen[own] = True
        at = np.repeat(begins[rest], sizes[rest]) + ranks(sizes[rest])
        overlap = np.add.reduceat(seen[codes[at]], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
        seen[own] = False
        linked = rest[100 * overlap >= percent * (sizes[k] + sizes[rest] - overlap)]
        if len(linked):
            merged = np.append(label[linked], label[k])
            label[np.isin(label, merged)] = merged.min()
    return label


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) for each row of ``docs``.

    Two documents link when their shingle sets have at least ``percent`` per
    cent Jaccard similarity; ``component_id`` is the smallest id reachable by
    links. Null and blank texts have no shingles and link with nothing. Rows
    that share an id are compared each. Other columns are ignored. An empty
    table gives no rows.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, rows = batch.slice(at, 1000), []
                for found in shingle_sets(part.column(1)):
                    if len(found):
                        key = int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)
                        least = [int(scramble(found * seed).min().view(np.int64)) for seed in _SEEDS]
                        rows.append((len(found), key, least, bitmap(found)))
                    else:
                        rows.append((0, None, None, None))
                n, key, least, bits = zip(*rows)
                yield pa.record_batch([part.column(0), pa.array(n, pa.int64()), pa.array(key, pa.int64()),
                                       pa.array(least, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                                      names=[id_col, "n_shingles", "key", "least", "bits"])

    def candidates(table: pa.Table) -> pa.Table:
        keys, sizes = table.column("key").to_numpy(), table.column("n_shingles").to_numpy()
        label = spanning_labels(len(keys), *may_link(_folded(table.column("bits").to_pylist()), sizes, percent))
        linked = label != np.arange(len(keys))
        return pa.table({"a": keys[linked], "b": keys[label[linked]]})

    def decide(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        label = exact_labels([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")], percent)
        linked = label != np.arange(len(keys))
        return pa.table({"a": keys[linked], "b": keys[label[linked]]})

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield pa.record_batch([part.column("key"), part.column("root"), pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())],
                                      names=["key", "root", "shingles"])

    kind = docs.schema[id_col].dataType.simpleString()
    described = docs.select(id_col, text_col).mapInArrow(
        describe, f"`{id_col}` {kind}, n_shingles long, key long, least array<long>, bits binary").checkpoint()
    classes = described.where("key is not null").groupBy("key").agg(
        F.min(id_col).alias("first_id"), *[F.any_value(c).alias(c) for c in ("n_shingles", "least", "bits")]).checkpoint()

    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9)
    entries = classes.select("key", F.posexplode("least").alias("f", "shingle"), band.alias("own"))
    entries = entries.withColumn("band", F.explode(F.array("own", F.col("own") - 1))).drop("own")
    dealt = tiles(entries, ["f", "shingle", "band"], "key", TILE).join(classes.select("key", "n_shingles", "bits"), "key")
    possible = dealt.groupBy("f", "shingle", "band", "low", "high").applyInArrow(candidates, "a long, b long").distinct().checkpoint()

    groups = connected_components(possible).join(classes.select("key", "first_id", "n_shingles"), "key")
    texts = docs.select(F.col(id_col).alias("first_id"), F.col(text_col).alias("text")).join(groups, "first_id")
    sets = tiles(texts.select("key", "root", "text").mapInArrow(shingles, "key long, root long, shingles binary"), ["root"], "key", TILE)
    links = sets.groupBy("root", "low", "high").applyInArrow(decide, "a long, b long").checkpoint()

    found = smallest_ids(classes.select("key", "first_id"), links)
    return described.select(id_col, "n_shingles", "key").join(found, "key", "left").select(
        id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))


def near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the first document of its group of near copies."""
    return link_near_copies(read_table(spark, root, "documents"))
