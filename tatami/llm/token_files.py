"""Token ids of a corpus in binary files with constant-time access by document key.

Each partition of the id-ordered corpus writes one shard: ``NAME.ids`` holds
raw little-endian ids and nothing else, so a trainer can map it into memory;
``NAME.index`` finds a document by its key. The index is a minimal perfect
hash: level by level, keys that share a hashed cell with no other key keep that
cell, and the others go on to the next level. The number of kept cells before
a key's own is its slot. A slot stores a fingerprint of its key, so a key that
the shard doesn't hold is told apart.

The catalog has a row for each shard. Only shards named in it count: a task
that is run again writes a shard under another name.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.llm.blocks import LAST_ID, ids_of
from tatami.llm.tokens import encoder, tokenizer_path
from tatami.llm.words import ranks, scramble
from tatami.session import checkpoint_dir
from tatami.sources.tables import read_table

CATALOG = "shard string, first_id long, n_docs long, n_tokens long, width string"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


class KeyIndex:
    """Minimal perfect hash from distinct integer keys to 0 .. number of keys - 1."""

    def __init__(self, bits: np.ndarray, levels: np.ndarray):
        self.bits, self.levels = bits, levels      # packed cells of all levels; where each level begins
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (scramble(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        parts, levels = [], [0]
        while len(keys):
            size = 16 * (len(keys) // 8 + 1)
            cells = cls._cells(keys, len(parts), size)
            alone = np.bincount(cells, minlength=size) == 1
            parts.append(np.packbits(alone, bitorder="little"))
            levels.append(levels[-1] + size)
            keys = keys[~alone[cells]]
        return cls(np.concatenate(parts) if parts else np.zeros(0, np.uint8), np.array(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for a key that was not indexed."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (low, high) in enumerate(zip(self.levels[:-1], self.levels[1:])):
            cells = low + self._cells(keys[left], level, high - low)
            byte, bit = self.bits[cells >> 3].astype(np.int64), cells & 7
            here = (byte >> bit) & 1 == 1
            out[left[here]] = (self.before[cells >> 3] + np.bitwise_count(byte & ((1 << bit) - 1)))[here]
            left = left[~here]
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (scramble(keys.astype(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def _index_bytes(keys: np.ndarray, ends: np.ndarray) -> bytes:
    """Index of a shard's documents, in order; documents with equal keys share a slot."""
    distinct, first, times = np.unique(keys, return_index=True, return_counts=True)
    index, out = KeyIndex.build(distinct), io.BytesIO()
    slots, table = index.slots(distinct), np.zeros((3, len(distinct)), np.int64)
    table[:, slots] = fingerprints(distinct), first, times
    np.savez(out, bits=index.bits, levels=index.levels, prints=table[0].astype(np.uint32), first=table[1],
             times=table[2], bounds=np.concatenate([[0], ends]).astype(np.int64))
    return out.getvalue()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all texts into ``folder`` in ascending order of their keys; returns the catalog.

    A null text is empty and holds only ``end_id``, which closes every
    document. Rows with equal keys stay next to each other under one key; null
    keys come last, as one key. Other columns are ignored. An empty table has
    an empty catalog. The catalog is checkpointed, so the files are written
    once.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        kind = "<u2" if encode.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        files, path = open_folder(folder)
        name, keys, counts = f"shard-{uuid.uuid4().hex}", [], []
        with files.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    part = batch.slice(at, 500)
                    texts = [x + end for x in encode.encode(part.column(1).to_pylist())]
                    out.write(np.frombuffer(b"".join(texts), "<u4").astype(kind).tobytes())
                    keys.append(ids_of(part, id_col))
                    counts += [len(x) // 4 for x in texts]
        rows = []
        if counts:
            keys = np.concatenate(keys)
            with files.open_output_stream(f"{path}/{name}.index") as out:
                out.write(_index_bytes(keys, np.cumsum(counts)))
            rows = [{"shard": name, "first_id": int(keys[0]), "n_docs": len(keys), "n_tokens": sum(counts), "width": kind}]
        else:
            files.delete_file(f"{path}/{name}.ids")
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("shard", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()),
                                                          ("n_tokens", pa.int64()), ("width", pa.string())]))

    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(id_col, text_col).repartitionByRange(parts, docs[id_col].asc_nulls_last())
    return ordered.sortWithinPartitions(docs[id_col].asc_nulls_last()).mapInArrow(write, CATALOG).checkpoint()


def read_token_files(keys: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Documents looked up by key: (key, start, n_tokens, ids), ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before. Every document of a key
    comes back once for each row of ``keys`` that asks for it (its first column
    counts); an unknown key has no row. The catalog has one row for each shard
    and is read whole.
    """
    shards = sorted(catalog.collect(), key=lambda r: r.first_id)
    first, totals = np.array([r.first_id for r in shards], np.int64), np.cumsum([0] + [r.n_tokens for r in shards])
    id_col = keys.columns[0]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = ids_of(batch, id_col)
            shard = np.searchsorted(first, ids, side="right") - 1
            yield pa.record_batch({"shard": pa.array(shard, pa.int32()), "key": pa.array(ids)}).filter(pa.array(shard >= 0))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            numbers, ids = batch.column("shard").to_numpy(), batch.column("key").to_numpy()
            for number in np.unique(numbers):
                row = shards[number]
                with files.open_input_file(f"{path}/{row.shard}.index") as source:
                    index = np.load(io.BytesIO(source.read()))
                bounds, asked = index["bounds"], np.sort(ids[numbers == number])
                slots = KeyIndex(index["bits"], index["levels"]).slots(asked)
                known = (slots >= 0) & (index["prints"][slots] == fingerprints(asked))
                slots, asked = slots[known], asked[known]
                times = index["times"][slots]
                asked, docs = np.repeat(asked, times), np.repeat(index["first"][slots], times) + ranks(times)
                width = np.dtype(row.width).itemsize
                with files.open_input_file(f"{path}/{row.shard}.ids") as source:
                    for at in range(0, len(docs), 500):
                        part = docs[at:at + 500]
                        low, high = bounds[part], bounds[part + 1]
                        texts = [np.frombuffer(source.read_at((b - a) * width, a * width), row.width).astype("<u4").tobytes()
                                 for a, b in zip(low.tolist(), high.tolist())]
                        key = pa.array(asked[at:at + 500], mask=asked[at:at + 500] == LAST_ID)
                        yield pa.record_batch({"key": key, "start": pa.array(low + totals[number]),
                                               "n_tokens": pa.array(high - low), "ids": pa.array(texts, pa.binary())})

    routed = keys.select(id_col).mapInArrow(route, "shard int, key long").repartition("shard").sortWithinPartitions("shard", "key")
    return routed.mapInArrow(look_up, "key long, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token files and reads every document back through the index."""
    docs = read_table(spark, root, "documents")
    folder = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    catalog = write_token_files(docs, folder, tokenizer_path(), end_id=1)
    found = read_token_files(docs.select("doc_id").distinct(), catalog, folder)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
