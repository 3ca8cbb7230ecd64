"""Documents dealt into blocks that ask the whole corpus about hashed keys.

Counting keys such as word windows over a corpus, and telling each document
what the counts are, would shuffle a row for every word. Here documents are
dealt into blocks by their id. A block sends each distinct key once, packed
in one row for each bucket of the key space, so a key that a third of all
documents hold is one entry a block. A bucket merges what all blocks sent and
answers in the order of the request, so the answer needs no keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tatami.llm.words import scramble

# Documents to a block and to a bucket. A task holds one block's texts. On a
# corpus of billions of documents, raise both, as they set how many packed
# rows blocks and buckets exchange.
DOCS_PER_BLOCK = 2048
DOCS_PER_BUCKET = 4096

LAST_ID = np.iinfo(np.int64).max


def how_many(docs: DataFrame) -> tuple[int, int]:
    """Numbers of blocks and buckets for these documents."""
    n = docs.count()
    return -(-n // DOCS_PER_BLOCK) or 1, -(-n // DOCS_PER_BUCKET) or 1


def ids_of(table: pa.Table, id_col: str) -> np.ndarray:
    """Ids as integers; a null id comes after all others."""
    column = table.column(id_col)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.cast(pa.int64()).fill_null(LAST_ID).to_numpy(zero_copy_only=False)


def pack(docs: DataFrame, n_blocks: int, id_col: str) -> DataFrame:
    """Rows of ``docs`` as compressed Arrow tables: (block, rows)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            block = (scramble(ids_of(batch, id_col).astype(np.uint64)) % np.uint64(n_blocks)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            found, first = np.unique(block[order], return_index=True)
            packed = []
            for rows in np.split(order, first[1:]) if len(order) else ():
                part, sink = batch.take(pa.array(rows)), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as out:
                    out.write_batch(part)
                packed.append(sink.getvalue().to_pybytes())
            yield pa.record_batch({"block": pa.array(found, pa.int32()), "rows": pa.array(packed, pa.binary())})

    return docs.mapInArrow(run, "block int, rows binary")


def unpack(packed: pa.Table, id_col: str) -> pa.Table:
    """The documents of one block in ascending order of their ids."""
    table = pa.concat_tables([pa.ipc.open_stream(rows.as_buffer()).read_all() for rows in packed.column("rows")])
    return table.take(pa.array(np.argsort(ids_of(table, id_col), kind="stable"))).combine_chunks()


def bucket_bounds(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Where the keys of each bucket begin and end in ascending ``keys``."""
    edges = np.array([(b << 64) // n_buckets for b in range(1, n_buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers compressed with all their first bytes in front, then all second ones, so leading zeros take no room."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unsqueeze(packed: pa.BinaryScalar, kind) -> np.ndarray:
    """The numbers that ``squeeze`` took."""
    packed, kind = packed.as_buffer(), np.dtype(kind)
    n = int.from_bytes(packed[:8].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(packed[8:], n * kind.itemsize, "zstd"), np.uint8).reshape(kind.itemsize, n)
    return np.ascontiguousarray(planes.T).view(kind).reshape(n)


def ask(packs: DataFrame, n_buckets: int, id_col: str,
        request: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """What the corpus says about each block's keys: (block, bucket, answers).

    ``request`` gets a block's documents and returns distinct keys (uint64,
    ascending) with a value for each. ``answer`` gets the keys and values that
    blocks sent to a bucket, in ascending order of the keys, and where each
    distinct key begins; it returns a value for each entry.
    """
    def send(packed: pa.Table) -> pa.Table:
        keys, values = request(unpack(packed, id_col))
        bounds = bucket_bounds(keys, n_buckets)
        full = np.flatnonzero(np.diff(bounds))
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), packed.column("block")[0].as_py()), pa.int32()),
            "kind": pa.array([values.dtype.str] * len(full), pa.string()),
            "keys": pa.array([squeeze(np.diff(keys[bounds[b]:bounds[b + 1]], prepend=np.uint64(0))) for b in full], pa.binary()),
            "values": pa.array([squeeze(values[bounds[b]:bounds[b + 1]]) for b in full], pa.binary()),
        })

    def merge(sent: pa.Table) -> pa.Table:
        kind = sent.column("kind")[0].as_py()
        parts = [np.cumsum(unsqueeze(x, np.uint64), dtype=np.uint64) for x in sent.column("keys")]
        values = np.concatenate([unsqueeze(x, kind) for x in sent.column("values")])
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        said = answer(keys, values[order], first)
        back = np.empty_like(said)
        back[order] = said
        replies = np.split(back, np.cumsum([len(x) for x in parts])[:-1])
        packed = [np.packbits(x).tobytes() if x.dtype == bool else squeeze(x) for x in replies]
        return pa.table({"block": sent.column("block"), "bucket": sent.column("bucket"),
                         "answers": pa.array(packed, pa.binary())})

    asked = packs.groupBy("block").applyInArrow(send, "bucket int, block int, kind string, keys binary, values binary")
    return asked.groupBy("bucket").applyInArrow(merge, "block int, bucket int, answers binary")


def told(replies: pa.Table, keys: np.ndarray, n_buckets: int, dtype) -> np.ndarray:
    """The answers to ``keys``, which must be those that the block asked about."""
    bounds, out = bucket_bounds(keys, n_buckets), np.zeros(len(keys), dtype)
    for bucket, answers in zip(replies.column("bucket").to_pylist(), replies.column("answers")):
        low, high = bounds[bucket], bounds[bucket + 1]
        if out.dtype == bool:
            out[low:high] = np.unpackbits(np.frombuffer(answers.as_buffer(), np.uint8), count=high - low)
        else:
            out[low:high] = unsqueeze(answers, dtype)
    return out
