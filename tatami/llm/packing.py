"""Packing of tokenised documents into as few fixed-length sequences as possible.

Which documents share a sequence depends only on how many pieces of each
length there are, a histogram of at most ``capacity`` numbers. The driver
solves that small problem as a linear program over configurations, the lists of
lengths that fit one sequence. Multiplicative weights put a price on each
length that falls as the length gets covered; a knapsack dynamic program finds
the configurations worth most at those prices. Fractions are rounded down and
what is left over is packed best-fit. Spark then numbers the pieces of each
length and hands every piece its place.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tatami.llm.tokens import encoder, tokenizer_path
from tatami.sources.tables import read_table

CAPACITY = 2048
ROUNDS = 10         # price updates of the linear program
KEPT = 0.9          # part of the fractional solution that is kept; best-fit places the rest
PRICE_STEP = 8.0    # how fast a length's price falls as it gets covered
SPREAD = 256        # parts that number the pieces of one length side by side


def best_fills(values: np.ndarray) -> np.ndarray:
    """For each room ``c``, the length to put first in its most valuable fill (0: leave one token free).

    ``values[l]`` is what a piece of length ``l`` is worth; any number may be used.
    """
    capacity = len(values) - 1
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = values[1:room + 1] + best[room - 1::-1][:room]
        k = int(worth.argmax())
        best[room], first[room] = (worth[k], k + 1) if worth[k] > best[room - 1] else (best[room - 1], 0)
    return first


def configurations(counts: np.ndarray) -> dict[tuple[int, ...], float]:
    """Fractional numbers of sequences by configuration (descending lengths) that cover ``counts``."""
    capacity, present = len(counts) - 1, np.flatnonzero(counts)
    covered, uses = np.zeros(capacity + 1), defaultdict(float)
    for step in range(1, ROUNDS + 1):
        values = np.zeros(capacity + 1)
        share = covered[present] / counts[present]
        values[present] = present * (1 + np.exp(-PRICE_STEP * (share - share.min())))
        first = best_fills(values)
        due = counts * (step / ROUNDS)
        for length in present[::-1].tolist():
            if covered[length] >= due[length]:
                continue
            fill, room = [length], capacity - length
            while room:
                if first[room]:
                    fill.append(int(first[room]))
                room -= first[room] or 1
            found, times = np.unique(fill, return_counts=True)
            amount = (due[length] - covered[length]) / fill.count(length)
            covered[found] += amount * times
            uses[tuple(sorted(fill, reverse=True))] += amount
    return uses


def best_fit(counts: np.ndarray) -> dict[tuple[int, ...], int]:
    """Best-fit decreasing over a histogram, equal sequences handled together."""
    capacity, room_of, rooms = len(counts) - 1, defaultdict(lambda: defaultdict(int)), []

    def put(fill: tuple[int, ...], n: int) -> None:
        room = capacity - sum(fill)
        if not room_of[room]:
            insort(rooms, room)
        room_of[room][fill] += n

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                many = min(capacity // length, left)
                put((length,) * many, left // many)
                left %= many
                continue
            room = rooms[at]
            fill, n = room_of[room].popitem()
            if not room_of[room]:
                rooms.pop(at)
            used = min(n, left)
            if n > used:
                put(fill, n - used)
            put((*fill, length), used)
            left -= used
    return {fill: n for fills in room_of.values() for fill, n in fills.items()}


def plan_sequences(counts: np.ndarray) -> dict[tuple[int, ...], int]:
    """Whole numbers of sequences by configuration that hold exactly ``counts[l]`` pieces of each length ``l``."""
    left, plan = counts.astype(np.int64), defaultdict(int)
    if not left.any():
        return {}
    for fill, amount in sorted(configurations(counts).items(), key=lambda x: (-x[1], x[0])):
        found, times = np.unique(fill, return_counts=True)
        n = min(int(amount * KEPT), int((left[found] // times).min()))
        if n:
            plan[fill] += n
            left[found] -= n * times
    for fill, n in best_fit(left).items():
        plan[fill] += n
    return dict(plan)


def places(plan: dict[tuple[int, ...], int]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): where the pieces of a length go by their rank."""
    rows, next_rank, sequence = [], defaultdict(int), 0
    for fill, n in plan.items():
        offset = 0
        for length in fill:
            rows.append((length, next_rank[length], sequence, offset))
            next_rank[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids, closed by ``end_id`` and cut after every ``capacity`` ids.

    Columns: the id, ``piece`` (from 0), ``start`` in the document, ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A null text is empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [x + end for x in encode.encode(part.column(1).to_pylist())]
                cuts = [(row, k, x[k:k + 4 * capacity]) for row, x in enumerate(texts) for k in range(0, len(x), 4 * capacity)]
                row, start, ids = zip(*cuts)
                start = np.array(start) // 4
                yield pa.record_batch([part.column(0).take(pa.array(row)), pa.array(start // capacity, pa.int32()), pa.array(start),
                                       pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                                      names=[id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``capacity`` tokens as it finds.

    Lengths lie between 1 and ``capacity``. The pieces are checkpointed first,
    as they are read twice. Input columns named ``sequence_id`` or ``offset``
    are replaced. An empty table gives no rows.
    """
    part = F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int")
    pieces = pieces.drop("sequence_id", "offset").withColumn("_part", part).checkpoint()
    sizes = pieces.groupBy(length_col, "_part").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy(length_col).agg(F.sum("_n")).collect():
        counts[length] = n
    table = places(plan_sequences(counts))
    keys = (table[:, 0] << 44) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in (length_col, "_rank"))
            at = np.searchsorted(keys, (length.astype(np.int64) << 44) + rank, side="right") - 1
            kept = [batch.column(c) for c in out.names[:-2]]
            yield pa.record_batch([*kept, pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])], names=out.names)

    before = F.sum("_n").over(Window.partitionBy(length_col).orderBy("_part")) - F.col("_n")
    begin = sizes.select(length_col, "_part", before.alias("_before"))
    own = F.row_number().over(Window.partitionBy(length_col, "_part").orderBy(F.lit(1))) - 1
    ranked = pieces.withColumn("_own", own).join(begin, [length_col, "_part"]).withColumn("_rank", F.col("_before") + F.col("_own"))
    out = pieces.drop("_part").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, out)


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents with their places; of the ids only a checksum stays."""
    pieces = token_pieces(docs, tokenizer, end_id, capacity)
    return pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The corpus cut and packed into training sequences of 2048 tokens."""
    return packed_documents(read_table(spark, root, "documents"), tokenizer_path())
