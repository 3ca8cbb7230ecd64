"""Packing: every token has one place, sequences are gapless, and few are used."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tatami.llm.packing import best_fit, plan_sequences, pack_sequences, packed_documents
from tatami.llm.tokens import tokenizer_path
from tests.llm.corpus import DOCUMENT_COLUMNS, documents, odd_corpus


def test_places_every_piece_once_without_gaps(spark):
    pairs = [*odd_corpus().items(), (503, "again"), (None, "no id")]
    got = packed_documents(documents(spark, pairs), tokenizer_path(), end_id=0, capacity=256).collect()
    tokenizer, want = Tokenizer.from_file(tokenizer_path()), []
    for key, text in pairs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(key, k // 256, k, len(ids[k:k + 256]), zlib.crc32(np.array(ids[k:k + 256], "<u4").tobytes())) for k in range(0, len(ids), 256)]
    assert sorted(map(str, ((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got))) == sorted(map(str, want))
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(sequences) <= -(-sum(w[3] for w in want) // 256) + 1


def test_plan_needs_no_more_sequences_than_best_fit_where_that_is_wasteful():
    counts = np.bincount(np.random.default_rng(1).integers(130, 275, 5000), minlength=513)
    plan = plan_sequences(counts)
    held = np.bincount([n for fill in plan for n in fill], weights=[k for fill, k in plan.items() for _ in fill], minlength=513)
    assert np.array_equal(held, counts) and all(sum(fill) <= 512 for fill in plan)
    assert sum(plan.values()) <= sum(best_fit(counts).values())


def test_one_length_for_all_and_clashing_columns(spark):
    pieces = spark.range(1000).selectExpr("id", "7L as length", "'x' as offset")
    got = pack_sequences(pieces, capacity=21).collect()
    assert len({r.sequence_id for r in got}) == 334 and len({(r.sequence_id, r.offset) for r in got}) == 1000


def test_empty_table(spark):
    assert packed_documents(spark.createDataFrame([], DOCUMENT_COLUMNS), tokenizer_path()).count() == 0
