"""Token files: exact round trip, the key index, and ids equal to the tokenizer's own."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tatami.llm.token_files import KeyIndex, read_token_files, write_token_files
from tatami.llm.tokens import encoder, tokenizer_path
from tests.llm.corpus import DOCUMENT_COLUMNS, documents, odd_corpus


def ids_of(text):
    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aBcé's1 \n\t\x85\xa0\x1c<|>endoftx.,%́Σσ漢", max_size=40), max_size=5))
def test_word_by_word_equals_whole_text(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts += ["it's <|endoftext|>ok<|startoftext|>", "ΟΔΟΣ", "é"]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder(tokenizer_path()).encode(texts)] == want


def test_index_gives_each_key_its_own_slot():
    for n in (0, 1, 2, 1000, 30000):
        keys = np.random.default_rng(n).choice(2**62, n, replace=False) - 2**61
        assert np.array_equal(np.sort(KeyIndex.build(keys).slots(keys)), np.arange(n))


def test_round_trip(spark, scratch):
    pairs = [*odd_corpus().items(), (503, "twice"), (None, "no key"), (-5, "below zero")]
    docs = documents(spark, pairs)
    catalog = write_token_files(docs, scratch, tokenizer_path(), end_id=1)
    order = sorted(pairs, key=lambda p: float("inf") if p[0] is None else p[0])
    got = sorted(read_token_files(docs.select("doc_id").distinct(), catalog, scratch).collect(), key=lambda r: r.start)
    start, want = 0, []
    for key, text in order:
        ids = [*ids_of(text), 1]
        want.append((key, start, len(ids)))
        start += len(ids)
    assert [(r.key, r.start) for r in got if r.key != 503] == [w[:2] for w in want if w[0] != 503]
    assert sorted(r.n_tokens for r in got) == sorted(w[2] for w in want)
    assert sorted((str(r.key), zlib.crc32(r.ids)) for r in got) == sorted(
        (str(k), zlib.crc32(np.array([*ids_of(t), 1], "<u4").tobytes())) for k, t in pairs)
    raw = b"".join(open(os.path.join(scratch, r.shard + ".ids"), "rb").read() for r in sorted(catalog.collect(), key=lambda r: r.first_id))
    assert len(np.frombuffer(raw, "<u2")) == start
    absent = spark.createDataFrame([(12345678,), (503,)], "doc_id long")
    assert {r.key for r in read_token_files(absent, catalog, scratch).collect()} == {503}


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], DOCUMENT_COLUMNS)
    catalog = write_token_files(docs, scratch, tokenizer_path(), end_id=1)
    assert catalog.count() == 0 and read_token_files(docs.select("doc_id"), catalog, scratch).count() == 0
