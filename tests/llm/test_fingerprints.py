"""Fingerprints: the edit they are compared on, and how likeness follows edits."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tatami.llm.fingerprints import compare_with_next, fingerprint, fingerprints_of, likeness
from tests.llm.corpus import DOCUMENT_COLUMNS, documents, odd_corpus, words


def test_likeness_falls_with_edits_and_with_order():
    rng = random.Random(1)
    text = words(rng, 400)
    near = lambda other: likeness(fingerprint(" ".join(text)), fingerprint(" ".join(other)))
    few, many = text.copy(), text.copy()
    for k in range(0, 400, 80):
        few[k] = "changed"
    for k in range(0, 400, 8):
        many[k] = "changed"
    assert near(text) == 1 and near(few) > near(many) > near(words(rng, 400))
    assert near(text[200:] + text[:200]) < 0.75 < near(few)


def test_compares_each_document_with_its_follower(spark):
    pairs = [*odd_corpus().items(), (None, "last of all, without an id")]
    got = {r.doc_id: r for r in compare_with_next(documents(spark, pairs)).collect()}
    order = sorted(((float("inf") if i is None else i), i, t or "") for i, t in pairs)
    assert len(got) == len(pairs)
    for (_, i, text), (_, _, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited, r = text[:len(text) - half] + following[:half], got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == fingerprint(text).tobytes().hex() and r.edited_fingerprint == fingerprint(edited).tobytes().hex()
        assert np.isclose(r.near_next, likeness(fingerprint(text), fingerprint(following)))


def test_one_row_repeated_rows_and_no_rows(spark):
    assert [r.near_next for r in compare_with_next(documents(spark, {4: "alone"})).collect()] == [1.0]
    assert compare_with_next(documents(spark, [(1, "a"), (1, "a"), (1, None)])).count() == 3
    empty = spark.createDataFrame([], DOCUMENT_COLUMNS)
    assert compare_with_next(empty).count() == 0
    assert fingerprints_of(documents(spark, {1: None}).withColumn("fingerprint", F.lit(1))).first().fingerprint == "0" * 512
