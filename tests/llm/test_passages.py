"""Passage removal against a direct reading of its rule."""

import re

import pytest
from pyspark.sql import functions as F

from tatami.llm import blocks
from tatami.llm.passages import remove_repeated_passages
from tests.llm.corpus import DOCUMENT_COLUMNS, documents, odd_corpus


def expected(pairs, window):
    first, cut = {}, [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in pairs]
    key = lambda i: float("inf") if i is None else i
    for i, w in cut:
        for k in range(len(w) - window + 1):
            run = tuple(w[k:k + window])
            first[run] = min(first.get(run, float("inf")), key(i))
    rows = []
    for i, w in cut:
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < key(i) for j in range(window)}
        rows.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("window", [13, 3])
def test_equals_the_rule(spark, monkeypatch, window):
    monkeypatch.setattr(blocks, "DOCS_PER_BLOCK", 9)
    monkeypatch.setattr(blocks, "DOCS_PER_BUCKET", 7)
    texts = odd_corpus()
    pairs = [*texts.items(), (None, texts[503]), (None, texts[503]), (503, texts[508])]
    got = remove_repeated_passages(documents(spark, pairs), window=window)
    assert sorted(map(tuple, got.select("doc_id", "n_words", "n_removed", "kept_text").collect()), key=str) == expected(pairs, window)


def test_keeps_other_columns_and_replaces_clashing_ones(spark):
    docs = documents(spark, {1: "a b", 2: None}).withColumn("n_words", F.lit("clash"))
    got = remove_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "n_removed", "kept_text"]
    assert {r.doc_id: (r.lang, r.n_words, r.kept_text) for r in got.collect()} == {1: ("en", 2, "a b"), 2: ("en", 0, "")}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], DOCUMENT_COLUMNS)).count() == 0
