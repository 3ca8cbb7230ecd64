"""Benchmark leaks against a direct reading of their rule."""

import random
import re

import pytest

from tatami.llm import leaks
from tests.llm.corpus import DOCUMENT_COLUMNS, documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, window):
    out = {}
    for i, text in texts.items():
        found, hit, held = words_of(text), set(), set()
        for item, passage in items:
            asked = words_of(passage)
            size = min(window, len(asked))
            wanted = {tuple(asked[k:k + size]) for k in range(len(asked) - size + 1)} if size else set()
            for k in range(len(found) - size + 1):
                if tuple(found[k:k + size]) in wanted:
                    hit.update(range(k, k + size))
                    held.add(item)
        out[i] = (len(found), len(hit), held)
    return out


def corpus():
    rng = random.Random(8)
    items = [(k, " ".join(words(rng, rng.choice([1, 2, 3, 9, 10, 11, 40]), 300))) for k in range(60)]
    items += [(60, items[5][1]), (61, None), (62, ""), (63, "?! --"), (64, "la la la la la la la la la la la la"), (7, "another text of item seven"), (65, "漢字 é, ß9")]
    texts = {}
    for i in range(120):
        body = words(rng, rng.choice([0, 1, 5, 60, 300]), 300)
        for _ in range(rng.randrange(3)):
            passage = (rng.choice(items)[1] or "").upper().split()
            first = rng.randrange(len(passage) + 1)
            at = rng.randrange(len(body) + 1)
            body[at:at] = passage[first // 2:first + 12]
        texts[i] = rng.choice([" ", ", ", "_", "\n\n"]).join(body)
    texts |= {500: None, 501: "", 502: "...", 503: "la " * 500, 504: "漢字;É é ß9 x", 505: " ".join(words(rng, 30_000, 300)), 506: "seven ANOTHER text-of item (seven)"}
    return texts, items


@pytest.mark.parametrize("block", [1 << 20, 90])
def test_leaks_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(leaks, "BLOCK", block)
    texts, items = corpus()
    found = leaks.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, {x.item_id for x in r.leaks}) for r in found}
    assert got == expected(texts, items, 10) and sum(x[1] > 0 for x in got.values()) > 40
    for r in found:
        assert r.text == texts[r.doc_id]
        for x in r.leaks:
            passages = [words_of(t) for i, t in items if i == x.item_id]
            first = words_of(r.text)[x.start:x.start + min(10, x.length)]
            assert any(first[:len(p)] == p[k:k + len(first)] for p in passages for k in range(len(p)))


def test_repeated_rows_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, "x"), (1, "a b c", 7, "x"), (None, "b c d", 8, "y")], "doc_id long, text string, n_hit int, leaks string")
    items = spark.createDataFrame([("q", "b c"), (None, "c d")], "item_id string, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, [(x.item_id, x.start, x.length) for x in r.leaks]) for r in leaks.find_leaks(docs, items).collect())
    assert got == [(0, 3, 3, [("q", 0, 2), (None, 1, 2)]), (1, 3, 2, [("q", 1, 2)]), (1, 3, 2, [("q", 1, 2)])]
    assert [r.n_hit for r in leaks.find_leaks(docs, items.limit(0)).collect()] == [0, 0, 0]
    assert leaks.find_leaks(spark.createDataFrame([], DOCUMENT_COLUMNS), items).count() == 0
