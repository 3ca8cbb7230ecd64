"""Near copies and near vectors against all pairs, and components against a union-find."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tatami.llm import near_copies, neighbours
from tatami.llm.links import connected_components
from tests.llm.corpus import DOCUMENT_COLUMNS, documents, odd_corpus, words


def roots(nodes, pairs):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(4)
    pairs = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(200 + k, 200 + (k + 1) % 9) for k in range(9)]
    pairs += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    got = {r.key: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == roots({n for a, b in pairs for n in (a, b) if a != b}, pairs)


def near_corpus():
    rng, texts = random.Random(9), odd_corpus()
    for group in range(6):
        base = words(rng, rng.choice([6, 30, 200]))
        for k in range(25):
            copy = base.copy()
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = "new"
            texts[2000 + rng.randrange(10**6)] = " ".join(copy + words(rng, rng.randrange(3))).swapcase()
    return texts


@pytest.mark.parametrize("tile", [1024, 7])
def test_near_copies_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_copies, "TILE", tile)
    texts, sets = near_corpus(), {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if sets[i]]
    pairs = [(a, b) for k, a in enumerate(ids) for b in ids[:k] if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = roots(sets, pairs)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.link_near_copies(documents(spark, texts)).collect()}
    assert len(pairs) > 100 and got == {i: (len(sets[i]), want[i]) for i in sets}


@pytest.mark.parametrize("tile", [1024, 20])
def test_vectors_reach_nearly_all_links(spark, monkeypatch, tile):
    monkeypatch.setattr(neighbours, "TILE", tile)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 24))
    for k in range(0, 600, 3):
        x[k + 1] = x[k] + rng.normal(size=24) * rng.uniform(0.02, 0.36)
    x[600:650] = x[600] + rng.normal(size=(50, 24)) * 0.1
    x[700:720] = x[700]
    x = x.astype(np.float32)
    odd = [(1001, None), (1002, []), (1003, [0.0] * 24), (1004, [float("nan")] * 24), (1005, [float("inf")] + [1.0] * 23),
           (1006, [None] + [1.0] * 23), (1007, [1.0, 2.0]), (1008, [2.0, 4.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    got = {r.vec_id: r for r in neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    u = x.astype(np.float64)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    close = (u @ u.T >= 0.95) & ~np.eye(len(u), dtype=bool)
    links = np.array([got[i].n_links for i in range(len(x))])
    assert (links <= close.sum(axis=1)).all() and links.sum() >= 0.97 * close.sum() > 2000
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1001, 1007)) and got[1008].component_id == 1007
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert {got[i].component_id for i in range(700, 720)} == {700} and got[700].n_links == 19


def test_large_group_of_near_vectors_keeps_its_links(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(30_000, 64))
    x[:10_000] = x[0] + rng.normal(size=(10_000, 64)) * 0.2
    x = x.astype(np.float32)
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x), pa.list_(pa.float32()))}))
    got = neighbours.link_vectors(vectors).agg(F.sum("n_links")).first()[0]
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = sum(int((u[k:k + 1000] @ u.T >= 0.95).sum()) for k in range(0, len(u), 1000)) - len(u)
    assert close > 50_000_000 and 0.99 * close <= got <= 1.001 * close


def test_pivots_spare_most_comparisons():
    x = np.random.default_rng(8).normal(size=(2000, 32))
    x[1::2] = x[::2] + np.random.default_rng(9).normal(size=(1000, 32)) * 0.2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = neighbours.nearest_pivots(x, neighbours.pivots_apart(x[:200], 0.95), 0.95)
    shared = np.array([[len(set(a) & set(b)) for b in near[:400]] for a in near[:400]])
    linked = x[:400] @ x[:400].T >= 0.95
    enough = shared >= np.minimum(neighbours.SHARED, np.minimum.outer([*map(len, near[:400])], [*map(len, near[:400])]))
    assert (enough & linked).sum() >= 0.99 * linked.sum() and enough.mean() < 0.7 * (shared > 0).mean()


def test_repeated_ids_and_clashing_columns(spark):
    rows = [(1, [1.0, 0.0], "x"), (1, [1.0, 0.01], "x"), (2, [0.0, 1.0], "x"), (None, [0.0, 1.0], "x")]
    got = neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links string")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in got) == [(0, 1, 2), (1, 1, 1), (1, 1, 1), (2, 1, 2)]


def test_empty_tables(spark):
    assert near_copies.link_near_copies(spark.createDataFrame([], DOCUMENT_COLUMNS)).count() == 0
    assert neighbours.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
