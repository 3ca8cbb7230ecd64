"""Language-model scores against counts taken in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tatami.llm import blocks
from tatami.llm.language_model import score_texts
from tatami.llm.words import scramble
from tests.llm.corpus import DOCUMENT_COLUMNS, documents, odd_corpus, words


def tokens(text):
    fold = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", fold), None]


def test_counts_and_base_scores(spark, monkeypatch):
    monkeypatch.setattr(blocks, "DOCS_PER_BLOCK", 11)
    monkeypatch.setattr(blocks, "DOCS_PER_BUCKET", 9)
    texts = odd_corpus() | {600: "La LA É é", 604: "la unseenword"}
    docs = documents(spark, texts).withColumn("training", F.col("doc_id") % 4 != 0)
    got = {r.doc_id: r for r in score_texts(docs).collect()}
    counts = Counter(t for i, x in texts.items() if i % 4 for t in tokens(x))
    n, v = sum(counts.values()), len(counts)
    assert set(got) == set(texts)
    for i, text in texts.items():
        t = tokens(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(counts[x] > 0 for x in t), n)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in t), rel_tol=1e-9)


def plain_scores(texts, trained, n_blocks):
    """Scores with mixture weights learned on exact held-out counts, token by token."""
    block = {i: int(scramble(np.array([i], np.uint64))[0]) % n_blocks for i in texts}
    pairs_of = lambda text: list(zip([None, *tokens(text)], tokens(text)))
    word, pair = Counter(), Counter()
    own = [(Counter(), Counter()) for _ in range(n_blocks)]
    for i in trained:
        for a, b in pairs_of(texts[i]):
            for counts, key in ((word, b), (own[block[i]][0], b), (pair, (a, b)), (own[block[i]][1], (a, b))):
                counts[key] += 1
    n, v = sum(word.values()), len(word)
    seen = []
    for i in trained:
        w, p = own[block[i]]
        for a, b in pairs_of(texts[i]):
            context = word[a] - w[a]
            seen.append((context.bit_length(), (min((pair[a, b] - p[a, b]) / max(context, 1), 1), (word[b] - w[b]) / n, 1 / (v + 1))))
    mix = {k: [1 / 3] * 3 for k in range(40)}
    for _ in range(50):
        sums = {k: [0.01] * 3 for k in mix}
        for k, chances in seen:
            parts = [m * c for m, c in zip(mix[k], chances)]
            for j in range(3):
                sums[k][j] += parts[j] / sum(parts)
        mix = {k: [x / sum(s) for x in s] for k, s in sums.items()}
    def chance(a, b):
        m = mix[word[a].bit_length()]
        return m[0] * pair[a, b] / max(word[a], 1) + m[1] * word[b] / n + m[2] / (v + 1)
    return {i: sum(math.log10(chance(a, b)) for a, b in pairs_of(text)) for i, text in texts.items()}


def test_scores_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(blocks, "DOCS_PER_BLOCK", 40)
    rng = random.Random(2)
    phrases = [" ".join(words(rng, 4, 60)) for _ in range(30)]
    texts = {i: " ".join(rng.choice(phrases) if rng.random() < 0.7 else words(rng, 1, 200)[0] for _ in range(rng.randrange(40))) for i in range(200)}
    docs = documents(spark, texts).withColumns({"training": F.col("doc_id") % 4 != 0, "score": F.lit("x")})
    got, want = {r.doc_id: r.score for r in score_texts(docs).collect()}, plain_scores(texts, [i for i in texts if i % 4], 5)
    assert all(abs(got[i] - want[i]) < 0.01 * abs(want[i]) for i in texts)
    twice = [(r.doc_id, r.score, r.train_tokens) for r in score_texts(docs.unionAll(docs)).collect()]
    assert len(twice) == 400 and len(set(twice)) == 200 and twice[0][2] == 2 * sum(len(tokens(t)) for i, t in texts.items() if i % 4)


def test_totals_beyond_32_bits(spark):
    docs = documents(spark, {i: str(i % 3) for i in range(40)})
    packs = blocks.pack(docs.select("doc_id", "text"), 6, "doc_id")
    keys = np.array([5, 2**63, 2**64 - 1], np.uint64)

    def add(keys, values, first):
        return np.repeat(np.add.reduceat(values, first), np.diff(np.append(first, len(keys))))

    replies = blocks.ask(packs, 2, "doc_id", lambda table: (keys, keys // np.uint64(8) + np.uint64(3 << 40)), add).toArrow()
    by_block = replies.group_by("block").aggregate([]).column("block").to_pylist()
    for block in by_block:
        mine = replies.filter(np.array(replies.column("block").to_pylist()) == block)
        said = blocks.told(mine, keys, 2, np.uint64)
        assert said.tolist() == [len(by_block) * (int(k) // 8 + (3 << 40)) % 2**64 for k in keys]


def test_model_is_a_distribution_and_beats_the_base_on_unseen_text(spark):
    texts = {i: " ".join(f"a{(i + k) % 9} b{(i + k) % 9}" for k in range(30)) for i in range(60)}
    nexts = {1000 + k: f"a1 {w}" for k, w in enumerate(["b1", "b2", "a1", "a5", "never"])}
    docs = documents(spark, texts | nexts).withColumn("training", (F.col("doc_id") < 1000) & (F.col("doc_id") % 5 != 0))
    got = {r.doc_id: r for r in score_texts(docs).collect()}
    held = [r for i, r in got.items() if i < 1000 and not r.training]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert got[1000].score > max(got[i].score for i in range(1001, 1005)) and all(r.score < 0 for r in got.values())


def test_without_training_rows_and_without_rows(spark):
    docs = documents(spark, {1: "a b", 2: None}).withColumn("training", F.lit(False))
    assert {r.doc_id: (r.n_known, r.train_tokens, round(r.score, 6)) for r in score_texts(docs).collect()} == {1: (0, 0, 0), 2: (0, 0, 0)}
    empty = spark.createDataFrame([], DOCUMENT_COLUMNS).withColumn("training", F.lit(True))
    assert score_texts(empty).count() == 0
