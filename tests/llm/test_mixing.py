"""Mixing: rates against a plain solution, the classifier on made-up labelled corpora, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tatami.llm import mixing
from tatami.llm.mixing import labelled_domains, mix_to_targets, with_rates, without_copies
from tests.llm.corpus import DOCUMENT_COLUMNS, documents, words

TARGETS = {"good": 0.98, "toxic": 0.02}


def members(spark, seed=3):
    """Documents with known chances of three domains, as rows and as arrays."""
    rng = np.random.default_rng(seed)
    chances = rng.dirichlet([0.3, 0.2, 0.1], 400)
    tokens = rng.integers(1, 900, 400)
    rows = [(int(n), *map(float, p)) for n, p in zip(tokens, chances)]
    return spark.createDataFrame(rows, "n_tokens long, p_a double, p_b double, p_c double").repartition(4), tokens, chances


def plain_rates(tokens, chances, targets, most):
    """The rates nearest to one that meet the targets, by many small steps on whole arrays."""
    excess = chances[:, 1:] - np.array(targets[1:]) / targets[0] * chances[:, :1]
    share, pulls = tokens / tokens.sum(), np.zeros(len(targets) - 1)
    for _ in range(100_000):
        rates = np.clip(1 - excess @ pulls, 0, most)
        pulls = np.maximum(pulls + 0.3 * (share * rates) @ excess, 1 - most)
    return rates


@pytest.mark.parametrize("targets, most", [([0.8, 0.15, 0.05], 1.0), ([0.4, 0.2, 0.4], 6.0)])
def test_rates_meet_targets_and_equal_a_plain_solution(spark, targets, most):
    docs, tokens, chances = members(spark)
    got = with_rates(docs, dict(zip("abc", targets)), most).toPandas()
    sums = np.array([(got.rate * got.n_tokens * got[f"p_{d}"]).sum() for d in "abc"])
    assert sums / sums.sum() == pytest.approx(targets, abs=0.005)
    expected = dict(zip(map(tuple, chances.tolist()), plain_rates(tokens, chances, targets, most)))
    assert got.rate.tolist() == pytest.approx([expected[p] for p in zip(got.p_a, got.p_b, got.p_c)], abs=0.03)


def test_fitting_few_words_at_a_time_gives_the_classifier_of_all_words(spark, monkeypatch):
    rng, sizes, fit = np.random.default_rng(5), [], LogisticRegression._fit
    labels, shares = rng.integers(0, 3, 400), rng.random((400, 60))
    shares[:, 7] += labels == 1
    shares[:, 30] += labels == 2
    rows = spark.createDataFrame([(float(k), Vectors.dense(x)) for k, x in zip(labels, shares)], ["label", "features"]).repartition(2)
    whole = LogisticRegression(family="multinomial", regParam=0.05, elasticNetParam=1.0, maxIter=50).fit(rows)
    monkeypatch.setattr(mixing, "PENALTY", 0.05)
    monkeypatch.setattr(mixing, "ADDED", 8)
    monkeypatch.setattr(LogisticRegression, "_fit", lambda self, data: sizes.append(len(data.first()[self.getFeaturesCol()])) or fit(self, data))
    used, weights, intercepts = mixing.fit_softmax(rows)
    expected = whole.coefficientMatrix.toArray()
    got = np.zeros_like(expected)
    got[:, used] = weights
    assert {7, 30} <= set(used) and max(sizes) <= 24
    assert got == pytest.approx(expected, abs=0.01) and intercepts == pytest.approx(whole.interceptVector.toArray(), abs=0.01)


def corpus(spark):
    rng, texts, labels = random.Random(2), {}, []
    for i in range(300):
        kind = i % 10
        text = words(rng, 40, 300) + (["awful", "nasty,"] if kind == 0 else [])
        texts[i] = " ".join(text)
        if i % 2 or kind == 0:
            labels.append((i, 1, int(kind == 0)))
    return documents(spark, texts | {900: None, 901: "", 902: " a  b.\n"}), labelled_domains(spark.createDataFrame(
        [*labels, (900, None, None), (7777, 1, 0)], "doc_id long, quality int, toxic int"))


def test_clean_documents_stay_once_and_others_are_thinned(spark):
    docs, labels = corpus(spark)
    mixed = mix_to_targets(docs.withColumn("rate", F.lit("clash")), labels, TARGETS)
    got = {r.doc_id: r for r in mixed.collect()}
    assert mixed.columns[:5] == docs.columns and len(got) == 303
    assert [got[i].n_tokens for i in (900, 901, 902)] == [0, 0, 2]
    assert all(got[i].copies == 1 for i in range(300) if i % 10) and got[900].copies == got[901].copies == 1
    assert sum(got[i].copies for i in range(300) if i % 10 == 0) < 10


def test_texts_are_split_once_however_often_rates_are_named(spark):
    docs, labels = corpus(spark)
    mixed = mix_to_targets(docs, labels, TARGETS).where("copies > 0")
    assert "split(" not in mixed._jdf.queryExecution().optimizedPlan().toString()


def test_long_clean_documents_with_a_few_markers_stay(spark):
    rng, texts = random.Random(7), {}
    for i in range(660):
        bad, long = i < 60, 60 <= i < 80
        texts[i] = " ".join(words(rng, 3000 if long else 40, 300) + (["awful", "nasty"] if bad or long else []))
    labels = spark.createDataFrame([(i, "toxic" if i < 60 else "good") for i in texts], "doc_id long, domain string")
    got = {r.doc_id: r.copies for r in mix_to_targets(documents(spark, texts), labels, TARGETS).collect()}
    tokens = {i: n * len(texts[i].split()) for i, n in got.items()}
    assert sum(got[i] for i in range(60, 80)) >= 19 and sum(tokens[i] for i in range(60)) <= 0.03 * sum(tokens.values())


def test_copies_count_once_when_fitting(spark):
    rng = random.Random(8)
    base = words(rng, 200) + ["copied"]
    rows = [("toxic", words(rng, 40, 300)) for _ in range(60)] + [("toxic", [*base, f"end{k}"]) for k in range(8)] + [("toxic", base)] * 8
    got = [r.words for r in without_copies(spark.createDataFrame(rows, "domain string, words array<string>")).collect()]
    assert 1 <= sum("copied" in w for w in got) < 5 and sum("copied" not in w for w in got) == 60


def test_rows_without_an_id_and_repeated_rows(spark):
    docs, labels = corpus(spark)
    rows = [(None, f"{k} " + "w1 awful nasty") for k in range(40)] + [(5000, "w1 w2")] * 2
    odd = docs.select("doc_id", "text").unionAll(spark.createDataFrame(rows, "doc_id long, text string"))
    got = mix_to_targets(odd, labels, TARGETS).where("doc_id is null or doc_id = 5000").collect()
    assert len(got) == 42 and len({r.copies for r in got if r.doc_id == 5000}) == 1


def test_without_labels_and_without_documents(spark):
    docs, labels = corpus(spark)
    assert {r.rate for r in mix_to_targets(docs, labels.limit(0)).collect()} == {1.0}
    assert mix_to_targets(spark.createDataFrame([], DOCUMENT_COLUMNS), labels).count() == 0
