"""The quality model on made-up texts: accuracy on documents it has not seen, and odd rows."""

import random

from pyspark.sql import functions as F

from tatami.llm.quality import THRESHOLD, fit_quality, held_out, score_quality
from tests.llm.corpus import DOCUMENT_COLUMNS, documents


def corpus(spark):
    rng, texts, labels = random.Random(3), {}, []
    for i in range(400):
        good = i % 4 != 0
        word = (lambda: "".join(rng.choice(["an", "the", "ri", "so", "ma"]) for _ in range(3))) if good else (
            lambda: "".join(rng.choice("#$%&|01") for _ in range(6)))
        texts[i] = " ".join(word() for _ in range(rng.randrange(5, 80)))
        labels.append((i, int(good), 0))
    texts |= {900: None, 901: "", 902: "x"}
    labels += [(900, 1, 0), (5000, 1, 1), (902, None, 0)]
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = corpus(spark)
    scored = score_quality(docs.withColumn("score", F.lit("clash")), fit_quality(docs, labels))
    rows = scored.join(labels, "doc_id").where(held_out() & (F.col("doc_id") < 400)).collect()
    assert len(rows) > 60 and sum((r.score >= THRESHOLD) == (r.quality == 1) for r in rows) / len(rows) > 0.97
    assert scored.columns == [*docs.columns, "score"]
    assert scored.where("score between 0 and 1").count() == docs.count()


def test_no_labels_and_no_documents(spark):
    docs, labels = corpus(spark)
    model = fit_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}
    assert score_quality(spark.createDataFrame([], DOCUMENT_COLUMNS), model).count() == 0
