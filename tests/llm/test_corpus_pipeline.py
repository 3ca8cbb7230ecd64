"""Pipeline stages on rows without ids and on repeated rows."""

import random

import corpus_pipeline
from tests.llm.corpus import documents, words


def test_near_copies_without_ids_and_with_repeated_ids(spark):
    rng = random.Random(12)
    a, b, c, d = (" ".join(words(rng, 80)) for _ in range(4))
    docs = documents(spark, [(None, a), (None, b), (None, b + " end"), (9, c + " end"), (3, c), (3, c), (3, d), (None, d), (4, None), (4, "")])
    got = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    kept_b = [x for x in got if x[0] is None and x[1] != a]
    assert len(kept_b) == 1 and kept_b[0][1] in (b, b + " end")
    assert sorted(set(got) - set(kept_b), key=str) == sorted([(None, a), (3, c), (3, d), (4, None), (4, "")], key=str) and len(got) == 6


def test_all_documents_stay_without_labels(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = documents(spark, {1: "some text", 2: None})
    assert corpus_pipeline.keep_good_text(spark, docs, scratch).count() == 2
