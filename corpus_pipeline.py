"""From a raw corpus to packed training sequences.

Each stage is a function of (spark, docs, folder of tables) and works on what
the stage before kept. Results are written as Parquet in the shared folder and
read again, so a lost executor costs only the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.llm.mixing import labelled_domains, mix_to_targets
from tatami.llm.near_copies import link_near_copies
from tatami.llm.packing import packed_documents
from tatami.llm.passages import remove_repeated_passages
from tatami.llm.quality import THRESHOLD, fit_quality, score_quality
from tatami.llm.tokens import tokenizer_path
from tatami.session import checkpoint_dir
from tatami.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them when there are no labels to learn from."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    if not len(model.labels):
        return docs
    return score_quality(docs, model).where(F.col("score") >= THRESHOLD).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near copies, by id; those without an id come last.

    Ids may be null or repeated, so rows are told apart by a key of their own.
    """
    keyed = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    linked = link_near_copies(keyed, id_col="_row").join(keyed.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    first = linked.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return keyed.join(first, "_row", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages that an earlier document holds; texts that lose all their words go."""
    kept = remove_repeated_passages(docs).where("n_words = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the target shares of good, poor and toxic text ask for."""
    mixed = mix_to_targets(docs, labelled_domains(read_table(spark, root, "labels"))).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("domain mixing", mix_domains),
    ("sequence packing", pack_for_training),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents in ``root``; returns the last stage's result."""
    folder, docs = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}", read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
