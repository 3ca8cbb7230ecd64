"""Comparing members of large groups in bounded tasks, and components of the links found."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiles(rows: DataFrame, group: list[str], member: str, size: int) -> DataFrame:
    """``rows`` dealt out so that every two members of a group meet in a tile of about ``size`` rows a side.

    A group is cut into parts by a hash of ``member``, and each two parts make
    a tile: ``low`` and ``high`` number them, ``part`` is a row's own. Groups of
    one row have none.
    """
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / size)
    dealt = rows.join(counts, group).withColumn("part", F.pmod(F.xxhash64(F.col(member), F.lit("part")), parts).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
    return dealt.withColumns({"low": F.least("part", "_other"), "high": F.greatest("part", "_other")}).drop("_n", "_other")


def spanning_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` members, the first member that the pairs (left, right) connect it with."""
    label = np.arange(n)
    while len(left):
        least = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if np.array_equal(label, before):
            break
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """(key, root) for every key in ``links`` (a long, b long); the root is the smallest key reachable.

    Each round hangs every key's neighbours on its smallest neighbour, first
    those above it and then those below, so paths shorten by halves. Rounds are
    checkpointed. Only a count and a checksum of the links reach the driver.
    """
    state, links = None, links.select("a", "b").where("a <> b")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        above = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        hung = above.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s"))
        links = hung.select("s.*").where("a <> b").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("key"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("key"), F.col("b").alias("root")).distinct())


def smallest_ids(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (key long, first_id) as (key, component_id), the smallest ``first_id`` that ``links`` between keys reach."""
    rooted = classes.join(connected_components(links), "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(least, "root").select("key", "component_id")
