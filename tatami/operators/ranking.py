"""Competition ranks ("1, 1, 1, 4") that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def small_group_rank(df: DataFrame, partition_by: Sequence[str], value: str,
                     rank_col: str = "rank") -> DataFrame:
    """``rank()`` by ``value`` descending within each partition.

    For partitions bounded by a catalog (skills of a view, classes of a
    year), where a window holding one partition per task is cheap.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.desc(value))
    return df.withColumn(rank_col, F.rank().over(w).cast("long"))


def histogram_rank(df: DataFrame, partition_by: Sequence[str], value: str,
                   rank_col: str = "rank") -> DataFrame:
    """Rank = 1 + number of rows of the partition with a strictly greater ``value``.

    For partitions of unbounded size (all members of a year). Instead of a
    window over every row of a partition, the ranks are computed on the
    histogram of distinct values per partition (its size is bounded by the
    value domain, not by the row count) and joined back on (partition,
    value). Adaptive execution measures the histogram after its shuffle and
    broadcasts it when it is small; otherwise a value shared by many rows is
    split by the skew-join handling.
    """
    keys = list(partition_by)
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    above = (Window.partitionBy(*keys).orderBy(F.desc(value))
             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(*keys, value, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1)
                        .cast("long").alias(rank_col))
    return df.join(ranks, [*keys, value], "inner")
