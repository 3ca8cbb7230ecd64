"""Name-to-id resolution and dense fact ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatami.sources.tables import stored_rows

TIES = 1 << 12      # parts that equal rows can be spread over when they are numbered


def dimension_ids(catalog: DataFrame) -> DataFrame:
    """The (id, name) pairs of a catalog, the only columns name resolution needs."""
    return catalog.select("id", "name")


def resolve_names(df: DataFrame, name_col: str, catalog: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col``: the id of every catalog row whose name equals ``name_col`` exactly.

    A name listed under several ids gives one row per id (the join fans
    out); a name with no match, or null, keeps one row with a null id.
    """
    ids = catalog.select(F.col("name").alias("_name"), F.col("id").alias(id_col))
    return df.join(ids, df[name_col] == ids["_name"], "left").drop("_name")


def row_digest(df: DataFrame, columns: list[str] | None = None) -> Column:
    """SHA-256 of a row's values in ``columns`` (default: all), equal for equal rows, nulls included.

    Grouping on it tells versions of a row apart without moving long texts.
    """
    kinds = dict(df.dtypes)
    cells = [(F.unix_micros(c) if kinds[c] == "timestamp" else F.col(c)).alias(c) for c in columns or df.columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*cells)), 256))


def assign_dense_ids(df: DataFrame, order_cols: list[str], id_col: str = "id") -> DataFrame:
    """Number the rows 1..n without gaps in the order of ``order_cols``.

    The rows are range-partitioned and sorted on the order columns plus a
    random tie-breaker, so rows equal in every order column (which are
    interchangeable) still spread over partitions. The sorted rows are stored
    with their partition and their place in it, which fixes the order and
    makes the numbering survive lost executors. Each row's id is then the
    number of rows in the partitions before it plus its place in its own
    partition; only the per-partition counts (one number per partition)
    reach the driver.
    """
    ordered = df.withColumn("_tie", (F.rand(17) * TIES).cast("int")).orderBy(*order_cols, "_tie").drop("_tie")
    numbered = stored_rows(ordered.select("*", F.spark_partition_id().alias("_part"),
                                          F.monotonically_increasing_id().alias("_mono")))
    counts = dict(numbered.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]),
                          F.col("_part") + 1)
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (numbered.withColumn(id_col, offset + within + F.lit(1).cast("long"))
            .drop("_part", "_mono"))
