"""Data-quality checks. Each returns the violations as a DataFrame.

Checks pre-aggregate before they join: a fact is first reduced to one row
per key (with map-side partial counts), so a key that holds a large share of
the rows never lands in one task, and anti-joins compare unique keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.operators.keys import row_digest


def null_counts(model: DataFrame, model_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with the number of null values; one pass over ``model``."""
    counts = model.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column_name", "null_rows")
    return long.select(F.lit(model_name).alias("model_name"), "column_name",
                       F.col("null_rows").cast("long").alias("null_rows"))


def repeated_keys(df: DataFrame, key: Sequence[str], compared: Sequence[str],
                  rows_name: str = "rows", distinct_name: str = "distinct_rows") -> DataFrame:
    """Keys held by two or more rows, with how many distinct rows share each.

    Distinct rows are compared over ``compared`` with nulls equal to each
    other, by digest, so long texts are not shuffled. Two grouped
    aggregations, both with partial map-side counts.
    """
    key = list(key)
    versions = df.groupBy(*key, row_digest(df, list(compared)).alias("_version")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*key).agg(F.sum("_n").alias(rows_name),
                                         F.count(F.lit(1)).alias(distinct_name))
    return per_key.where(F.col(rows_name) > 1)


def missing_references(facts: Sequence[tuple[str, DataFrame, Sequence[tuple[str, DataFrame]]]]) -> DataFrame:
    """Missing ids of several fact columns, each fact scanned once.

    ``facts`` holds (table name, fact, [(column, catalog), ...]). Every
    fact's id columns become tagged (table, column, id) rows in one pass,
    are counted with partial aggregation, and one broadcast anti-join
    against the catalog ids, tagged by (table, column), keeps the misses.
    """
    used, known = None, None
    for table, fact, columns in facts:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("missing_id"))
                          for c, _ in columns])
        rows = (fact.select(F.inline(cells)).where(F.col("missing_id").isNotNull())
                .select(F.lit(table).alias("table_name"), "column_name", "missing_id"))
        used = rows if used is None else used.unionByName(rows)
        for c, catalog in columns:
            ids = catalog.select(F.lit(table).alias("_table"), F.lit(c).alias("_column"),
                                 F.col("id").cast("int").alias("_id"))
            known = ids if known is None else known.unionByName(ids)
    counted = used.groupBy("table_name", "column_name", "missing_id").agg(F.count(F.lit(1)).alias("rows"))
    known = known.distinct()
    cond = ((counted["table_name"] == known["_table"]) & (counted["column_name"] == known["_column"])
            & (counted["missing_id"] == known["_id"]))
    return counted.join(known, cond, "left_anti")


SESSION_KEY = ["member_id", "date", "class_id"]


def orphan_sessions(practiced: DataFrame, attendance: DataFrame, table_name: str,
                    key: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Session keys of ``practiced`` with no attendance row, with row counts.

    Both sides are reduced to unique keys before the anti-join, so the join
    is shuffled on keys that each appear once per side. Null key parts never
    match.
    """
    key = list(key)
    counted = practiced.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    sessions = attendance.select(*[F.col(k).alias(f"_{k}") for k in key]).distinct()
    cond = [counted[k] == sessions[f"_{k}"] for k in key]
    missing = counted.join(sessions, cond, "left_anti")
    return missing.select(F.lit(table_name).alias("table_name"), *key, "rows")


def duplicate_names(catalog: DataFrame, catalog_name: str) -> DataFrame:
    """Names held by two or more catalog rows, with their ids ascending."""
    grouped = catalog.groupBy("name").agg(F.count(F.lit(1)).alias("_n"),
                                          F.sort_array(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("_n") > 1).select(F.lit(catalog_name).alias("catalog_name"), "name", "ids")


def count_repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Number of distinct non-null keys held by more than one row, as one row."""
    key = list(key)
    present = df
    for k in key:
        present = present.where(F.col(k).isNotNull())
    per_key = present.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).alias("violations"))
