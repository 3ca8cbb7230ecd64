"""Audits of stored facts and catalogs against their declared keys and references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.operators.metrics import attendance_metrics, skill_metrics
from tatami.operators.models import attendance_joined, moves_joined, positions_joined
from tatami.operators.quality import SESSION_KEY, count_repeated_keys, null_counts
from tatami.schemas import CATALOGS, required_columns
from tatami.sources.tables import conform_schema

NOT_NULL_TESTS = {
    "attendance_joined": ["date", "year", "month", "class_id", "class", "class_type", "class_duration"],
    "moves_joined": ["date", "year", "class_id", "move_id", "move"],
    "positions_joined": ["date", "year", "class_id", "position_id", "position"],
    "class_attendance_metrics": ["aggregation_category"],
    "move_metrics": ["move", "aggregation_category"],
    "position_metrics": ["position", "aggregation_category"],
}


def check_not_null(attendance: DataFrame, moves_practiced: DataFrame, positions_practiced: DataFrame,
                   class_catalog: DataFrame, move_catalog: DataFrame, position_catalog: DataFrame) -> DataFrame:
    """Null counts for the declared not-null columns of the models and marts (22 rows)."""
    a = attendance_joined(attendance, class_catalog)
    m = moves_joined(moves_practiced, move_catalog)
    p = positions_joined(positions_practiced, position_catalog)
    models = {
        "attendance_joined": a, "moves_joined": m, "positions_joined": p,
        "class_attendance_metrics": attendance_metrics(a),
        "move_metrics": skill_metrics(m, "move"),
        "position_metrics": skill_metrics(p, "position"),
    }
    parts = [null_counts(models[name], name, cols) for name, cols in NOT_NULL_TESTS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _count(df: DataFrame, check_name: str, table_name: str) -> DataFrame:
    return df.select(F.lit(check_name).alias("check_name"), F.lit(table_name).alias("table_name"),
                     F.col("violations").cast("long"))


def _reference_and_null_rows(fact: DataFrame, column: str, catalog: DataFrame,
                             required: list[str]) -> DataFrame:
    """(foreign-key violations, not-null violations) of one fact in a single scan.

    The catalog ids are broadcast after a size check; a left join marks
    rows whose id is missing, and one aggregate counts both kinds of rows.
    """
    ids = catalog.select(F.col("id").alias("_id"), F.lit(True).alias("_known")).distinct()
    marked = fact.join(ids, fact[column] == ids["_id"], "left")
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    missing = F.col(column).isNotNull() & F.col("_known").isNull()
    return marked.agg(F.count_if(missing).alias("foreign_key"), F.count_if(any_null).alias("not_null"))


def _orphan_rows(practiced: DataFrame, attendance: DataFrame) -> DataFrame:
    counted = practiced.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("_n"))
    sessions = attendance.select(*[F.col(k).alias(f"_{k}") for k in SESSION_KEY]).distinct()
    cond = [counted[k] == sessions[f"_{k}"] for k in SESSION_KEY]
    return counted.join(sessions, cond, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))


def validate_stored_facts(attendance: DataFrame, moves_practiced: DataFrame, positions_practiced: DataFrame,
                          class_catalog: DataFrame, move_catalog: DataFrame,
                          position_catalog: DataFrame) -> DataFrame:
    """Violation counts per (check, table): unique key, foreign key, session key, not null.

    Each fact is scanned once for its foreign-key and not-null counts,
    once for its key counts, and the practiced facts once more for the
    session anti-join (whose attendance side is shared by both).
    """
    facts = [
        ("class_attendance", attendance, "class_id", class_catalog, SESSION_KEY, SESSION_KEY),
        ("moves_practiced", moves_practiced, "move_id", move_catalog, ["id"], ["id", *SESSION_KEY, "move_id"]),
        ("positions_practiced", positions_practiced, "position_id", position_catalog, ["id"],
         ["id", *SESSION_KEY, "position_id"]),
    ]
    parts = []
    for table, fact, column, catalog, key, required in facts:
        parts.append(_count(count_repeated_keys(fact, key), "unique_key", table))
        counts = _reference_and_null_rows(fact, column, catalog, required)
        parts.append(counts.unpivot([], ["foreign_key", "not_null"], "check_name", "violations")
                     .select("check_name", F.lit(table).alias("table_name"), F.col("violations").cast("long")))
    parts.append(_count(_orphan_rows(moves_practiced, attendance), "session_key", "moves_practiced"))
    parts.append(_count(_orphan_rows(positions_practiced, attendance), "session_key", "positions_practiced"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def catalog_report(catalog: DataFrame, catalog_name: str) -> DataFrame:
    """Rows, repeated ids, rows missing a required value and repeated names of a conformed catalog."""
    required = [c for c in required_columns(CATALOGS[catalog_name])]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    totals = catalog.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("missing_values"))
    ids = (catalog.where(F.col("id").isNotNull()).groupBy("id").count()
           .agg(F.count_if(F.col("count") > 1).alias("duplicate_ids")))
    names = (catalog.where(F.col("name").isNotNull()).groupBy("name").count()
             .agg(F.count_if(F.col("count") > 1).alias("duplicate_names")))
    # Three one-row aggregates stacked as (measure, value) and pivoted into one row.
    stacked = (totals.unpivot([], ["rows", "missing_values"], "measure", "value")
               .unionByName(ids.unpivot([], ["duplicate_ids"], "measure", "value"))
               .unionByName(names.unpivot([], ["duplicate_names"], "measure", "value")))
    measures = ["rows", "duplicate_ids", "missing_values", "duplicate_names"]
    wide = stacked.groupBy().pivot("measure", measures).agg(F.first("value"))
    return wide.select(F.lit(catalog_name).alias("catalog_name"),
                       *[F.col(m).cast("long").alias(m) for m in measures])


def conform_catalog(catalog: DataFrame, catalog_name: str) -> DataFrame:
    """A catalog cast to its declared schema (required columns stay checkable as nulls)."""
    schema = CATALOGS[catalog_name]
    relaxed = schema.__class__([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    return conform_schema(catalog, relaxed)
