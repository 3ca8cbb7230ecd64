"""Catalog entries listed under several ids, merged for good."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.operators.quality import SESSION_KEY
from tatami.plans.marts import move_metrics, position_metrics
from tatami.session import checkpoint_dir
from tatami.sources.store import TableStore

SKILLS = (("move", "move_catalog", "moves_practiced", ["name", "type"], move_metrics),
          ("position", "position_catalog", "positions_practiced", ["name"], position_metrics))


def repeated_entries(catalog: DataFrame, key: list[str]) -> DataFrame:
    """(name, kept_id, dropped_ids) for entries with several ids; the smallest stays."""
    entries = catalog.groupBy(*key).agg(F.array_sort(F.collect_set("id")).alias("ids")).where("size(ids) > 1")
    return entries.select("name", F.element_at("ids", 1).alias("kept_id"), F.slice("ids", F.lit(2), F.size("ids") - 1).alias("dropped_ids"))


def merge_practiced(practiced: DataFrame, entries: DataFrame, skill_id: str) -> tuple[DataFrame, DataFrame]:
    """Practiced rows with one id for each entry, and (kept_id, rows_before, rows_after).

    A lookup by name had stored a use once for each of the entry's ids. So in
    each session the rows of the id with most rows stay, and the others go.
    """
    ids = entries.select("kept_id", F.explode(F.concat(F.array("kept_id"), "dropped_ids")).alias(skill_id))
    uses = practiced.join(ids, skill_id).groupBy(*SESSION_KEY, "kept_id", skill_id).agg(F.count(F.lit(1)).alias("_n"))
    most = F.min(F.struct((-F.col("_n")).alias("n"), skill_id))
    best = uses.groupBy(*SESSION_KEY, "kept_id").agg(F.sum("_n").alias("_all"), most.alias("_best")).checkpoint()
    counts = best.groupBy("kept_id").agg(F.sum("_all").alias("rows_before"), F.sum(-F.col("_best.n")).alias("rows_after"))
    stay = best.select(*SESSION_KEY, f"_best.{skill_id}", "kept_id")
    merged = practiced.join(stay, [*SESSION_KEY, skill_id]).withColumn(skill_id, F.col("kept_id"))
    others = practiced.join(ids, skill_id, "left_anti")
    return others.unionByName(merged.select(*practiced.columns)), counts


def merge_duplicate_skills(store: TableStore) -> DataFrame:
    """Give every move and position one id, in the catalogs and in the practiced facts, and rebuild their marts.

    All tables are replaced together. Returns one row per entry that had
    several ids; a second run finds none.
    """
    checkpoint_dir(store.spark)
    stored, tables, report = store.snapshot(), {}, None
    for skill, catalog_name, fact_name, key, metrics in SKILLS:
        catalog, fact = stored.read(catalog_name), stored.read(fact_name)
        entries = repeated_entries(catalog, key).checkpoint()
        practiced, counts = merge_practiced(fact, entries, f"{skill}_id")
        dropped = entries.select(F.explode("dropped_ids").alias("id"))
        tables[catalog_name] = catalog.join(dropped, "id", "left_anti").select(*catalog.columns)
        tables[fact_name] = practiced
        tables[f"{skill}_metrics"] = metrics(practiced, tables[catalog_name])
        zero = F.lit(0).cast("long")
        found = entries.join(counts, "kept_id", "left").select(
            F.lit(skill).alias("skill_type"), "name", "kept_id", "dropped_ids",
            F.coalesce("rows_before", zero).alias("rows_before"), F.coalesce("rows_after", zero).alias("rows_after"))
        report = found if report is None else report.unionByName(found)
    store.replace(tables, by_member=tuple(fact for _, _, fact, _, _ in SKILLS))
    return report
