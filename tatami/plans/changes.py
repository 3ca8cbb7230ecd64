"""The weekly run for many members: reload whose log has news, and bring the marts up to date from what changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.functions.dates import month_key, year_key
from tatami.operators.metrics import attendance_metrics, skill_metrics
from tatami.plans.ingest import FACT_TABLES, Catalogs, replace_members
from tatami.plans.marts import MART_NAMES
from tatami.plans.repair import repaired_tables
from tatami.session import checkpoint_dir
from tatami.sources.store import TableStore
from tatami.sources.tables import stored_rows

# For each fact, the stored table of its row counts and what rows are counted by.
COUNTS = {"class_attendance": ("attendance_counts", ("year", "month", "class_id")),
          "moves_practiced": ("move_counts", ("year", "move_id")),
          "positions_practiced": ("position_counts", ("year", "position_id"))}


def due_members(raw_log: DataFrame, attendance: DataFrame) -> DataFrame:
    """Members with a log row exported after their last load, or without a known load."""
    news = raw_log.groupBy("member_id").agg(F.max("exported_at").alias("_news"))
    loads = attendance.groupBy("member_id").agg(F.max("created_at").alias("_loaded"))
    return news.join(loads, "member_id", "left").where("_loaded is null or _news > _loaded").select("member_id")


def count_rows(fact: DataFrame, keys: tuple[str, ...], sign: int = 1) -> DataFrame:
    """How many rows of ``fact`` there are by ``keys``, in ``times``."""
    dated = fact.withColumns({"year": year_key("date"), "month": month_key("date")})
    return dated.groupBy(*keys).agg((sign * F.count(F.lit(1))).alias("times"))


def marts_of_counts(counts: dict[str, DataFrame], catalogs: Catalogs) -> dict[str, DataFrame]:
    """The three marts from the row counts of the facts."""
    names = lambda catalog, skill: catalog.select(F.col("id").alias(f"{skill}_id"), F.col("name").alias(skill))
    classes = catalogs.classes.select(F.col("id").alias("class_id"), F.col("duration").alias("class_duration"))
    return {
        "class_attendance_metrics": attendance_metrics(counts["class_attendance"].join(classes, "class_id", "left"), times="times"),
        "move_metrics": skill_metrics(counts["moves_practiced"].join(names(catalogs.moves, "move"), "move_id", "left"), "move", times="times"),
        "position_metrics": skill_metrics(counts["positions_practiced"].join(names(catalogs.positions, "position"), "position_id", "left"),
                                          "position", times="times"),
    }


def changed_figures(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every mart row whose value differs, with both values; a missing row and a null value are equal."""
    sides = None
    for name, skill in zip(MART_NAMES, (None, "move", "position")):
        for marts, old in ((before, True), (after, False)):
            value = F.col("metric_value")
            side = marts[name].select(F.lit(name).alias("mart_name"), (F.col(skill) if skill else F.lit(None)).cast("string").alias("skill"),
                                      "metric_name", "aggregation_category", "aggregation_value",
                                      (value if old else F.lit(None)).cast("long").alias("old_value"),
                                      (F.lit(None) if old else value).cast("long").alias("new_value"))
            sides = side if sides is None else sides.unionByName(side)
    keys = sides.columns[:5]
    return sides.groupBy(*keys).agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")).where("not (old_value <=> new_value)")


def refresh_changed_members(raw_log: DataFrame, catalogs: Catalogs, store: TableStore, run_ts: dt.datetime | None = None) -> DataFrame:
    """Reload the members that are due, and return every dashboard figure that this changed.

    A due member's facts become what ``repaired_tables`` makes of their log
    rows, possibly nothing. Everyone else's rows stay as they are, and once the
    facts are stored in parts, so do the files of parts without due members.

    The marts are sums over row counts by period and catalog id, which are
    stored next to them. A run takes the counts of the rows it removes off and
    adds those of the new rows, so it reads no other facts. Only the first run,
    and one after another kind of load, counts all of them. Facts, counts, marts and quarantined log rows are
    published together; a run that stops changes nothing.
    """
    checkpoint_dir(store.spark)
    stored = store.snapshot()
    due = stored_rows(due_members(raw_log, stored.read("class_attendance")))
    new = repaired_tables(raw_log.join(due, "member_id", "left_semi"), catalogs, run_ts or dt.datetime.now(dt.timezone.utc))
    tables, parts = replace_members(stored, due, new)

    before, after = {}, {}
    for fact, (name, keys) in COUNTS.items():
        written = {table: stored.tables()[table].written for table in (name, fact) if table in stored.tables()}
        known = name in written and written[name] >= written[fact]
        before[fact] = (stored.read(name) if known else count_rows(stored.read(fact), keys)).checkpoint()
        gone = count_rows(stored.read(fact, parts).join(due, "member_id", "left_semi"), keys, -1)
        changes = before[fact].unionByName(gone).unionByName(count_rows(new[fact], keys))
        after[fact] = changes.groupBy(*keys).agg(F.sum("times").alias("times")).where("times <> 0").checkpoint()
        tables[name] = after[fact]
    aside = new["log_quarantine"]
    if "log_quarantine" in stored.tables():
        aside = stored.read("log_quarantine").join(due, "member_id", "left_anti").unionByName(aside, allowMissingColumns=True)
    marts = marts_of_counts(after, catalogs)
    store.replace(tables | marts | {"log_quarantine": aside}, by_member=FACT_TABLES, parts=parts)
    return changed_figures(marts_of_counts(before, catalogs), {name: store.read(name) for name in MART_NAMES})
