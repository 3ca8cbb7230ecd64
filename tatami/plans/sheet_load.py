"""The weekly load from members' own sheets: each newest sheet replaces its member's facts or is refused."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.functions.dates import parse_sheet_date
from tatami.plans.ingest import FACT_TABLES, Catalogs, build_facts, replace_members, resolve_class_ids, unresolved_log_names
from tatami.plans.marts import refresh_marts
from tatami.session import checkpoint_dir
from tatami.sources.sheets import parse_sheets
from tatami.sources.store import TableStore


def newest_exports(exports: DataFrame) -> DataFrame:
    """Each member's latest export; of several at one time, the one with the greatest file id."""
    newest = exports.groupBy("member_id").agg(F.max(F.struct("exported_at", "file_id")).alias("_newest"))
    return exports.join(newest.select("_newest.file_id"), "file_id", "left_semi")


def sheet_problems(sheets: DataFrame, catalogs: Catalogs) -> DataFrame:
    """What is wrong with each member's parsed sheet, as sorted texts; members without problems have no row."""
    readable = sheets.where(F.col("problem").isNull())
    dates = readable.withColumn("_date", parse_sheet_date("date"))
    sessions = (resolve_class_ids(dates, catalogs.classes).where("_date is not null and class_id is not null")
                .groupBy("member_id", "_date", "class_id").count().where("count > 1"))
    names = unresolved_log_names(readable, catalogs, by=("member_id",))
    found = [
        sheets.where(F.col("problem").isNotNull()).select("member_id", F.lit("unreadable").alias("problem")),
        dates.where(F.col("_date").isNull()).select("member_id", F.concat(F.lit("date: "), F.coalesce("date", F.lit("")))),
        names.select("member_id", F.concat("kind", F.lit(": "), F.coalesce("name", F.lit("")))),
        sessions.select("member_id", F.concat_ws(" ", F.lit("repeated:"), "_date", "class_id")),
    ]
    every = found[0].union(found[1]).union(found[2]).union(found[3])
    return every.groupBy("member_id").agg(F.sort_array(F.collect_set("problem")).alias("problems"))


def load_sheet_exports(exports: DataFrame, catalogs: Catalogs, store: TableStore,
                       run_ts: dt.datetime | None = None) -> DataFrame:
    """Load each member's newest sheet, or refuse it and name every value that is wrong.

    A loaded sheet replaces all stored facts of its member, also when it has
    no rows; everyone else's stay as they are. The facts and the refused
    sheets are published together, then the marts are rebuilt. A run that
    stops in between reaches the same state when started again.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    checkpoint_dir(exports.sparkSession)
    stored, newest = store.snapshot(), newest_exports(exports)
    sheets = parse_sheets(newest).checkpoint()
    outcomes = (newest.select("member_id", "file_id").join(sheet_problems(sheets, catalogs), "member_id", "left")
                .withColumn("problems", F.coalesce("problems", F.array().cast("array<string>")))
                .withColumn("loaded", F.size("problems") == 0).checkpoint())
    loaded = outcomes.where("loaded").select("member_id")
    tables, parts = replace_members(stored, loaded, build_facts(sheets.join(loaded, "member_id", "left_semi"), catalogs, run_ts))
    refused = outcomes.where("not loaded").select("file_id", "problems")
    store.replace(tables | {"refused_sheets": exports.join(refused, "file_id")}, by_member=FACT_TABLES, parts=parts)
    refresh_marts(store, catalogs)

    now = store.snapshot()
    for name, table in (("classes", "class_attendance"), ("moves", "moves_practiced"), ("positions", "positions_practiced")):
        rows = now.read(table).join(loaded, "member_id", "left_semi").groupBy("member_id").agg(F.count(F.lit(1)).alias(name))
        outcomes = outcomes.join(rows, "member_id", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return outcomes.select("member_id", "file_id", "loaded", "problems", "classes", "moves", "positions")
