"""Loading a log with typing slips: clear slips are mended, doubtful rows set aside, the rest stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tatami.functions.dates import parse_sheet_date
from tatami.operators.cleaning import clean_wide_log
from tatami.operators.keys import resolve_names, row_digest
from tatami.operators.quality import SESSION_KEY
from tatami.operators.reshape import unpivot_slots
from tatami.plans.ingest import FACT_TABLES, MOVES, POSITIONS, Catalogs, number_practiced, resolve_class_ids, with_audit
from tatami.plans.marts import refresh_marts
from tatami.schemas import MOVE_SLOTS, POSITION_SLOTS
from tatami.sources.store import TableStore
from tatami.sources.tables import stored_rows

SLOTS = [*POSITION_SLOTS, *MOVE_SLOTS]
KINDS = {"class": "class"} | dict.fromkeys(POSITION_SLOTS, "position") | dict.fromkeys(MOVE_SLOTS, "move")


def folded(name: str | Column) -> Column:
    """A name without the differences that typing makes: case, curly apostrophes, long dashes and extra spaces."""
    return F.trim(F.regexp_replace(F.translate(F.lower(name), "’–", "'-"), " +", " "))


def name_fixes(log: DataFrame, catalogs: Catalogs) -> DataFrame:
    """(kind, name, mended) for each distinct class, position and move name of ``log`` that can be read as a catalog name.

    A name that the catalog holds stays. Another becomes the one catalog name
    that is equal once both are folded; if there is none or several, it has no row.
    """
    cells = [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("name")) for c, kind in KINDS.items()]
    typed = log.select(F.inline(F.array(*cells))).distinct().withColumn("_folded", folded("name"))
    known = None
    for kind, catalog in (("class", catalogs.classes), ("position", catalogs.positions), ("move", catalogs.moves)):
        names = catalog.groupBy(folded("name").alias("_folded")).agg(F.collect_set("name").alias("_names")).withColumn("kind", F.lit(kind))
        known = names if known is None else known.unionByName(names)
    mended = (F.when(F.array_contains("_names", F.col("name")), F.col("name"))
              .when(F.size("_names") == 1, F.element_at("_names", 1)))
    return typed.join(known, ["kind", "_folded"]).select("kind", "name", mended.alias("mended")).where("mended is not null")


def mend_names(clean_log: DataFrame, catalogs: Catalogs) -> DataFrame:
    """The log with catalog names in its class and slots, null where a name can't be mended, and the typed ones in ``typed``."""
    log = clean_log.withColumns({c: F.when(F.trim(c) != "", F.col(c)) for c in SLOTS})
    fixes = stored_rows(name_fixes(log, catalogs))
    log = log.withColumn("typed", F.struct("class", *SLOTS))
    for column, kind in KINDS.items():
        fix = fixes.where(F.col("kind") == kind).select(F.col("name").alias("_name"), F.col("mended").alias("_mended"))
        log = log.join(fix, F.col(column) == F.col("_name"), "left").withColumn(column, F.col("_mended")).drop("_name", "_mended")
    return log


def _failed_checks() -> Column:
    """The checks that a mended log row fails, joined by commas; null if none."""
    def unresolved(slots: list[str]) -> Column:
        return F.exists(F.array(*[F.col(f"typed.{c}").isNotNull() & F.col(c).isNull() for c in slots]), lambda x: x)
    checks = {"bad_date": parse_sheet_date("date").isNull(), "unresolved_class": F.col("class").isNull(),
              "unresolved_move": unresolved(list(MOVE_SLOTS)), "unresolved_position": unresolved(list(POSITION_SLOTS))}
    return F.nullif(F.concat_ws(",", *[F.when(failed, F.lit(name)) for name, failed in checks.items()]), F.lit(""))


def _mended_names(log: DataFrame) -> DataFrame:
    """Each mended name beside the typed one, with the number of cells."""
    cells = [F.struct(F.lit(kind).alias("kind"), F.col(f"typed.{c}").alias("typed"), F.col(c).alias("mended"))
             for c, kind in KINDS.items()]
    return (log.select(F.inline(F.array(*cells))).where("typed != mended")
            .groupBy("kind", "typed", "mended").agg(F.count(F.lit(1)).alias("cells")))


def current_sessions(log: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """The latest version of each session, or all of them where they differ in notes or skills, which ``conflict`` tells.

    The log is shuffled once, by session; all else happens where its rows then are.
    """
    sessions = (resolve_class_ids(log, class_catalog)
                .withColumns({"date_text": F.col("date"), "date": parse_sheet_date("date"),
                              "class_id": F.col("class_id").cast("int")})
                .dropna(subset=SESSION_KEY))
    same = Window.partitionBy(*SESSION_KEY)
    latest = sessions.withColumn("_latest", F.max("exported_at").over(same)).where("exported_at = _latest")
    latest = latest.withColumn("_version", row_digest(latest, ["notes", *SLOTS]))
    latest = latest.withColumns({"conflict": F.min("_version").over(same) != F.max("_version").over(same),
                                 "_row": F.row_number().over(same.orderBy("_version"))})
    return latest.where("conflict or _row = 1").drop("_latest", "_version", "_row")


def repaired_tables(raw_log: DataFrame, catalogs: Catalogs, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """The three facts of all sessions that are clear once the log's names are mended.

    Rows with a bad date or a name that stays unresolved are in
    ``log_quarantine`` with the checks they fail, and so are the latest rows of
    a session that contradict each other. ``mended_names`` tells what was mended.
    """
    log = stored_rows(mend_names(clean_wide_log(raw_log), catalogs).withColumn("failed_checks", _failed_checks()))
    current = stored_rows(current_sessions(log.where("failed_checks is null"), catalogs.classes))
    sessions = current.where("not conflict")

    as_typed = ["notes", "typed.*", "exported_at"]
    doubtful = log.where("failed_checks is not null").select(
        "member_id", "date", F.lit(None).cast("int").alias("class_id"), *as_typed, "failed_checks")
    contradicting = current.where("conflict").select(
        "member_id", F.col("date_text").alias("date"), "class_id", *as_typed, F.lit("conflicting_versions").alias("failed_checks"))
    tables = {"class_attendance": sessions.select(*SESSION_KEY, "notes"),
              "log_quarantine": doubtful.unionByName(contradicting), "mended_names": _mended_names(log)}
    for spec, catalog in ((MOVES, catalogs.moves), (POSITIONS, catalogs.positions)):
        skills = unpivot_slots(sessions, list(spec.slots), spec.skill, tuple(SESSION_KEY))
        ids = resolve_names(skills, spec.skill, catalog, spec.skill_id)
        tables[spec.table] = number_practiced(ids.withColumn(spec.skill_id, F.col(spec.skill_id).cast("int")), spec)
    return {name: with_audit(rows, run_ts) if name in FACT_TABLES else rows for name, rows in tables.items()}


def load_repaired_log(raw_log: DataFrame, catalogs: Catalogs, store: TableStore,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """Replace the facts by what ``repaired_tables`` makes of the log, then rebuild the marts; one row per stored session."""
    store.replace(repaired_tables(raw_log, catalogs, run_ts or dt.datetime.now(dt.timezone.utc)))
    refresh_marts(store, catalogs)

    now = store.snapshot()
    out = now.read("class_attendance").select(*SESSION_KEY, "notes")
    for name, table in (("moves", MOVES.table), ("positions", POSITIONS.table)):
        rows = now.read(table).groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias(name))
        out = out.join(rows, SESSION_KEY, "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return out
