"""From the raw wide log to the three fact tables.

The log is cleaned (headers, blank cells), its dates parsed and its names
resolved against the catalogs; the load checks run before anything is
written, and the facts are replaced together or not at all.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatami.functions.dates import parse_sheet_date
from tatami.functions.text import present_text
from tatami.operators.cleaning import clean_wide_log, rename_headers
from tatami.operators.keys import assign_dense_ids, resolve_names, row_digest
from tatami.operators.quality import count_repeated_keys
from tatami.operators.reshape import unpivot_slots
from tatami.schemas import LOG_VERSION_COLUMNS, MOVE_SLOTS, POSITION_SLOTS
from tatami.sources.store import TableStore, part_of
from tatami.sources.tables import stored_rows

FACT_TABLES = ("class_attendance", "moves_practiced", "positions_practiced")
CHECK_NAMES = ("bad_date", "unresolved_class", "unresolved_move", "unresolved_position",
               "repeated_session")


@dataclass(frozen=True)
class Catalogs:
    """The three catalogs a load resolves names against."""
    classes: DataFrame
    moves: DataFrame
    positions: DataFrame


@dataclass(frozen=True)
class SkillSpec:
    """Where one kind of skill lives in the log and the facts."""
    slots: tuple[str, ...]
    skill: str
    skill_id: str
    table: str


MOVES = SkillSpec(tuple(MOVE_SLOTS), "move", "move_id", "moves_practiced")
POSITIONS = SkillSpec(tuple(POSITION_SLOTS), "position", "position_id", "positions_practiced")


def _catalog_of(catalogs: Catalogs, spec: SkillSpec) -> DataFrame:
    return catalogs.moves if spec is MOVES else catalogs.positions


# -- steps ----------------------------------------------------------------
def parse_log_dates(raw_log: DataFrame) -> DataFrame:
    """Each log row's date text as typed and its calendar date (null when unparseable)."""
    return rename_headers(raw_log).select("member_id", "exported_at", F.col("date").alias("date_text"),
                            parse_sheet_date("date").alias("date"))


def unpivot_skill(clean_log: DataFrame, spec: SkillSpec) -> DataFrame:
    """One row per filled slot of ``spec``."""
    return unpivot_slots(clean_log, list(spec.slots), spec.skill)


def resolve_class_ids(clean_log: DataFrame, class_catalog: DataFrame) -> DataFrame:
    return resolve_names(clean_log, "class", class_catalog, "class_id")


def normalize_log(clean_log: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """The cleaned log with the class id of each row's class name (null when unknown).

    A class name held by two catalog rows gives the log row once per id.
    """
    return resolve_class_ids(clean_log, class_catalog).select(
        "member_id", "date", "class", "class_id", "notes", *POSITION_SLOTS, *MOVE_SLOTS, "exported_at")


def resolve_skill_ids(clean_log: DataFrame, catalog: DataFrame, spec: SkillSpec) -> DataFrame:
    return resolve_names(unpivot_skill(clean_log, spec), spec.skill, catalog, spec.skill_id)


def build_class_attendance(clean_log: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """One attendance row per log row with a real date and a resolved class."""
    resolved = resolve_class_ids(clean_log, class_catalog)
    dated = resolved.withColumn("_date", parse_sheet_date("date"))
    return (dated.where(F.col("_date").isNotNull() & F.col("class_id").isNotNull())
            .select("member_id", F.col("_date").alias("date"), F.col("class_id").cast("int"), "notes"))


def practiced_rows(clean_log: DataFrame, catalogs: Catalogs, spec: SkillSpec) -> DataFrame:
    """Practiced skills with a real date and resolved names, before they are numbered."""
    skills = resolve_skill_ids(clean_log, _catalog_of(catalogs, spec), spec)
    both = resolve_names(skills, "class", catalogs.classes, "class_id")
    dated = both.withColumn("_date", parse_sheet_date("date"))
    return (dated.where(F.col("_date").isNotNull() & F.col("class_id").isNotNull()
                        & F.col(spec.skill_id).isNotNull())
            .select("slot", "member_id", F.col("_date").alias("date"),
                    F.col("class_id").cast("int"), F.col(spec.skill_id).cast("int")))


def number_practiced(rows: DataFrame, spec: SkillSpec) -> DataFrame:
    """Practiced-skill rows with dense ids, ordered by slot, member, date, class and skill."""
    numbered = assign_dense_ids(rows, ["slot", "member_id", "date", "class_id", spec.skill_id])
    return numbered.select("id", "member_id", "date", "class_id", spec.skill_id)


def build_practiced(clean_log: DataFrame, catalogs: Catalogs, spec: SkillSpec) -> DataFrame:
    """The practiced-skills fact of ``spec``, numbered."""
    return number_practiced(practiced_rows(clean_log, catalogs, spec), spec)


def preview_reload(clean_log: DataFrame, catalogs: Catalogs, stored: dict[str, DataFrame]) -> DataFrame:
    """Per fact table and member: rows that a full reload would keep, add and remove.

    ``stored`` maps each fact table to its rows. Rows are equal when all
    columns but id and audit stamps agree; repeats count. Nothing is written.
    """
    built = {"class_attendance": build_class_attendance(clean_log, catalogs.classes)}
    built |= {spec.table: practiced_rows(clean_log, catalogs, spec).drop("slot") for spec in (MOVES, POSITIONS)}
    sides = None
    for table, new in built.items():
        for df, is_new in ((new, 1), (stored[table].select(new.columns), 0)):
            side = df.select(F.lit(table).alias("table_name"), "member_id", row_digest(df).alias("_row"),
                             F.lit(is_new).alias("_new"))
            sides = side if sides is None else sides.unionByName(side)
    counts = (sides.groupBy("table_name", "member_id", "_row")
              .agg(F.sum("_new").alias("_built"), F.sum(1 - F.col("_new")).alias("_stored"))
              .withColumn("_both", F.least("_built", "_stored")))
    return (counts.groupBy("table_name", "member_id")
            .agg(F.sum("_both").alias("kept"), F.sum(F.col("_built") - F.col("_both")).alias("added"),
                 F.sum(F.col("_stored") - F.col("_both")).alias("removed")))


def with_audit(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Stamp every row with one run time as created_at and updated_at."""
    ts = F.lit(run_ts).cast("timestamp")
    return df.withColumns({"created_at": ts, "updated_at": ts})


# -- checks ---------------------------------------------------------------
def unresolved_log_names(clean_log: DataFrame, catalogs: Catalogs, by: tuple[str, ...] = ()) -> DataFrame:
    """Every class, move and position value of the log (per ``by``) that matches no catalog name.

    One pass over the log: the class and the seven slots become (kind,
    name) rows (a blank class is kept as null, empty slots are dropped),
    are counted with map-side partial aggregation, and one broadcast
    anti-join against the catalog names, tagged by kind, keeps the misses.
    """
    cells = [F.struct(F.lit("class").alias("kind"), F.col("class").alias("name"))]
    cells += [F.struct(F.lit("move").alias("kind"), F.col(c).alias("name")) for c in MOVES.slots]
    cells += [F.struct(F.lit("position").alias("kind"), F.col(c).alias("name")) for c in POSITIONS.slots]
    values = (clean_log.select(*by, F.inline(F.array(*cells)))
              .where((F.col("kind") == "class") | F.col("name").isNotNull()))
    counted = values.groupBy(*by, "kind", "name").agg(F.count(F.lit(1)).alias("rows"))
    known = (catalogs.classes.select(F.lit("class").alias("_kind"), F.col("name").alias("_name"))
             .unionByName(catalogs.moves.select(F.lit("move").alias("_kind"), F.col("name").alias("_name")))
             .unionByName(catalogs.positions.select(F.lit("position").alias("_kind"), F.col("name").alias("_name")))
             .distinct())
    cond = (counted["kind"] == known["_kind"]) & (counted["name"] == known["_name"])
    return counted.join(known, cond, "left_anti").select(*by, "kind", "name", "rows")


def load_checks(clean_log: DataFrame, catalogs: Catalogs) -> DataFrame:
    """The five load checks as (check_name, violations), always five rows."""
    resolved = resolve_class_ids(clean_log, catalogs.classes).withColumn("_date", parse_sheet_date("date"))
    # Rows whose class got no id are counted on the unresolved names, which
    # are pre-aggregated; bad dates come from one pass over the log.
    bad_date = clean_log.agg(F.count_if(parse_sheet_date("date").isNull()).alias("violations"))
    unresolved = unresolved_log_names(clean_log, catalogs)
    per_kind = unresolved.groupBy("kind").agg(F.sum("rows").alias("violations"))
    kinds = clean_log.sparkSession.createDataFrame(
        [("class", "unresolved_class"), ("move", "unresolved_move"), ("position", "unresolved_position")],
        "kind string, check_name string")
    names = (F.broadcast(kinds).join(per_kind, "kind", "left")
             .select("check_name", F.coalesce("violations", F.lit(0)).alias("violations")))
    repeated = count_repeated_keys(resolved.select("member_id", F.col("_date").alias("date"), "class_id"),
                                   ["member_id", "date", "class_id"])
    return (bad_date.select(F.lit("bad_date").alias("check_name"), "violations")
            .unionByName(names)
            .unionByName(repeated.select(F.lit("repeated_session").alias("check_name"), "violations"))
            .select("check_name", F.col("violations").cast("long")))


def _checks_frame(spark, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(name, int(counts.get(name, 0))) for name in CHECK_NAMES],
                                 "check_name string, violations bigint")


# -- jobs -----------------------------------------------------------------
def build_facts(clean_log: DataFrame, catalogs: Catalogs, run_ts: dt.datetime) -> dict[str, DataFrame]:
    return {
        "class_attendance": with_audit(build_class_attendance(clean_log, catalogs.classes), run_ts),
        "moves_practiced": with_audit(build_practiced(clean_log, catalogs, MOVES), run_ts),
        "positions_practiced": with_audit(build_practiced(clean_log, catalogs, POSITIONS), run_ts),
    }


def ingest_training_log(raw_log: DataFrame, catalogs: Catalogs, store: TableStore,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Full reload: check the whole log, then replace the three facts only if it is clean.

    Every check runs before any write. The facts are written into new folders
    and published together, so readers see all old or all new facts, and a
    failed check or an interrupted run leaves the stored tables as they were.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    clean = clean_wide_log(raw_log)
    counts = dict(load_checks(clean, catalogs).collect())
    if all(v == 0 for v in counts.values()):
        store.replace(build_facts(clean, catalogs, run_ts))
    return _checks_frame(raw_log.sparkSession, counts)


def member_problems(clean_log: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Per member and log row key, the rows involved in any load violation.

    A row is bad on its own when its date does not parse, its class or a
    filled slot matches no catalog name. Rows sharing a (member, date,
    class) key with another row all count when the key is a real session
    (a valid date and a resolved class). Class ids follow from class names
    one to one, so keying on the class text is the same as keying on the
    resolved id. Name checks are broadcast joins on distinct catalog names,
    which add a flag without fanning rows out.
    """
    def known(names: DataFrame, alias: str) -> DataFrame:
        return names.select(F.col("name").alias(alias)).distinct()

    flagged = clean_log.withColumn("_date", parse_sheet_date("date"))
    classes = known(catalogs.classes, "_cname")
    flagged = (flagged.join(classes, flagged["class"] == classes["_cname"], "left")
               .withColumn("_class_ok", F.col("_cname").isNotNull()).drop("_cname"))
    slot_bad = {}
    for spec in (MOVES, POSITIONS):
        names = known(_catalog_of(catalogs, spec), "_sname")
        for slot in spec.slots:
            alias = f"_{slot}_name"
            flagged = (flagged.join(names.withColumnRenamed("_sname", alias),
                                    flagged[slot] == F.col(alias), "left"))
            bad = F.col(slot).isNotNull() & F.col(alias).isNull()
            slot_bad[spec.skill] = slot_bad.get(spec.skill, F.lit(False)) | bad
    return flagged.select(
        "member_id", "_date", "class", "_class_ok",
        F.col("_date").isNull().alias("bad_date"), (~F.col("_class_ok")).alias("unresolved_class"),
        slot_bad[MOVES.skill].alias("unresolved_move"), slot_bad[POSITIONS.skill].alias("unresolved_position"),
        *[c for c in clean_log.columns if c not in ("member_id", "class")])


def _session_keys(flags: DataFrame) -> DataFrame:
    """Log rows (``_n``) and those bad on their own (``_bad``) by member, date and class."""
    bad = F.col("bad_date") | F.col("unresolved_class") | F.col("unresolved_move") | F.col("unresolved_position")
    return (flags.groupBy("member_id", "_date", "class", "_class_ok")
            .agg(F.count(F.lit(1)).alias("_n"), F.count_if(bad).alias("_bad")))


def _is_repeated() -> Column:
    return F.col("_date").isNotNull() & F.col("_class_ok") & (F.col("_n") > 1)


def _member_outcomes(per_key: DataFrame) -> DataFrame:
    involved = F.when(_is_repeated(), F.col("_n")).otherwise(F.col("_bad"))
    per_member = per_key.groupBy("member_id").agg(F.sum(involved).alias("problems"))
    return per_member.select("member_id", (F.col("problems") == 0).alias("loaded"),
                             F.col("problems").cast("long"))


def _quarantine(flags: DataFrame, per_key: DataFrame, failed: DataFrame) -> DataFrame:
    """The log rows of ``failed`` members with their checks; only the keys that repeat are joined to them."""
    keys = stored_rows(per_key.where(_is_repeated()).select("member_id", "_date", "class", F.lit(True).alias("_repeated")))
    joined = flags.join(failed, "member_id", "left_semi").join(keys, ["member_id", "_date", "class"], "left")
    failing = F.concat_ws(",", F.when(F.col("bad_date"), F.lit("bad_date")),
                          F.when(F.col("unresolved_class"), F.lit("unresolved_class")),
                          F.when(F.col("unresolved_move"), F.lit("unresolved_move")),
                          F.when(F.col("unresolved_position"), F.lit("unresolved_position")),
                          F.when(F.col("_repeated"), F.lit("repeated_session")))
    return joined.select("member_id", "date", "class", "notes", *POSITION_SLOTS, *MOVE_SLOTS,
                         "exported_at", F.nullif(failing, F.lit("")).alias("failed_checks"))


def replace_members(stored: TableStore, loaded: DataFrame, built: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], list[int] | None]:
    """The facts with the rows of ``loaded`` members replaced by the built ones, and the store's parts that this touches.

    Only rows in the touched parts are read and returned. None stands for all,
    as long as the facts aren't stored in parts yet. New practiced ids continue
    after the largest stored id, so ids stay unique.
    """
    known = stored.tables()
    in_parts = all(name in known and known[name].in_parts for name in FACT_TABLES)
    parts = [row[0] for row in loaded.select(part_of()).distinct().collect()] if in_parts else None
    tables = {}
    for name in FACT_TABLES:
        columns, fresh = stored.read(name).columns, built[name]
        if name != "class_attendance":
            top = stored.read(name).agg(F.max("id")).first()[0] or 0
            fresh = fresh.withColumn("id", F.col("id") + F.lit(int(top)).cast("long"))
        kept = stored.read(name, parts).join(loaded, "member_id", "left_anti")
        tables[name] = kept.unionByName(fresh, allowMissingColumns=True).select(*columns)
    return tables, parts


def ingest_by_member(raw_log: DataFrame, catalogs: Catalogs, store: TableStore,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Per-member reload: members with a clean sheet are replaced, the others keep their facts.

    Outcomes come from two grouped aggregations (per key, then per member),
    so no member's rows are ever gathered in one place. Only the parts of the
    facts that loaded members are in are written anew. Failed members' log rows go to a quarantine table with the
    checks they fail. Everything is published together, so a rerun or a
    restart reaches the same state.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    clean = clean_wide_log(raw_log)
    stored = store.snapshot()
    flags = member_problems(clean, catalogs)
    per_key = stored_rows(_session_keys(flags))
    outcomes = stored_rows(_member_outcomes(per_key))
    loaded = outcomes.where("loaded").select("member_id")
    failed = outcomes.where(~F.col("loaded")).select("member_id")
    loaded_log = clean.join(loaded, "member_id", "left_semi")
    built = build_facts(loaded_log, catalogs, run_ts)
    tables, parts = replace_members(stored, loaded, built)
    tables["log_quarantine"] = _quarantine(flags, per_key, failed)
    store.replace(tables, by_member=FACT_TABLES, parts=parts)
    return outcomes


def merge_log_exports(raw_log: DataFrame) -> DataFrame:
    """One current version per logged class: the latest export of each raw key.

    The key is (member_id, date text, class text), nulls being values of
    their own. The latest export times are found on the key columns alone; a
    semi-join keeps the rows that have them, and exact repeats are dropped
    where the join left them, so rows with their notes are shuffled once.
    """
    log = rename_headers(raw_log)
    # Stand-ins that are never null make plain join keys.
    keyed = log.withColumns({f"_{k}": present_text(k) for k in ("member_id", "date", "class")})
    key = ["_member_id", "_date", "_class"]
    latest = keyed.groupBy(*key).agg(F.max("exported_at").alias("exported_at"))
    return keyed.join(latest, [*key, "exported_at"], "left_semi").dropDuplicates().select(*log.columns)


def log_repeated_sessions(clean_log: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """Sessions logged more than once by a member on one day, with their distinct versions."""
    digested = clean_log.withColumn("_version", row_digest(clean_log, LOG_VERSION_COLUMNS))
    valid = (resolve_class_ids(digested, class_catalog)
             .select("member_id", parse_sheet_date("date").alias("date"), F.col("class_id").cast("int"), "_version")
             .where("date is not null and class_id is not null"))
    key = ["member_id", "date", "class_id"]
    versions = valid.groupBy(*key, "_version").agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("rows") > 1)
