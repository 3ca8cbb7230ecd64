"""One change to the five-row log per case, each caught by the right check."""

import pytest
from pyspark.sql import functions as F

from tatami.operators.cleaning import clean_wide_log
from tatami.operators.quality import missing_references, orphan_sessions
from tatami.plans import ingest
from tests.fixtures import LOG_ROWS, RAW_HEADER, catalogs, raw_log


def checks(spark, rows):
    clean = clean_wide_log(raw_log(spark, rows))
    return dict(ingest.load_checks(clean, catalogs(spark)).collect())


def unresolved(spark, rows):
    clean = clean_wide_log(raw_log(spark, rows))
    return {(r["kind"], r["name"]): r["rows"] for r in ingest.unresolved_log_names(clean, catalogs(spark)).collect()}


def with_cell(row_index, column, value):
    rows = [list(r) for r in LOG_ROWS]
    rows[row_index][RAW_HEADER.index(column)] = value
    return [tuple(r) for r in rows]


def test_clean_log_passes_every_check(spark):
    assert set(checks(spark, LOG_ROWS).values()) == {0}


@pytest.mark.parametrize("name", ["arm lock", "L'Escape", " ", "Arm Lock "])
def test_misspelled_move_is_reported(spark, name):
    found = unresolved(spark, with_cell(0, "Move #1", name))
    assert found == {("move", name): 1}
    assert checks(spark, with_cell(0, "Move #1", name))["unresolved_move"] == 1


def test_blank_class_is_reported_as_null(spark):
    found = unresolved(spark, with_cell(1, "Class", ""))
    assert found == {("class", None): 1}


def test_repeated_session_with_other_date_spelling(spark):
    rows = LOG_ROWS + [tuple("11/7/2022" if i == 1 else v for i, v in enumerate(LOG_ROWS[0]))]
    assert checks(spark, rows)["repeated_session"] == 1
    clean = clean_wide_log(raw_log(spark, rows))
    repeated = ingest.log_repeated_sessions(clean, catalogs(spark).classes).collect()
    assert [(str(r["date"]), r["class_id"], r["rows"], r["versions"]) for r in repeated] == [("2022-11-07", 1, 2, 2)]


@pytest.mark.parametrize("text", ["", "2023-02-30", "31/12/2022", "TBD", " 2023-03-04"])
def test_bad_dates_are_counted(spark, text):
    assert checks(spark, with_cell(4, "Date", text))["bad_date"] == 1


def test_missing_column_is_named(spark):
    header = [h for h in RAW_HEADER if h != "Move #4"]
    rows = [tuple(v for h, v in zip(RAW_HEADER, r) if h != "Move #4") for r in LOG_ROWS]
    with pytest.raises(ValueError, match="move4"):
        clean_wide_log(raw_log(spark, rows, header))


def test_header_clash_names_both(spark):
    header = RAW_HEADER[:-1] + ["Move 1"]
    with pytest.raises(ValueError, match="Move #1.*Move 1|Move 1.*Move #1"):
        clean_wide_log(raw_log(spark, LOG_ROWS, header))


def test_unknown_move_id_and_orphan_session(spark):
    cats = catalogs(spark)
    moves = spark.createDataFrame([(1, 7, "2022-11-07", 1, 99), (2, 7, "2022-11-08", 1, 1)],
                                  "id long, member_id long, date string, class_id int, move_id int") \
        .withColumn("date", F.to_date("date"))
    att = spark.createDataFrame([(7, "2022-11-07", 1)], "member_id long, date string, class_id int") \
        .withColumn("date", F.to_date("date"))
    missing = missing_references([("moves_practiced", moves, [("move_id", cats.moves)])]).collect()
    assert [(r["missing_id"], r["rows"]) for r in missing] == [(99, 1)]
    orphans = orphan_sessions(moves, att, "moves_practiced").collect()
    assert [(str(r["date"]), r["rows"]) for r in orphans] == [("2022-11-08", 1)]


def test_twelve_distinct_counts_below_ten_keep_nine(spark):
    from tatami.operators.reports import rank_skills, top_skills
    counts = spark.createDataFrame([("move", "overall", f"m{i}", 100 - i) for i in range(12)],
                                   "skill_type string, view string, skill string, num_times_practiced long")
    assert top_skills(rank_skills(counts), 10).count() == 9


def test_duplicate_names_fan_out(spark):
    clean = clean_wide_log(raw_log(spark))
    resolved = ingest.resolve_skill_ids(clean, catalogs(spark).moves, ingest.MOVES)
    assert sorted(r["move_id"] for r in resolved.where("move = 'Foot Lock'").collect()) == [4, 5]


def test_single_column_check_agrees_with_the_log_check(spark):
    import os

    from tatami.plans import jobs
    from tests.conftest import data_dir
    t = jobs.Tables(spark, os.path.join(data_dir(), "sf0.01"))
    clean = t.clean_log()
    known = {r["name"] for r in t.class_catalog.collect()}
    single = {(r["class"], r["count"]) for r in clean.groupBy("class").count().collect() if r["class"] not in known}
    fused = {(r["name"], r["rows"]) for r in ingest.unresolved_log_names(clean, t.catalogs())
             .where("kind = 'class'").collect()}
    # The sample log has blank classes, which must be reported as null.
    assert single == fused and any(name is None for name, _ in single)
