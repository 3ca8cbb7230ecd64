"""Name fixes, reload previews, recommended moves and dropout risk on small rows, and held-out risk."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tatami.operators import advice
from tatami.operators.cleaning import clean_wide_log
from tatami.plans import ingest
from tatami.sources.tables import read_table
from tests.conftest import data_dir
from tests.fixtures import catalogs, raw_log


def test_nearest_names_with_ties(spark):
    names = [("move", "Arm Lock"), ("move", "Arm Rock"), ("move", "L’Escape"), ("class", "Arm Sock"), ("move", "Arm Lock")]
    typed = [("move", "arm lock ", 3), ("move", "Arm Sock", 1), ("move", "L'Escape", 2), ("move", "  ", 5), ("move", None, 5),
             ("position", "Guard", 1)]
    fixes = advice.suggest_name_fixes(spark.createDataFrame(typed, "kind string, name string, rows long"),
                                      spark.createDataFrame(names, "kind string, name string"))
    assert sorted(map(tuple, fixes.collect())) == [
        ("move", "Arm Sock", "Arm Lock", 1, 1), ("move", "Arm Sock", "Arm Rock", 1, 1),
        ("move", "L'Escape", "L’Escape", 1, 2), ("move", "arm lock ", "Arm Lock", 1, 3)]


def test_preview_counts_repeats_and_ignores_ids(spark):
    clean, cats = clean_wide_log(raw_log(spark)), catalogs(spark)
    attendance = ingest.build_class_attendance(clean, cats.classes)
    first = attendance.where("notes = 'first day'")
    moves = ingest.practiced_rows(clean, cats, ingest.MOVES).drop("slot").withColumn("id", F.lit(9))
    stored = {"class_attendance": first.unionByName(first), "moves_practiced": moves,
              "positions_practiced": ingest.practiced_rows(clean, cats, ingest.POSITIONS).where("false")}
    preview = {r["table_name"]: tuple(r)[2:] for r in ingest.preview_reload(clean, cats, stored).collect()}
    # Foot Lock has two ids, so eight filled or doubled move slots give eight rows.
    assert preview == {"class_attendance": (1, 4, 1), "moves_practiced": (8, 0, 0), "positions_practiced": (0, 5, 0)}


def test_recommended_moves_by_hand(spark):
    uses = [(1, 1), (1, 1), (1, 3), (2, 1), (2, 3), (2, 4), (3, 1), (3, 5), (4, 99)]
    got = advice.recommend_moves(spark.createDataFrame(uses, "member_id long, move_id int"), catalogs(spark).moves)
    arm_foot, hip_foot, arm_hip = 2 / math.sqrt(3 * 2), 1 / math.sqrt(2 * 2), 2 / math.sqrt(3 * 2)
    # Ids 4 and 5 are both Foot Lock; member 4 knows no move of the catalog.
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, "Foot Lock", round(arm_foot + hip_foot, 6)), (3, 1, "Hip Sweep", round(arm_hip + hip_foot, 6))]


def test_risk_beats_the_overall_share_and_reads_no_later_date(spark):
    attendance = read_table(spark, os.path.join(data_dir(), "sf0.1"), "class_attendance").select("member_id", "date")
    as_of = attendance.agg(F.date_sub(F.max("date"), 60)).first()[0]
    risk = {r["member_id"]: r["risk"] for r in advice.dropout_risk(attendance).collect()}
    cut = advice.dropout_risk(attendance.where(F.col("date") <= F.lit(as_of)), as_of)
    assert {r["member_id"]: r["risk"] for r in cut.collect()} == risk
    later = attendance.where((F.col("date") > F.lit(as_of)) & (F.col("date") <= F.lit(as_of + dt.timedelta(days=60))))
    went_on = {r["member_id"] for r in later.distinct().collect()}
    happened = {m: float(m not in went_on) for m in risk}
    share = sum(happened.values()) / len(happened)
    error = sum((risk[m] - h) ** 2 for m, h in happened.items())
    assert len(risk) > 100 and error < 0.95 * sum((share - h) ** 2 for h in happened.values())


def test_risk_without_history(spark):
    rows = spark.createDataFrame([(1, dt.date(2023, 1, 1))], "member_id long, date date")
    assert [tuple(r) for r in advice.dropout_risk(rows, dt.date(2023, 1, 5)).collect()] == [(1, dt.date(2023, 1, 1), 0.5)]
    assert advice.dropout_risk(rows.where("false")).count() == 0
