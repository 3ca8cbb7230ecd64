"""The five-row log end to end: facts, marts and reports."""

import pytest
from pyspark.sql import functions as F

from tatami.operators import reports
from tatami.operators.cleaning import clean_wide_log, normalize_headers
from tatami.operators.metrics import attendance_metrics, skill_metrics
from tatami.operators.models import attendance_joined, moves_joined, positions_joined
from tatami.plans import ingest
from tests.fixtures import catalogs, raw_log


@pytest.fixture(scope="module")
def facts(spark):
    cats = catalogs(spark)
    clean = clean_wide_log(raw_log(spark))
    att = ingest.build_class_attendance(clean, cats.classes).withColumn("updated_at", F.current_timestamp())
    moves = ingest.build_practiced(clean, cats, ingest.MOVES)
    positions = ingest.build_practiced(clean, cats, ingest.POSITIONS)
    return cats, clean, att, moves, positions


@pytest.fixture(scope="module")
def marts(facts):
    cats, _, att, moves, positions = facts
    return (attendance_metrics(attendance_joined(att, cats.classes)),
            skill_metrics(moves_joined(moves, cats.moves), "move"),
            skill_metrics(positions_joined(positions, cats.positions), "position"))


def test_headers_clean_to_load_names(spark):
    rows = {r["raw_name"]: r["clean_name"] for r in normalize_headers(raw_log(spark)).collect()}
    assert rows["Move #1"] == "move1" and rows["Position 2"] == "position2" and rows["member_id"] == "member_id"


def test_blank_cells_become_null_and_week_is_dropped(facts):
    _, clean, *_ = facts
    assert "week" not in clean.columns
    first = clean.orderBy("exported_at", "class").first()
    assert first["position2"] is None and first["notes"] == "first day"


def test_attendance_fact(facts):
    _, _, att, _, _ = facts
    rows = att.orderBy("date", "class_id").collect()
    assert [r["class_id"] for r in rows] == [1, 3, 2, 2, 1]
    assert sum(r["notes"] is None for r in rows) == 3


def test_practiced_facts_have_dense_ids_in_slot_order(facts):
    _, _, _, moves, positions = facts
    assert [r["move_id"] for r in moves.orderBy("id").collect()] == [1, 3, 6, 4, 5, 2, 3, 1]
    assert [r["id"] for r in moves.orderBy("id").collect()] == list(range(1, 9))
    assert [r["position_id"] for r in positions.orderBy("id").collect()] == [1, 2, 2, 3, 1]


def test_attendance_mart(marts):
    mart = {(r[0], r[1], r[2]): r[3] for r in marts[0].collect()}
    assert len(mart) == 17
    assert mart[("num_classes_attended", "month", "2022-11")] == 2
    assert mart[("num_class_minutes", "month", "2022-11")] == 135
    assert mart[("num_months_trained", "year", "2022")] == 2
    assert mart[("num_class_minutes", "year", "2023")] == 135
    assert mart[("num_classes_attended", "overall", "overall")] == 5
    assert mart[("num_class_minutes", "overall", "overall")] == 330
    assert mart[("num_months_trained", "overall", "overall")] == 4
    assert ("num_months_trained", "month", "2022-11") not in mart


def test_skill_marts(marts):
    moves = {(r["move"], r["aggregation_value"]): r["metric_value"] for r in marts[1].collect()}
    positions = {(r["position"], r["aggregation_value"]): r["metric_value"] for r in marts[2].collect()}
    assert len(moves) == 11 and len(positions) == 7
    assert moves[("Foot Lock", "2023")] == 2 and moves[("Foot Lock", "overall")] == 2
    assert moves[("Hip Sweep", "2022")] == 2 and ("Hip Sweep", "2023") not in moves
    assert positions[("Guard", "overall")] == 2 and ("Turtle", "overall") not in positions


@pytest.mark.parametrize("view, months, classes, hours", [
    ("Overall", "4 months", 5, 5.5), ("2022", "2 months", 3, 3.25), ("2023", "2 months", 2, 2.25)])
def test_kpis_per_view(marts, view, months, classes, hours):
    kpi = {r["view"]: r for r in reports.kpi_summary(marts[0]).collect()}
    row = kpi["overall" if view == "Overall" else view]
    assert (row["months_trained"], row["classes_attended"], row["class_hours"]) == (months, classes, hours)
    assert reports.metric_value(marts[0], "num_classes_attended", view).first()[0] == classes


def test_leaders_and_headlines(marts):
    counts = reports.skill_counts(marts[1], marts[2])
    ranked = reports.rank_skills(counts)
    leaders = reports.most_practiced(ranked)
    by_view = {}
    for r in leaders.collect():
        by_view.setdefault((r["skill_type"], r["view"]), set()).add(r["skill"])
    assert by_view[("move", "overall")] == {"Arm Lock", "Foot Lock", "Hip Sweep"}
    assert by_view[("position", "overall")] == {"Guard", "Mount"}
    assert by_view[("move", "2022")] == {"Hip Sweep"}
    assert by_view[("position", "2023")] == {"Mount", "Standing"}
    overall_moves = ranked.where("skill_type = 'move' and view = 'overall'")
    assert sorted(r["rank"] for r in overall_moves.collect()) == [1, 1, 1, 4, 4]
    assert reports.top_skills(overall_moves, 4).count() == 3
    assert reports.top_skills(overall_moves, 5).count() == 5
    assert reports.top_skills(overall_moves, None).count() == 5
    headlines = {(r[0], r[1]): r[2] for r in reports.leader_headline(leaders).collect()}
    assert headlines[("move", "2022")] == "Hip Sweep was the most practiced move in 2022"
    assert headlines[("position", "overall")] == "Guard, Mount were the most practiced positions overall"


def test_monthly_series(marts):
    series = reports.classes_per_month(marts[0], "2022").orderBy("month").collect()
    assert [(r["year"], r["month"], r["num_classes"]) for r in series] == [("2022", "11", 2), ("2022", "12", 1)]
    assert series[0]["month_name"] == "Nov"
    assert reports.classes_per_month(marts[0], "OVERALL").count() == 4


def test_views_without_data_are_empty(marts):
    assert reports.metric_value(marts[0], "num_classes_attended", "2021").count() == 0
    # Text that is not a whole year selects the overall figures.
    assert reports.metric_value(marts[0], "num_months_trained", "2022-11").first()[0] == 4
    assert reports.metric_value(marts[0], "num_classes_attended", " 2023 ").first()[0] == 2
    assert reports.classes_per_month(marts[0], "2021").count() == 0


def test_last_updated_label(facts):
    _, _, att, _, _ = facts
    row = reports.last_updated(att).first()
    assert row["label"].endswith(" UTC") and len(row["label"]) == len("2025-01-05 17:00:00 UTC")


def test_empty_facts_give_empty_marts(spark, facts):
    cats, _, att, moves, _ = facts
    empty = att.limit(0)
    assert attendance_metrics(attendance_joined(empty, cats.classes)).count() == 0
    assert skill_metrics(moves_joined(moves.limit(0), cats.moves), "move").count() == 0
    assert reports.kpi_summary(attendance_metrics(attendance_joined(empty, cats.classes))).count() == 0
    row = reports.last_updated(empty).collect()
    assert len(row) == 1 and row[0]["last_updated"] is None and row[0]["label"] is None


def test_headers_of_the_stored_log_match_a_direct_reading(spark):
    import os
    import re

    import pyarrow.parquet as pq

    from tatami.plans import jobs
    from tests.conftest import data_dir
    root = os.path.join(data_dir(), "sf0.01")
    names = pq.read_schema(os.path.join(root, "training_log.parquet")).names
    expected = sorted((i, n, re.sub(r"\W+", "", n.lower())) for i, n in enumerate(names, start=1))
    assert sorted(tuple(r) for r in jobs.normalize_headers_job(spark, root).collect()) == expected
