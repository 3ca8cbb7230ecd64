"""Loads from sheets and from a log with typing slips, and the dashboard page they lead to."""

import csv
import datetime as dt
import io

from tatami.plans.dashboard import dashboard_page
from tatami.plans.marts import refresh_marts
from tatami.plans.repair import load_repaired_log
from tatami.plans.sheet_load import load_sheet_exports
from tests.fixtures import LOG_ROWS, RAW_HEADER, catalogs, raw_log
from tests.test_pipelines import fact_rows, seeded_store, with_cell

SESSION = ["member_id", "date", "class_id"]


def sheet(rows):
    out = io.StringIO(newline="")
    csv.writer(out).writerows([RAW_HEADER[1:11], *[row[1:11] for row in rows]])
    return out.getvalue()


def test_newest_sheets_replace_their_members_facts_or_are_refused(spark, scratch):
    store = seeded_store(spark, scratch)
    day = [dt.datetime(2024, 1, k) for k in (1, 2)]
    wrong = with_cell(0, "Move #1", "arm lock", with_cell(1, "Date", "", LOG_ROWS)) + [LOG_ROWS[2]]
    wrong = with_cell(4, "Class", "", wrong)
    files = [(1, 8, day[0], "no sheet"), (2, 8, day[1], sheet(LOG_ROWS[:1])), (3, 8, day[1], sheet(LOG_ROWS[:3])),
             (4, 9, day[0], sheet(wrong)), (5, 10, day[0], "no sheet"), (6, 11, day[0], sheet([]))]
    exports = spark.createDataFrame(files, "file_id long, member_id long, exported_at timestamp, content string")
    out = {r[0]: tuple(r)[1:] for r in load_sheet_exports(exports, catalogs(spark), store).collect()}
    assert out == {
        8: (3, True, [], 3, 4, 3),
        9: (4, False, ["class: ", "date: ", "move: arm lock", "repeated: 2022-12-06 2"], 0, 0, 0),
        10: (5, False, ["unreadable"], 0, 0, 0),
        11: (6, True, [], 0, 0, 0)}
    assert [r[0] for r in fact_rows(store, "class_attendance", SESSION)] == [7] * 5 + [8] * 3
    ids = [r[0] for r in fact_rows(store, "moves_practiced", ["id"])]
    assert ids == list(range(1, 13))
    assert {r["file_id"] for r in store.read("refused_sheets").collect()} == {4, 5}
    # Member 7's sheet is now empty: their facts go, and a second run changes nothing.
    empty = spark.createDataFrame([(7, 7, day[1], sheet([]))], exports.schema)
    for _ in range(2):
        load_sheet_exports(empty, catalogs(spark), store)
        assert {r[0] for r in fact_rows(store, "class_attendance", SESSION)} == {8}


def test_slips_are_mended_and_doubtful_rows_set_aside(spark, scratch):
    store = seeded_store(spark, scratch)
    rows = with_cell(0, "Class", " morning  BASICS", LOG_ROWS)
    rows = with_cell(3, "Move #1", "l'escape", rows)
    rows = with_cell(0, "Position 2", "  ", rows)
    rows = with_cell(4, "Move #1", "Toe Lock", rows)
    later = with_cell(1, "exported_at", "2023-01-01 00:00:00", rows)[1]
    rows += [later, with_cell(0, "Notes", "another version", [later])[0], rows[2]]
    out = {(str(r["date"]), r["class_id"]): (r["notes"], r["moves"], r["positions"])
           for r in load_repaired_log(raw_log(spark, rows), catalogs(spark), store).collect()}
    assert out == {("2022-11-07", 1): ("first day", 2, 1), ("2022-12-06", 2): (None, 2, 2),
                   ("2023-01-04", 2): ("sore, tired", 2, 2)}
    aside = sorted(r["failed_checks"] for r in store.read("log_quarantine").collect())
    assert aside == ["conflicting_versions", "conflicting_versions", "unresolved_move"]
    assert fact_rows(store, "mended_names", ["kind", "typed", "mended"]) == [
        ("class", " morning  BASICS", "Morning Basics"), ("move", "l'escape", "L’Escape")]


def test_dashboard_page_shows_the_stored_marts(spark, scratch):
    store = seeded_store(spark, scratch)
    refresh_marts(store, catalogs(spark))
    page = {(r["section"], r["item"]): r["number"] if r["label"] is None else r["label"]
            for r in dashboard_page(store, " Overall ").collect()}
    assert page["kpi", "months_trained"] == 4 and page["kpi", "classes_attended"] == 5
    assert page["kpi", "class_hours"] == (75 + 60 + 60 + 60 + 75) / 60
    assert page["month", "2022-11"] == 2 and page["position", "Mount"] == 2
    assert page["updated", "attendance"] == "2025-01-05 17:00:00 UTC"
    assert page["headline", "position"] == "Guard, Mount were the most practiced positions overall"
    assert page["top_move", "Hip Sweep"] == page["move", "Hip Sweep"] == 2
    every = dashboard_page(store).collect()
    assert {r["view"] for r in every} == {"overall", "2022", "2023"}
    assert len({(r["view"], r["section"], r["item"]) for r in every}) == len(every)
    assert dashboard_page(store, "1999").isEmpty()
