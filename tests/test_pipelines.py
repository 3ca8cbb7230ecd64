"""Loads and refreshes: all-or-nothing replacement, reruns and per-member loads."""

import datetime as dt

from pyspark.sql import functions as F

from tatami.operators.cleaning import clean_wide_log
from tatami.plans import ingest, marts
from tatami.plans.catalogs import seed_catalogs
from tatami.sources.store import TableStore
from tests.fixtures import LOG_ROWS, RAW_HEADER, catalogs, raw_log

RUN_TS = dt.datetime(2025, 1, 5, 17, 0, tzinfo=dt.timezone.utc)


def fact_rows(store, name, cols):
    return sorted(tuple(r) for r in store.read(name).select(*cols).collect())


def seeded_store(spark, scratch):
    """A store whose current facts are the golden log's facts."""
    store = TableStore(spark, f"{scratch}/store")
    clean = clean_wide_log(raw_log(spark))
    store.replace(ingest.build_facts(clean, catalogs(spark), RUN_TS))
    return store


def with_cell(row_index, column, value, rows=LOG_ROWS):
    rows = [list(r) for r in rows]
    rows[row_index][RAW_HEADER.index(column)] = value
    return [tuple(r) for r in rows]


def test_clean_log_replaces_facts_and_rerun_is_idempotent(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    checks = dict(ingest.ingest_training_log(raw_log(spark), catalogs(spark), store, RUN_TS).collect())
    assert set(checks.values()) == {0}
    first = {n: fact_rows(store, n, store.read(n).columns) for n in ingest.FACT_TABLES}
    assert len(first["moves_practiced"]) == 8
    assert {r[-1] for r in first["class_attendance"]} == {RUN_TS.replace(tzinfo=None)}
    ingest.ingest_training_log(raw_log(spark), catalogs(spark), store, RUN_TS)
    again = {n: fact_rows(store, n, store.read(n).columns) for n in ingest.FACT_TABLES}
    assert again == first


def test_failed_check_leaves_stored_tables(spark, scratch):
    store = seeded_store(spark, scratch)
    before = store.tables()
    bad = with_cell(0, "Move #1", "arm lock")
    checks = dict(ingest.ingest_training_log(raw_log(spark, bad), catalogs(spark), store).collect())
    assert checks["unresolved_move"] == 1
    assert store.tables() == before


def test_weekly_refresh_stops_at_failed_ingest(spark, scratch):
    store = seeded_store(spark, scratch)
    before = store.tables()
    bad = with_cell(1, "Class", "")
    out = dict(marts.weekly_refresh(raw_log(spark, bad), catalogs(spark), store).collect())
    assert out == {"ingest": "failed", "marts": "skipped"}
    assert store.tables() == before
    out = dict(marts.weekly_refresh(raw_log(spark), catalogs(spark), store).collect())
    assert out == {"ingest": "loaded", "marts": "rebuilt"}
    assert store.read("class_attendance_metrics").count() == 17
    assert store.read("move_metrics").count() == 11


def test_refresh_marts_counts(spark, scratch):
    store = seeded_store(spark, scratch)
    counts = dict(marts.refresh_marts(store, catalogs(spark)).collect())
    assert counts == {"class_attendance_metrics": 17, "move_metrics": 11, "position_metrics": 7}
    assert not any(name.endswith("_joined") for name in store.tables())


def test_members_load_or_fail_on_their_own(spark, scratch):
    store = seeded_store(spark, scratch)
    old_b = [tuple("8" if i == 0 else v for i, v in enumerate(r)) for r in LOG_ROWS[:2]]
    # Member 8's stored facts come from an earlier load of two clean rows.
    ingest.ingest_by_member(raw_log(spark, old_b), catalogs(spark), store, RUN_TS)
    stored_b = fact_rows(store, "class_attendance", ["member_id", "date", "class_id"])
    assert sum(1 for r in stored_b if r[0] == 8) == 2
    # Now member 7 sends a changed sheet and member 8 a sheet with a typo.
    new_a = LOG_ROWS[:3]
    new_b = with_cell(0, "Move #2", "collar choke", old_b) + [old_b[1]]
    out = {r["member_id"]: (r["loaded"], r["problems"])
           for r in ingest.ingest_by_member(raw_log(spark, new_a + new_b), catalogs(spark), store, RUN_TS).collect()}
    assert out == {7: (True, 0), 8: (False, 3)}
    att = fact_rows(store, "class_attendance", ["member_id", "date", "class_id"])
    assert sum(1 for r in att if r[0] == 7) == 3
    assert [r for r in att if r[0] == 8] == [r for r in stored_b if r[0] == 8]
    ids = [r[0] for r in store.read("moves_practiced").select("id").collect()]
    assert len(ids) == len(set(ids))
    quarantine = store.read("log_quarantine").collect()
    assert {r["member_id"] for r in quarantine} == {8} and len(quarantine) == 3
    assert any("unresolved_move" in r["failed_checks"] for r in quarantine)


def test_seed_catalogs_keeps_bad_catalog_out(spark, scratch):
    cats = catalogs(spark)
    moves = cats.moves.unionByName(spark.createDataFrame([(1, "Sweep", "Other")], "id int, type string, name string"))
    store = TableStore(spark, f"{scratch}/store")
    report = {r["catalog_name"]: r for r in
              seed_catalogs({"class": cats.classes, "move": moves, "position": cats.positions}, store).collect()}
    assert report["move"]["duplicate_ids"] == 1 and report["move"]["duplicate_names"] == 1
    assert report["class"]["missing_values"] == 0
    assert set(store.tables()) == {"class_catalog", "position_catalog"}
    assert dict(store.read("class_catalog").dtypes)["duration"] == "int"


def test_merge_keeps_latest_export_and_drops_copies(spark):
    newer = tuple("2022-11-09 10:00:00" if i == len(RAW_HEADER) - 1 else ("late notes" if i == 3 else v)
                  for i, v in enumerate(LOG_ROWS[0]))
    rows = LOG_ROWS + [LOG_ROWS[1], newer]
    merged = ingest.merge_log_exports(raw_log(spark, rows))
    assert merged.count() == 5
    assert merged.where(F.col("notes") == "late notes").count() == 1
