"""The weekly run for changed members against full rebuilds."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tatami.plans import jobs
from tatami.plans.changes import changed_figures, due_members, refresh_changed_members
from tatami.plans.marts import MART_NAMES, build_marts
from tatami.sources.store import TableStore
from tests.conftest import data_dir


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_changed_members_are_reloaded_and_marts_follow(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    t = jobs.Tables(spark, root)
    store, catalogs = TableStore(spark, f"{scratch}/store", seed_root=root), t.catalogs()
    due = {r.member_id for r in due_members(t.training_log, t.class_attendance).collect()}
    old = build_marts(store, catalogs)
    changed = refresh_changed_members(t.training_log, catalogs, store)
    full = build_marts(store, catalogs)
    assert due and all(rows(store.read(name)) == rows(full[name].select(store.read(name).columns)) for name in MART_NAMES)
    assert rows(changed) == rows(changed_figures(old, full)) != []
    for fact in ("class_attendance", "moves_practiced", "positions_practiced"):
        others = ~F.col("member_id").isin(due)
        assert rows(store.read(fact).where(others)) == rows(getattr(t, fact).where(others))
    ids = store.read("moves_practiced").select("id")
    assert ids.count() == ids.distinct().count() and store.read("log_quarantine").where("failed_checks is null").isEmpty()

    # The same log again has no news, and one member's new row touches only their part.
    assert refresh_changed_members(t.training_log, catalogs, store).isEmpty()
    before, someone = store.tables()["class_attendance"].folders, min(due)
    late = t.training_log.where((F.col("member_id") == someone) & (F.length("date") == 10)).orderBy("date", "class").limit(1)
    late = late.withColumns({"date": F.lit("2019-02-03"), "exported_at": F.lit(dt.datetime(2099, 1, 1)), "notes": F.lit("made up for the test")})
    figures = refresh_changed_members(t.training_log.unionByName(late), catalogs, store)
    after = store.tables()["class_attendance"].folders
    assert sum(before.get(p) != f for p, f in after.items()) == 1 and len(before) > 2
    assert figures.where("aggregation_value = '2019-02' and metric_name = 'num_classes_attended'").count() == 1
