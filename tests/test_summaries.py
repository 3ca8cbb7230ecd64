"""Learning orders, members in spans, merged catalogs, forecasts and name fixes against plain counts."""

import datetime as dt
import os
from itertools import permutations

from pyspark.sql import functions as F

from tatami.operators import advice, series, sketches
from tatami.plans import jobs
from tatami.plans.ingest import parse_log_dates
from tatami.plans.marts import move_metrics
from tatami.plans.merges import merge_duplicate_skills
from tatami.sources.store import TableStore
from tests.conftest import data_dir

DAY = [dt.date(2024, 1, k) for k in range(1, 10)]


def test_learning_orders_equal_a_plain_count(spark):
    names = {1: "a", 2: "b", 3: "c", 4: "d", 5: "a"}
    uses = [(m, DAY[k + m * k % 4], k) for m in range(40) for k in range(1, 6) if (m + k) % 4]
    uses += uses[:9] + [(1, DAY[0], 77), (99, DAY[0], 77)]
    learned = {}
    for member, day, move in uses:
        if move in names:
            mine = learned.setdefault(member, {})
            mine[names[move]] = min(day, mine.get(names[move], day))
    want = {}
    for size in (2, 3, 4):
        for order in permutations("abcd", size):
            n = sum(all(x in d for x in order) and all(d[x] < d[y] for x, y in zip(order, order[1:])) for d in learned.values())
            if n >= 5 and n / len(learned) >= 0.2:
                want[order] = n
    catalog = spark.createDataFrame(list(names.items()), "id int, name string")
    practiced = spark.createDataFrame(uses, "member_id long, date date, move_id int")
    got = {tuple(r.moves): r.members for r in advice.learning_order(practiced, catalog, 0.2).collect()}
    assert got == want and any(len(x) > 2 for x in want)
    assert advice.learning_order(practiced.limit(0), catalog).isEmpty()


def test_members_of_every_span_within_five_percent(spark):
    root = os.path.join(data_dir(), "sf0.01")
    t = jobs.Tables(spark, root)
    gym = t.class_catalog.first()["location"]
    for location in (None, gym):
        rows = t.class_attendance.join(t.class_catalog.withColumnRenamed("id", "class_id"), "class_id", "left")
        rows = rows if location is None else rows.where(F.col("location") == location)
        months = {}
        for r in rows.select(F.date_format("date", "yyyy-MM").alias("m"), "member_id").distinct().collect():
            months.setdefault(r.m, set()).add(r.member_id)
        got = {(r.from_month, r.to_month): r.members for r in jobs.members_in_any_span_job(spark, root, location).collect()}
        order = sorted(months)
        assert len(got) == len(order) * (len(order) + 1) // 2 > 0
        for k, first in enumerate(order):
            seen = set()
            for last in order[k:]:
                seen |= months[last]
                assert abs(got[first, last] - len(seen)) <= 0.05 * len(seen)
    assert sketches.members_in_any_span(sketches.member_sketches(t.class_attendance, t.class_catalog), "no such gym").isEmpty()


def test_repeated_entries_are_merged_once(spark, scratch):
    moves = spark.createDataFrame([(1, "Lock", "Sub"), (5, "Lock", "Sub"), (9, "Lock", "Sub"), (2, "Lock", "Sweep"), (3, "Roll", "Sub")], "id int, name string, type string")
    positions = spark.createDataFrame([(1, "Guard"), (2, "Mount")], "id int, name string")
    # Session one holds the entry's ids 2, 3 and 1 times, session two only its id 9.
    uses = [1, 1, 5, 5, 5, 9, 2, 3, 77]
    rows = [(k, 7, DAY[0], 1, move) for k, move in enumerate(uses)] + [(20, 7, DAY[1], 1, 9), (21, 8, DAY[0], 1, 3)]
    practiced = spark.createDataFrame(rows, "id long, member_id long, date date, class_id int, move_id int")
    store = TableStore(spark, f"{scratch}/store")
    store.replace({"move_catalog": moves, "position_catalog": positions, "moves_practiced": practiced,
                   "positions_practiced": practiced.withColumnRenamed("move_id", "position_id").limit(1)})
    assert [tuple(r) for r in merge_duplicate_skills(store).collect()] == [("move", "Lock", 1, [5, 9], 7, 4)]
    kept = sorted((r.member_id, r.date, r.move_id) for r in store.read("moves_practiced").collect())
    assert kept == sorted([(7, DAY[0], m) for m in (1, 1, 1, 2, 3, 77)] + [(7, DAY[1], 1), (8, DAY[0], 3)])
    assert {r.id for r in store.read("move_catalog").collect()} == {1, 2, 3}
    full = move_metrics(store.read("moves_practiced"), store.read("move_catalog"))
    assert sorted(map(repr, store.read("move_metrics").collect())) == sorted(map(repr, full.collect()))
    assert merge_duplicate_skills(store).isEmpty()


def test_forecasts_rest_on_earlier_months_and_beat_the_month_before(spark):
    t = jobs.Tables(spark, os.path.join(data_dir(), "sf0.1"))
    rows = series.forecast_class_attendance(t.class_attendance, t.class_catalog).collect()
    counts = {(r[0], r[1]): r[2] for r in t.class_attendance.groupBy(F.date_format("date", "yyyy-MM"), "class_id").count().collect()}
    months = sorted({r.month for r in rows})
    before = lambda m: f"{int(m[:4]) - (m[5:] == '01')}-{(int(m[5:]) - 2) % 12 + 1:02d}"
    past = [r for r in rows if r.month != months[-1]]
    assert len(months) == 13 and all(r.attended == counts.get((r.month, r.class_id), 0) for r in past)
    assert all(r.attended is None and r.expected >= 0 for r in rows if r.month == months[-1])
    assert sum(abs(r.expected - r.attended) for r in past) < 0.85 * sum(abs(counts.get((before(r.month), r.class_id), 0) - r.attended) for r in past)
    early = t.class_attendance.where(F.date_format("date", "yyyy-MM") < months[5])
    again = {(r.month, r.class_id): round(r.expected, 9) for r in series.forecast_class_attendance(early, t.class_catalog, months[5]).collect() if r.month == months[5]}
    assert {(r.month, r.class_id): round(r.expected, 9) for r in rows if r.month == months[5]} == again
    assert series.forecast_class_attendance(t.class_attendance.limit(0), t.class_catalog).isEmpty()


def test_name_fixes_equal_comparing_every_name(spark):
    names = ["Arm Lock", "Arm Rock", "arm lock", "L’Escape", "Knee Bar", "Kneebars", "X"]
    typed = ["Arm  Lock", "ARM LOCK", "Harm Lock", "knee", "Y", "L'Escape", "something else entirely", "Arm Sock", "mr aLock"]
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            old, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]
    want = set()
    for t in typed:
        near = {n: distance(t.lower(), n.lower()) for n in names}
        want |= {(t, n, d) for n, d in near.items() if d == min(near.values())}
    got = advice.suggest_name_fixes(spark.createDataFrame([("move", t, 1) for t in typed], "kind string, name string, rows long"),
                                    spark.createDataFrame([("move", n) for n in names], "kind string, name string"))
    assert {(r.name, r.suggestion, r.distance) for r in got.collect()} == want and got.count() == len(want)


def test_raw_dates_and_all_gyms(spark):
    log = spark.createDataFrame([(1, "", None), (1, None, None), (1, " 2023-01-02", None), (1, "1/2/2023", None)], "member_id long, Date string, exported_at timestamp")
    assert [(r.date_text, r.date) for r in parse_log_dates(log).collect()] == [("", None), (None, None), (" 2023-01-02", None), ("1/2/2023", dt.date(2023, 1, 2))]
    joined = spark.createDataFrame([(1, 1, "2024-01"), (2, 99, "2024-01")], "member_id long, class_id int, month string")
    gyms = spark.createDataFrame([(1, "North")], "id int, location string")
    got = {tuple(r) for r in sketches.approx_distinct_members(joined, gyms).collect()}
    assert got == {("North", "2024-01", False, 1.0), (None, "2024-01", False, 1.0), (None, "2024-01", True, 2.0)}
