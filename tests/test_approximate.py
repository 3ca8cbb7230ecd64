"""Approximate queries stay within their stated error bounds of exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tatami.operators.activity import with_location
from tatami.operators.models import attendance_joined
from tatami.plans import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def test_distinct_members_within_five_percent(spark, root):
    t = jobs.Tables(spark, root)
    located = with_location(attendance_joined(t.class_attendance, t.class_catalog), t.class_catalog)
    exact = {(r[0], r[1]): r[2] for r in located.groupBy("location", "month")
             .agg(F.countDistinct("member_id")).collect()}
    all_gyms = {r[0]: r[1] for r in located.groupBy("month").agg(F.countDistinct("member_id")).collect()}
    got = jobs.approx_distinct_members_job(spark, root).collect()
    assert len(got) == len(exact) + len(all_gyms)
    per_key = {}
    for r in got:
        per_key.setdefault((r["location"], r["month"]), []).append(r["members"])
    for (loc, month), estimates in per_key.items():
        truths = [exact.get((loc, month)), all_gyms.get(month) if loc is None else None]
        truths = [t for t in truths if t is not None]
        for est in estimates:
            assert any(abs(est - t) <= 0.05 * t for t in truths), (loc, month, est, truths)


def exact_quantile(values, q):
    values = sorted(values)
    need = math.ceil(q * len(values))
    return values[max(need, 1) - 1]


def test_class_quantiles_within_rank_error(spark, root):
    att = jobs.Tables(spark, root).class_attendance
    per_member = att.groupBy(F.date_format("date", "yyyy").alias("year"), "member_id").count().collect()
    by_year = {}
    for r in per_member:
        by_year.setdefault(r["year"], []).append(r["count"])
    got = {r["year"]: r for r in jobs.approx_class_quantiles_job(spark, root).collect()}
    assert set(got) == set(by_year)
    for year, counts in by_year.items():
        row = got[year]
        assert row["members"] == len(counts)
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo = exact_quantile(counts, max(q - 0.01, 0))
            hi = exact_quantile(counts, min(q + 0.01, 1))
            assert lo <= est <= hi, (year, q, est, lo, hi)


def test_heavy_hitters(spark, root):
    moves = jobs.Tables(spark, root).moves_practiced
    n = moves.count()
    exact = {r[0]: r[1] for r in moves.groupBy("move_id").count().collect()}
    got = {r["move_id"]: r["times"] for r in jobs.approx_top_moves_job(spark, root).collect()}
    for m, f in exact.items():
        if f >= 0.01 * n:
            assert m in got
        if f < 0.009 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * n
