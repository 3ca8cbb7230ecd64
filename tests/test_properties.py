"""Properties of the marts over generated attendance: grains agree and partitioning does not matter."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tatami.operators.grains import union_attendance_grains, union_skill_grains
from tatami.operators.metrics import attendance_metrics, skill_metrics
from tatami.operators.models import attendance_joined, moves_joined
from tests.fixtures import catalogs

attendance_rows = st.lists(
    st.tuples(st.integers(1, 4), st.dates(dt.date(2021, 11, 1), dt.date(2023, 2, 28)), st.sampled_from([1, 2, 3, 9])),
    max_size=40)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def attendance(spark, rows, parts):
    df = spark.createDataFrame(rows, "member_id long, date date, class_id int")
    return df.repartition(parts)


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=attendance_rows)
def test_fused_mart_equals_union_and_ignores_partitioning(spark, rows):
    cats = catalogs(spark)
    one = attendance_metrics(attendance_joined(attendance(spark, rows, 1), cats.classes))
    many = attendance_metrics(attendance_joined(attendance(spark, rows, 7), cats.classes))
    union = union_attendance_grains(attendance_joined(attendance(spark, rows, 3), cats.classes))
    assert as_counter(one) == as_counter(many) == as_counter(union)


@SETTINGS
@given(rows=attendance_rows)
def test_months_sum_to_years_and_overall(spark, rows):
    cats = catalogs(spark)
    mart = {(r[0], r[1], r[2]): r[3] for r in
            attendance_metrics(attendance_joined(attendance(spark, rows, 2), cats.classes)).collect()}
    for metric in ("num_classes_attended", "num_class_minutes"):
        years = {k[2]: v for k, v in mart.items() if k[0] == metric and k[1] == "year"}
        months = [(k[2], v) for k, v in mart.items() if k[0] == metric and k[1] == "month"]
        for year, total in years.items():
            parts = [v for m, v in months if m.startswith(year) and v is not None]
            assert (sum(parts) if parts else None) == total
        if rows:
            known = [v for v in years.values() if v is not None]
            assert mart[(metric, "overall", "overall")] == (sum(known) if known else None)
    assert (len(rows) == 0) == (("num_classes_attended", "overall", "overall") not in mart)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.dates(dt.date(2022, 1, 1), dt.date(2023, 12, 31)),
                               st.integers(1, 7)), max_size=40))
def test_skill_mart_equals_union_and_counts_every_row(spark, rows):
    cats = catalogs(spark)
    df = spark.createDataFrame([(i, m, d, 1, s) for i, (m, d, s) in enumerate(rows, 1)],
                               "id long, member_id long, date date, class_id int, move_id int")
    joined = moves_joined(df, cats.moves)
    fused = skill_metrics(joined, "move")
    assert as_counter(fused) == as_counter(union_skill_grains(joined, "move"))
    overall = sum(r["metric_value"] for r in fused.where("aggregation_category = 'overall'").collect())
    assert overall == len(rows)
