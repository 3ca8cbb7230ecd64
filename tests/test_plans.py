"""Plan shapes: pushed-down scans, broadcast catalogs, JVM-only expressions."""

import os
import re

import pytest

from tatami.operators.cleaning import clean_wide_log
from tatami.plans import jobs, marts
from tatami.plans.repair import current_sessions, mend_names
from tatami.sources.tables import stored_rows
from tests.conftest import data_dir
from tests.fixtures import catalogs, raw_log

# Queries that only read (writers and streams run actions of their own).
READ_ONLY = [name[:-4] for name in dir(jobs) if name.endswith("_job") and name[:-4] not in {
    "ingest_training_log", "ingest_by_member", "refresh_marts", "weekly_refresh", "seed_catalogs",
    "build_moves_practiced", "build_positions_practiced", "approx_top_moves", "normalize_headers"}]


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scans_attendance_once_with_pruned_columns(spark, root):
    t = jobs.Tables(spark, root)
    plan = plan_of(marts.class_attendance_metrics(t.class_attendance, t.class_catalog))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    attendance = [s for s in scans if "member_id" not in s and "date" in s]
    assert len(attendance) == 1
    assert "notes" not in attendance[0] and "created_at" not in attendance[0]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_no_python_and_no_unpartitioned_window(spark, root, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, root))
    assert "EvalPython" not in plan and "InPandas" not in plan
    assert not re.search(r"Window \[.*\], \[\], \[", plan), plan


def test_year_filter_reaches_the_mart_scan(spark, root, tmp_path):
    from tatami.operators.reports import metric_value
    mart = jobs.class_attendance_metrics_job(spark, root)
    mart.write.parquet(str(tmp_path / "mart"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(metric_value(spark.read.parquet(str(tmp_path / "mart")), "num_classes_attended", "2023"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(aggregation_value,2023)" in pushed and "EqualTo(aggregation_category,year)" in pushed


def test_few_stored_rows_are_joined_without_shuffling_the_other_side(spark):
    log = spark.range(5_000_000).withColumnRenamed("id", "member_id")
    few = stored_rows(log.where("member_id % 1000000 = 7"))
    plan = plan_of(log.join(few, "member_id", "left_semi"))
    assert few.count() == 5 and "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_current_sessions_shuffle_the_log_once(spark):
    log, classes = stored_rows(mend_names(clean_wide_log(raw_log(spark)), catalogs(spark))), stored_rows(catalogs(spark).classes)
    assert plan_of(current_sessions(log, classes)).count("Exchange hashpartitioning") == 1
