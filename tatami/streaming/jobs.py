"""Stream jobs over the tables under a folder, run until the log is drained.

Each run keeps its progress and outputs in a new folder under the session's
shared checkpoint folder; starting a job again on the same folders resumes
from the stored progress.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tatami.session import checkpoint_dir
from tatami.sources.store import TableStore
from tatami.sources.tables import read_table, table_path
from tatami.streaming import log_stream, sheet_history


def _work(spark: SparkSession, purpose: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/tatami-{purpose}-{uuid.uuid4().hex}"


def stream_log_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    work = _work(spark, "stream-ingest")
    stream = log_stream.read_log_stream(spark, table_path(root, "training_log"))
    log_stream.ingest_attendance_stream(stream, read_table(spark, root, "class_catalog"),
                                        f"{work}/class_attendance", f"{work}/log_quarantine",
                                        f"{work}/_progress")
    return log_stream.current_attendance(spark, f"{work}/class_attendance")


def stream_monthly_attendance_job(spark: SparkSession, root: str, lateness_days: int = 28) -> DataFrame:
    work = _work(spark, "stream-monthly")
    stream = log_stream.read_log_stream(spark, table_path(root, "training_log"))
    log_stream.session_arrivals_stream(stream, read_table(spark, root, "class_catalog"), work,
                                       f"{work}/_progress", lateness_days)
    report, _ = log_stream.monthly_attendance(spark, f"{work}/session_arrivals", lateness_days)
    return report


def stream_skill_counts_job(spark: SparkSession, root: str) -> DataFrame:
    work = _work(spark, "stream-skills")
    stream = log_stream.read_log_stream(spark, table_path(root, "training_log"))
    log_stream.skill_count_stream(stream, read_table(spark, root, "move_catalog"),
                                  f"{work}/skill_contributions", f"{work}/_progress")
    return log_stream.current_skill_counts(spark, f"{work}/skill_contributions")


def sheet_history_job(spark: SparkSession, root: str) -> DataFrame:
    work = _work(spark, "sheet-history")
    store = TableStore(spark, f"{work}/store")
    sheet_history.keep_sheet_history(log_stream.read_log_stream(spark, table_path(root, "sheet_exports")), store, f"{work}/_progress")
    return store.read("sheet_history")
