"""Stream jobs give the batch answer in any batch split and after a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tatami.functions.text import clean_header_name
from tatami.plans.expected_sql import expected_sql
from tatami.sources.tables import read_table
from tatami.streaming import log_stream
from tests.compare import duckdb_rows, spark_rows
from tests.conftest import data_dir
from tests.fixtures import RAW_HEADER, catalogs

SQL = expected_sql()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="module")
def split_log(spark, root, tmp_path_factory):
    """The log written as several files, so a stream reads it in several batches."""
    folder = str(tmp_path_factory.mktemp("split-log"))
    log = read_table(spark, root, "training_log")
    log.repartition(5, "member_id").write.parquet(f"{folder}/all")
    files = sorted(f for f in os.listdir(f"{folder}/all") if f.endswith(".parquet"))
    return f"{folder}/all", files


def test_attendance_stream_in_batches_with_restart(spark, root, split_log, tmp_path):
    path, files = split_log
    first = str(tmp_path / "first")
    os.makedirs(first)
    for f in files[:2]:
        os.link(f"{path}/{f}", f"{first}/{f}")
    cats = read_table(spark, root, "class_catalog")
    out, quarantine, progress = str(tmp_path / "att"), str(tmp_path / "quar"), str(tmp_path / "progress")
    stream = log_stream.read_log_stream(spark, first, max_files_per_trigger=1)
    log_stream.ingest_attendance_stream(stream, cats, out, quarantine, progress)
    # Stop, add the remaining files, and start again from the stored progress.
    for f in files[2:]:
        os.link(f"{path}/{f}", f"{first}/{f}")
    stream = log_stream.read_log_stream(spark, first, max_files_per_trigger=1)
    log_stream.ingest_attendance_stream(stream, cats, out, quarantine, progress)
    cols, expected = duckdb_rows(root, SQL["stream_log_ingest"])
    got_cols, got = spark_rows(log_stream.current_attendance(spark, out))
    assert got_cols == cols and got == expected
    assert spark.read.parquet(quarantine).where(F.col("failed_checks") == "").count() == 0


def test_skill_stream_in_batches(spark, root, split_log, tmp_path):
    path, _ = split_log
    stream = log_stream.read_log_stream(spark, path, max_files_per_trigger=2)
    out = str(tmp_path / "skills")
    log_stream.skill_count_stream(stream, read_table(spark, root, "move_catalog"), out, str(tmp_path / "p"))
    cols, expected = duckdb_rows(root, SQL["stream_skill_counts"])
    got_cols, got = spark_rows(log_stream.current_skill_counts(spark, out))
    assert got_cols == cols and got == expected


def _log(spark, rows):
    """Log rows (member, date, class, move1, exported_at), made up for the tests."""
    rows = [(m, d, c, None, None, None, None, v, None, None, None, None, dt.datetime.fromisoformat(t)) for m, d, c, v, t in rows]
    text = ", ".join(f"`{h}` string" for h in RAW_HEADER[1:-1])
    return spark.createDataFrame(rows, f"member_id long, {text}, exported_at timestamp").toDF(
        *[clean_header_name(h) for h in RAW_HEADER])


def _feed(spark, folder, *batches):
    """The log folder with one file for each batch, read one file at a time."""
    for rows in batches:
        _log(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    return log_stream.read_log_stream(spark, folder, max_files_per_trigger=1)


def test_monthly_stream_corrects_closed_months(spark, tmp_path):
    classes, log, out = catalogs(spark).classes, str(tmp_path / "log"), str(tmp_path / "out")

    def run(*batches):
        log_stream.session_arrivals_stream(_feed(spark, log, *batches), classes, out, str(tmp_path / "p"))
        counts, late = log_stream.closed_months(spark, out)
        return sorted(map(tuple, counts.collect())), late.count()

    first = (1, "2023-01-10", "Morning Basics", None, "2023-01-11T00:00:00+00:00")
    # January closes on 1 March (28 days after its end), not a second earlier.
    assert run([first, (1, "2023-02-20", "Open Session", None, "2023-02-28T23:59:59+00:00")]) == ([], 0)
    assert run([(2, "2023-02-21", "Open Session", None, "2023-03-01T00:00:00+00:00")]) == ([("2023-01", 1, 0)], 0)
    # A correction of an on-time session is not late; a session first exported now is.
    assert run([(*first[:4], "2023-03-05T00:00:00+00:00")]) == ([("2023-01", 1, 0)], 0)
    late = (3, "2023-01-12", "Evening Drills", None, "2023-03-06T00:00:00+00:00")
    assert run([late]) == ([("2023-01", 1, 1)], 1)
    # An earlier export of it that is read afterwards makes it on time.
    assert run([(*late[:4], "2023-01-13T00:00:00+00:00")]) == ([("2023-01", 2, 0)], 0)


def test_streams_of_a_log_without_a_valid_row(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    stream = _feed(spark, log, [(1, "TBD", "Open Session", "Arm Lock", "2023-01-11T00:00:00+00:00")])
    log_stream.session_arrivals_stream(stream, catalogs(spark).classes, out, str(tmp_path / "p"))
    assert [df.count() for df in (*log_stream.closed_months(spark, out),
                                  *log_stream.monthly_attendance(spark, f"{out}/session_arrivals"))] == [0] * 4
    log_stream.skill_count_stream(stream, catalogs(spark).moves, f"{out}/skills", str(tmp_path / "q"))
    assert log_stream.current_skill_counts(spark, f"{out}/skills").count() == 0


def test_skill_stream_retracts_and_keeps_blank_and_null_classes_apart(spark, tmp_path):
    early, later = "2023-01-11T00:00:00+00:00", "2023-01-12T00:00:00+00:00"
    stream = _feed(spark, str(tmp_path / "log"),
                   [(1, "2023-01-10", "", "Arm Lock", early), (1, "2023-01-10", None, "Arm Lock", early),
                    (2, "2023-01-10", "Open Session", "Hip Sweep", later)],
                   [(1, "2023-01-10", "", "Foot Lock", later), (2, "2023-01-10", "Open Session", "Hip Sweep", later),
                    (2, "2023-01-10", "Open Session", "Arm Lock", early)])
    log_stream.skill_count_stream(stream, catalogs(spark).moves, str(tmp_path / "out"), str(tmp_path / "p"))
    counts = {(r["move"], r["year"]): r["times"] for r in log_stream.current_skill_counts(spark, str(tmp_path / "out")).collect()}
    # Two catalog ids are named Foot Lock; the exact repeat of Hip Sweep counts once.
    assert counts == {("Arm Lock", "2023"): 1, ("Foot Lock", "2023"): 2, ("Hip Sweep", "2023"): 1}
