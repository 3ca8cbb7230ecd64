"""Sheet exports: odd files by hand, and the log written as CSV files and read back."""

import csv
import datetime as dt
import io
import os

from tatami.operators.cleaning import clean_wide_log
from tatami.schemas import LOG_COLUMNS
from tatami.sources.sheets import parse_sheet, read_sheet_exports, refused_sheets
from tatami.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_dir

HEADERS = ["Date", "Class", "Notes", "Position #1", "Position #2", "Position #3", "Move #1", "Move #2", "Move #3", "Move #4"]
HEAD = ",".join(HEADERS)


def test_cells_stay_as_typed():
    # The notes are made up for the test.
    text = f'\ufeffMood?,{HEAD.upper()} \r\nfine,2023-01-02,Open,"a ""b"",\r\nc"," ",,"",Arm Lock\r\n\r\n'
    assert parse_sheet(text) == ([["2023-01-02", "Open", 'a "b",\r\nc', " ", None, None, "Arm Lock", None, None, None]], None)
    assert parse_sheet(HEAD) == ([], None)


def test_refused_files_name_the_reason(spark):
    files = [None, "", HEAD.replace("Move #4", "Week"), HEAD + ",move 1", HEAD + '\n2023-01-02,"open', HEAD + "\n2023-01-02"]
    exports = spark.createDataFrame([(k, 1, dt.datetime(2023, 1, 3), text) for k, text in enumerate(files)],
                                    "file_id long, member_id long, exported_at timestamp, content string")
    reasons = {r["file_id"]: r["problem"] for r in refused_sheets(exports).collect()}
    assert sorted(reasons) == [0, 1, 2, 3, 4]
    assert reasons[2] == "missing header: move4" and reasons[3] == "doubled header: move1"
    assert [(r["file_id"], r["date"], r["class"]) for r in read_sheet_exports(exports).collect()] == [(5, "2023-01-02", None)]


def test_log_written_as_sheets_reads_back(spark):
    log = read_table(spark, os.path.join(data_dir(), "sf0.001"), "training_log")
    files = []
    for k, row in enumerate(log.collect()):
        out = io.StringIO(newline="")
        csv.writer(out, lineterminator="\r\n" if k % 2 else "\n").writerows([HEADERS, list(row)[1:11]])
        files.append((k, row["member_id"], row["exported_at"], out.getvalue()))
    assert log.columns[1:11] == LOG_COLUMNS[1:11]
    exports = spark.createDataFrame(files, "file_id long, member_id long, exported_at timestamp, content string")
    assert spark_rows(read_sheet_exports(exports).select(LOG_COLUMNS)) == spark_rows(clean_wide_log(log))
