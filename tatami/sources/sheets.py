"""The wide log from members' sheet exports, each a whole CSV file in one cell."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.functions.text import clean_header_name
from tatami.schemas import LOG_TEXT_COLUMNS
from tatami.sources.tables import read_table

FILES_AT_ONCE = 100


def parse_sheet(content: str | None) -> tuple[list[list[str | None]], str | None]:
    """(records in the order of the log's text columns, None), or ([], why the file is refused).

    Headers are cleaned first and columns go by name. Empty and missing cells
    are null; everything else stays as typed.
    """
    csv.field_size_limit(sys.maxsize)
    try:
        lines = [x for x in csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline=""), strict=True) if x]
    except csv.Error as error:
        return [], f"malformed: {error}"
    if not lines:
        return [], "empty file"
    headers = [clean_header_name(h) for h in lines[0]]
    problems = [f"missing header: {h}" for h in LOG_TEXT_COLUMNS if h not in headers]
    problems += [f"doubled header: {h}" for h in dict.fromkeys(headers) if headers.count(h) > 1]
    if problems:
        return [], ", ".join(problems)
    places = [headers.index(h) for h in LOG_TEXT_COLUMNS]
    return [[(line[k] or None) if k < len(line) else None for k in places] for line in lines[1:]], None


def parse_sheets(exports: DataFrame) -> DataFrame:
    """Every record of every export, and one row with its ``problem`` for each refused file."""
    owner = ["file_id", "member_id", "exported_at"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), FILES_AT_ONCE):
                part, of, cells, problems = batch.slice(at, FILES_AT_ONCE), [], [], []
                for k, content in enumerate(part.column("content").to_pylist()):
                    records, problem = parse_sheet(content)
                    records = records if problem is None else [[None] * len(LOG_TEXT_COLUMNS)]
                    of += [k] * len(records)
                    cells += records
                    problems += [problem] * len(records)
                columns = list(zip(*cells)) or [()] * len(LOG_TEXT_COLUMNS)
                yield pa.record_batch([*(part.column(c).take(pa.array(of, pa.int32())) for c in owner),
                                       *(pa.array(c, pa.string()) for c in columns), pa.array(problems, pa.string())],
                                      names=[*owner, *LOG_TEXT_COLUMNS, "problem"])

    text = ", ".join(f"{c} string" for c in LOG_TEXT_COLUMNS)
    return (exports.select(*owner, "content")
            .mapInArrow(parse, f"file_id long, member_id long, exported_at timestamp, {text}, problem string"))


def read_sheet_exports(exports: DataFrame) -> DataFrame:
    """One log row per record of every readable export, with the file it came from."""
    return (parse_sheets(exports).where(F.col("problem").isNull())
            .select("file_id", "member_id", *LOG_TEXT_COLUMNS, "exported_at"))


def refused_sheets(exports: DataFrame) -> DataFrame:
    """The exports that give no rows, each with the reason, such as the header it lacks."""
    return parse_sheets(exports).where(F.col("problem").isNotNull()).select("file_id", "member_id", "problem")


def read_wide_log_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return read_sheet_exports(read_table(spark, root, "sheet_exports"))
