"""Header clean-up and blank cells of the wide log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatami.functions.text import blank_to_null, clean_header_name
from tatami.schemas import LOG_COLUMNS, LOG_TEXT_COLUMNS

_HEADER_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("raw_name", T.StringType(), False),
    T.StructField("clean_name", T.StringType(), False),
])

_LOG_TYPES = {"member_id": "bigint", "exported_at": "timestamp"}


def header_mapping(columns: list[str]) -> list[tuple[int, str, str]]:
    """(1-based position, raw name, clean name) per column; raises on a clash."""
    seen: dict[str, str] = {}
    rows = []
    for i, raw in enumerate(columns, start=1):
        clean = clean_header_name(raw)
        if clean in seen:
            raise ValueError(f"headers {seen[clean]!r} and {raw!r} both clean to {clean!r}")
        seen[clean] = raw
        rows.append((i, raw, clean))
    return rows


def normalize_headers(log: DataFrame) -> DataFrame:
    """One row per column of the log: its place, stored header and clean name."""
    return log.sparkSession.createDataFrame(header_mapping(log.columns), _HEADER_SCHEMA)


def rename_headers(log: DataFrame) -> DataFrame:
    """The log with every header replaced by its clean name."""
    return log.toDF(*[clean for _, _, clean in header_mapping(log.columns)])


def clean_wide_log(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean headers, keep exactly the load's columns and turn '' cells into null.

    A kept column that is missing raises an error naming it. Values other
    than the exact empty string (a single space, padded or odd-case text)
    stay as they are; nothing is parsed or trimmed here.
    """
    keep = keep or LOG_COLUMNS
    renamed = rename_headers(log)
    missing = [c for c in keep if c not in renamed.columns]
    if missing:
        raise ValueError(f"wide log is missing required columns: {', '.join(missing)}")
    cols = []
    for c in keep:
        if c in LOG_TEXT_COLUMNS:
            cols.append(blank_to_null(F.col(c).cast("string")).alias(c))
        elif c in _LOG_TYPES:
            cols.append(F.col(c).cast(_LOG_TYPES[c]).alias(c))
        else:
            cols.append(F.col(c))
    return renamed.select(*cols)
