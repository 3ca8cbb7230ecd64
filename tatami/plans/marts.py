"""The model stage: marts from stored facts, and the weekly run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.operators.metrics import attendance_metrics, skill_metrics
from tatami.operators.models import attendance_joined, moves_joined, positions_joined
from tatami.plans.ingest import Catalogs, ingest_training_log
from tatami.sources.store import TableStore

MART_NAMES = ("class_attendance_metrics", "move_metrics", "position_metrics")


def class_attendance_metrics(attendance: DataFrame, class_catalog: DataFrame) -> DataFrame:
    return attendance_metrics(attendance_joined(attendance, class_catalog))


def move_metrics(moves_practiced: DataFrame, move_catalog: DataFrame) -> DataFrame:
    return skill_metrics(moves_joined(moves_practiced, move_catalog), "move")


def position_metrics(positions_practiced: DataFrame, position_catalog: DataFrame) -> DataFrame:
    return skill_metrics(positions_joined(positions_practiced, position_catalog), "position")


def build_marts(store: TableStore, catalogs: Catalogs) -> dict[str, DataFrame]:
    """The three marts over the store's current facts, all of one run."""
    store = store.snapshot()
    return {
        "class_attendance_metrics": class_attendance_metrics(store.read("class_attendance"), catalogs.classes),
        "move_metrics": move_metrics(store.read("moves_practiced"), catalogs.moves),
        "position_metrics": position_metrics(store.read("positions_practiced"), catalogs.positions),
    }


def refresh_marts(store: TableStore, catalogs: Catalogs) -> DataFrame:
    """Replace the three stored marts whole; the joined models are never stored.

    All three become current together. Row counts are read back from the
    written files.
    """
    store.replace(build_marts(store, catalogs))
    now = store.snapshot()
    counts = [(name, now.read(name).count()) for name in MART_NAMES]
    return store.spark.createDataFrame(counts, "mart_name string, row_count bigint")


def weekly_refresh(raw_log: DataFrame, catalogs: Catalogs, store: TableStore,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """Full reload of the facts, then, only if it loaded, a rebuild of the marts."""
    checks = ingest_training_log(raw_log, catalogs, store, run_ts)
    loaded = checks.agg(F.max("violations")).first()[0] == 0
    if loaded:
        refresh_marts(store, catalogs)
    rows = [("ingest", "loaded" if loaded else "failed"), ("marts", "rebuilt" if loaded else "skipped")]
    return store.spark.createDataFrame(rows, "stage string, status string")
