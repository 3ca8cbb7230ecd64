"""Every version of every sheet row, kept as exports arrive in any order.

A record is stored once for each unbroken run of its member's files that hold
it, not once a file. Each batch brings the history of the members in it up to
date: their stored runs are spread over the files they cover, the new files'
records are added, and the runs are found anew. So a file that arrives late
corrects the runs around it, and one delivered again changes nothing. History
and file list are published together in parts by member; a batch that is
replayed after a stop finds its files listed and reaches the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tatami.schemas import LOG_TEXT_COLUMNS
from tatami.session import checkpoint_dir
from tatami.sources.sheets import parse_sheets
from tatami.sources.store import TableStore, part_of
from tatami.streaming.log_stream import run_batches

RECORD = ["member_id", *LOG_TEXT_COLUMNS]
FILE = ["member_id", "file_id", "exported_at"]
RUN = "copy int, from_file long, valid_from timestamp, to_file long, valid_to timestamp"


def numbered_files(files: DataFrame) -> DataFrame:
    """Readable files with their place among the member's, by export time and then id."""
    place = F.row_number().over(Window.partitionBy("member_id").orderBy("exported_at", "file_id"))
    return files.where("problem is null").select(*FILE, place.alias("place"))


def records_held(history: DataFrame, files: DataFrame) -> DataFrame:
    """The records of each file that ``history`` covers, with their copy numbers."""
    f, h = files.where("problem is null").alias("f"), history.alias("h")
    began = F.struct("f.exported_at", "f.file_id") >= F.struct("h.valid_from", "h.from_file")
    over = F.coalesce(F.struct("f.exported_at", "f.file_id") >= F.struct("h.valid_to", "h.to_file"), F.lit(False)) & F.col("h.to_file").isNotNull()
    held = h.join(f, (F.col("h.member_id") == F.col("f.member_id")) & began & ~over)
    return held.select(*[f"h.{c}" for c in RECORD], "h.copy", "f.file_id")


def runs_of(records: DataFrame, files: DataFrame) -> DataFrame:
    """The history of ``records`` (a row per file, record and copy) over the members' ``files``."""
    files = numbered_files(files)
    placed = records.join(files.select("member_id", "file_id", "place"), ["member_id", "file_id"])
    before = F.row_number().over(Window.partitionBy(*RECORD, "copy").orderBy("place"))
    runs = (placed.withColumn("_run", F.col("place") - before).groupBy(*RECORD, "copy", "_run")
            .agg(F.min("place").alias("_first"), (F.max("place") + 1).alias("_next")))
    first = files.select("member_id", F.col("place").alias("_first"), F.col("file_id").alias("from_file"), F.col("exported_at").alias("valid_from"))
    following = files.select("member_id", F.col("place").alias("_next"), F.col("file_id").alias("to_file"), F.col("exported_at").alias("valid_to"))
    return (runs.join(first, ["member_id", "_first"]).join(following, ["member_id", "_next"], "left")
            .select(*RECORD, F.col("copy").cast("int"), "from_file", "valid_from", "to_file", "valid_to"))


def add_exports(exports: DataFrame, store: TableStore) -> None:
    """Bring ``sheet_history`` and ``sheet_files`` up to date with these files; refused ones are listed with their ``problem``."""
    stored = store.snapshot()
    parts = [row[0] for row in exports.select(part_of()).distinct().collect()]
    if not parts:
        return
    empty = lambda columns: store.spark.createDataFrame([], columns)
    known = "sheet_files" in stored.tables()
    files = stored.read("sheet_files", parts) if known else empty("member_id long, file_id long, exported_at timestamp, problem string")
    history = stored.read("sheet_history", parts) if known else empty(
        f"member_id long, {', '.join(f'{c} string' for c in LOG_TEXT_COLUMNS)}, {RUN}")

    new = exports.join(files.select("file_id"), "file_id", "left_anti").dropDuplicates(["file_id"]).checkpoint()
    parsed = parse_sheets(new).checkpoint()
    problems = parsed.where("problem is not null").select("file_id", "problem")
    files = files.unionByName(new.select(*FILE).join(problems, "file_id", "left")).checkpoint()
    copies = parsed.where("problem is null").groupBy(*RECORD, "file_id").agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    fresh = copies.select(*RECORD, F.explode(F.sequence(F.lit(1), "_copies")).alias("copy"), "file_id")
    changed = new.select("member_id").distinct()
    held = records_held(history.join(changed, "member_id", "left_semi"), files.join(new.select("file_id"), "file_id", "left_anti"))
    updated = runs_of(held.unionByName(fresh), files.join(changed, "member_id", "left_semi"))
    history = history.join(changed, "member_id", "left_anti").unionByName(updated)
    names = ("sheet_history", "sheet_files")
    store.replace(dict(zip(names, (history, files))), by_member=names, parts=parts if known else None)


def keep_sheet_history(export_stream: DataFrame, store: TableStore, progress: str, available_now: bool = True) -> None:
    """Read exports as a stream into the store's history; ``progress`` is the folder a restart goes on from."""
    checkpoint_dir(store.spark)
    run_batches(export_stream, lambda batch, _: add_exports(batch.select(*FILE, "content").checkpoint(), store), progress, available_now)
