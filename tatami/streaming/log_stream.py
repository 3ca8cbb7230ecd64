"""The wide log as a stream: current attendance, monthly lateness and skill counts.

Every job reads the log with ``readStream``, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` into a batch-keyed
table: each micro-batch writes only the keys it changed, into a folder
named by its batch id. A batch that is replayed after a failure rewrites
the same folder with the same rows, so nothing is lost or counted twice;
readers fold the folders into the current value of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.functions.dates import month_key, month_start, parse_sheet_date, year_key
from tatami.functions.text import present_text
from tatami.operators.cleaning import clean_wide_log
from tatami.operators.keys import resolve_names, row_digest
from tatami.plans.ingest import merge_log_exports
from tatami.schemas import LOG_COLUMNS, MOVE_SLOTS
from tatami.sources.tables import append_table

SESSION = ["member_id", "date", "class_id"]


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log files under ``path`` as a stream, oldest files first.

    ``path`` is a folder of export files, or a single file, which is then
    streamed from its folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def _sessions(log_stream: DataFrame, class_catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a real date and a resolved class, rows held back) of the cleaned stream."""
    parsed = clean_wide_log(log_stream).withColumn("_date", parse_sheet_date("date"))
    resolved = resolve_names(parsed, "class", class_catalog, "class_id")
    ok = F.col("_date").isNotNull() & F.col("class_id").isNotNull()
    good = resolved.where(ok).withColumnRenamed("date", "date_text").withColumnRenamed("_date", "date")
    held = resolved.where(~ok).select(
        *[c for c in resolved.columns if c not in ("_date",)],
        F.concat_ws(",", F.when(F.col("_date").isNull(), F.lit("bad_date")),
                    F.when(F.col("class_id").isNull(), F.lit("unresolved_class"))).alias("failed_checks"))
    return good, held


# -- current attendance ----------------------------------------------------
def run_batches(stream: DataFrame, write, checkpoint: str, available_now: bool) -> None:
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="0 seconds")
    query.start().awaitTermination()


def ingest_attendance_stream(log_stream: DataFrame, class_catalog: DataFrame, table_path: str,
                             quarantine_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Keep the attendance table current as log rows stream in.

    The latest (exported_at, notes) of a session is a maximum, and maxima
    combine in any order: every micro-batch writes the maximum of each
    session it saw into its own folder, and readers take the maximum over
    all folders. A correction exported later therefore replaces an earlier
    version whichever batch brings it, no state store has to hold every
    session, and a replayed batch rewrites only its own folder. Rows with a
    bad date or an unknown class go to a quarantine folder of the same batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, held = _sessions(batch, class_catalog)
            append_table(held, quarantine_path, batch_id)
            latest = (good.groupBy(*SESSION)
                      .agg(F.max(F.struct("exported_at", "notes")).alias("_latest"))
                      .select(*SESSION, F.col("_latest.exported_at").alias("exported_at"),
                              F.col("_latest.notes").alias("notes")))
            append_table(latest, table_path, batch_id)
        finally:
            batch.unpersist()

    run_batches(log_stream, write, checkpoint, available_now)


def current_attendance(spark: SparkSession, table_path: str) -> DataFrame:
    """The attendance table as of the last batch: the latest version of every session."""
    versions = spark.read.parquet(table_path)
    folded = versions.groupBy(*SESSION).agg(F.max(F.struct("exported_at", "notes")).alias("_v"))
    return folded.select("member_id", "date", F.col("class_id").cast("int"), F.col("_v.notes").alias("notes"))


# -- monthly attendance with lateness ------------------------------------------
def month_close(month: str | F.Column, lateness_days: int) -> F.Column:
    """UTC midnight starting the month after ``month`` ('yyyy-MM'), plus the allowance."""
    next_month = F.add_months(month_start(month), 1)
    midnight_utc = F.make_timestamp(F.year(next_month), F.month(next_month), F.lit(1), F.lit(0), F.lit(0),
                                    F.lit(0), F.lit("UTC"))
    return midnight_utc + F.make_dt_interval(F.lit(lateness_days))


def _month_report(first: DataFrame, lateness_days: int) -> tuple[DataFrame, DataFrame]:
    flagged = first.withColumn("late", F.col("arrival") >= month_close("month", lateness_days))
    report = (flagged.groupBy("month")
              .agg(F.count_if(~F.col("late")).alias("sessions"), F.count_if("late").alias("late_sessions")))
    return report, flagged.where("late").drop("late")


def _fold_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*SESSION, "month").agg(F.min("arrival").alias("arrival"))


# Stored first arrivals; named so that a log without a valid row reads as no rows.
ARRIVALS = "member_id long, date date, class_id int, arrival timestamp, month string, batch_id long"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def session_arrivals_stream(log_stream: DataFrame, class_catalog: DataFrame, out_root: str,
                            checkpoint: str, lateness_days: int = 28, available_now: bool = True) -> None:
    """Stream first export times of sessions, and emit each month once its allowance has passed.

    A session's first export time is a minimum, and minima combine in any
    order, so every micro-batch writes the earliest export of each session
    it saw into ``session_arrivals``, one folder per batch, partitioned by
    month. The stream clock is the latest export time seen so far. A month
    is closed when the clock has reached its close: the next month's UTC
    midnight plus ``lateness_days``. A batch that closes a month, or brings
    sessions of a closed one, counts that month anew from its own partitions
    and writes a new version of its counts and of its late sessions. Read
    them with :func:`closed_months`, which takes each month's newest version.
    A replayed batch reads no later batch and rewrites its own folders only.
    """
    spark = log_stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, _ = _sessions(batch, class_catalog)
            arrivals = (good.groupBy(*SESSION).agg(F.min("exported_at").alias("arrival"))
                        .withColumn("month", month_key("date")))
            # Rebalancing on month gives each month few files; a month with
            # many sessions in one batch is split by adaptive execution.
            append_table(arrivals.hint("rebalance", "month"), f"{out_root}/session_arrivals", batch_id, partition_by=["month"])
            months = [r["month"] for r in good.select(month_key("date").alias("month")).distinct().collect()]
            previous = None
            if _exists(spark, f"{out_root}/clock"):
                previous = (spark.read.schema("clock long, batch_id long").parquet(f"{out_root}/clock")
                            .where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0])
            seen = batch.agg(F.max(F.unix_micros("exported_at"))).first()[0]
            clock = max((c for c in (previous, seen) if c is not None), default=0)
            append_table(spark.createDataFrame([(clock,)], "clock long"), f"{out_root}/clock", batch_id)
            close = F.unix_micros(month_close("month", lateness_days))
            changed = F.col("month").isin(months) | (F.lit(previous is None) | (close > F.lit(previous)))
            stored = (spark.read.schema(ARRIVALS).parquet(f"{out_root}/session_arrivals")
                      .where((F.col("batch_id") <= batch_id) & (close <= F.lit(clock)) & changed))
            report, late = _month_report(_fold_arrivals(stored), lateness_days)
            # The counts come last: they are what makes a version current.
            append_table(late, f"{out_root}/late_sessions", batch_id)
            append_table(report, f"{out_root}/closed_months", batch_id)
        finally:
            batch.unpersist()

    run_batches(log_stream, write, checkpoint, available_now)


def closed_months(spark: SparkSession, out_root: str) -> tuple[DataFrame, DataFrame]:
    """(counts per closed month, late sessions of those months), each month in its newest version."""
    versions = spark.read.parquet(f"{out_root}/closed_months")
    newest = versions.groupBy("month").agg(F.max_by(F.struct("sessions", "late_sessions", "batch_id"), "batch_id").alias("_v"))
    late = spark.read.parquet(f"{out_root}/late_sessions")
    current = newest.select("month", F.col("_v.batch_id").alias("batch_id"))
    return (newest.select("month", "_v.sessions", "_v.late_sessions"),
            late.join(current, ["month", "batch_id"], "left_semi").drop("batch_id"))


def monthly_attendance(spark: SparkSession, arrivals_path: str, lateness_days: int = 28) -> tuple[DataFrame, DataFrame]:
    """(sessions per month on time and late, the late sessions) from the stored arrivals.

    Folding every stored first arrival per session gives the exact answer
    whatever order the log was read in; a session is late when its first
    export came at or after its month's close.
    """
    arrivals = spark.read.schema(ARRIVALS).parquet(arrivals_path)
    return _month_report(_fold_arrivals(arrivals), lateness_days)


# -- skill counts with retraction ------------------------------------------
LOGGED_CLASS = ["member_id", "date_text", "class_text"]


def skill_count_stream(log_stream: DataFrame, move_catalog: DataFrame, table_path: str,
                       checkpoint: str, available_now: bool = True) -> None:
    """Stream what each version of a logged class contributes to the move counts.

    A logged class is (member, date text, class text), compared as typed, so
    a blank class and a null one differ. Every micro-batch writes the latest
    versions among its own rows, with their resolved moves as (name, number
    of catalog ids with that name), so a name listed twice counts twice.
    :func:`current_skill_counts` takes the latest version over all batches,
    so a newer export retracts what the older one contributed. No state is
    kept between batches, and a replayed batch rewrites its own folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        current = merge_log_exports(batch)
        current = current.withColumns({"row_digest": row_digest(current), "date_text": F.col("date"),
                                       "class_text": present_text("class")})
        dated = (clean_wide_log(current, keep=[*LOG_COLUMNS, "row_digest", "date_text", "class_text"])
                 .withColumn("_date", parse_sheet_date("date")).where(F.col("_date").isNotNull()))
        ids_per_name = move_catalog.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
        moves = []
        for k, slot in enumerate(MOVE_SLOTS, start=1):
            names = ids_per_name.select(F.col("name").alias(f"_name{k}"), F.col("n").alias(f"_n{k}"))
            dated = dated.join(names, dated[slot] == names[f"_name{k}"], "left")
            moves.append(F.when(F.col(f"_n{k}").isNotNull(),
                                F.struct(F.col(slot).alias("move"), F.col(f"_n{k}").alias("n"))))
        logged = dated.select(*LOGGED_CLASS, "exported_at", "row_digest", year_key("_date").alias("year"),
                              F.filter(F.array(*moves), lambda m: m.isNotNull()).alias("moves"))
        append_table(logged, table_path, batch_id)

    run_batches(log_stream, write, checkpoint, available_now)


def current_skill_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Times per (move, year) over the latest version of every logged class, exact repeats counted once."""
    stored = spark.read.parquet(table_path).drop("batch_id")
    latest = stored.groupBy(*LOGGED_CLASS).agg(F.max("exported_at").alias("exported_at"))
    current = (stored.join(latest, [*LOGGED_CLASS, "exported_at"], "left_semi")
               .dropDuplicates([*LOGGED_CLASS, "exported_at", "row_digest"]))
    uses = current.select("year", F.inline("moves"))
    return (uses.groupBy("move", "year").agg(F.sum("n").cast("long").alias("times"))
            .select("move", "year", "times"))
