"""Per-member time series: streaks, breaks, filled monthly series, trends and cohorts.

Windows here are partitioned by member over rows already reduced to one
per member and period (week, day, month or year), so a partition is bounded
by the calendar span, not by how many classes a member logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tatami.functions.dates import month_key, month_start, months_between_keys, week_start

YEAR = 12       # months
FADE = 0.15     # how much less a month tells about the next one than the month after it


def member_month_counts(attendance: DataFrame) -> DataFrame:
    """Attendance rows per (member, 'yyyy-MM' month), with partial map-side counts."""
    return (attendance.groupBy("member_id", month_key("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("classes")))


def training_streaks(attendance: DataFrame) -> DataFrame:
    """Each member's longest run of consecutive Monday-to-Sunday weeks with a class.

    Gaps and islands: over distinct (member, week), week number minus its
    row number is constant along a run of consecutive weeks.
    """
    weeks = attendance.select("member_id", week_start("date").alias("week")).distinct()
    week_no = F.floor(F.datediff("week", F.lit("1970-01-05").cast("date")) / 7)
    order = Window.partitionBy("member_id").orderBy("week")
    islands = weeks.select("member_id", "week", (week_no - F.row_number().over(order)).alias("_island"))
    runs = (islands.groupBy("member_id", "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("week").alias("_start")))
    best = (runs.groupBy("member_id")
            .agg(F.max(F.struct("_len", (-F.unix_date("_start")).alias("_neg"))).alias("_best"),
                 F.sum("_len").alias("active_weeks")))
    return best.select("member_id", F.col("_best._len").cast("int").alias("longest_streak_weeks"),
                       F.date_from_unix_date(-F.col("_best._neg")).alias("streak_start"),
                       F.col("active_weeks").cast("int").alias("active_weeks"))


def longest_break(attendance: DataFrame) -> DataFrame:
    """Each member's longest gap in days between consecutive attended days (earliest on ties)."""
    days = attendance.select("member_id", "date").distinct()
    order = Window.partitionBy("member_id").orderBy("date")
    gaps = (days.select("member_id", F.col("date").alias("break_from"),
                        F.lead("date").over(order).alias("_next"))
            .where(F.col("_next").isNotNull())
            .select("member_id", "break_from", F.datediff("_next", "break_from").alias("break_days")))
    best = gaps.groupBy("member_id").agg(
        F.max(F.struct("break_days", (-F.unix_date("break_from")).alias("_neg"))).alias("_best"))
    return best.select("member_id", F.col("_best.break_days").cast("int").alias("break_days"),
                       F.date_from_unix_date(-F.col("_best._neg")).alias("break_from"),
                       F.date_add(F.date_from_unix_date(-F.col("_best._neg")), F.col("_best.break_days"))
                       .alias("break_to"))


def monthly_series_filled(attendance: DataFrame) -> DataFrame:
    """Every month of each member's span with its class count, idle months as 0.

    The span's months are generated per member from the first and last
    month (one short sequence per member) and left-joined with the counts
    on (member, month), a key unique on both sides.
    """
    counts = member_month_counts(attendance)
    spans = counts.groupBy("member_id").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    months = spans.select("member_id", F.explode(F.sequence(
        month_start("_first"), month_start("_last"), F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    grid = months.select("member_id", month_key("_m").alias("month"))
    return (grid.join(counts, ["member_id", "month"], "left")
            .select("member_id", "month", F.coalesce("classes", F.lit(0)).cast("long").alias("classes")))


def rolling_year_classes(attendance: DataFrame) -> DataFrame:
    """Each member-month with its classes and the trailing twelve-month total."""
    filled = monthly_series_filled(attendance)
    index = (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int"))
    trailing = Window.partitionBy("member_id").orderBy("_idx").rangeBetween(-11, 0)
    return (filled.withColumn("_idx", index)
            .withColumn("classes_12m", F.sum("classes").over(trailing))
            .select("member_id", "month", "classes", F.col("classes_12m").cast("long")))


def member_year_over_year(attendance: DataFrame) -> DataFrame:
    """Classes per member per year of their span, with the previous year's count."""
    counts = attendance.groupBy("member_id", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("_n"))
    spans = counts.groupBy("member_id").agg(F.min("year").alias("_first"), F.max("year").alias("_last"))
    grid = spans.select("member_id", F.explode(F.sequence("_first", "_last")).alias("year"))
    filled = (grid.join(counts, ["member_id", "year"], "left")
              .select("member_id", "year", F.coalesce("_n", F.lit(0)).cast("long").alias("classes")))
    order = Window.partitionBy("member_id").orderBy("year")
    prev = F.lag("classes").over(order)
    return (filled.withColumn("prev_classes", prev)
            .withColumn("change", F.col("classes") - F.col("prev_classes"))
            .select("member_id", F.col("year").cast("int"), "classes", "prev_classes", "change"))


def retention_cohorts(attendance: DataFrame) -> DataFrame:
    """Active members of each first-month cohort k months later, with retention."""
    active = attendance.select("member_id", month_key("date").alias("month")).distinct()
    first = Window.partitionBy("member_id")
    with_cohort = active.withColumn("cohort", F.min("month").over(first))
    offsets = (with_cohort.groupBy("cohort", months_between_keys("month", "cohort").alias("months_since"))
               .agg(F.count(F.lit(1)).alias("active_members")))
    sizes = (offsets.where(F.col("months_since") == 0)
             .select("cohort", F.col("active_members").alias("cohort_size")))
    return (offsets.join(sizes, "cohort", "inner")
            .select("cohort", F.col("months_since").cast("int"), "cohort_size", "active_members",
                    (F.col("active_members") / F.col("cohort_size")).alias("retention")))


def forecast_class_attendance(attendance: DataFrame, class_catalog: DataFrame, month: str | None = None) -> DataFrame:
    """Expected attendance of each class in ``month`` and in each of the twelve months before it.

    The expectation is the mean of the class's monthly counts over the two years
    before, each month weighing 15% less than the one after it; later rows never
    count. Classes without attendance in the twelve months before have no row.
    ``attended`` is the true count, null in ``month``, which defaults to the
    first month that ends after the latest date. An empty table gives no rows.
    """
    number = lambda date: F.year(date) * 12 + F.month(date) - 1
    first, last = attendance.agg(number(F.min("date")), number(F.date_add(F.max("date"), 1))).first()
    if month:
        last = int(month[:4]) * 12 + int(month[5:]) - 1
    if first is None:
        first = last = 0
    counts = attendance.groupBy("class_id", number("date").alias("_month")).agg(F.count(F.lit(1)).alias("_n"))
    ahead = F.explode(F.sequence(F.lit(last - YEAR), F.lit(last))).alias("_for")
    ago = F.col("_for") - F.col("_month")
    weight = F.pow(F.lit(1 - FADE), ago - 1)
    history = F.least(F.col("_for") - first, F.lit(2 * YEAR))
    every_weight = (1 - F.pow(F.lit(1 - FADE), history)) / FADE
    expected = (counts.select("*", ahead).where(ago.between(1, 2 * YEAR)).groupBy("class_id", "_for")
                .agg(F.sum(F.col("_n") * weight).alias("_sum"), F.min(ago).alias("_gap")).where(F.col("_gap") <= YEAR))
    true = counts.select("class_id", F.col("_month").alias("_for"), "_n")
    classes = class_catalog.select(F.col("id").alias("class_id"), F.col("name").alias("class"))
    name = F.format_string("%04d-%02d", F.floor(F.col("_for") / 12), F.col("_for") % 12 + 1)
    return (expected.join(true, ["class_id", "_for"], "left").join(classes, "class_id", "left")
            .select(name.alias("month"), F.col("class_id").cast("int"), "class", (F.col("_sum") / every_weight).alias("expected"),
                    F.when(F.col("_for") < last, F.coalesce("_n", F.lit(0).cast("long"))).alias("attended")))
