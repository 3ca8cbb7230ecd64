"""Activity analyses over the facts: class types, gyms, move mix, pairs and progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tatami.functions.dates import month_key, parse_sheet_date, utc_date, year_key
from tatami.functions.text import hours_from_minutes
from tatami.operators.ranking import histogram_rank, small_group_rank


def minutes_by_class_type(joined: DataFrame) -> DataFrame:
    """Classes and minutes per (year, class type); unknown classes form the null type."""
    return (joined.groupBy("year", "class_type")
            .agg(F.count(F.lit(1)).alias("classes"), F.sum("class_duration").cast("long").alias("minutes")))


def with_location(joined: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """The attendance model with the class's gym (null for an unknown class)."""
    gyms = class_catalog.select(F.col("id").alias("class_id"), "location")
    return joined.join(gyms, "class_id", "left")


def attendance_by_location(joined: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """Per (gym, month): classes, distinct members and minutes.

    The distinct count is exact: rows are first reduced to one per
    (gym, month, member) with partial counts and minutes, then summed.
    """
    located = with_location(joined, class_catalog)
    per_member = (located.groupBy("location", "month", "member_id")
                  .agg(F.count(F.lit(1)).alias("_classes"), F.sum("class_duration").alias("_minutes")))
    return (per_member.groupBy("location", "month")
            .agg(F.sum("_classes").alias("classes"), F.count(F.lit(1)).alias("members"),
                 F.sum("_minutes").cast("long").alias("minutes")))


def move_type_mix(moves_practiced: DataFrame, move_catalog: DataFrame) -> DataFrame:
    """Times practiced per (year, move type) and its share of the year."""
    types = move_catalog.select(F.col("id").alias("move_id"), F.col("type").alias("move_type"))
    counted = (moves_practiced.join(types, "move_id", "left")
               .groupBy(year_key("date").alias("year"), "move_type")
               .agg(F.count(F.lit(1)).alias("times_practiced")))
    # One window partition per year over the aggregated (year, type) rows.
    year_total = F.sum("times_practiced").over(Window.partitionBy("year"))
    return counted.withColumn("share", F.col("times_practiced") / year_total)


def skill_pairs(moves_practiced: DataFrame) -> DataFrame:
    """Sessions in which each unordered pair of different moves was practiced together.

    Each session is reduced to its set of distinct move ids (bounded by the
    move catalog however many rows the session holds). Sessions with the
    same set are then counted together, so the pairs of a set are expanded
    once per distinct set, weighted by its session count, and never by
    self-joining the fact. Pair counts are summed with partial aggregation.
    """
    sets = (moves_practiced.select("member_id", "date", "class_id", "move_id").distinct()
            .groupBy("member_id", "date", "class_id")
            .agg(F.sort_array(F.collect_list("move_id")).alias("moves"))
            .where(F.size("moves") >= 2))
    weighted = sets.groupBy("moves").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("moves") - 1),
        lambda i: F.transform(F.slice("moves", i + 1, F.size("moves") - i),
                              lambda b: F.struct(F.element_at("moves", i).alias("move_a"), b.alias("move_b")))))
    exploded = weighted.select("n", F.inline(pairs))
    return (exploded.groupBy("move_a", "move_b").agg(F.sum("n").alias("sessions"))
            .select(F.col("move_a").cast("int"), F.col("move_b").cast("int"), "sessions"))


def first_practice(moves_practiced: DataFrame) -> DataFrame:
    """First and last date, row count and distinct sessions per (member, move)."""
    per_session = (moves_practiced.groupBy("member_id", "move_id", "date", "class_id")
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_session.groupBy("member_id", "move_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.sum("_n").alias("times"), F.count(F.lit(1)).alias("sessions")))


def new_moves_per_month(moves_practiced: DataFrame) -> DataFrame:
    """Moves practiced for the first time per (member, month), with the running total.

    The running total is a window per member over that member's months
    with news, which are bounded by the calendar span.
    """
    first = (moves_practiced.groupBy("member_id", "move_id").agg(F.min("date").alias("_first"))
             .select("member_id", month_key("_first").alias("month")))
    news = first.groupBy("member_id", "month").agg(F.count(F.lit(1)).alias("new_moves"))
    running = (Window.partitionBy("member_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return news.withColumn("total_moves", F.sum("new_moves").over(running))


def class_popularity_rank(attendance: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """Per year, every class ranked by attendances, with distinct members.

    A year holds at most one row per class id, so the ranking window is
    bounded by the number of classes.
    """
    names = class_catalog.select(F.col("id").alias("class_id"), F.col("name").alias("class"))
    per_member = (attendance.groupBy(year_key("date").alias("year"), "class_id", "member_id")
                  .agg(F.count(F.lit(1)).alias("_n")))
    per_class = (per_member.groupBy("year", "class_id")
                 .agg(F.sum("_n").alias("attendances"), F.count(F.lit(1)).alias("members")))
    named = per_class.join(names, "class_id", "left")
    ranked = small_group_rank(named, ["year"], "attendances")
    return ranked.select("year", "class_id", "class", "attendances", "members", "rank")


def member_hours_leaderboard(joined: DataFrame) -> DataFrame:
    """Per year, members ranked by hours in class (0 hours when no duration is known).

    A year can hold every member, so the rank comes from the histogram of
    distinct hour totals rather than a window over all members of a year.
    """
    per_member = (joined.groupBy("year", "member_id")
                  .agg(F.count(F.lit(1)).alias("classes"),
                       F.coalesce(F.sum("class_duration"), F.lit(0)).alias("_minutes")))
    hours = per_member.select("year", "member_id", "classes", hours_from_minutes("_minutes").alias("hours"))
    return histogram_rank(hours, ["year"], "hours").select("year", "member_id", "classes", "hours", "rank")


def unpracticed_catalog_entries(move_catalog: DataFrame, position_catalog: DataFrame,
                                moves_practiced: DataFrame, positions_practiced: DataFrame) -> DataFrame:
    """Catalog rows whose id no practiced row uses."""
    def one(catalog: DataFrame, practiced: DataFrame, skill_id: str, skill_type: str) -> DataFrame:
        used = practiced.select(F.col(skill_id).alias("id")).distinct()
        return (catalog.join(used, "id", "left_anti")
                .select(F.lit(skill_type).alias("skill_type"), "id", "name"))
    return (one(move_catalog, moves_practiced, "move_id", "move")
            .unionByName(one(position_catalog, positions_practiced, "position_id", "position")))


def export_lag_profile(clean_log: DataFrame) -> DataFrame:
    """How many days after the class each log row was exported, per class month."""
    dated = clean_log.select(parse_sheet_date("date").alias("_date"), "exported_at").where(F.col("_date").isNotNull())
    lag = F.datediff(utc_date("exported_at"), F.col("_date"))
    return (dated.select(month_key("_date").alias("month"), lag.alias("lag_days"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lag_days") <= 7).alias("within_7"),
                 F.count_if(F.col("lag_days") <= 28).alias("within_28"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))
