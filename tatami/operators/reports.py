"""Report queries over the marts: lookups, headline figures, rankings and series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.functions.dates import month_name
from tatami.functions.text import hours_from_minutes, leader_headline_text, months_label, utc_label
from tatami.operators.metrics import CLASSES, MINUTES, MONTHS
from tatami.operators.ranking import small_group_rank


def resolve_view(view: str | None) -> tuple[str, str]:
    """(aggregation_category, aggregation_value) selected by a dashboard view.

    A view that, trimmed, parses as an integer selects that year; any other
    text, in any case, selects the overall figures.
    """
    text = (view or "").strip()
    try:
        return "year", str(int(text))
    except ValueError:
        return "overall", "overall"


def metric_slice(mart: DataFrame, metric: str, view: str | None) -> DataFrame:
    """Rows of a mart for one metric and view; the predicate reaches the scan."""
    category, value = resolve_view(view)
    return mart.where((F.col("metric_name") == metric) & (F.col("aggregation_category") == category)
                      & (F.col("aggregation_value") == value))


def metric_value(mart: DataFrame, metric: str = CLASSES, view: str | None = "overall") -> DataFrame:
    """The one metric value for a view; no row when the mart has none."""
    return metric_slice(mart, metric, view).select("metric_value")


def time_spent_training(mart: DataFrame, view: str | None = "overall") -> DataFrame:
    """Months trained in the view, as '<n> months'; no row when the view has none."""
    return metric_slice(mart, MONTHS, view).select(months_label("metric_value").alias("time_spent_training"))


def classes_attended(mart: DataFrame, view: str | None = "overall") -> DataFrame:
    """Classes attended in the view."""
    return metric_slice(mart, CLASSES, view).select(F.col("metric_value").alias("classes_attended"))


def class_hours(mart: DataFrame, view: str | None = "overall") -> DataFrame:
    """Hours in class in the view, minutes divided by 60, unrounded."""
    return metric_slice(mart, MINUTES, view).select(hours_from_minutes("metric_value").alias("class_hours"))


def kpi_summary(mart: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Months trained, classes attended and hours in class for every view.

    One pivot over the year and overall rows of the attendance mart; the
    pivot values are given, so no extra pass discovers them.
    """
    by = list(by)
    views = mart.where(F.col("aggregation_category").isin("year", "overall"))
    wide = (views.groupBy(*by, F.col("aggregation_value").alias("view"))
            .pivot("metric_name", [MONTHS, CLASSES, MINUTES]).agg(F.max("metric_value")))
    return wide.select(*by, "view", months_label(MONTHS).alias("months_trained"),
                       F.col(CLASSES).cast("long").alias("classes_attended"),
                       hours_from_minutes(MINUTES).alias("class_hours"))


def skill_counts(move_mart: DataFrame, position_mart: DataFrame) -> DataFrame:
    """Times practiced per (skill type, view, skill), named skills only."""
    def one(mart: DataFrame, skill: str) -> DataFrame:
        return (mart.where(F.col(skill).isNotNull())
                .select(F.lit(skill).alias("skill_type"), F.col("aggregation_value").alias("view"),
                        F.col(skill).alias("skill"),
                        F.col("metric_value").alias("num_times_practiced")))
    return one(move_mart, "move").unionByName(one(position_mart, "position"))


def classes_per_month(mart: DataFrame, view: str | None = "overall") -> DataFrame:
    """Monthly series of classes attended, for all history or one year.

    'overall' (any case) keeps every month; a four-digit year keeps that
    year's months; months without attendance are absent.
    """
    monthly = mart.where((F.col("metric_name") == CLASSES) & (F.col("aggregation_category") == "month"))
    text = (view or "overall").strip()
    if text.lower() != "overall":
        monthly = monthly.where(F.col("aggregation_value").startswith(f"{text}-")
                                if text.isdigit() and len(text) == 4 else F.lit(False))
    key = F.col("aggregation_value")
    return monthly.select(F.substring(key, 1, 4).alias("year"), F.substring(key, 6, 2).alias("month"),
                          month_name(key).alias("month_name"),
                          F.col("metric_value").alias("num_classes"))


def rank_skills(counts: DataFrame) -> DataFrame:
    """Competition rank of each skill within its (skill type, view).

    A view holds at most one row per catalog name, so each window
    partition is bounded by the catalog size.
    """
    return small_group_rank(counts, ["skill_type", "view"], "num_times_practiced")


def sort_skills(counts: DataFrame) -> DataFrame:
    """Skills ordered by count descending within each view, names breaking ties."""
    return counts.orderBy("skill_type", "view", F.desc("num_times_practiced"), "skill")


def top_skills(ranked: DataFrame, rank_below: int | None = 10) -> DataFrame:
    """Ranked skills with rank strictly below the bound; ties at the edge go together."""
    if rank_below is None:
        return ranked
    return ranked.where(F.col("rank") < F.lit(rank_below))


def most_practiced(ranked: DataFrame) -> DataFrame:
    """Every skill tied for the top count of its view."""
    return ranked.where(F.col("rank") == 1).drop("rank")


def leader_headline(leaders: DataFrame) -> DataFrame:
    """The sentence naming each view's leaders.

    The leaders of a view are gathered into an array; a view has at most
    one leader per catalog name, so the array is bounded.
    """
    grouped = leaders.groupBy("skill_type", "view").agg(F.collect_list("skill").alias("_names"))
    return grouped.select("skill_type", "view",
                          leader_headline_text(F.col("_names"), F.col("skill_type"), F.col("view"))
                          .alias("headline"))


def last_updated(attendance: DataFrame) -> DataFrame:
    """Latest non-null ``updated_at`` and its dashboard label, as exactly one row."""
    latest = attendance.agg(F.max("updated_at").alias("last_updated"))
    return latest.select("last_updated", utc_label("last_updated").alias("label"))


def member_leaders(member_move_mart: DataFrame, member_position_mart: DataFrame) -> DataFrame:
    """Each member's most practiced moves and positions overall, ties kept."""
    def one(mart: DataFrame, skill: str) -> DataFrame:
        return (mart.where((F.col("aggregation_category") == "overall") & F.col(skill).isNotNull())
                .select("member_id", F.lit(skill).alias("skill_type"), F.col(skill).alias("skill"),
                        F.col("metric_value").alias("num_times_practiced")))
    both = one(member_move_mart, "move").unionByName(one(member_position_mart, "position"))
    ranked = small_group_rank(both, ["member_id", "skill_type"], "num_times_practiced")
    return ranked.where(F.col("rank") == 1).drop("rank")
