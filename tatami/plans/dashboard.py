"""Everything the dashboard shows, read from the stored marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatami.functions.text import hours_from_minutes
from tatami.operators import reports
from tatami.operators.metrics import CLASSES, MINUTES, MONTHS
from tatami.plans.marts import MART_NAMES
from tatami.sources.store import TableStore


def _section(rows: DataFrame, section: str, item: Column, number: Column | None = None,
             label: Column | None = None) -> DataFrame:
    return rows.select("view", F.lit(section).alias("section"), item.alias("item"),
                       (F.lit(None) if number is None else number).cast("double").alias("number"),
                       (F.lit(None) if label is None else label).cast("string").alias("label"))


def dashboard_page(store: TableStore, view: str | None = None) -> DataFrame:
    """One row per view, section and item, with a ``number`` or a ``label``.

    ``view`` is 'overall' or a year, in any case and with spaces around it;
    without it, every view comes, and an unknown one gives no rows. All tables
    are read as published at one moment, so marts of two refreshes never mix.
    Figures without a value have no row.
    """
    store = store.snapshot()
    attendance, moves, positions = (store.read(name) for name in MART_NAMES)
    in_view = F.col("aggregation_category").isin("year", "overall")
    figures = attendance.where(in_view).withColumn("view", F.col("aggregation_value"))
    items = {MONTHS: "months_trained", CLASSES: "classes_attended", MINUTES: "class_hours"}
    name = F.coalesce(*[F.when(F.col("metric_name") == metric, F.lit(item)) for metric, item in items.items()])
    number = F.when(F.col("metric_name") == MINUTES, hours_from_minutes("metric_value")).otherwise(F.col("metric_value"))

    month = F.col("aggregation_value")
    months = (attendance.where((F.col("aggregation_category") == "month") & (F.col("metric_name") == CLASSES))
              .select(month.alias("month"), "metric_value",
                      F.explode(F.array(F.lit("overall"), F.substring_index(month, "-", 1))).alias("view")))

    counts = reports.skill_counts(moves, positions)
    ranked = reports.rank_skills(counts)
    headlines = reports.leader_headline(reports.most_practiced(ranked))
    times, skill = F.col("num_times_practiced"), F.col("skill")

    views = None
    for mart in (attendance, moves, positions):
        found = mart.where(in_view).select(F.col("aggregation_value").alias("view"))
        views = found if views is None else views.union(found)
    updated = reports.last_updated(store.read("class_attendance")).select("label").scalar()

    page = (_section(figures, "kpi", name, number)
            .union(_section(counts.where("skill_type = 'position'"), "position", skill, times))
            .union(_section(counts.where("skill_type = 'move'"), "move", skill, times))
            .union(_section(reports.top_skills(ranked).where("skill_type = 'move'"), "top_move", skill, times))
            .union(_section(months, "month", F.col("month"), F.col("metric_value")))
            .union(_section(headlines, "headline", F.col("skill_type"), label=F.col("headline")))
            .union(_section(views.distinct(), "updated", F.lit("attendance"), label=updated)))
    page = page.where("number is not null or label is not null")
    return page if view is None else page.where(F.col("view") == view.strip().lower())
