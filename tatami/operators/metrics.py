"""Long-format metric marts at month, year and overall grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = "num_classes_attended"
MINUTES = "num_class_minutes"
MONTHS = "num_months_trained"
TIMES = "num_times_practiced"


def _grain(year_grouped: str, month_grouped: str | None = None):
    """Category and value columns from grouping flags."""
    if month_grouped is None:
        category = F.when(F.grouping(year_grouped) == 1, F.lit("overall")).otherwise(F.lit("year"))
        value = F.when(F.grouping(year_grouped) == 1, F.lit("overall")).otherwise(F.col(year_grouped))
        return category, value
    category = (F.when(F.grouping(year_grouped) == 1, F.lit("overall"))
                .when(F.grouping(month_grouped) == 1, F.lit("year"))
                .otherwise(F.lit("month")))
    value = (F.when(F.grouping(year_grouped) == 1, F.lit("overall"))
             .when(F.grouping(month_grouped) == 1, F.col(year_grouped))
             .otherwise(F.col(month_grouped)))
    return category, value


def attendance_metrics(joined: DataFrame, by: Sequence[str] = (), times: str | None = None) -> DataFrame:
    """Classes, minutes and months trained per month, year and overall.

    ``joined`` is the attendance model (``attendance_joined``); ``by`` adds
    grouping columns such as ``member_id``, giving one mart per member at once.
    ``times`` names a column telling how many rows of the fact each row stands for.

    Only one aggregation reads the fact: rows per (by, year, month), with
    map-side partial counts, so the shuffle carries one row per key and task.
    The year and overall grains are grouping sets over that small result:
    classes and minutes are sums of the monthly figures and months trained
    is the number of monthly rows. Sums ignore nulls, so minutes are null
    only when no duration is known. Months without attendance have no row,
    and an empty fact gives no rows at all.
    """
    by = list(by)
    rows = F.col(times) if times else F.lit(1)
    monthly = (joined.groupBy(*by, "year", "month")
               .agg(F.sum(rows).alias("classes"), F.sum(F.col("class_duration") * rows).alias("minutes")))
    sets = [[*by, "year", "month"], [*by, "year"], list(by)]
    category, value = _grain("year", "month")
    grains = (monthly.groupingSets(sets, *by, "year", "month")
              .agg(F.sum("classes").alias(CLASSES), F.sum("minutes").cast("long").alias(MINUTES),
                   F.count("month").alias(MONTHS),
                   category.alias("aggregation_category"), value.alias("aggregation_value")))
    long = grains.unpivot([*by, "aggregation_category", "aggregation_value"],
                          [CLASSES, MINUTES, MONTHS], "metric_name", "metric_value")
    long = long.where((F.col("aggregation_category") != "month") | (F.col("metric_name") != MONTHS))
    return long.select(*by, "metric_name", "aggregation_category", "aggregation_value",
                       F.col("metric_value").cast("long").alias("metric_value"))


def skill_metrics(joined: DataFrame, skill: str, by: Sequence[str] = (), times: str | None = None) -> DataFrame:
    """Times each skill name was practiced, per year and overall.

    Rows are grouped by the skill's name, so ids sharing a name count
    together and unknown ids form one null-named group. Both grains come
    from one aggregation with two grouping sets, so the fact is read and
    shuffled once, after map-side partial counts. ``times`` is as in
    ``attendance_metrics``.
    """
    by = list(by)
    category, value = _grain("year")
    grains = (joined.groupingSets([[*by, skill, "year"], [*by, skill]], *by, skill, "year")
              .agg(F.sum(times if times else F.lit(1)).alias("metric_value"),
                   category.alias("aggregation_category"), value.alias("aggregation_value")))
    return grains.select(*by, skill, F.lit(TIMES).alias("metric_name"), "aggregation_category",
                         "aggregation_value", F.col("metric_value").cast("long").alias("metric_value"))
