"""Single-grain aggregates, and the unions of grains that the marts fuse.

Each function computes one metric at one grain in the marts' long format.
The marts compute all grains in one aggregation; these are the same
figures one at a time, for callers that need only one, and as a check that
the fused marts equal the union of their parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.operators.metrics import CLASSES, MINUTES, MONTHS, TIMES

_MEASURES = {
    CLASSES: lambda: F.count(F.lit(1)),
    MINUTES: lambda: F.sum("class_duration"),
    MONTHS: lambda: F.count_distinct("month"),
}


def attendance_grain(joined: DataFrame, metric: str, grain: str) -> DataFrame:
    """One attendance metric at grain 'month', 'year' or 'overall'.

    The overall grain groups by a constant, so an empty fact gives no row.
    """
    measure = _MEASURES[metric]().cast("long").alias("metric_value")
    if grain == "overall":
        grouped = joined.groupBy(F.lit("overall").alias("aggregation_value")).agg(measure)
    else:
        grouped = joined.groupBy(F.col(grain).alias("aggregation_value")).agg(measure)
    return grouped.select(F.lit(metric).alias("metric_name"), F.lit(grain).alias("aggregation_category"),
                          "aggregation_value", "metric_value")


def skill_grain(joined: DataFrame, skill: str, grain: str) -> DataFrame:
    """Times each skill name was practiced, per year or overall."""
    value = F.col("year") if grain == "year" else F.lit("overall")
    grouped = joined.groupBy(skill, value.alias("aggregation_value")).agg(
        F.count(F.lit(1)).cast("long").alias("metric_value"))
    return grouped.select(skill, F.lit(TIMES).alias("metric_name"), F.lit(grain).alias("aggregation_category"),
                          "aggregation_value", "metric_value")


ATTENDANCE_GRAINS = [(MINUTES, "year"), (CLASSES, "year"), (CLASSES, "month"), (MINUTES, "month"),
                     (CLASSES, "overall"), (MINUTES, "overall"), (MONTHS, "year"), (MONTHS, "overall")]


def union_attendance_grains(joined: DataFrame) -> DataFrame:
    """The eight attendance aggregates stacked (each reads the model again)."""
    parts = [attendance_grain(joined, m, g) for m, g in ATTENDANCE_GRAINS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_skill_grains(joined: DataFrame, skill: str) -> DataFrame:
    """The year and overall skill counts stacked."""
    return skill_grain(joined, skill, "year").unionByName(skill_grain(joined, skill, "overall"))
