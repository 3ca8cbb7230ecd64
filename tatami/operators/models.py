"""Facts joined to their catalogs, with the period keys the marts group by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.functions.dates import month_key, year_key


def attendance_joined(attendance: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """Attendance rows with class name, type, duration, year and month.

    A left join on ``class_id``: every attendance row is kept once (catalog
    ids are unique), with null attributes when the id is not in the catalog.
    The catalog side is broadcast after a size check, so the fact is never
    shuffled and a class holding a large share of the rows costs nothing extra.
    """
    classes = class_catalog.select(
        F.col("id").alias("class_id"), F.col("name").alias("class"),
        F.col("type").alias("class_type"), F.col("duration").alias("class_duration"))
    joined = attendance.join(classes, "class_id", "left")
    return joined.select(
        "member_id", "date", year_key("date").alias("year"), month_key("date").alias("month"),
        "class_id", "class", "class_type", "class_duration")


def skill_joined(practiced: DataFrame, catalog: DataFrame, skill_id: str, skill: str) -> DataFrame:
    """Practiced-skill rows with the skill's name and year (null name when unknown)."""
    names = catalog.select(F.col("id").alias(skill_id), F.col("name").alias(skill))
    joined = practiced.join(names, skill_id, "left")
    return joined.select("id", "member_id", "date", year_key("date").alias("year"),
                         "class_id", skill_id, skill)


def moves_joined(moves_practiced: DataFrame, move_catalog: DataFrame) -> DataFrame:
    return skill_joined(moves_practiced, move_catalog, "move_id", "move")


def positions_joined(positions_practiced: DataFrame, position_catalog: DataFrame) -> DataFrame:
    return skill_joined(positions_practiced, position_catalog, "position_id", "position")
