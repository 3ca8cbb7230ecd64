"""Declared schemas of the catalogs, the facts and the wide log."""

from __future__ import annotations

from pyspark.sql import types as T

AUDIT_FIELDS = [
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
]

CLASS_CATALOG = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("duration", T.IntegerType(), False),
    T.StructField("location", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    *AUDIT_FIELDS,
])

MOVE_CATALOG = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    *AUDIT_FIELDS,
])

POSITION_CATALOG = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    *AUDIT_FIELDS,
])

CATALOGS = {"class": CLASS_CATALOG, "move": MOVE_CATALOG, "position": POSITION_CATALOG}

CLASS_ATTENDANCE = T.StructType([
    T.StructField("member_id", T.LongType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("class_id", T.IntegerType(), False),
    T.StructField("notes", T.StringType(), True),
    *AUDIT_FIELDS,
])


def practiced_schema(skill_id: str) -> T.StructType:
    """Schema of a practiced-skill fact whose skill column is ``skill_id``."""
    return T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("member_id", T.LongType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("class_id", T.IntegerType(), False),
        T.StructField(skill_id, T.IntegerType(), False),
        *AUDIT_FIELDS,
    ])


MOVES_PRACTICED = practiced_schema("move_id")
POSITIONS_PRACTICED = practiced_schema("position_id")

FACTS = {
    "class_attendance": CLASS_ATTENDANCE,
    "moves_practiced": MOVES_PRACTICED,
    "positions_practiced": POSITIONS_PRACTICED,
}

# Slot columns of the wide log, in sheet order.
POSITION_SLOTS = ["position1", "position2", "position3"]
MOVE_SLOTS = ["move1", "move2", "move3", "move4"]

# Columns of the wide log that the load uses, in the order it keeps them.
LOG_COLUMNS = ["member_id", "date", "class", "notes", *POSITION_SLOTS, *MOVE_SLOTS, "exported_at"]
LOG_TEXT_COLUMNS = ["date", "class", "notes", *POSITION_SLOTS, *MOVE_SLOTS]

# Columns that identify one logged version of a session: everything the
# member typed, without the export time.
LOG_VERSION_COLUMNS = ["member_id", "date", "class", "notes", *POSITION_SLOTS, *MOVE_SLOTS]

# Long-format mart columns.
METRIC_COLUMNS = ["metric_name", "aggregation_category", "aggregation_value", "metric_value"]


def required_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]
