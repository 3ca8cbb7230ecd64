"""A five-row training log and its catalogs, with hand-derived expectations.

The log rows, names and notes are made up for the tests.
"""

from __future__ import annotations

RAW_HEADER = ["member_id", "Date", "Class", "Notes", "Position 1", "Position 2", "Position 3",
              "Move #1", "Move #2", "Move #3", "Move #4", "Week", "exported_at"]

LOG_ROWS = [
    ("7", "2022-11-07", "Morning Basics", "first day", "Guard", "", "", "Arm Lock", "Collar Choke", "", "", "1",
     "2022-11-08 10:00:00"),
    ("7", "2022-11-07", "Open Session", "", "", "", "", "", "", "", "", "1", "2022-11-08 10:00:00"),
    ("7", "2022-12-06", "Evening Drills", "", "Mount", "", "Guard", "Hip Sweep", "Hip Sweep", "", "", "5",
     "2022-12-07 10:00:00"),
    ("7", "1/4/2023", "Evening Drills", "sore, tired", "Mount", "Standing", "", "L’Escape", "", "", "Arm Lock",
     "9", "2023-01-05 10:00:00"),
    ("7", "2023-03-04", "Morning Basics", "", "", "", "", "Foot Lock", "", "", "", "17", "2023-03-05 10:00:00"),
]

CLASS_ROWS = [(1, "Gi", 75, "North Gym", "Morning Basics"), (2, "No Gi", 60, "North Gym", "Evening Drills"),
              (3, "Gi", 60, "North Gym", "Open Session")]
POSITION_ROWS = [(1, "Guard"), (2, "Mount"), (3, "Standing"), (4, "Turtle")]
MOVE_ROWS = [(1, "Submission", "Arm Lock"), (2, "Submission", "Collar Choke"), (3, "Sweep", "Hip Sweep"),
             (4, "Submission", "Foot Lock"), (5, "Submission", "Foot Lock"), (6, "Defence", "L’Escape")]


def raw_log(spark, rows=None, header=None):
    header = header or RAW_HEADER
    schema = ", ".join(f"`{h}` string" for h in header)
    return spark.createDataFrame(rows if rows is not None else LOG_ROWS, schema)


def catalogs(spark, moves=None):
    from tatami.plans.ingest import Catalogs
    classes = spark.createDataFrame(CLASS_ROWS, "id int, type string, duration int, location string, name string")
    positions = spark.createDataFrame(POSITION_ROWS, "id int, name string")
    move_df = spark.createDataFrame(moves or MOVE_ROWS, "id int, type string, name string")
    return Catalogs(classes, move_df, positions)
