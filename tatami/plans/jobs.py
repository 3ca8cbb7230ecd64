"""Runnable jobs: each reads the tables under ``root`` and returns a DataFrame.

``root`` is a folder holding one Parquet table per name (``training_log``,
the three catalogs and the three stored facts). Jobs that store results
(loads, mart refreshes, catalog seeding, streams) write into a fresh
:class:`~tatami.sources.store.TableStore` under the session's shared
checkpoint folder, seeded with the facts found under ``root``; they never
write under ``root``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.operators import activity, advice, grains, quality, reports, series, sketches
from tatami.operators.cleaning import clean_wide_log, normalize_headers
from tatami.operators.keys import dimension_ids
from tatami.operators.metrics import CLASSES, MINUTES, MONTHS, attendance_metrics, skill_metrics
from tatami.operators.models import attendance_joined, moves_joined, positions_joined
from tatami.plans import catalogs as catalog_plans
from tatami.plans import changes, dashboard, ingest, marts, merges, repair, sheet_load, validation
from tatami.session import checkpoint_dir
from tatami.sources.store import TableStore
from tatami.sources.tables import read_table


class Tables:
    """Lazy readers for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def catalogs(self) -> ingest.Catalogs:
        return ingest.Catalogs(self.class_catalog, self.move_catalog, self.position_catalog)

    def clean_log(self) -> DataFrame:
        return clean_wide_log(self.training_log)


def new_store(spark: SparkSession, root: str, purpose: str) -> TableStore:
    """A fresh store under the shared checkpoint folder, seeded from ``root``."""
    base = checkpoint_dir(spark).rstrip("/")
    return TableStore(spark, f"{base}/tatami-{purpose}-{uuid.uuid4().hex}", seed_root=root)


# -- log preparation ------------------------------------------------------
def normalize_headers_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_headers(Tables(spark, root).training_log)


def clean_wide_log_job(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).clean_log()


def parse_log_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_log_dates(Tables(spark, root).training_log)


def unpivot_moves_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.unpivot_skill(Tables(spark, root).clean_log(), ingest.MOVES)


def unpivot_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.unpivot_skill(Tables(spark, root).clean_log(), ingest.POSITIONS)


def normalize_log_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.normalize_log(t.clean_log(), t.class_catalog)


def dimension_ids_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parts = [dimension_ids(catalog).select(F.lit(name).alias("catalog_name"), "id", "name")
             for name, catalog in (("class", t.class_catalog), ("move", t.move_catalog),
                                   ("position", t.position_catalog))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def resolve_class_ids_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.resolve_class_ids(t.clean_log(), t.class_catalog).select(
        "member_id", "date", "class", "class_id")


def resolve_move_ids_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.resolve_skill_ids(t.clean_log(), t.move_catalog, ingest.MOVES)


def resolve_position_ids_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.resolve_skill_ids(t.clean_log(), t.position_catalog, ingest.POSITIONS)


def build_class_attendance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.build_class_attendance(t.clean_log(), t.class_catalog)


def build_moves_practiced_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.build_practiced(t.clean_log(), t.catalogs(), ingest.MOVES)


def build_positions_practiced_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.build_practiced(t.clean_log(), t.catalogs(), ingest.POSITIONS)


def merge_log_exports_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.merge_log_exports(Tables(spark, root).training_log)


def log_repeated_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.log_repeated_sessions(t.clean_log(), t.class_catalog)


def export_lag_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.export_lag_profile(Tables(spark, root).clean_log())


# -- checks ---------------------------------------------------------------
def unresolved_names_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.unresolved_log_names(t.clean_log(), t.catalogs())


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validation.check_not_null(t.class_attendance, t.moves_practiced, t.positions_practiced,
                                     t.class_catalog, t.move_catalog, t.position_catalog)


def check_unique_key_job(spark: SparkSession, root: str) -> DataFrame:
    att = Tables(spark, root).class_attendance
    return quality.repeated_keys(att, quality.SESSION_KEY, att.columns).select(
        "member_id", "date", "class_id", "rows", "distinct_rows")


def check_foreign_key_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.missing_references([
        ("class_attendance", t.class_attendance, [("class_id", t.class_catalog)]),
        ("moves_practiced", t.moves_practiced, [("class_id", t.class_catalog), ("move_id", t.move_catalog)]),
        ("positions_practiced", t.positions_practiced,
         [("class_id", t.class_catalog), ("position_id", t.position_catalog)]),
    ])


def check_session_key_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    att = t.class_attendance
    return (quality.orphan_sessions(t.moves_practiced, att, "moves_practiced")
            .unionByName(quality.orphan_sessions(t.positions_practiced, att, "positions_practiced")))


def duplicate_catalog_names_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (quality.duplicate_names(t.class_catalog, "class")
            .unionByName(quality.duplicate_names(t.move_catalog, "move"))
            .unionByName(quality.duplicate_names(t.position_catalog, "position")))


def validate_stored_facts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validation.validate_stored_facts(t.class_attendance, t.moves_practiced, t.positions_practiced,
                                            t.class_catalog, t.move_catalog, t.position_catalog)


# -- loads and refreshes ------------------------------------------------------
def ingest_training_log_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.ingest_training_log(t.training_log, t.catalogs(), new_store(spark, root, "ingest"))


def ingest_by_member_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.ingest_by_member(t.training_log, t.catalogs(), new_store(spark, root, "member-ingest"))


def refresh_marts_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.refresh_marts(new_store(spark, root, "marts"), Tables(spark, root).catalogs())


def weekly_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.weekly_refresh(t.training_log, t.catalogs(), new_store(spark, root, "weekly"),
                                dt.datetime.now(dt.timezone.utc))


def load_sheet_exports_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sheet_load.load_sheet_exports(t.sheet_exports, t.catalogs(), new_store(spark, root, "sheets"))


def load_repaired_log_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return repair.load_repaired_log(t.training_log, t.catalogs(), new_store(spark, root, "repaired"))


def refresh_changed_members_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return changes.refresh_changed_members(t.training_log, t.catalogs(), new_store(spark, root, "changed"))


def merge_duplicate_skills_job(spark: SparkSession, root: str) -> DataFrame:
    return merges.merge_duplicate_skills(new_store(spark, root, "merged"))


def seed_catalogs_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cats = {"class": t.class_catalog, "move": t.move_catalog, "position": t.position_catalog}
    return catalog_plans.seed_catalogs(cats, new_store(spark, root, "catalogs"))


# -- models and marts -----------------------------------------------------
def attendance_joined_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attendance_joined(t.class_attendance, t.class_catalog)


def moves_joined_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return moves_joined(t.moves_practiced, t.move_catalog)


def positions_joined_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return positions_joined(t.positions_practiced, t.position_catalog)


def _stored_mart(spark: SparkSession, root: str, name: str, mart: DataFrame) -> DataFrame:
    """Store ``mart`` whole under its name, and return the stored table."""
    store = new_store(spark, root, "mart")
    store.replace({name: mart})
    return store.read(name)


def class_attendance_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _stored_mart(spark, root, "class_attendance_metrics",
                        marts.class_attendance_metrics(t.class_attendance, t.class_catalog))


def move_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _stored_mart(spark, root, "move_metrics", marts.move_metrics(t.moves_practiced, t.move_catalog))


def position_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _stored_mart(spark, root, "position_metrics",
                        marts.position_metrics(t.positions_practiced, t.position_catalog))


def member_attendance_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attendance_metrics(attendance_joined(t.class_attendance, t.class_catalog), by=("member_id",))


def member_move_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return skill_metrics(moves_joined(t.moves_practiced, t.move_catalog), "move", by=("member_id",))


def member_position_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return skill_metrics(positions_joined(t.positions_practiced, t.position_catalog), "position",
                         by=("member_id",))


# -- reports --------------------------------------------------------------
def _attendance_mart(t: Tables) -> DataFrame:
    return marts.class_attendance_metrics(t.class_attendance, t.class_catalog)


def _skill_counts(t: Tables) -> DataFrame:
    return reports.skill_counts(marts.move_metrics(t.moves_practiced, t.move_catalog),
                                marts.position_metrics(t.positions_practiced, t.position_catalog))


def last_updated_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.last_updated(Tables(spark, root).class_attendance)


def metric_value_job(spark: SparkSession, root: str, metric: str = CLASSES,
                     view: str = "overall") -> DataFrame:
    return reports.metric_value(_attendance_mart(Tables(spark, root)), metric, view)


def kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_summary(_attendance_mart(Tables(spark, root)))


def member_kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    mart = member_attendance_metrics_job(spark, root)
    return reports.kpi_summary(mart, by=("member_id",))


def skill_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return _skill_counts(Tables(spark, root))


def classes_per_month_job(spark: SparkSession, root: str, view: str = "overall") -> DataFrame:
    return reports.classes_per_month(_attendance_mart(Tables(spark, root)), view)


def rank_skills_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.rank_skills(_skill_counts(Tables(spark, root)))


def top_skills_job(spark: SparkSession, root: str, rank_below: int | None = 10) -> DataFrame:
    return reports.top_skills(rank_skills_job(spark, root), rank_below)


def most_practiced_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_practiced(rank_skills_job(spark, root))


def leader_headline_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.leader_headline(most_practiced_job(spark, root))


def member_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.member_leaders(member_move_metrics_job(spark, root), member_position_metrics_job(spark, root))


def dashboard_page_job(spark: SparkSession, root: str, view: str | None = None) -> DataFrame:
    store = new_store(spark, root, "dashboard")
    marts.refresh_marts(store, Tables(spark, root).catalogs())
    return dashboard.dashboard_page(store, view)


# -- analyses -------------------------------------------------------------
def minutes_by_class_type_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.minutes_by_class_type(attendance_joined_job(spark, root))


def attendance_by_location_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.attendance_by_location(attendance_joined(t.class_attendance, t.class_catalog), t.class_catalog)


def move_type_mix_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.move_type_mix(t.moves_practiced, t.move_catalog)


def skill_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.skill_pairs(Tables(spark, root).moves_practiced)


def first_practice_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.first_practice(Tables(spark, root).moves_practiced)


def new_moves_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_moves_per_month(Tables(spark, root).moves_practiced)


def class_popularity_rank_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.class_popularity_rank(t.class_attendance, t.class_catalog)


def member_hours_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.member_hours_leaderboard(attendance_joined_job(spark, root))


def unpracticed_catalog_entries_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.unpracticed_catalog_entries(t.move_catalog, t.position_catalog,
                                                t.moves_practiced, t.positions_practiced)


def approx_distinct_members_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sketches.approx_distinct_members(attendance_joined(t.class_attendance, t.class_catalog),
                                            t.class_catalog)


def members_in_any_span_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    t, store = Tables(spark, root), new_store(spark, root, "member-sketches")
    store.replace({"member_sketches": sketches.member_sketches(t.class_attendance, t.class_catalog)})
    return sketches.members_in_any_span(store.read("member_sketches"), location)


def approx_class_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_class_quantiles(Tables(spark, root).class_attendance)


def approx_top_moves_job(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_moves(Tables(spark, root).moves_practiced)


def training_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    return series.training_streaks(Tables(spark, root).class_attendance)


def longest_break_job(spark: SparkSession, root: str) -> DataFrame:
    return series.longest_break(Tables(spark, root).class_attendance)


def monthly_series_filled_job(spark: SparkSession, root: str) -> DataFrame:
    return series.monthly_series_filled(Tables(spark, root).class_attendance)


def rolling_year_classes_job(spark: SparkSession, root: str) -> DataFrame:
    return series.rolling_year_classes(Tables(spark, root).class_attendance)


def member_year_over_year_job(spark: SparkSession, root: str) -> DataFrame:
    return series.member_year_over_year(Tables(spark, root).class_attendance)


def forecast_class_attendance_job(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return series.forecast_class_attendance(t.class_attendance, t.class_catalog, month)


def retention_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return series.retention_cohorts(Tables(spark, root).class_attendance)


# -- single grains and their unions ---------------------------------------------
def _attendance_grain(spark: SparkSession, root: str, metric: str, grain: str) -> DataFrame:
    return grains.attendance_grain(attendance_joined_job(spark, root), metric, grain)


def minutes_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return _attendance_grain(spark, root, MINUTES, "year")


def classes_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return _attendance_grain(spark, root, CLASSES, "year")


def classes_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return _attendance_grain(spark, root, CLASSES, "month")


def minutes_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return _attendance_grain(spark, root, MINUTES, "month")


def classes_overall_job(spark: SparkSession, root: str) -> DataFrame:
    return _attendance_grain(spark, root, CLASSES, "overall")


def minutes_overall_job(spark: SparkSession, root: str) -> DataFrame:
    return _attendance_grain(spark, root, MINUTES, "overall")


def months_trained_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return _attendance_grain(spark, root, MONTHS, "year")


def months_trained_overall_job(spark: SparkSession, root: str) -> DataFrame:
    return _attendance_grain(spark, root, MONTHS, "overall")


def moves_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return grains.skill_grain(moves_joined_job(spark, root), "move", "year")


def moves_overall_job(spark: SparkSession, root: str) -> DataFrame:
    return grains.skill_grain(moves_joined_job(spark, root), "move", "overall")


def positions_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return grains.skill_grain(positions_joined_job(spark, root), "position", "year")


def positions_overall_job(spark: SparkSession, root: str) -> DataFrame:
    return grains.skill_grain(positions_joined_job(spark, root), "position", "overall")


def union_attendance_grains_job(spark: SparkSession, root: str) -> DataFrame:
    return grains.union_attendance_grains(attendance_joined_job(spark, root))


def union_skill_grains_job(spark: SparkSession, root: str) -> DataFrame:
    return grains.union_skill_grains(moves_joined_job(spark, root), "move")


def time_spent_training_job(spark: SparkSession, root: str, view: str = "overall") -> DataFrame:
    return reports.time_spent_training(_attendance_mart(Tables(spark, root)), view)


def classes_attended_job(spark: SparkSession, root: str, view: str = "overall") -> DataFrame:
    return reports.classes_attended(_attendance_mart(Tables(spark, root)), view)


def class_hours_job(spark: SparkSession, root: str, view: str = "overall") -> DataFrame:
    return reports.class_hours(_attendance_mart(Tables(spark, root)), view)


def sort_skills_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.sort_skills(_skill_counts(Tables(spark, root)))


# -- advice ---------------------------------------------------------------
def preview_reload_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.preview_reload(t.clean_log(), t.catalogs(), {name: getattr(t, name) for name in ingest.FACT_TABLES})


def suggest_name_fixes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = dimension_ids_job(spark, root).select(F.col("catalog_name").alias("kind"), "name")
    return advice.suggest_name_fixes(ingest.unresolved_log_names(t.clean_log(), t.catalogs()), names)


def learning_order_job(spark: SparkSession, root: str, min_share: float = 0.1, min_members: int = 5) -> DataFrame:
    t = Tables(spark, root)
    return advice.learning_order(t.moves_practiced, t.move_catalog, min_share, min_members)


def recommend_moves_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return advice.recommend_moves(t.moves_practiced, t.move_catalog, n)


def dropout_risk_job(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return advice.dropout_risk(Tables(spark, root).class_attendance, as_of)
