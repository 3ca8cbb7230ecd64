"""Loading the catalogs into their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.plans.validation import catalog_report, conform_catalog
from tatami.sources.store import TableStore

CATALOG_TABLES = {"class": "class_catalog", "move": "move_catalog", "position": "position_catalog"}


def seed_catalogs(catalogs: dict[str, DataFrame], store: TableStore | None = None) -> DataFrame:
    """Conform, check and store each catalog; one report row per catalog.

    A catalog with a repeated id or a missing required value is reported
    and not stored; repeated names are reported but accepted. Passing
    catalogs are published together.
    """
    conformed = {name: conform_catalog(df, name) for name, df in catalogs.items()}
    reports = [catalog_report(df, name) for name, df in conformed.items()]
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    rows = report.collect()
    if store is not None:
        passing = {CATALOG_TABLES[r["catalog_name"]]: conformed[r["catalog_name"]]
                   for r in rows if r["duplicate_ids"] == 0 and r["missing_values"] == 0}
        if passing:
            store.replace(passing)
    spark = next(iter(catalogs.values())).sparkSession
    return spark.createDataFrame([tuple(r) for r in rows], report.schema).select(
        "catalog_name", *[F.col(c) for c in ("rows", "duplicate_ids", "missing_values", "duplicate_names")])
