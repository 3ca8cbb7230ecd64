"""A folder of stored tables that are replaced together.

A run writes its tables into new folders and, last of all, appends one small
Parquet file to the list of published tables, naming the folders that are
current from then on. Readers take the newest such list, so they see all tables
of one run or all of the next. A run that stops before has changed nothing for
readers, and starting it again publishes new folders. Folders are never changed
once written.

A table of members' rows can be stored in parts, by a hash of the member. A run
that loads a few members then writes the parts they are in, and the list goes
on naming the old folders of all others.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.sources.tables import table_path

PARTS = 16
WHOLE = -1      # the part of a table that isn't stored in parts


def part_of(member: str = "member_id") -> Column:
    """The part that a member's rows are stored in."""
    return F.pmod(F.xxhash64(member), F.lit(PARTS)).cast("int")


@dataclass
class Stored:
    """Where a published table lies: a folder for each part, its columns as DDL, and the version that last wrote it."""

    columns: str
    written: int
    folders: dict[int, str] = field(default_factory=dict)

    @property
    def in_parts(self) -> bool:
        return WHOLE not in self.folders


class TableStore:
    """Stored tables under ``root``; those never stored are read from ``seed_root``."""

    def __init__(self, spark: SparkSession, root: str, seed_root: str | None = None):
        self.spark, self.root, self.seed_root = spark, root.rstrip("/"), seed_root
        self._fixed: tuple[int, str, dict[str, Stored]] | None = None

    def _newest(self) -> tuple[int, str, dict[str, Stored]]:
        """Version, run and tables of the newest publication."""
        if self._fixed:
            return self._fixed
        try:
            lists = self.spark.read.parquet(f"{self.root}/_published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, "", {}
        newest = lists.groupBy("version", "run").agg(F.collect_list(F.struct("name", "columns", "written", "part", "folder")).alias("rows"))
        newest = newest.orderBy(F.desc("version"), "run").first()
        tables: dict[str, Stored] = {}
        for row in newest.rows:
            stored = tables.setdefault(row.name, Stored(row.columns, row.written))
            if row.folder is not None:
                stored.folders[row.part] = row.folder
        return newest.version, newest.run, tables

    def snapshot(self) -> TableStore:
        """A reader that keeps to the tables published now."""
        reader = TableStore(self.spark, self.root, self.seed_root)
        reader._fixed = self._newest()
        return reader

    def tables(self) -> dict[str, Stored]:
        """The published tables by name."""
        return self._newest()[2]

    def read(self, name: str, parts: list[int] | None = None) -> DataFrame:
        """A stored table, or those of its ``parts`` that were written."""
        stored = self.tables().get(name)
        if stored is None:
            if self.seed_root is None:
                raise KeyError(f"no stored table named {name!r} under {self.root}")
            return self.spark.read.parquet(table_path(self.seed_root, name))
        folders = [f for part, f in stored.folders.items() if parts is None or part in parts or part == WHOLE]
        return self.spark.read.schema(stored.columns).parquet(*folders) if folders else self.spark.createDataFrame([], stored.columns)

    def replace(self, tables: dict[str, DataFrame], by_member: tuple[str, ...] = (), parts: list[int] | None = None) -> int:
        """Write ``tables`` and publish them together; returns the new version.

        Those named in ``by_member`` are stored in parts. With ``parts``, they
        hold the rows of these parts only, and the other parts stay as they are.
        """
        (version, before, current), run = self._newest(), uuid.uuid4().hex
        current = dict(current)
        for name, rows in tables.items():
            folder, columns = f"{self.root}/{name}/run={run}", ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes)
            if name not in by_member:
                rows.write.parquet(folder)
                current[name] = Stored(columns, version + 1, {WHOLE: folder})
                continue
            rows.withColumn("_part", part_of()).hint("rebalance", F.col("_part")).write.partitionBy("_part").parquet(folder)
            written = self.spark.read.schema(f"{columns}, _part int").parquet(folder).select("_part").distinct().collect()
            kept = {p: f for p, f in current[name].folders.items() if p not in parts} if parts is not None else {}
            current[name] = Stored(columns, version + 1, kept | {row[0]: f"{folder}/_part={row[0]}" for row in written})
        if self._newest()[1] != before:
            raise RuntimeError("another run has published tables meanwhile; run again")
        rows = [(version + 1, run, name, stored.columns, stored.written, part, folder)
                for name, stored in current.items() for part, folder in (stored.folders or {WHOLE: None}).items()]
        published = self.spark.createDataFrame(rows, "version long, run string, name string, columns string, written long, part int, folder string")
        published.coalesce(1).write.mode("append").parquet(f"{self.root}/_published")
        return version + 1
