"""Command line: run the weekly load, refresh the marts, or show any query.

    python -m tatami weekly-refresh --source /data/gym --store /data/gym-store
    python -m tatami refresh-marts --source /data/gym --store /data/gym-store
    python -m tatami query top_skills --source /data/gym --rows 20
    python -m tatami query classes_per_month --source /data/gym --set view=2023

``--source`` is a folder of Parquet tables (the raw log, the catalogs and,
on the first run, the stored facts); ``--store`` is the folder whose
published tables the load replaces. A store that has published nothing yet
starts from the facts under ``--source``. A load that fails its checks exits
with status 1 and lists the names that no catalog knows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from tatami.plans import ingest, jobs, marts, repair, sheet_load
from tatami.session import build_session
from tatami.sources import sheets
from tatami.sources.store import TableStore
from tatami.streaming import jobs as stream_jobs


def _query(name: str):
    for module in (jobs, stream_jobs, sheets):
        if fn := getattr(module, f"{name}_job", None):
            return fn
    known = sorted(n[:-4] for n in dir(jobs) + dir(stream_jobs) + dir(sheets) if n.endswith("_job"))
    raise SystemExit(f"unknown query {name!r}; known: {', '.join(known)}")


def _parameters(fn, settings: list[str]) -> dict:
    """Arguments for ``fn`` from KEY=VALUE texts, each in the type that the function declares."""
    kinds = {k: str(p.annotation) for k, p in list(inspect.signature(fn).parameters.items())[2:]}
    out = {}
    for key, _, value in (s.partition("=") for s in settings):
        if key not in kinds:
            raise SystemExit(f"unknown parameter {key!r}; known: {', '.join(kinds) or 'none'}")
        read = int if kinds[key].startswith("int") else float if kinds[key].startswith("float") else dt.date.fromisoformat if "date" in kinds[key] else str
        out[key] = read(value)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tatami")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's own)")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("weekly-refresh", "load-sheets", "load-repaired-log", "refresh-marts"):
        p = sub.add_parser(command)
        p.add_argument("--source", required=True)
        p.add_argument("--store", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--source", required=True)
    q.add_argument("--rows", type=int, default=20, help="rows to print")
    q.add_argument("--set", action="append", default=[], metavar="KEY=VALUE", help="a parameter of the query")
    args = parser.parse_args(argv)

    if args.command == "query":
        query = _query(args.name)
        chosen = _parameters(query, args.set)
        query(build_session(args.master), args.source, **chosen).show(args.rows, truncate=False)
        return 0
    spark = build_session(args.master)
    tables = jobs.Tables(spark, args.source)
    store = TableStore(spark, args.store, seed_root=args.source)
    if args.command == "weekly-refresh":
        out = marts.weekly_refresh(tables.training_log, tables.catalogs(), store)
        out.show(truncate=False)
        if out.where("status = 'failed'").isEmpty():
            return 0
        offenders = ingest.unresolved_log_names(tables.clean_log(), tables.catalogs()).orderBy("kind", "name")
        for row in offenders.toLocalIterator():
            print(f"unknown {row.kind}: {row.name!r} ({row.rows} rows)", file=sys.stderr)
        return 1
    if args.command == "load-sheets":
        out = sheet_load.load_sheet_exports(tables.sheet_exports, tables.catalogs(), store)
        refused = 0
        for row in out.where("not loaded").orderBy("member_id").toLocalIterator():
            refused = 1
            print(f"member {row.member_id}, file {row.file_id} refused: {row.problems}", file=sys.stderr)
        return refused
    if args.command == "load-repaired-log":
        repair.load_repaired_log(tables.training_log, tables.catalogs(), store)
        store.read("log_quarantine").groupBy("failed_checks").count().show(truncate=False)
        return 0
    marts.refresh_marts(store, tables.catalogs()).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
