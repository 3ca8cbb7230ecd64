"""DuckDB SQL stating what some queries return, kept as ``sql/<query>.sql`` files.

The SQL is an independent statement of each query's result over the same
tables registered as views under their names; tests compare the Spark
queries with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
