"""Readers, schema conformance and stored tables."""

from tatami.sources.store import TableStore
from tatami.sources.tables import (
    append_table,
    conform_schema,
    read_table,
    read_wide_log,
    table_path,
    write_table,
)

__all__ = [
    "TableStore",
    "append_table",
    "conform_schema",
    "read_table",
    "read_wide_log",
    "table_path",
    "write_table",
]
