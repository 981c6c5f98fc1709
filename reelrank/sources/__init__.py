"""Readers of the raw input tables and writers of result tables."""

from reelrank.sources.tables import (
    SCHEMAS,
    read_table,
    read_optional_table,
    table_path,
)
from reelrank.sources.sinks import write_table, read_written, table_exists

__all__ = [
    "SCHEMAS",
    "read_table",
    "read_optional_table",
    "table_path",
    "write_table",
    "read_written",
    "table_exists",
]
