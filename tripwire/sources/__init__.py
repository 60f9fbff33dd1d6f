"""Declared table schemas, typed readers and idempotent writers."""

from tripwire.sources.schema import TABLES, TableSpec
from tripwire.sources.tables import conform, read_table, read_tables

__all__ = ["TABLES", "TableSpec", "conform", "read_table", "read_tables"]
