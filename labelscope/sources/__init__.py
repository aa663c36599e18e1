"""Declared schemas, table readers and the CSV logs."""

from labelscope.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
