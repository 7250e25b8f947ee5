"""Declared source schemas, readers and table writers."""

from courierlens.sources.schemas import SOURCE_SCHEMAS, SOURCE_NAMES, schema_of
from courierlens.sources.tables import merge_by_day, read_source, read_sources, replace_table, read_table, table_exists

__all__ = ["SOURCE_SCHEMAS", "SOURCE_NAMES", "schema_of", "read_source", "read_sources", "merge_by_day", "replace_table", "read_table", "table_exists"]
