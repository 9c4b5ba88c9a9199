"""Declared schemas, table readers and writers."""

from valuelens.sources.schemas import SCHEMAS, schema_of
from valuelens.sources.tables import read_table, read_stream

__all__ = ["SCHEMAS", "schema_of", "read_table", "read_stream"]
