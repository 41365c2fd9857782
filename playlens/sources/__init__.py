"""Sources and sinks: declared schemas, table access, CSV/text/JSON readers and writers."""

from playlens.sources.tables import read_table, SCHEMAS

__all__ = ["read_table", "SCHEMAS"]
