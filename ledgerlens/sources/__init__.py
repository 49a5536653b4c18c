"""Source tables: declared schemas, warehouse/file scans and operational (JDBC) scans."""

from ledgerlens.sources.tables import SCHEMAS, Sources, load_sources, read_table
from ledgerlens.sources.jdbc import read_operational

__all__ = ["SCHEMAS", "Sources", "load_sources", "read_table", "read_operational"]
