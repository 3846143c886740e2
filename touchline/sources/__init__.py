"""Table schemas, readers and writers."""

from touchline.sources.schemas import SCHEMAS
from touchline.sources.tables import read_legacy_csv, read_summary, read_table, write_summary, write_table

__all__ = ["SCHEMAS", "read_legacy_csv", "read_summary", "read_table", "write_summary", "write_table"]
