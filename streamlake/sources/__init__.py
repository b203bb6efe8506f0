"""Readers: every table can be read as a static DataFrame or as an unbounded stream."""
from streamlake.sources.files import csv_stream, line_stream, scan_table, scan_text, timestamped_lines
from streamlake.sources.jdbc import scan_jdbc
from streamlake.sources.tables import SCHEMAS, table, table_path

__all__ = [
    "SCHEMAS",
    "csv_stream",
    "line_stream",
    "scan_jdbc",
    "scan_table",
    "scan_text",
    "table",
    "table_path",
    "timestamped_lines",
]
