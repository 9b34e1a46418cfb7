"""Readers and writers: declared-schema table scans, raw text lines, CSV results."""

from geoheat.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    read_task_calls,
    read_trip_lines,
    read_trips,
    read_zone_rects,
    spread,
    table_path,
)
from geoheat.sources.text import (
    TRIP_LINE_FIELDS,
    read_trip_text,
    read_zone_text,
    split_trip_lines,
)
from geoheat.sources.sinks import write_csv, write_table
from geoheat.sources.versions import publish_table, read_published

__all__ = [
    "TABLE_SCHEMAS",
    "TRIP_LINE_FIELDS",
    "publish_table",
    "read_published",
    "read_table",
    "read_task_calls",
    "read_trip_lines",
    "read_trip_text",
    "read_trips",
    "read_zone_rects",
    "read_zone_text",
    "split_trip_lines",
    "spread",
    "table_path",
    "write_csv",
    "write_table",
]
