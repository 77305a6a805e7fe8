"""Schemas, readers and writers for trip tables."""

from farelane.sources.schemas import (
    GEO_TRIP_COLUMNS,
    ZONED_TRIPS_SCHEMA,
    ZONES_SCHEMA,
    TRIP_LINES_SCHEMA,
)
from farelane.sources.readers import (
    load_table,
    read_csv_declared,
    read_csv_inferred,
    read_csv_text,
    read_lines,
    read_parquet,
    read_trips,
    read_zones,
)
from farelane.sources.sinks import (
    per_run_folder,
    write_csv,
    write_parquet,
    write_single_csv,
    write_text_lines,
)

__all__ = [
    "GEO_TRIP_COLUMNS",
    "ZONED_TRIPS_SCHEMA",
    "ZONES_SCHEMA",
    "TRIP_LINES_SCHEMA",
    "load_table",
    "read_csv_declared",
    "read_csv_inferred",
    "read_csv_text",
    "read_lines",
    "read_parquet",
    "read_trips",
    "read_zones",
    "per_run_folder",
    "write_csv",
    "write_parquet",
    "write_single_csv",
    "write_text_lines",
]
