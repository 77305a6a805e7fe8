"""Column builders used by every question: parsing, geometry, time and money."""

from farelane.functions.parsing import (
    field,
    parse_exact_decimal,
    parse_int,
    parse_number,
    parse_timestamp,
    parse_timestamp_strict,
    split_fields,
)
from farelane.functions.geo import grid_cell, haversine_km, in_coord_range
from farelane.functions.timeparts import (
    duration_minutes,
    hour_band,
    hour_of_day,
    hours_between,
)
from farelane.functions.money import cents, exact_sum

__all__ = [
    "field",
    "parse_exact_decimal",
    "parse_int",
    "parse_number",
    "parse_timestamp",
    "parse_timestamp_strict",
    "split_fields",
    "grid_cell",
    "haversine_km",
    "in_coord_range",
    "duration_minutes",
    "hour_band",
    "hour_of_day",
    "hours_between",
    "cents",
    "exact_sum",
]
