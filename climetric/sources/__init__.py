"""Readers for the daily archive and writers for its outputs."""

from climetric.sources.daily import (
    daily_file,
    daily_files,
    read_daily_csv,
    type_observations,
)
from climetric.sources.fixed_width import (
    parse_fixed_width,
    read_countries,
    read_inventory,
    read_states,
    read_stations,
    read_text_lines,
)
from climetric.sources.tables import load_table

__all__ = [
    "daily_file",
    "daily_files",
    "read_daily_csv",
    "type_observations",
    "parse_fixed_width",
    "read_countries",
    "read_inventory",
    "read_states",
    "read_stations",
    "read_text_lines",
    "load_table",
]
