"""Readers for the raw tables and published files, and writers for stored results."""

from ballotmap.sources.files import read_geojson_layer, read_results_csv
from ballotmap.sources.geojson import parse_layer, usable_layer
from ballotmap.sources.store import replace_table, replace_view, write_results_layout
from ballotmap.sources.tables import RawTables

__all__ = [
    "RawTables", "parse_layer", "usable_layer", "read_geojson_layer", "read_results_csv",
    "replace_table", "replace_view", "write_results_layout",
]
