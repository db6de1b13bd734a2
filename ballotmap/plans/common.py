"""Shared building blocks for the analysis jobs: layer indexes and name lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.functions import name_key
from ballotmap.operators.contains import PolygonIndex, build_index
from ballotmap.operators.geometry import layer_pair
from ballotmap.session import checkpoint_root
from ballotmap.sources.tables import RawTables

_INDEXES: dict[tuple, PolygonIndex] = {}
_LAYERS: dict[tuple, tuple[DataFrame, DataFrame]] = {}


def _map_version(raw: RawTables) -> tuple:
    """The application, the folder, and the names, sizes and times of its map files."""
    about = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    files = raw.layer_raw("old").select(*about).union(raw.layer_raw("new").select(*about)).distinct().collect()
    return raw.spark.sparkContext.applicationId, raw.folder, frozenset(map(tuple, files))


def parsed_layers(raw: RawTables) -> tuple[DataFrame, DataFrame]:
    """The usable features of the old and new layers, parsed once in a session unless a map file changes.

    Parsing the GeoJSON text is the costly part of reading a layer, so the
    parsed rows are checkpointed to the shared folder and every later job
    reads them from there instead of parsing again.
    """
    key = _map_version(raw)
    if key not in _LAYERS:
        checkpoint_root(raw.spark)
        _LAYERS[key] = (raw.layer("old").checkpoint(eager=True), raw.layer("new").checkpoint(eager=True))
    return _LAYERS[key]


def layers_index(raw: RawTables) -> PolygonIndex:
    """Grid index of both district layers, built once in a session unless a map file changes."""
    key = _map_version(raw)
    if key not in _INDEXES:
        _INDEXES[key] = build_index(layer_pair(*parsed_layers(raw)))
    return _INDEXES[key]


def unique_key_lookup(layer: DataFrame, prefix: str) -> DataFrame:
    """(name key -> feature_id, features) for a layer; ``features`` counts those that share the key.

    This is the scalar-lookup rule: no match gives null after a left join, and
    ``single_match`` fails a looked-up row that has more than one match.
    """
    return layer.groupBy(name_key("ed_name").alias(f"{prefix}_key")).agg(
        F.count(F.lit(1)).alias(f"{prefix}_features"), F.min("feature_id").alias(f"{prefix}_feature_id")
    )


def single_match(prefix: str) -> Column:
    """The looked-up feature id, failing the row if several features share its key."""
    several = F.concat(F.lit("more than one district has the name key "), F.col(f"{prefix}_key"))
    return F.when(F.col(f"{prefix}_features") > 1, F.raise_error(several)).otherwise(F.col(f"{prefix}_feature_id"))


def raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)
