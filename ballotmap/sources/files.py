"""Readers for the files an election office publishes: GeoJSON layers and the results CSV.

Both readers only declare a schema and hand the files to Spark's own JSON and
CSV sources, so reading spreads over the cluster like any other scan. The
output matches the raw tables the jobs read (``RawTables``): a polygon layer
gives ``feature_id``, its properties and ``geometry_json``; a point layer gives
``feature_id``, its properties and ``geometry`` as ``struct<x, y>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmap.sources.tables import RESULT_COLUMNS

_FEATURE = "type:string,id:string,properties:map<string,string>,geometry:string"

# a character that never appears in the results file, so only an unquoted empty field reads as null
_NULL_MARKER = "\u0001"

RESULT_SCHEMA = ", ".join(
    f"{c} {'smallint' if c == 'event_year' else 'int' if c == 'votes_considered' else 'string'}" for c in RESULT_COLUMNS
)


def _as_list(paths: str | list[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _collection_features(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per feature of FeatureCollection files, numbered 1.. in (file, position) order.

    Each file is one JSON document, so each file is read by one task; many
    files read in parallel. Feature ids continue from file to file.
    """
    raw = spark.read.schema(f"type string, features array<struct<{_FEATURE}>>").option("multiLine", True).json(paths)
    feats = raw.select(F.input_file_name().alias("_file"), F.posexplode("features").alias("_pos", "f"))
    # one row per file: the running count of features in earlier files
    per_file = feats.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(ordered), F.lit(0)).alias("_offset"))
    return feats.join(F.broadcast(offsets), "_file").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("long").alias("feature_id"), "f"
    )


def _line_features(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per line of newline-delimited GeoJSON (one Feature per line); files split freely.

    The Feature's ``id`` member is the feature id. Features whose id is missing
    or not a whole number get a unique negative one, apart from published ids.
    """
    raw = spark.read.schema(_FEATURE.replace(":", " ")).json(paths)
    fid = F.coalesce(F.col("id").try_cast("long"), -F.monotonically_increasing_id() - F.lit(1))
    return raw.select(fid.alias("feature_id"), F.struct("type", "id", "properties", "geometry").alias("f"))


def read_geojson_layer(
    spark: SparkSession,
    paths: str | list[str],
    kind: str = "polygon",
    layout: str = "collection",
    properties: list[str] | None = None,
) -> DataFrame:
    """Read GeoJSON features, one row each, with their properties as lower-cased string columns.

    ``kind`` is ``polygon`` (geometry kept as its JSON text for the layer
    parser) or ``point`` (geometry as ``struct<x, y>``, null for other shapes).
    ``layout`` is ``collection`` for FeatureCollection documents or ``lines``
    for one Feature per line. ``properties`` names the columns to keep
    (lower-case); by default every property name found in the files is kept.
    Property names that differ only by case fail the read.
    """
    if kind not in ("polygon", "point"):
        raise ValueError(f"unknown layer kind {kind!r}")
    paths = _as_list(paths)
    if layout == "collection":
        feats = _collection_features(spark, paths)
    elif layout == "lines":
        feats = _line_features(spark, paths)
    else:
        raise ValueError(f"unknown GeoJSON layout {layout!r}")
    props = F.transform_keys(F.col("f.properties"), lambda k, v: F.lower(k))
    feats = feats.select("feature_id", props.alias("_props"), F.col("f.geometry").alias("_geometry"))
    if properties is None:
        # the set of property names is as small as a schema, so it is fetched to name the columns
        names = feats.select(F.explode(F.map_keys("_props")).alias("k")).distinct().orderBy("k")
        properties = [r["k"] for r in names.collect()]
    cols = [F.col("_props").getItem(p).alias(p) for p in properties]
    if kind == "polygon":
        return feats.select("feature_id", *cols, F.col("_geometry").alias("geometry_json"))
    point = F.from_json("_geometry", "type string, coordinates array<double>")
    xy = F.when(
        (point["type"] == "Point") & (F.size(point["coordinates"]) >= 2),
        F.struct(point["coordinates"][0].alias("x"), point["coordinates"][1].alias("y")),
    )
    return feats.select("feature_id", *cols, xy.alias("geometry"))


def read_results_csv(spark: SparkSession, paths: str | list[str], multi_line: bool = False) -> DataFrame:
    """Load the results CSV (UTF-8, header row) into the results table's columns, bound by position.

    An unquoted empty field is null and a quoted empty field (``""``) is an
    empty string; spaces around values are kept. A row that does not fit the
    schema fails the load. ``multi_line`` allows quoted fields holding
    newlines (files then split by file rather than by block).
    """
    return (
        spark.read.schema(RESULT_SCHEMA)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("nullValue", _NULL_MARKER)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .csv(_as_list(paths))
    )
