"""Parse GeoJSON geometry text into multipolygon arrays, and flag unusable shapes.

The parsed shape is ``array<array<array<struct<x,y>>>>``: parts, then rings,
then vertices, all in file order. A Polygon becomes one part. Polygon and
MultiPolygon nest to different depths, so the coordinates are first read as
raw JSON text and then parsed with the schema matching the declared type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"
_HEAD = "struct<type:string,coordinates:string>"
_MULTI = "array<array<array<array<double>>>>"
_POLY = "array<array<array<double>>>"


def parse_geometry(text: Column) -> Column:
    """Struct(kind, parts, raw_parsed) for a GeoJSON geometry text column."""
    head = F.from_json(text, _HEAD)
    kind = head["type"]
    coords = F.when(kind == "MultiPolygon", F.from_json(head["coordinates"], _MULTI)).when(
        kind == "Polygon", F.array(F.from_json(head["coordinates"], _POLY))
    )
    return F.struct(head.isNotNull().alias("parsed"), kind.alias("kind"), coords.alias("coords"))


def _to_points(coords: Column) -> Column:
    return F.transform(
        coords,
        lambda part: F.transform(
            part,
            lambda ring: F.transform(ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y"))),
        ),
    )


def _problem(coords: Column) -> Column:
    """First structural problem of parsed coordinates, or null."""
    flat_rings = F.flatten(coords)
    bad_vertex = F.exists(
        flat_rings,
        lambda r: F.exists(r, lambda v: (F.size(v) < 2) | v[0].isNull() | v[1].isNull() | F.isnan(v[0]) | F.isnan(v[1])),
    )
    short_ring = F.exists(flat_rings, lambda r: F.size(r) < 4)
    open_ring = F.exists(
        flat_rings,
        lambda r: (F.element_at(r, 1)[0] != F.element_at(r, -1)[0]) | (F.element_at(r, 1)[1] != F.element_at(r, -1)[1]),
    )
    empty = (F.size(coords) == 0) | F.exists(coords, lambda p: F.size(p) == 0)
    return (
        F.when(empty, F.lit("empty_geometry"))
        .when(bad_vertex, F.lit("bad_vertex"))
        .when(short_ring, F.lit("ring_too_short"))
        .when(open_ring, F.lit("unclosed_ring"))
    )


def parse_layer(raw: DataFrame, text_col: str = "geometry_json") -> DataFrame:
    """Parse every feature; adds ``geometry`` (null when unusable) and ``problem`` (null when usable).

    Problems: unparseable, unsupported_type, empty_geometry, bad_vertex,
    ring_too_short (fewer than 4 vertex entries), unclosed_ring.
    """
    g = parse_geometry(F.col(text_col))
    parsed = raw.withColumn("_g", g)
    problem = (
        F.when(~F.col("_g.parsed"), F.lit("unparseable"))
        .when(~F.col("_g.kind").isin("Polygon", "MultiPolygon"), F.lit("unsupported_type"))
        .when(F.col("_g.coords").isNull(), F.lit("unparseable"))
        .otherwise(_problem(F.col("_g.coords")))
    )
    return (
        parsed.withColumn("problem", problem)
        .withColumn("geometry", F.when(F.col("problem").isNull(), _to_points(F.col("_g.coords"))))
        .drop("_g")
    )


def usable_layer(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("problem").isNull())
