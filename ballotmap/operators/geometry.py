"""Whole-layer geometry jobs over parsed multipolygon columns.

Shapes are ``array<array<array<struct<x,y>>>>`` (parts, rings, vertices).
Per-feature measures (area, centroid, ring direction) are array expressions
evaluated inside each row, so they need no shuffle. Outlines are exploded into
one row per segment, the unit every spatial join works on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ring_terms(ring: Column, x0: Column, y0: Column, term) -> Column:
    """Array of ``term(a, b)`` over consecutive vertex pairs, coordinates taken relative to (x0, y0)."""
    n = F.size(ring) - 1
    return F.zip_with(
        F.slice(ring, 1, n),
        F.slice(ring, 2, n),
        lambda a, b: term(a["x"] - x0, a["y"] - y0, b["x"] - x0, b["y"] - y0),
    )


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def ring_signed_area(ring: Column) -> Column:
    """Signed shoelace area of one ring (positive when counter-clockwise)."""
    x0 = F.element_at(ring, 1)["x"]
    y0 = F.element_at(ring, 1)["y"]
    return _sum(_ring_terms(ring, x0, y0, lambda ax, ay, bx, by: ax * by - bx * ay)) / 2.0


def shape_area(geometry: Column) -> Column:
    """Area of a multipolygon: each part's shell minus its holes, ring direction ignored."""
    def part_area(part: Column) -> Column:
        signed = F.transform(
            part, lambda ring, i: F.when(i == 0, F.abs(ring_signed_area(ring))).otherwise(-F.abs(ring_signed_area(ring)))
        )
        return _sum(signed)

    return _sum(F.transform(geometry, part_area))


def shape_centroid(geometry: Column) -> Column:
    """Struct(cx, cy): area-weighted centre of the whole shape (all parts, holes removed)."""
    x0 = F.element_at(F.element_at(F.element_at(geometry, 1), 1), 1)["x"]
    y0 = F.element_at(F.element_at(F.element_at(geometry, 1), 1), 1)["y"]

    def ring_moments(ring: Column, i: Column) -> Column:
        cross = _ring_terms(ring, x0, y0, lambda ax, ay, bx, by: ax * by - bx * ay)
        mx = _ring_terms(ring, x0, y0, lambda ax, ay, bx, by: (ax + bx) * (ax * by - bx * ay))
        my = _ring_terms(ring, x0, y0, lambda ax, ay, bx, by: (ay + by) * (ax * by - bx * ay))
        a = _sum(cross) / 2.0
        # shells count positive and holes negative, whatever direction the ring runs
        sign = F.when(a == 0, F.lit(0.0)).otherwise(F.signum(a)) * F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        return F.struct((sign * a).alias("a"), (sign * _sum(mx) / 6.0).alias("mx"), (sign * _sum(my) / 6.0).alias("my"))

    moments = F.flatten(F.transform(geometry, lambda part: F.transform(part, ring_moments)))
    total = F.aggregate(
        moments,
        F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
        lambda acc, m: F.struct((acc["a"] + m["a"]).alias("a"), (acc["mx"] + m["mx"]).alias("mx"), (acc["my"] + m["my"]).alias("my")),
    )
    return F.struct(
        (x0 + F.try_divide(total["mx"], total["a"])).alias("cx"),
        (y0 + F.try_divide(total["my"], total["a"])).alias("cy"),
    )


def bbox(geometry: Column) -> Column:
    """Struct(minx, miny, maxx, maxy) over all vertices."""
    verts = F.flatten(F.flatten(geometry))
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"),
    )


def rings(layer: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ring: keys, part, ring (0 = shell), vertices, signed area and direction fix.

    ``orient`` is +1 when the ring runs the standard way (shell counter-clockwise,
    hole clockwise) and -1 otherwise; multiplying a segment's sign by it orients
    every boundary consistently without rewriting vertex order.
    """
    keep = keep or ["feature_id"]
    parts = layer.select(*keep, F.posexplode("geometry").alias("part", "_rings"))
    out = parts.select(*keep, "part", F.posexplode("_rings").alias("ring", "vertices"))
    signed = ring_signed_area(F.col("vertices"))
    return out.withColumn("signed_area", signed).withColumn(
        "orient",
        F.when((F.col("ring") == 0) == (F.col("signed_area") >= 0), F.lit(1)).otherwise(F.lit(-1)),
    )


def segments(layer: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Outline as segments: keys, part, ring, seq, x1, y1, x2, y2, orient.

    Every consecutive vertex pair of every ring, in file order; a ring of n
    vertex entries gives n - 1 segments and a repeated vertex a zero-length one.
    """
    keep = keep or ["feature_id"]
    r = rings(layer, keep)
    n = F.size("vertices") - 1
    pairs = F.arrays_zip(F.slice("vertices", 1, n).alias("a"), F.slice("vertices", 2, n).alias("b"))
    seg = r.select(*keep, "part", "ring", "orient", F.posexplode(pairs).alias("seq", "ab"))
    return seg.select(
        *keep,
        F.col("part").cast("int").alias("part"),
        F.col("ring").cast("int").alias("ring"),
        F.col("seq").cast("int").alias("seq"),
        F.col("ab.a.x").alias("x1"), F.col("ab.a.y").alias("y1"),
        F.col("ab.b.x").alias("x2"), F.col("ab.b.y").alias("y2"),
        "orient",
    )


def layer_pair(old: DataFrame, new: DataFrame) -> DataFrame:
    """Both layers in one frame with a ``layer`` column ('old' or 'new')."""
    cols = ["feature_id", "ed_name", "geometry"]
    return old.select(F.lit("old").alias("layer"), *cols).unionByName(new.select(F.lit("new").alias("layer"), *cols))
