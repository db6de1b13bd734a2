"""Strict point-in-polygon join over a grid index (no theta join, no per-feature loop).

For a point p in cell (i, j) the crossing number is counted along a path that
leaves p straight down to the cell's bottom line, runs along that line to the
cell's right edge, and then continues along the same line to infinity:

* the first two legs stay inside the cell, so only the boundary segments that
  touch the cell are tested against the point;
* the last leg depends only on (feature, i, j): its crossing parity is
  precomputed once per layer from the row lines' crossings, as the set of
  cells whose right-bottom corner lies inside the feature.

Each point therefore meets a handful of segment rows plus one parity row per
feature, and the join is an equi-join on the cell. Ties on grid lines follow
one consistent perturbation (lines sit just above/right of their value), and
the crossings on the bottom line share one computed intersection so the last
two legs never double count. A point on an edge or vertex is outside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotmap.operators.geometry import segments
from ballotmap.operators.grid import Grid
from ballotmap.sources.store import staged


def x_at(y: Column) -> Column:
    """x where the segment's line meets height y (callers guard y1 != y2)."""
    return F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))


@dataclass
class PolygonIndex:
    """Grid index of one or more polygon layers.

    ``cells`` holds (layer, feature_id, i, j, x1, y1, x2, y2, parity): one row
    per segment and touched cell (parity 0), and one row per cell whose
    right-bottom corner is inside the feature (parity 1, no segment). The table
    is stored, so Spark knows its size when it picks a join, and reads only the
    layers and columns a job needs.
    """

    grid: Grid
    cells: DataFrame


def build_index(layers: DataFrame, grid: Grid | None = None) -> PolygonIndex:
    """Index features given as (layer, feature_id, geometry)."""
    segs = segments(layers, keep=["layer", "feature_id"])
    grid = grid or Grid.fit(segs)
    seg_cells = grid.segment_cells(segs).select(
        "layer", "feature_id", "i", "j", "x1", "y1", "x2", "y2", F.lit(0).alias("parity")
    )

    ylo, yhi = F.least("y1", "y2"), F.greatest("y1", "y2")
    line = F.col("line_y")
    crossings = (
        segs.filter(F.col("y1") != F.col("y2"))
        .withColumn("j", F.explode(F.sequence(grid.row(ylo), grid.row(yhi))))
        .withColumn("line_y", grid.yline(F.col("j")))
        .filter((ylo <= line) & (line < yhi))
        .withColumn("xi", x_at(line))
        .withColumn("c", grid.col(F.col("xi")))
        # k: last column whose right edge lies strictly left of the crossing
        .withColumn("k", F.when(F.col("xi") > grid.xline(F.col("c")), F.col("c") - 1).otherwise(F.col("c") - 2))
        .select("layer", "feature_id", "j", "k", "xi")
    )
    w = Window.partitionBy("layer", "feature_id", "j").orderBy(F.desc("k"), F.desc("xi"))
    inside_cells = (
        crossings.withColumn("rank_from_right", F.row_number().over(w))
        .withColumn("next_k", F.lead("k").over(w))
        .filter((F.col("rank_from_right") % 2 == 1) & (F.col("next_k") < F.col("k")))
        .select("layer", "feature_id", "j", F.explode(F.sequence(F.col("next_k") + 1, F.col("k"))).alias("i"))
        .select(
            "layer", "feature_id", "i", "j",
            *[F.lit(None).cast("double").alias(c) for c in ("x1", "y1", "x2", "y2")],
            F.lit(1).alias("parity"),
        )
    )
    return PolygonIndex(grid, staged(seg_cells.unionByName(inside_cells), "polygon-cells"))


def locate(index: PolygonIndex, points: DataFrame, keys: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """(keys, layer, feature_id) for every indexed feature strictly containing each point.

    Points with a null coordinate are skipped. Pass distinct points: the result
    has one row per (point, containing feature).
    """
    g = index.grid
    pts = (
        points.select(*keys, F.col(x).alias("px"), F.col(y).alias("py"))
        .filter(F.col("px").isNotNull() & F.col("py").isNotNull())
        .withColumn("i", g.col(F.col("px")))
        .withColumn("j", g.row(F.col("py")))
    )
    joined = pts.join(index.cells, ["i", "j"])
    px, py = F.col("px"), F.col("py")
    yb = g.yline(F.col("j"))
    xr = g.xline(F.col("i") + 1)
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    dx, dy = x2 - x1, y2 - y1
    o_p = dx * (py - y1) - dy * (px - x1)
    o_q = dx * (yb - y1) - dy * (px - x1)
    on_edge = (
        (o_p == 0)
        & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
        & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    )
    down = ((x1 > px) != (x2 > px)) & (o_p * dx > 0) & ((o_q * dx < 0) | ((o_q == 0) & (dy * dx > 0)))
    across = F.when((y1 > yb) != (y2 > yb), (o_q * dy > 0) & (x_at(yb) <= xr)).otherwise(F.lit(False))
    contrib = F.when(F.col("parity") == 1, F.lit(1)).otherwise(down.cast("int") + across.cast("int"))
    edge = F.when(F.col("parity") == 1, F.lit(False)).otherwise(on_edge)
    counted = joined.groupBy(*keys, "layer", "feature_id").agg(
        F.sum(contrib).alias("crossings"), F.max(edge.cast("int")).alias("on_edge")
    )
    return counted.filter((F.col("on_edge") == 0) & (F.col("crossings") % 2 == 1)).select(*keys, "layer", "feature_id")
