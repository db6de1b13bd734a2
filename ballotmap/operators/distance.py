"""Exact point-to-outline distances by a widening search over grid cells.

A point in cell (i, j) first looks at the segments registered in the cells
within Chebyshev radius R of its own. If the nearest one found lies at distance
d, every segment closer than d sits within radius floor(d / s) + 1, so the point
is finished when that radius is at most R, and is searched once more with that
radius otherwise. Points that found nothing double R. Only unfinished points
take part in later rounds, and no round pairs a point with every feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmap.operators.contains import PolygonIndex


def point_segment_distance(px: Column, py: Column) -> Column:
    """Euclidean distance from (px, py) to the segment (x1, y1)-(x2, y2); zero-length safe."""
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - x1) * dx + (py - y1) * dy) / len2)))
    return F.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def _search(index: PolygonIndex, pts: DataFrame, keys: list[str], match_feature: bool) -> DataFrame:
    """Per point, the nearest (distance, feature_id) among segments within its radius ``r``.

    Points that meet no segment get no row; ties go to the smaller feature id.
    """
    g = index.grid

    def span(centre: str, lo: str, hi: str) -> Column:
        # cells within radius r, clipped to the cell range that holds segments
        a, b = F.greatest(F.col(centre) - F.col("r"), F.col(lo)), F.least(F.col(centre) + F.col("r"), F.col(hi))
        return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<long>"))

    around = (
        pts.withColumn("ci", g.col(F.col("px")))
        .withColumn("cj", g.row(F.col("py")))
        .withColumn("i", F.explode(span("ci", "bi0", "bi1")))
        .withColumn("j", F.explode(span("cj", "bj0", "bj1")))
    )
    segs = index.cells.filter(F.col("parity") == 0).select("layer", "feature_id", "i", "j", "x1", "y1", "x2", "y2")
    on = ["layer", "i", "j"] + (["feature_id"] if match_feature else [])
    hits = around.join(segs, on)
    nearest = F.struct(point_segment_distance(F.col("px"), F.col("py")).alias("distance"), F.col("feature_id"))
    return hits.groupBy(*keys).agg(F.min(nearest).alias("m"))


def nearest_outline(
    index: PolygonIndex,
    points: DataFrame,
    keys: list[str],
    layer: str,
    feature_col: str | None = None,
) -> DataFrame:
    """Distance from each point to the nearest outline segment of a layer.

    With ``feature_col`` the search is limited to that feature's outline and
    the result is (keys, feature_id, distance); points whose feature has no
    outline get no row. Without it, every feature of the layer competes and
    the result has one row per point: (keys, feature_id, distance), ties going
    to the smaller feature id. Pass one row per key.
    """
    match = feature_col is not None
    base = points.select(
        *keys,
        F.col("px"), F.col("py"),
        *( [F.col(feature_col).alias("feature_id")] if match else []),
    ).filter(F.col("px").isNotNull() & F.col("py").isNotNull())
    # the segments searched lie inside a box, so the search starts at the box's distance and never
    # looks at cells outside the box's cell range
    outlines = index.cells.filter((F.col("parity") == 0) & (F.col("layer") == layer))
    ranges = [
        F.min(F.least("x1", "x2")).alias("bx0"), F.max(F.greatest("x1", "x2")).alias("bx1"),
        F.min(F.least("y1", "y2")).alias("by0"), F.max(F.greatest("y1", "y2")).alias("by1"),
        F.min("i").alias("bi0"), F.max("i").alias("bi1"), F.min("j").alias("bj0"), F.max("j").alias("bj1"),
    ]
    if match:
        boxed = base.join(outlines.groupBy("feature_id").agg(*ranges), "feature_id")
    else:
        whole = outlines.agg(*ranges).first().asDict()
        boxed = base.withColumns({k: F.lit(v) for k, v in whole.items()}).filter(F.lit(whole["bi0"] is not None))
    gap = F.hypot(
        F.greatest(F.col("bx0") - F.col("px"), F.lit(0.0), F.col("px") - F.col("bx1")),
        F.greatest(F.col("by0") - F.col("py"), F.lit(0.0), F.col("py") - F.col("by1")),
    )
    pending = boxed.withColumns({
        "r": F.greatest(F.lit(1), F.floor(gap / F.lit(index.grid.size)) + 1).cast("long"), "layer": F.lit(layer)
    }).drop("bx0", "bx1", "by0", "by1")
    cols = pending.columns
    # the points are computed once; every later round reads the previous round's stored state
    pending = pending.select(*cols).checkpoint(eager=True)
    need = (F.floor(F.col("m.distance") / F.lit(index.grid.size)) + 1).cast("long")
    done: DataFrame | None = None
    while done is None or not pending.isEmpty():
        state = pending.join(_search(index, pending, keys, match), keys, "left").withColumn("need", need)
        state = state.checkpoint(eager=True)
        # settled: a segment was found and no unseen cell can hold a nearer one
        settled = F.col("m").isNotNull() & (F.col("need") <= F.col("r"))
        final = state.filter(settled).select(*keys, F.col("m.feature_id").alias("feature_id"), F.col("m.distance").alias("distance"))
        done = final if done is None else done.unionByName(final)
        # a layer always has a segment in its own cell range, so a doubling radius ends at one
        pending = state.filter(~settled | F.col("m").isNull()).withColumn(
            "r", F.when(F.col("m").isNotNull(), F.col("need")).otherwise(F.col("r") * 2)
        ).select(*cols)
    return done
