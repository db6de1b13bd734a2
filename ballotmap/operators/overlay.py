"""Polygon-to-polygon jobs: candidate pairs, overlay areas, contact and shared borders.

Overlay area uses a vertical decomposition. With every shell oriented
counter-clockwise and every hole clockwise, give each non-vertical boundary
segment the sign s = -sign(x2 - x1) (top edges +1, bottom edges -1). Then for
shapes A and B

    area(A n B) = -1/2 * sum over e in A, f in B of s(e) s(f) * integral |y_e(x) - y_f(x)| dx

over the x-range the two segments share. Segments are cut at the grid's column
lines into pieces, so only pieces in the same column pair up, and only for
feature pairs whose boxes meet. The whole computation is a join and a sum; it
handles concave shapes, holes, islands and shared edges, and ring direction in
the input does not matter (each ring's sign is fixed by its measured area).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmap.operators.geometry import bbox, segments
from ballotmap.operators.grid import Grid


def feature_boxes(layer: DataFrame, keep: list[str]) -> DataFrame:
    b = bbox(F.col("geometry"))
    return layer.select(*keep, b["minx"].alias("minx"), b["miny"].alias("miny"), b["maxx"].alias("maxx"), b["maxy"].alias("maxy"))


def box_pairs(left: DataFrame, right: DataFrame, grid: Grid, same_layer: bool = False) -> DataFrame:
    """(a_id, b_id) for features whose closed bounding boxes meet, via a cell equi-join.

    ``left`` and ``right`` hold feature_id and the box; with ``same_layer`` only a_id < b_id is kept.
    """
    lc = grid.box_cells(left, "minx", "miny", "maxx", "maxy").select(
        F.col("feature_id").alias("a_id"), "i", "j",
        F.col("minx").alias("a_minx"), F.col("miny").alias("a_miny"), F.col("maxx").alias("a_maxx"), F.col("maxy").alias("a_maxy"),
    )
    rc = grid.box_cells(right, "minx", "miny", "maxx", "maxy").select(
        F.col("feature_id").alias("b_id"), "i", "j",
        F.col("minx").alias("b_minx"), F.col("miny").alias("b_miny"), F.col("maxx").alias("b_maxx"), F.col("maxy").alias("b_maxy"),
    )
    j = lc.join(rc, ["i", "j"])
    meet = (
        (F.col("a_minx") <= F.col("b_maxx")) & (F.col("b_minx") <= F.col("a_maxx"))
        & (F.col("a_miny") <= F.col("b_maxy")) & (F.col("b_miny") <= F.col("a_maxy"))
    )
    if same_layer:
        meet = meet & (F.col("a_id") < F.col("b_id"))
    return j.filter(meet).select("a_id", "b_id").distinct()


def strip_pieces(layer: DataFrame, grid: Grid) -> DataFrame:
    """Non-vertical segments cut at column lines: feature_id, i, xa, xb, ya, yb, sign."""
    segs = segments(layer)
    dx = F.col("x2") - F.col("x1")
    minx, maxx = F.least("x1", "x2"), F.greatest("x1", "x2")
    cut = segs.filter(F.col("x1") != F.col("x2")).withColumn("i", F.explode(F.sequence(grid.col(minx), grid.col(maxx))))
    xa = F.greatest(minx, grid.xline(F.col("i")))
    xb = F.least(maxx, grid.xline(F.col("i") + 1))

    def y_at(x: Column) -> Column:
        return F.col("y1") + (x - F.col("x1")) * (F.col("y2") - F.col("y1")) / dx

    pieces = cut.withColumn("xa", xa).withColumn("xb", xb).filter(F.col("xb") > F.col("xa"))
    return pieces.select(
        "feature_id", "i", "xa", "xb", y_at(F.col("xa")).alias("ya"), y_at(F.col("xb")).alias("yb"),
        (-F.signum(dx) * F.col("orient")).alias("sign"),
    )


def _gap_integral(w: Column, d0: Column, d1: Column) -> Column:
    """Integral of |d(x)| over width w for d linear from d0 to d1."""
    same = d0 * d1 >= 0
    return F.when(same, w * (F.abs(d0) + F.abs(d1)) / 2.0).otherwise(
        w * (d0 * d0 + d1 * d1) / (2.0 * (F.abs(d0) + F.abs(d1)))
    )


def overlay_areas(left_pieces: DataFrame, right_pieces: DataFrame, pairs: DataFrame) -> DataFrame:
    """(a_id, b_id, area) of the intersection of each candidate pair's shapes."""
    a = left_pieces.select(
        F.col("feature_id").alias("a_id"), "i",
        F.col("xa").alias("axa"), F.col("xb").alias("axb"), F.col("ya").alias("aya"), F.col("yb").alias("ayb"),
        F.col("sign").alias("asign"),
    )
    b = right_pieces.select(
        F.col("feature_id").alias("b_id"), "i",
        F.col("xa").alias("bxa"), F.col("xb").alias("bxb"), F.col("ya").alias("bya"), F.col("yb").alias("byb"),
        F.col("sign").alias("bsign"),
    )
    j = a.join(pairs, "a_id").join(b, ["b_id", "i"])
    lo = F.greatest("axa", "bxa")
    hi = F.least("axb", "bxb")

    def y(prefix: str, x: Column) -> Column:
        xa, xb, ya, yb = (F.col(f"{prefix}{c}") for c in ("xa", "xb", "ya", "yb"))
        return ya + (x - xa) * (yb - ya) / (xb - xa)

    j = j.withColumn("lo", lo).withColumn("hi", hi).filter(F.col("hi") > F.col("lo"))
    d0 = y("a", F.col("lo")) - y("b", F.col("lo"))
    d1 = y("a", F.col("hi")) - y("b", F.col("hi"))
    term = F.col("asign") * F.col("bsign") * _gap_integral(F.col("hi") - F.col("lo"), d0, d1)
    return j.groupBy("a_id", "b_id").agg((F.sum(term) * -0.5).alias("area"))


def keyed_segment_cells(layer: DataFrame, grid: Grid) -> DataFrame:
    """Segments with their keys (feature_id, part, ring, seq) and every cell (i, j) they touch."""
    return grid.segment_cells(segments(layer)).select("feature_id", "part", "ring", "seq", "i", "j", "x1", "y1", "x2", "y2")


def _orient(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def contact_pairs(left: DataFrame, right: DataFrame, grid: Grid, same_layer: bool = False) -> DataFrame:
    """(a_id, b_id) whose outlines share at least one point (closed segments meet)."""
    a = keyed_segment_cells(left, grid).select(
        F.col("feature_id").alias("a_id"), "i", "j",
        F.col("x1").alias("ax1"), F.col("y1").alias("ay1"), F.col("x2").alias("ax2"), F.col("y2").alias("ay2"),
    )
    b = keyed_segment_cells(right, grid).select(
        F.col("feature_id").alias("b_id"), "i", "j",
        F.col("x1").alias("bx1"), F.col("y1").alias("by1"), F.col("x2").alias("bx2"), F.col("y2").alias("by2"),
    )
    j = a.join(b, ["i", "j"])
    if same_layer:
        j = j.filter(F.col("a_id") < F.col("b_id"))
    ax1, ay1, ax2, ay2 = (F.col(c) for c in ("ax1", "ay1", "ax2", "ay2"))
    bx1, by1, bx2, by2 = (F.col(c) for c in ("bx1", "by1", "bx2", "by2"))
    boxes = (
        (F.least(ax1, ax2) <= F.greatest(bx1, bx2)) & (F.least(bx1, bx2) <= F.greatest(ax1, ax2))
        & (F.least(ay1, ay2) <= F.greatest(by1, by2)) & (F.least(by1, by2) <= F.greatest(ay1, ay2))
    )
    o1 = _orient(ax1, ay1, ax2, ay2, bx1, by1)
    o2 = _orient(ax1, ay1, ax2, ay2, bx2, by2)
    o3 = _orient(bx1, by1, bx2, by2, ax1, ay1)
    o4 = _orient(bx1, by1, bx2, by2, ax2, ay2)
    meet = boxes & (F.signum(o1) * F.signum(o2) <= 0) & (F.signum(o3) * F.signum(o4) <= 0)
    return j.filter(meet).select("a_id", "b_id").distinct()


def shared_border_lengths(layer: DataFrame, grid: Grid, tolerance: float = 1e-6) -> DataFrame:
    """(a_id, b_id, length) of boundary stretches two features of one layer share, a_id < b_id.

    Two segments share a stretch when both ends of each lie within
    ``tolerance`` metres of the other's line and their projections overlap.
    Segment pairs met in several cells are counted once.
    """
    cells = keyed_segment_cells(layer, grid)
    a = cells.select(
        F.col("feature_id").alias("a_id"), F.col("part").alias("ap"), F.col("ring").alias("ar"), F.col("seq").alias("as"),
        "i", "j", F.col("x1").alias("ax1"), F.col("y1").alias("ay1"), F.col("x2").alias("ax2"), F.col("y2").alias("ay2"),
    )
    b = cells.select(
        F.col("feature_id").alias("b_id"), F.col("part").alias("bp"), F.col("ring").alias("br"), F.col("seq").alias("bs"),
        "i", "j", F.col("x1").alias("bx1"), F.col("y1").alias("by1"), F.col("x2").alias("bx2"), F.col("y2").alias("by2"),
    )
    j = a.join(b, ["i", "j"]).filter(F.col("a_id") < F.col("b_id"))
    ax1, ay1, ax2, ay2 = (F.col(c) for c in ("ax1", "ay1", "ax2", "ay2"))
    bx1, by1, bx2, by2 = (F.col(c) for c in ("bx1", "by1", "bx2", "by2"))
    la = F.hypot(ax2 - ax1, ay2 - ay1)
    lb = F.hypot(bx2 - bx1, by2 - by1)
    collinear = (
        (la > 0) & (lb > 0)
        & (F.abs(_orient(ax1, ay1, ax2, ay2, bx1, by1)) <= tolerance * la)
        & (F.abs(_orient(ax1, ay1, ax2, ay2, bx2, by2)) <= tolerance * la)
        & (F.abs(_orient(bx1, by1, bx2, by2, ax1, ay1)) <= tolerance * lb)
        & (F.abs(_orient(bx1, by1, bx2, by2, ax2, ay2)) <= tolerance * lb)
    )
    ux, uy = (ax2 - ax1) / la, (ay2 - ay1) / la
    t1 = (bx1 - ax1) * ux + (by1 - ay1) * uy
    t2 = (bx2 - ax1) * ux + (by2 - ay1) * uy
    overlap = F.least(la, F.greatest(t1, t2)) - F.greatest(F.lit(0.0), F.least(t1, t2))
    pairs = (
        j.filter(collinear)
        .withColumn("overlap", overlap)
        .filter(F.col("overlap") > tolerance)
        .dropDuplicates(["a_id", "ap", "ar", "as", "b_id", "bp", "br", "bs"])
    )
    return pairs.groupBy("a_id", "b_id").agg(F.sum("overlap").alias("length"))
