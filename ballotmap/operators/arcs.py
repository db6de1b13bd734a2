"""Simplify a layer's outlines through the stretches of border that its districts share.

Outlines are cut into arcs at the vertices where other than two edges meet. An
arc that two districts share is one row, whichever way their rings run, so it is
simplified once and both get the same line: no gaps and no overlaps appear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.operators.geometry import rings
from ballotmap.sources.store import staged

RING = ["feature_id", "part", "ring"]


def farthest(x: np.ndarray, y: np.ndarray, distance: np.ndarray) -> int:
    """The vertex with the largest distance, ties to the smallest vertex (x, then y)."""
    ties = np.flatnonzero(distance == distance.max())
    return int(ties[np.lexsort((y[ties], x[ties]))[0]])


def keep_vertices(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Which vertices of an open line Douglas-Peucker keeps."""
    kept = np.zeros(len(x), bool)
    kept[[0, -1]] = True
    open_stretches = [(0, len(x) - 1)]
    while open_stretches:
        start, end = open_stretches.pop()
        if end - start < 2:
            continue
        inner = slice(start + 1, end)
        dx, dy = x[end] - x[start], y[end] - y[start]
        along = ((x[inner] - x[start]) * dx + (y[inner] - y[start]) * dy) / ((dx * dx + dy * dy) or 1.0)
        along = np.clip(along, 0, 1)
        distance = np.hypot(x[inner] - x[start] - along * dx, y[inner] - y[start] - along * dy)
        if distance.max() > tolerance:
            middle = start + 1 + farthest(x[inner], y[inner], distance)
            kept[middle] = True
            open_stretches += [(start, middle), (middle, end)]
    return kept


def _open_rings(layer: DataFrame) -> DataFrame:
    """Every ring as its vertices in order, without repeats and without the closing one."""
    vertices = F.col("vertices")
    once = F.filter(vertices, lambda v, n: (n == 0) | (v != F.get(vertices, n - 1)))
    rows = rings(layer).select(*RING, once.alias("v"))
    closed = F.element_at("v", 1) == F.element_at("v", -1)
    return rows.select(*RING, F.when(closed & (F.size("v") > 1), F.slice("v", F.lit(1), F.size("v") - 1)).otherwise(F.col("v")).alias("v"))


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The arcs of each ring in order, all written from their smaller end."""
    for frame in frames:
        found = []
        for feature_id, part, ring, x, y, corners in frame.itertuples(index=False):
            cuts = np.sort(np.asarray([] if corners is None else corners, "i8"))
            if not len(cuts):
                first = int(np.lexsort((y, x))[0])
                cuts = np.unique([first, farthest(x, y, np.hypot(x - x[first], y - y[first]))])
            for n, (start, end) in enumerate(zip(cuts, [*cuts[1:], cuts[0] + len(x)])):
                path = np.arange(start, end + 1) % len(x)
                ahead = list(zip(x[path], y[path]))
                forward = ahead <= ahead[::-1]
                path = path if forward else path[::-1]
                found.append((feature_id, part, ring, n, forward, x[path], y[path]))
        yield pd.DataFrame(found, columns=[*RING, "n", "forward", "x", "y"])


def simplify_shared(layer: DataFrame, tolerance: float) -> DataFrame:
    """(feature_id, geometry, vertices_before, vertices_after) with no vertex dropped that lies over ``tolerance`` from the new line.

    Arcs of a ring that would keep fewer than three vertices stay as they are,
    in every ring that has them. Closing vertices are not counted.
    """
    whole = staged(_open_rings(layer), "open-rings")
    axis = lambda name: F.transform("v", lambda v: v[name]).alias(name)
    following = F.concat(F.slice("v", F.lit(2), F.size("v")), F.slice("v", 1, 1))
    edges = whole.select(F.explode(F.zip_with("v", following, lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")))).alias("e"))
    ends = edges.distinct().select(F.explode(F.array("e.a", "e.b")).alias("vertex"))
    corners = ends.groupBy("vertex").count().filter("count <> 2").select("vertex")
    at_corners = whole.select(*RING, F.posexplode("v").alias("at", "vertex")).join(corners, "vertex").groupBy(*RING).agg(F.collect_list("at").alias("corners"))
    arcs = whole.select(*RING, axis("x"), axis("y")).join(at_corners, RING, "left").mapInPandas(
        _cut, "feature_id long, part int, ring int, n int, forward boolean, x array<double>, y array<double>"
    )
    arcs = staged(arcs.withColumn("arc", F.xxhash64("x", "y")), "arcs")

    def simplify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept = [keep_vertices(x, y, tolerance) for x, y in zip(frame["x"], frame["y"])]
            yield frame[["arc"]].assign(**{f"new_{c}": [v[k] for v, k in zip(frame[c], kept)] for c in "xy"})

    once = staged(arcs.select("arc", "x", "y").dropDuplicates(["arc"]).mapInPandas(simplify, "arc long, new_x array<double>, new_y array<double>"), "simple-arcs")
    lines = arcs.join(once, "arc")
    flat = lines.groupBy(*RING).agg(F.sum(F.size("new_x") - 1).alias("left"), F.collect_set("arc").alias("arcs")).filter("left < 3")
    stay = flat.select(F.explode("arcs").alias("arc")).distinct().withColumn("stays", F.lit(True))
    chosen = lambda c: F.when(F.col("stays"), F.col(c)).otherwise(F.col(f"new_{c}"))
    line = F.arrays_zip(chosen("x").alias("x"), chosen("y").alias("y"))
    line = F.when(F.col("forward"), line).otherwise(F.reverse(line))
    # each arc ends where the next begins
    pieces = lines.join(stay, "arc", "left").select(*RING, "n", F.slice(line, F.lit(1), F.size(line) - 1).alias("line"))
    in_order = lambda key, value: F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda p: p[value])
    new = pieces.groupBy(*RING).agg(F.flatten(in_order("n", "line")).alias("v")).join(whole.select(*RING, F.size("v").alias("before")), RING)
    new = new.withColumns({"after": F.size("v"), "closed": F.concat("v", F.slice("v", 1, 1))})
    parts = new.groupBy("feature_id", "part").agg(in_order("ring", "closed").alias("shape"), F.sum("before").alias("before"), F.sum("after").alias("after"))
    return parts.groupBy("feature_id").agg(
        in_order("part", "shape").alias("geometry"), F.sum("before").alias("vertices_before"), F.sum("after").alias("vertices_after")
    )
