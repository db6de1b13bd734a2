"""Exact nearest point within a group, found tile by tile.

The targets' box is split into equal tiles, so small that no tile holds too many
points of a group for one task. Every query first meets the targets of its own
tile. Only queries near the tile's edge, or without a target there, then visit
the other tiles that could hold a nearer one. So the table of queries moves
between tasks only twice, however dense the towns are, and no query is paired with a whole group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmap.sources.store import staged

LEVELS = 10
TILE_POINTS = 100_000
# room for the last bits of a computed distance
SLACK = 1 + 1e-12
_PAIRS = 1 << 15


def near_lists(px: np.ndarray, py: np.ndarray, tx: np.ndarray, ty: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each point the positions of its ``k`` nearest targets, ties to the earlier one, and their distances.

    Where there are fewer targets, the position is -1 and the distance infinite.
    Points are halved until few targets are left that could be near any of them.
    """
    found, away = np.full((len(px), k), -1, "i4"), np.full((len(px), k), np.inf)
    parts = [(np.arange(len(px)), np.arange(len(tx)))] if len(px) and len(tx) else []
    while parts:
        some, near = parts.pop()
        x, y = px[some], py[some]
        wide, high = np.ptp(x), np.ptp(y)
        if len(near) > k:
            to = np.hypot(tx[near] - (x.min() + wide / 2), ty[near] - (y.min() + high / 2))
            near = near[to <= (np.partition(to, k - 1)[k - 1] + np.hypot(wide, high)) * SLACK]
        if len(some) > 1 and len(some) * len(near) > _PAIRS:
            by = np.argpartition(x if wide >= high else y, len(some) // 2)
            parts += [(some[by[: len(some) // 2]], near), (some[by[len(some) // 2:]], near)]
            continue
        apart, row = np.hypot(x[:, None] - tx[near], y[:, None] - ty[near]), np.arange(len(some))
        for n in range(min(k, len(near))):
            first = apart.argmin(1)
            found[some, n], away[some, n] = near[first], apart[row, first]
            apart[row, first] = np.inf
    return found, away


def _tile(value: Column, low: float, span: float, tiles: int) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(tiles - 1), F.floor((value - F.lit(low)) / F.lit(span) * F.lit(tiles)))).cast("int")


def _tiles_a_side(points: DataFrame, low_x: float, low_y: float, span: float) -> int:
    """The fewest tiles a side, a power of two, with which no tile holds more than ``TILE_POINTS`` points of one group."""
    finest = points.groupBy("group", _tile(F.col("x"), low_x, span, 2**LEVELS).alias("i"), _tile(F.col("y"), low_y, span, 2**LEVELS).alias("j")).count()
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    drop = F.lit(LEVELS) - F.col("level")
    tiles = finest.select("group", "i", "j", "count", level).groupBy(
        "level", "group", F.call_function("shiftright", "i", drop), F.call_function("shiftright", "j", drop)
    ).agg(F.sum("count").alias("points"))
    fullest = tiles.groupBy("level").agg(F.max("points").alias("points")).filter(F.col("points") <= TILE_POINTS)
    return 2 ** fullest.agg(F.coalesce(F.min("level"), F.lit(LEVELS))).first()[0]


def nearest_points(queries: DataFrame, targets: DataFrame, skip_same_id: bool = False) -> DataFrame:
    """(query_id, target_id, distance): the nearest target in any of a query's groups, ties to the smaller id.

    ``queries`` has query_id, group, x and y; ``targets`` has target_id, group,
    x and y. A row without a group or position takes no part, and a query whose
    groups hold no target gets no row. With ``skip_same_id`` a target is never
    the nearest of the query that has its id.
    """
    here = F.col("group").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    queries = staged(queries.select("query_id", "group", "x", "y").filter(here), "nearest-queries")
    targets = staged(targets.select("target_id", "group", "x", "y").filter(here), "nearest-targets")
    box = targets.agg(F.min("x").alias("x"), F.min("y").alias("y"), F.max("x").alias("x1"), F.max("y").alias("y1")).first()
    low_x, low_y = box.x or 0.0, box.y or 0.0
    span = max((box.x1 or 0.0) - low_x, (box.y1 or 0.0) - low_y) or 1.0
    tiles = _tiles_a_side(queries.select("group", "x", "y").unionAll(targets.select("group", "x", "y")), low_x, low_y, span)
    i, j = _tile(F.col("x"), low_x, span, tiles).alias("i"), _tile(F.col("y"), low_y, span, tiles).alias("j")
    tile = ["group", "i", "j"]
    targets = targets.select("target_id", *tile[:1], "x", "y", i, j)

    def meet(asking: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.drop_duplicates("target_id").sort_values("target_id")
        # of the targets at one spot only the two smallest ids can ever be an answer
        known = known[known.groupby(["x", "y"]).cumcount() < 2]
        ids = known["target_id"].to_numpy()
        found, away = near_lists(*(t[c].to_numpy() for t in (asking, known) for c in ("x", "y")), 1 + skip_same_id)
        pick = np.zeros(len(asking), int)
        if skip_same_id and len(ids):
            pick = (ids[found[:, 0]] == asking["query_id"].to_numpy()).astype(int)
        found, away = found[np.arange(len(asking)), pick], away[np.arange(len(asking)), pick]
        target = pd.array(ids[found] if len(ids) else np.zeros(len(asking), "i8"), "Int64")
        target[found < 0] = pd.NA
        return asking.assign(target_id=target, distance=away)

    def ask(asking: DataFrame) -> DataFrame:
        return asking.groupBy(*tile).cogroup(targets.groupBy(*tile)).applyInPandas(
            meet, "query_id long, group " + dict(queries.dtypes)["group"] + ", x double, y double, i int, j int, target_id long, distance double"
        )

    own = staged(ask(queries.select("query_id", "group", "x", "y", i, j)), "nearest-in-tile")
    side = span / tiles
    edge = F.least(*(d for v, low, n in (("x", low_x, "i"), ("y", low_y, "j")) for d in (
        F.col(v) - (F.lit(low) + F.col(n) * side), F.lit(low) + (F.col(n) + 1) * side - F.col(v)
    )))
    # the margin covers points that lie on a tile's edge but for the last bits
    unsettled = own.filter(F.col("distance") >= edge - span * 1e-9) if tiles > 1 else own.limit(0)
    boxes = targets.groupBy(*tile).agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
        F.min("target_id").alias("first_id"), F.max("target_id").alias("last_id"),
    ).groupBy("group").agg(F.collect_list(F.struct("i", "j", "x0", "x1", "y0", "y1", "first_id", "last_id")).alias("boxes"))
    px, py, me = F.col("x"), F.col("y"), F.col("query_id")
    near = lambda b: F.hypot(F.greatest(b["x0"] - px, px - b["x1"], F.lit(0.0)), F.greatest(b["y0"] - py, py - b["y1"], F.lit(0.0)))
    far = lambda b: F.hypot(F.greatest(px - b["x0"], b["x1"] - px), F.greatest(py - b["y0"], b["y1"] - py))
    usable = (lambda b: (b["first_id"] != me) | (b["last_id"] != me)) if skip_same_id else (lambda b: F.lit(True))
    reach = F.least("distance", F.array_min(F.transform(F.filter("boxes", usable), far))) * SLACK
    visits = unsettled.join(boxes, "group").withColumn("reach", reach).select(
        "query_id", "group", "x", "y", F.explode(F.filter("boxes", lambda b: (near(b) <= F.col("reach")) & ((b["i"] != F.col("i")) | (b["j"] != F.col("j"))))).alias("b")
    ).select("query_id", "group", "x", "y", "b.i", "b.j")
    found = own.unionByName(ask(visits)) if tiles > 1 else own
    best = F.min(F.struct("distance", "target_id"))
    return found.filter("target_id is not null").groupBy("query_id").agg(best.alias("b")).select("query_id", "b.target_id", "b.distance")
