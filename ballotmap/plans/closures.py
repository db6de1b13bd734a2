"""Plan which voting places can close with the least extra walking."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmap.operators.contains import PolygonIndex, locate
from ballotmap.operators.graph import component_roots
from ballotmap.operators.nearest import near_lists
from ballotmap.plans.common import layers_index, raw_tables
from ballotmap.plans.voters import register
from ballotmap.sources.store import staged

SHARE = 10
# open places that a block knows at a time; it looks for more when fewer than two of them are left
NEAR = 8


class _Choices:
    """The two nearest open places of each block of a group, from short lists that are filled again when they run out.

    Places and blocks go by their position in order of id; -1 stands for no place.
    """

    def __init__(self, blocks: pd.DataFrame, places: pd.DataFrame):
        self.at = [t[c].to_numpy() for t in (blocks, places) for c in ("x", "y")]
        self.zone, zones = pd.factorize(blocks["districts"])
        of_place, place_zones = pd.factorize(places["districts"])
        meets = lambda a, b: not set(a.split()).isdisjoint(b.split())
        self.usable = [np.flatnonzero(np.array([meets(zone, other) for other in place_zones])[of_place]) for zone in zones]
        # the last place and the last column stand for none
        self.is_open = np.append(np.ones(len(places), bool), False)
        self.near, self.away = np.full((len(blocks), NEAR + 1), -1, "i4"), np.full((len(blocks), NEAR + 1), np.inf)
        self.first, self.second = np.full((2, len(blocks)), -1, "i4")
        self.extra = np.full(len(blocks), np.inf)
        self._look(np.arange(len(blocks)))

    def _look(self, some: np.ndarray) -> None:
        bx, by, px, py = self.at
        for zone in np.unique(self.zone[some]):
            of = some[self.zone[some] == zone]
            places = self.usable[zone][self.is_open[self.usable[zone]]]
            found, self.away[of, :NEAR] = near_lists(bx[of], by[of], px[places], py[places], NEAR)
            self.near[of, :NEAR] = np.append(places, -1)[found]

    def settle(self, some: np.ndarray) -> None:
        """Find the two nearest open places of some blocks, and how much farther the second is."""
        usable, row = self.is_open[self.near[some]], np.arange(len(some))
        usable[:, -1] = True
        first = usable.argmax(1)
        usable[row, first] = False
        usable[:, -1] = True
        second = usable.argmax(1)
        self.first[some], self.second[some] = self.near[some, first], self.near[some, second]
        self.extra[some] = self.away[some, second] - np.where(first < NEAR, self.away[some, first], 0)
        short = some[(second == NEAR) & (self.near[some, NEAR - 1] >= 0)]
        if len(short):
            self._look(short)
            self.settle(short)


def _close_in_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Closings of one group of districts in order, each the cheapest at its time, and how many places it uses at the start.

    The group closes its own share of places, and goes on while a closing costs no more than ``up_to``.
    """
    places, blocks = (rows[rows["is_place"] == kind].sort_values("id") for kind in (True, False))
    choices = _Choices(blocks, places)
    # a place is open at the start if some block uses it
    choices.is_open[:-1] = np.isin(np.arange(len(places)), choices.near[:, 0])
    choices.settle(np.flatnonzero(choices.near[:, 0] >= 0))
    first, second, voters, ids = choices.first, choices.second, blocks["voters"].to_numpy("f8"), places["id"].to_numpy()
    start, up_to = int(choices.is_open.sum()), rows["up_to"].iloc[0]
    least = -(-start // int(rows["share"].iloc[0]))

    def costs(some: np.ndarray) -> np.ndarray:
        # a block without another place keeps its own open, even one without voters
        extra = choices.extra[some]
        return np.where(np.isinf(extra), np.inf, voters[some] * np.where(np.isinf(extra), 0, extra))

    served = np.flatnonzero(first >= 0)
    cost = np.bincount(first[served], costs(served), len(places))
    either = np.concatenate([first, second])
    by_place = np.argsort(either, kind="stable")
    around = np.split(by_place % max(len(blocks), 1), np.searchsorted(either[by_place], np.arange(len(places))))[1:]
    cheapest = [(cost[place], place) for place in np.flatnonzero(choices.is_open).tolist()]
    heapify(cheapest)
    closed = []
    while cheapest:
        added, place = heappop(cheapest)
        if not choices.is_open[place] or added != cost[place]:
            continue
        if np.isinf(added) or (len(closed) >= least and not added <= up_to):
            break
        some = around[place]
        some = np.unique(some[(first[some] == place) | (second[some] == place)])
        closed.append((ids[place], int((first[some] == place).sum()), added))
        choices.is_open[place] = False
        choices.settle(some)
        for other in {*first[some].tolist(), *second[some].tolist()} - {-1}:
            near = np.concatenate([around[other], some])
            around[other] = near = np.unique(near[(first[near] == other) | (second[near] == other)])
            using = near[first[near] == other]
            now = float(np.bincount(np.zeros(len(using), int), costs(using), 1)[0])
            if now != cost[other]:
                cost[other] = now
                heappush(cheapest, (now, other))
    closed.append((None, 0, None))
    return pd.DataFrame(closed, columns=["voting_place_id", "blocks_moved", "added"]).assign(
        group=rows["group"].iloc[0], open=[0] * (len(closed) - 1) + [start]
    ).astype({"voting_place_id": "Int64", "added": float})


def place_closure_plan(blocks: DataFrame, places: DataFrame, index: PolygonIndex, share: int = SHARE) -> DataFrame:
    """The ``1 / share`` of the used places that close first when the cheapest closing is always next.

    A closing costs the extra metres that its blocks' voters walk to their next
    nearest open place in their own district. Closing a place never makes
    another closing cheaper, so each group of districts that share no block can
    be planned alone, and sorting all closings by cost gives the plan of the
    whole map. Each group first closes its own share. That bounds the cost of the
    whole plan's last closing, and groups with more closings up to there go on.
    One task holds the points of a group and a short list of places for each block.
    """
    blocks = register(blocks).withColumn("voters", F.greatest(F.coalesce("registered_voters", F.lit(0)), F.lit(0)))
    places = places.select("voting_place_id", "x", "y").dropDuplicates(["voting_place_id"])
    points = blocks.select(F.lit(False).alias("is_place"), F.col("block_id").alias("id"), "x", "y", "voters").unionByName(
        places.select(F.lit(True).alias("is_place"), F.col("voting_place_id").alias("id"), "x", "y", F.lit(0).alias("voters"))
    )
    inside = locate(index, points, ["is_place", "id", "x", "y", "voters"]).filter(F.col("layer") == "new")
    standing = staged(inside.groupBy("is_place", "id", "x", "y", "voters").agg(
        F.min("feature_id").alias("feature_id"), F.sort_array(F.collect_set("feature_id")).alias("all")
    ), "closure-points")
    # districts that overlap at some point are planned together
    links = standing.filter("size(all) > 1").select(F.explode("all").alias("src"), F.col("feature_id").alias("dst")).filter("src <> dst").distinct()
    roots = component_roots(links).select(F.col("node").alias("feature_id"), "root")
    groups = standing.join(roots, "feature_id", "left").select(
        F.coalesce("root", "feature_id").alias("group"), "is_place", "id", "x", "y", "voters",
        F.concat_ws(" ", F.col("all").cast("array<string>")).alias("districts"), F.lit(share).alias("share"),
    )

    def close(some: DataFrame, up_to: float) -> DataFrame:
        return staged(some.withColumn("up_to", F.lit(up_to)).groupBy("group").applyInPandas(
            _close_in_group, f"voting_place_id long, blocks_moved long, added double, group {dict(groups.dtypes)['group']}, open long"
        ), "closings")

    own = close(groups, -1.0)
    stop = (own.agg(F.sum("open")).first()[0] or 0) // share
    order = ["added", "voting_place_id"]
    last = own.filter("voting_place_id is not null").orderBy(*order).limit(stop).agg(F.count(F.lit(1)), F.max("added")).first()
    up_to = last[1] if last[0] == stop and stop else float("inf")
    unfinished = own.groupBy("group").agg(F.max("added").alias("last")).filter(F.col("last") <= up_to).select("group")
    closings = own.join(unfinished, "group", "left_anti").unionByName(close(groups.join(unfinished, "group", "left_semi"), up_to))
    cheapest = closings.filter("voting_place_id is not null").orderBy(*order).limit(stop)
    return cheapest.select(
        "voting_place_id", F.row_number().over(Window.orderBy(*order)).cast("long").alias("closing_order"),
        "blocks_moved", F.col("added").alias("added_voter_m"),
    )


def place_closure_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return place_closure_plan(raw.read("address_blocks"), raw.places(), layers_index(raw))
