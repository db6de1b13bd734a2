"""Simplified borders and closing places, each against a plain rewrite of its rule on small random input."""

import collections
import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from ballotmap.operators.arcs import simplify_shared
from ballotmap.operators.contains import build_index
from ballotmap.operators.geometry import layer_pair
from ballotmap.plans import closures, redistribution
from tests.conftest import box, polygon
from tests.helpers import layer


def _thin(line, tolerance):
    """Douglas-Peucker on a list of vertices, by recursion."""
    (ax, ay), (bx, by), inner = line[0], line[-1], line[1:-1]
    size = math.hypot(bx - ax, by - ay)

    def away(p):
        t = min(1, max(0, ((p[0] - ax) * (bx - ax) + (p[1] - ay) * (by - ay)) / size**2)) if size else 0
        return math.hypot(p[0] - ax - t * (bx - ax), p[1] - ay - t * (by - ay))

    if not inner or max(map(away, inner)) <= tolerance:
        return [line[0], line[-1]]
    n = 1 + min(range(len(inner)), key=lambda n: (-away(inner[n]), inner[n]))
    return _thin(line[: n + 1], tolerance)[:-1] + _thin(line[n:], tolerance)


def _wobbly_grid(rng, size):
    """A square map of ``size`` x ``size`` districts whose shared sides wobble, as feature id -> ring."""
    sides = {}

    def side(a, b):
        if (b, a) in sides:
            return sides[b, a][::-1]
        if (a, b) not in sides:
            steps = [(a[0] + (b[0] - a[0]) * t / 9, a[1] + (b[1] - a[1]) * t / 9) for t in range(10)]
            sides[a, b] = [steps[0], *((x + rng.uniform(-9, 9), y + rng.uniform(-9, 9)) for x, y in steps[1:-1]), steps[-1]]
        return sides[a, b]

    shapes = {}
    for i in range(size):
        for j in range(size):
            corners = [(100.0 * (i + a), 100.0 * (j + b)) for a, b in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]
            shapes[i * size + j] = [p for a, b in zip(corners, corners[1:]) for p in side(a, b)[:-1]]
    return shapes, sides


def test_neighbours_keep_the_same_simplified_border(spark):
    rng = random.Random(2)
    shapes, sides = _wobbly_grid(rng, 3)
    # a lake in the middle district is a district of its own, written the other way round and with a repeated vertex
    lake = [(150 + (20 + t / 4) * math.cos(t / 3), 150 + 20 * math.sin(t / 3)) for t in range(19)]
    closed = {n: [*ring, ring[0]] for n, ring in shapes.items()}
    rows = [(n, f"D{n}", polygon(ring if n % 2 else ring[::-1], *([[*lake, lake[0]]] if n == 4 else []))) for n, ring in closed.items()]
    rows += [(9, "Lake", polygon([lake[5], *lake[5::-1], *lake[:4:-1]])), (10, "Rock", polygon([[900, 900], [901, 900], [900, 901], [900, 900]]))]
    got = {r.feature_id: r for r in redistribution.simplify_shared_borders(layer(spark, rows), 6.0).collect()}
    outside = collections.Counter(v for (a, b) in sides for v in (a, b))
    # the four outer corners of the map belong to one district each, so a line runs through them
    def arcs(ring):
        cuts = [n for n, p in enumerate(ring) if p in outside and outside[p] > 2]
        return [[ring[m % len(ring)] for m in range(a, b + 1)] for a, b in zip(cuts, [*cuts[1:], cuts[0] + len(ring)])]
    for n, ring in shapes.items():
        want = {v for arc in arcs(ring) for v in _thin(arc, 6.0)}
        shell = [(v.x, v.y) for v in got[n].geometry[0][0]]
        assert set(shell) == want and shell[0] == shell[-1] and len(shell) == len(want) + 1
        assert got[n].vertices_before == len(ring) + (len(lake) if n == 4 else 0)
    first = min(lake)
    far = lake.index(max(lake, key=lambda p: math.dist(p, first)))
    start = lake.index(first)
    turned = lake[start:] + lake[:start]
    cut = (far - start) % len(lake)
    want = set(_thin(turned[: cut + 1], 6.0)) | set(_thin([*turned[cut:], first], 6.0))
    for geometry in (got[9].geometry[0][0], got[4].geometry[0][1]):
        assert {(v.x, v.y) for v in geometry} == want
    assert got[9].vertices_after == len(want) and (got[10].vertices_after, got[10].area_m2) == (3, 0.5)
    inner = sum(r.area_m2 for n, r in got.items() if n < 10)
    outline = simplify_shared(layer(spark, rows), 0.0).count()
    assert outline == len(rows) and 0 < inner < 300 * 300 * 1.1


def _close_greedily(blocks, places, districts):
    """The whole plan, trying every closing at every step."""
    inside = lambda p: {n for n, (x0, x1) in districts.items() if x0 < p[0] < x1}
    choice = {b: [p for p, at in places.items() if inside(at) & inside(spot)] for b, (spot, _) in blocks.items()}
    away = lambda b, p: math.dist(blocks[b][0], places[p])
    nearest = lambda b, some: min((p for p in choice[b] if p in some), key=lambda p: (away(b, p), p))
    served = [b for b in blocks if choice[b]]
    still = {nearest(b, set(places)) for b in served}
    plan, stop = [], len(still) // 3
    while len(plan) < stop:
        best = None
        for p in sorted(still):
            moved = [b for b in served if nearest(b, still) == p]
            if all(set(choice[b]) & still - {p} for b in moved):
                cost = sum(blocks[b][1] * (away(b, nearest(b, still - {p})) - away(b, p)) for b in moved)
                if best is None or cost < best[0] - 1e-9:
                    best = (cost, p, len(moved))
        if best is None:
            break
        plan.append((best[1], len(plan) + 1, best[2], pytest.approx(best[0])))
        still.remove(best[1])
    return plan


@pytest.mark.parametrize("overlap", [0, 40])
def test_closing_places_equals_trying_every_one(spark, overlap):
    rng = random.Random(8)
    districts = {1: (0, 100 + overlap), 2: (100, 200), 3: (200, 300)}
    new = layer(spark, [(n, str(n), polygon(box(a, 0, b, 100))) for n, (a, b) in districts.items()])
    spot = lambda: (rng.uniform(0, 290), rng.uniform(1, 99))
    blocks = {n: (spot(), rng.choice([0, 3, 40, 90])) for n in range(70)} | {99: ((900.0, 5.0), 7)}
    places = {n: spot() for n in range(24)}
    rows = [(b, "X", v or None, p) for b, (p, v) in blocks.items()]
    got = closures.place_closure_plan(
        spark.createDataFrame([*rows, rows[0], (500, "X", 5, None)], "block_id long, registered_ed string, registered_voters int, geometry struct<x: double, y: double>"),
        spark.createDataFrame([(n, x, y) for n, (x, y) in places.items()] * 2 + [(77, None, None)], "voting_place_id long, x double, y double"),
        build_index(layer_pair(new, new)), 3,
    )
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == _close_greedily(blocks, places, districts)


def _one_district(n_blocks, n_places, share):
    rng = np.random.default_rng(5)
    n = n_blocks + n_places
    return pd.DataFrame({
        "group": 1, "is_place": np.arange(n) >= n_blocks, "id": np.arange(n), "x": rng.uniform(0, 1000, n), "y": rng.uniform(0, 1000, n),
        "voters": rng.integers(0, 90, n), "districts": "1", "share": share, "up_to": -1.0,
    })


def test_closing_every_place_of_a_district_but_one():
    """Far more places close than a block knows at a time."""
    rows = _one_district(300, 60, 1)
    blocks, places = rows[~rows["is_place"]], rows[rows["is_place"]]
    away = np.hypot(blocks["x"].to_numpy()[:, None] - places["x"].to_numpy(), blocks["y"].to_numpy()[:, None] - places["y"].to_numpy())
    still, want = np.unique(away.argmin(1)), []
    start = len(still)
    while len(still) > 1:
        two = np.sort(away[:, still], axis=1)[:, :2]
        using = away[:, still].argmin(1)
        cost = np.bincount(using, blocks["voters"] * (two[:, 1] - two[:, 0]), len(still))
        best = int(cost.argmin())
        want.append((int(places["id"].iloc[still[best]]), int((using == best).sum()), pytest.approx(cost[best])))
        still = np.delete(still, best)
    got = closures._close_in_group(rows)
    assert list(got[["voting_place_id", "blocks_moved", "added"]].itertuples(index=False, name=None))[:-1] == want
    assert got["open"].iloc[-1] == start


def test_a_crowded_district_takes_memory_for_its_points_not_for_their_pairs():
    rows = _one_district(6000, 2000, 10)
    tracemalloc.start()
    closures._close_in_group(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6000 * 2000
