"""Draft maps of made-up blocks: every block once, voters balanced, districts compact."""

import collections
import random

from ballotmap.operators.contains import build_index
from ballotmap.operators.geometry import layer_pair
from ballotmap.plans.drafts import balanced_draft_map
from tests.conftest import box, polygon
from tests.helpers import layer

SCHEMA = "block_id long, registered_ed string, registered_voters int, geometry struct<x: double, y: double>"


def test_drafts_are_balanced_and_compact(spark):
    rng = random.Random(6)
    new = layer(spark, [(1, "A", polygon(box(0, 0, 100, 100))), (2, "B", polygon(box(50, 0, 200, 100)))])
    # a dense town and open country
    rows = [(n, "A", rng.choice([None, -3, 0, *range(20, 60)]), (rng.gauss(60, 5), rng.gauss(40, 5)) if n % 3 else (rng.uniform(1, 199), rng.uniform(1, 99)))
            for n in range(1500)]
    out = [(9000, "A", 50, (250.0, 50.0)), (9001, "A", 50, (200.0, 50.0)), (9002, "A", 50, None)]
    index = build_index(layer_pair(new, new))
    got = {r.block_id: r for r in balanced_draft_map(spark.createDataFrame(rows + rows[:20] + out, SCHEMA), index, 7).collect()}
    assert {b: r.voters for b, r in got.items()} == {b: max(v or 0, 0) for b, _, v, _ in rows}

    voters, boxes = collections.Counter(), collections.defaultdict(list)
    for b, _, _, spot in rows:
        voters[got[b].draft_district] += got[b].voters
        boxes[got[b].draft_district].append(spot)
    assert set(voters) == set(range(1, 8))
    assert all(abs(n - sum(voters.values()) / 7) <= 60 for n in voters.values())
    # straight cuts: no block lies inside the box of another draft district
    for d, spots in boxes.items():
        (x0, x1), (y0, y1) = ((min(axis), max(axis)) for axis in zip(*spots))
        assert not any(x0 < x < x1 and y0 < y < y1 for other, rest in boxes.items() if other != d for x, y in rest)


def test_blocks_at_one_spot_and_no_blocks(spark):
    new = layer(spark, [(1, "A", polygon(box(0, 0, 100, 100)))])
    index = build_index(layer_pair(new, new))
    blocks = spark.createDataFrame([(n, "A", n, (5.0, 5.0)) for n in range(4)], SCHEMA)
    assert len({r.draft_district for r in balanced_draft_map(blocks, index, 3).collect()}) == 1
    assert balanced_draft_map(blocks.filter("block_id < 0"), index, 3).count() == 0
    assert {r.draft_district for r in balanced_draft_map(blocks, index, 1).collect()} == {1}
