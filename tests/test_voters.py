"""Voters and voting places: nearest points against a full comparison, and a small proposed map."""

import math
import random

import pytest

from ballotmap.operators import nearest
from ballotmap.operators.contains import build_index
from ballotmap.operators.geometry import layer_pair
from ballotmap.operators.nearest import nearest_points
from ballotmap.plans import voters
from ballotmap.session import table_root
from tests.conftest import box, polygon
from tests.fixtures import D
from tests.helpers import layer


def _blocks(spark, rows):
    return spark.createDataFrame(
        [(b, ed, n, p) for b, ed, n, p in rows],
        "block_id long, registered_ed string, registered_voters int, geometry struct<x: double, y: double>",
    )


@pytest.mark.parametrize("skip_same_id", [False, True])
def test_nearest_points_in_small_tiles_equal_a_full_comparison(spark, skip_same_id, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_POINTS", 60)
    monkeypatch.setattr(nearest, "LEVELS", 4)
    test_nearest_points_equal_a_full_comparison(spark, skip_same_id)


@pytest.mark.parametrize("skip_same_id", [False, True])
def test_nearest_points_equal_a_full_comparison(spark, skip_same_id):
    rng = random.Random(5)
    # a dense cluster, a few far points, many points at one spot and ties on a line
    spots = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(300)] + [(rng.uniform(-1e6, 1e6), rng.uniform(-1e6, 1e6)) for _ in range(40)]
    spots += [(7.0, 7.0)] * 60 + [(float(n), 50.0) for n in range(0, 40, 2)]
    targets = [(n, rng.choice("aab"), x, y) for n, (x, y) in enumerate(spots)] + [(900, None, 0.0, 0.0), (901, "a", None, 0.0)]
    queries = targets + [(2000 + n, "a", 2.0 * n + 1, 50.0) for n in range(10)] + [(3000, "a", 1e9, -1e9), (3001, "none", 0.0, 0.0), (3000, "b", 1e9, -1e9)]
    schema = "long, group string, x double, y double"
    got = nearest_points(
        spark.createDataFrame(queries, "query_id " + schema), spark.createDataFrame(targets, "target_id " + schema), skip_same_id
    )
    want = {}
    for q, g, x, y in queries:
        for t, h, u, v in targets:
            if None not in (g, x, y, h, u, v) and g == h and not (skip_same_id and q == t):
                want[q] = min(want.get(q, (math.inf, 0)), (math.hypot(x - u, y - v), t))
    assert {r.query_id: (r.distance, r.target_id) for r in got.collect()} == {q: (pytest.approx(d), t) for q, (d, t) in want.items()}


def test_nearest_points_of_empty_tables(spark):
    none = spark.createDataFrame([], "query_id long, group string, x double, y double")
    one = spark.createDataFrame([(1, "a", 0.0, 0.0)], none.schema)
    assert nearest_points(one, none.withColumnRenamed("query_id", "target_id")).count() == 0
    assert nearest_points(none, one.withColumnRenamed("query_id", "target_id")).count() == 0


def test_blocks_go_to_a_place_in_their_own_district(spark):
    new = layer(spark, [(1, "A", polygon(box(0, 0, 100, 100))), (2, "B", polygon(box(100, 0, 200, 100)))])
    blocks = _blocks(spark, [(1, "B", 5, (95.0, 50.0)), (1, "B", 5, (95.0, 50.0)), (2, "B", None, (90.0, 50.0)), (3, "B", 7, (100.0, 50.0)), (4, "B", 9, None)])
    places = spark.createDataFrame([(10, 10.0, 50.0), (11, 105.0, 50.0), (9, None, None)], "voting_place_id long, x double, y double")
    got = voters.voter_place_allocation(blocks, places, build_index(layer_pair(new, new)))
    assert {tuple(r) for r in got.collect()} == {(1, 5, 10, 85.0), (2, None, 10, 80.0), (3, 7, None, None), (4, 9, None, None)}
    assert [tuple(r) for r in spark.read.parquet(f"{table_root(spark)}/voters_per_place").collect()] == [(10, 2, 5)]


def test_audit_stores_the_blocks_to_correct(spark):
    new = layer(spark, [(1, "A", polygon(box(0, 0, 100, 100))), (2, "B", polygon(box(100, 0, 200, 100))), (3, "C", polygon(box(200, 0, 300, 100)))])
    blocks = _blocks(spark, [(1, " b", 5, (50.0, 50.0)), (2, "a ", 7, (50.0, 60.0)), (3, None, 9, (50.0, 70.0)), (4, "C", 4, (150.0, 50.0)), (5, "C", 3, (900.0, 50.0))])
    totals = spark.createDataFrame(
        [("A", "x", "P", 10), ("a ", "x", "P", 5), ("A", "y", "Q", 10), ("B", "x", "P", 9), ("B", "y", None, None), ("C", "z", "P", 1)],
        "ed_name string, candidate string, affiliation string, votes long",
    )
    got = voters.voter_assignment_audit(blocks, build_index(layer_pair(new, new)), new, totals)
    assert {tuple(r) for r in got.collect()} == {
        (1, "A", 21, 5, 0, 5, True), (2, "B", 4, 4, 5, 9, True), (3, "C", 0, 0, 4, None, None),
    }
    stored = spark.read.parquet(f"{table_root(spark)}/misregistered_blocks").collect()
    assert {(r.block_id, tuple(r.stands_in)) for r in stored} == {(1, ("A",)), (4, ("B",))}


def test_review_of_a_small_proposal(spark):
    present = layer(spark, [(1, "A", polygon(box(0, 0, 100, 100))), (2, "B", polygon(box(100, 0, 200, 100)))])
    proposed = layer(spark, [(7, "P", polygon(box(0, 0, 150, 100))), (8, "Q", polygon(box(150, 0, 250, 100))), (9, "R", polygon(box(300, 0, 400, 100)))])
    blocks = _blocks(spark, [
        (1, None, 20, (50.0, 50.0)), (1, None, 20, (50.0, 50.0)), (2, None, 10, (120.0, 50.0)), (3, None, None, (160.0, 50.0)),
        (4, None, 6, (220.0, 50.0)), (5, None, 50, (150.0, 50.0)), (6, None, 4, (100.0, 50.0)),
    ])
    got = voters.proposed_map_review(blocks, proposed.withColumnRenamed("feature_id", "record_id"), present)
    assert {tuple(r) for r in got.collect()} == {
        (7, "P", 34, D("155.00"), 2, D("33.3")), (8, "Q", 6, D("-55.00"), 0, None), (9, "R", 0, D("-100.00"), 0, None),
    }
    empty = voters.proposed_map_review(blocks.limit(0), proposed.withColumnRenamed("feature_id", "record_id"), present)
    assert {(r.voters, r.deviation_pct) for r in empty.collect()} == {(0, None)}


def test_cards_of_confirmed_blocks_name_district_and_place(spark):
    old = layer(spark, [(1, "A", polygon(box(0, 0, 150, 100))), (2, "B", polygon(box(150, 0, 200, 100)))])
    new = layer(spark, [(1, "A", polygon(box(0, 0, 100, 100))), (2, "B ", polygon(box(100, 0, 200, 100))), (3, "C", polygon(box(200, 0, 300, 100)))])
    blocks = _blocks(spark, [
        (1, " a", 5, (90.0, 50.0)), (1, " a", 5, (90.0, 50.0)), (2, "b", 7, (120.0, 50.0)), (3, "B", None, (160.0, 50.0)), (4, "B", 4, (50.0, 50.0)),
        (5, "A", 3, (100.0, 50.0)), (6, None, 2, (50.0, 50.0)), (7, "A", 1, None), (8, "C", 6, (250.0, 50.0)),
    ])
    places = spark.createDataFrame([(10, 10.0, 50.0), (11, 105.0, 50.0), (12, 135.0, 50.0), (9, None, None)], "voting_place_id long, x double, y double")
    got = voters.voter_card_mailing(blocks, places, build_index(layer_pair(old, new)), old, new)
    assert {tuple(r) for r in got.collect()} == {
        (1, 5, True, "A", "A", False, 10), (2, 7, True, "A", "B ", True, 11), (3, None, True, "B", "B ", False, 12), (4, 4, False, "A", None, None, None),
        (5, 3, False, "A", None, None, None), (6, 2, False, "A", None, None, None), (7, 1, False, None, None, None, None), (8, 6, True, None, "C", None, None),
    }
    ready, held = (spark.read.parquet(f"{table_root(spark)}/{name}") for name in ("voter_cards", "voter_cards_held_back"))
    assert {(r.new_feature_id, r.block_id) for r in ready.collect()} == {(1, 1), (2, 2), (2, 3), (3, 8)}
    assert {r.block_id for r in held.collect()} == {4, 5, 6, 7}
