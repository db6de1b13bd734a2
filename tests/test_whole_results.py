"""Results that must not depend on fixed limits: long chains, far places, many districts, flat shapes."""

import math

import pytest
from pyspark.sql import functions as F

from ballotmap.operators.contains import build_index
from ballotmap.operators.distance import nearest_outline
from ballotmap.operators.geometry import layer_pair
from ballotmap.operators.graph import connected_components
from ballotmap.plans import assignment, redistribution
from tests.conftest import box, polygon
from tests.helpers import layer


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(129).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(131).select(F.col("id").alias("node"), F.col("id").alias("label"))
    got = {r.node: r.label for r in connected_components(edges, nodes).collect()}
    assert got == {n: 0 for n in range(130)} | {130: 130}


def _squares(spark, count):
    return layer(spark, [(n, f"D{n}", polygon(box(100 * n, 0, 100 * n + 100, 100))) for n in range(count)])


def test_places_far_off_the_map_get_their_nearest_district(spark):
    squares = _squares(spark, 3)
    index = build_index(layer_pair(squares, squares))
    points = spark.createDataFrame([(1, 1e6, 50.0), (2, -5e5, 50.0)], "id long, px double, py double")
    got = {r.id: (r.feature_id, r.distance) for r in nearest_outline(index, points, ["id"], "old").collect()}
    assert got == {1: (2, pytest.approx(1e6 - 300)), 2: (0, pytest.approx(5e5))}


def test_duplicate_names_fail_only_rows_that_look_them_up(spark):
    rows = [(1, "A", polygon(box(0, 0, 100, 100))), (2, "B", polygon(box(100, 0, 200, 100))), (3, "C", polygon(box(200, 0, 300, 100))), (4, " c", polygon(box(300, 0, 400, 100)))]
    old = layer(spark, rows)
    index = build_index(layer_pair(old, old))
    place = lambda name: spark.createDataFrame([(1, 50.0, 50.0, name)], "voting_place_id long, x double, y double, official_ed_2017 string")
    distance = lambda name: assignment.served_outline_distance(place(name), index, old, ["voting_place_id"]).collect()[0].distance
    assert distance("B") == pytest.approx(50)
    with pytest.raises(Exception, match="more than one district"):
        distance("C")


def test_compactness_of_square_and_flat_shapes(spark):
    shapes = layer(spark, [(1, "square", polygon(box(0, 0, 10, 10))), (2, "flat", polygon([[0, 0], [10, 0], [0, 0], [10, 0], [0, 0]]))])
    got = {(r.layer, r.ed_name): r for r in redistribution.district_compactness(layer_pair(shapes, shapes)).collect()}
    assert got["old", "square"].compactness == pytest.approx(math.pi / 4)
    assert got["new", "square"].perimeter_m == 40
    assert all(r.compactness == 0 for (_, name), r in got.items() if name == "flat")
