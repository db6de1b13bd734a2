from decimal import Decimal

from ballotmap.operators.contains import build_index
from ballotmap.operators.geometry import layer_pair
from ballotmap.operators.grid import Grid
from ballotmap.operators.overlay import box_pairs, feature_boxes, overlay_areas, strip_pieces
from ballotmap.plans import redistribution as rd
from tests import fixtures
from tests.conftest import box, polygon
from tests.helpers import layer


def _pair(spark, grid=None):
    return rd.MapPair(layer(spark, fixtures.OLD), layer(spark, fixtures.NEW), grid)


def test_overlap_matrix_keeps_exact_one_percent(spark):
    for grid in (None, Grid(13.0, 0.5, 0.5), Grid(500.0, 0.0, 0.0)):
        got = sorted((r[2], r[3], round(r[4], 6), r[5]) for r in rd.overlap_matrix(_pair(spark, grid)).collect())
        assert got == sorted([
            ("A", "A", 10000.0, Decimal("100.00")), ("B", "X", 4950.0, Decimal("49.50")),
            ("B", "Y", 5000.0, Decimal("50.00")), ("C", "Y", 100.0, Decimal("1.00")),
            ("C", "Z", 9500.0, Decimal("95.00")), ("C", "W", 200.0, Decimal("2.00")),
        ]), grid


def test_sliver_and_summaries(spark):
    mp = _pair(spark)
    assert [(r[2], r[3]) for r in rd.sliver_pairs(mp).collect()] == [("B", "A")]
    overlap = rd.overlap_matrix(mp)
    assert [tuple(r) for r in rd.old_district_fates(overlap).collect()] == [
        ("1 - intact (single successor)", 1), ("2 - split in two", 1), ("3+ - heavily fragmented", 1)]
    assert tuple(rd.most_fragmented(overlap).first()) == ("C", 3, "Z (95.00%), W (2.00%), Y (1.00%)")
    assert sorted(tuple(r) for r in rd.new_district_origins(overlap).collect()) == [
        ("Formed from a single old district", 4), ("Merged from multiple old districts", 1)]
    scores = {r[0]: r[2] for r in rd.mixed_origin_scores(overlap).collect()}
    assert scores["Y"] == Decimal("2.0") and all(v == Decimal("0.0") for k, v in scores.items() if k != "Y")


def test_intersecting_pairs_include_touching(spark):
    mp = _pair(spark)
    index = build_index(layer_pair(mp.old, mp.new), mp.grid)
    got = {(r[2], r[3]) for r in rd.intersecting_pairs(mp, index).collect()}
    assert got == {("A", "A"), ("B", "X"), ("B", "Y"), ("C", "Y"), ("C", "Z"), ("C", "W"), ("B", "A"), ("A", "T"), ("B", "T")}


def test_concave_overlay_and_symmetry(spark):
    ell = [[0, 0], [40, 0], [40, 10], [10, 10], [10, 40], [0, 40], [0, 0]]
    shapes = [(1, "L", polygon(ell)), (2, "Tri", polygon([[0, 0], [40, 0], [0, 40], [0, 0]])), (3, "Sq", polygon(box(20, 20, 30, 30)))]
    lay = layer(spark, shapes)
    for grid in (Grid(3.0, 0.1, 0.1), Grid(100.0, 0.0, 0.0)):
        boxes = feature_boxes(lay, ["feature_id"])
        pairs = box_pairs(boxes, boxes, grid)
        pieces = strip_pieces(lay, grid)
        areas = {(r[0], r[1]): r[2] for r in overlay_areas(pieces, pieces, pairs).collect()}
        assert abs(areas[(1, 1)] - 700) < 1e-6 and abs(areas[(1, 2)] - 600) < 1e-6
        assert abs(areas.get((1, 3), 0.0)) < 1e-6
        assert abs(areas[(1, 2)] - areas[(2, 1)]) < 1e-6


def test_areas_centroids_ignore_direction(spark):
    mp = _pair(spark)
    pair = mp.old.selectExpr("'old' as layer", "feature_id", "ed_name", "geometry")
    areas = {r[2]: r[4] for r in rd.district_areas(pair).collect()}
    assert areas == {"A": 10000.0, "B": 10000.0, "C": 10000.0}
    cents = {r[2]: (r[3], r[4]) for r in rd.district_centroids(pair).collect()}
    assert abs(cents["A"][0] - 50) < 1e-9 and abs(cents["A"][1] - 50) < 1e-9


def test_adjacency_needs_shared_length(spark):
    mp = _pair(spark, Grid(30.0, 0.2, 0.2))
    got = {(r[2], r[3]): round(r[4], 6) for r in rd.district_adjacency(mp.new, mp.grid).collect()}
    assert got == {("A", "X"): 100.0, ("X", "Y"): 100.0, ("Y", "Z"): 100.0, ("A", "T"): 100.0}
