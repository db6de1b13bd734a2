"""Exact values of map, vote and loading jobs on small hand-built inputs, and of a few jobs on whole tables."""

import json
import os

import duckdb
import pytest
from ballotmap.operators.geometry import layer_pair
from ballotmap.operators.grid import Grid
from ballotmap.plans import loading, redistribution as rd
from ballotmap.plans.common import  raw_tables
from ballotmap.session import table_root
from tests import fixtures
from tests.conftest import box, multipolygon, polygon
from tests.fixtures import D
from tests.helpers import layer, places, results


@pytest.fixture(scope="module")
def maps(spark):
    return rd.MapPair(layer(spark, fixtures.OLD), layer(spark, fixtures.NEW))


def _set(df):
    return {tuple(r) for r in df.collect()}


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_groups_and_renames_of_districts(maps):
    overlap = rd.overlap_matrix(maps)
    got = {(r.layer, r.feature_id): (r.component, r.component_size) for r in rd.redistribution_components(overlap).collect()}
    assert got == {("old", 1): (1, 2), ("new", 11): (1, 2)} | {n: (2, 6) for n in [("old", 2), ("old", 3), *(("new", f) for f in (12, 13, 14, 15))]}
    assert _set(rd.renamed_districts(overlap).drop("new_feature_id")) == {
        ("A", "A", D("100.00"), True), ("X", "B", D("100.00"), False), ("Y", "B", D("98.04"), False),
        ("Z", "C", D("100.00"), False), ("W", "C", D("100.00"), False),
    }


def test_party_blocs_merge_spellings(spark):
    row = layer(spark, [(n, f"D{n}", polygon(box(10 * n, 0, 10 * n + 10, 10))) for n in range(7)])
    votes = [
        ("d0", "x", "P", 3), ("D0 ", "x", "P", 2), ("D0", "y", "Q", 4), ("D1", "x", "P", 1), ("D2", "y", "Q", 1), ("D3", "x", "P", 1),
        ("D4", "x", "P", 2), ("D4", "y", "Q", 2), ("D5", "z", None, 9), ("D5", "x", "P", 1), ("D6", "x", "P", 0), ("D6", "w", "P", None),
    ]
    totals = spark.createDataFrame(votes, "ed_name string, candidate string, affiliation string, votes long")
    got = rd.party_contiguous_blocs(totals, row, Grid(7.0, 0.1, 0.1)).drop("ed_name")
    assert _set(got) == {(0, "P", 0, 2), (1, "P", 0, 2), (2, "Q", 2, 1), (3, "P", 3, 1), (6, "P", 6, 1)}


def test_layer_checks(spark, maps):
    got = {r.layer: tuple(r)[1:] for r in rd.layer_area_balance(layer_pair(maps.old, maps.new)).collect()}
    assert got == {"old": (3, 4, 30000.0, 100.0), "new": (6, 6, 35200.0, pytest.approx(117.3333333))}
    crossing = layer(spark, [(1, "a", polygon(box(0, 0, 10, 10))), (2, "b", polygon(box(9, 0, 19, 10))), (3, "c", polygon(box(19, 0, 29, 10)))])
    assert [tuple(r) for r in rd.layer_overlap_defects(rd.MapPair(maps.old, crossing)).collect()] == [("new", 1, 2, pytest.approx(10.0))]


def test_boundary_segments_keep_file_order(spark, maps):
    want = set()
    for name, rows in (("old", fixtures.OLD), ("new", fixtures.NEW)):
        for fid, _, text in rows:
            shape = json.loads(text)
            parts = shape["coordinates"] if shape["type"] == "MultiPolygon" else [shape["coordinates"]]
            for p, part in enumerate(parts):
                for r, ring in enumerate(part):
                    want |= {(name, fid, p, r, s, *map(float, a + b)) for s, (a, b) in enumerate(zip(ring, ring[1:]))}
    got = rd.boundary_segments(layer_pair(maps.old, maps.new))
    assert _set(got.select("layer", "feature_id", "part", "ring", "seq", "x1", "y1", "x2", "y2")) == want


def _raw_layer(spark, texts):
    rows = [(n, f" name {n}", None, t) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "feature_id long, ed_name string, ed_abbreviation string, geometry_json string")


def test_layers_load_or_go_to_quarantine(spark):
    square = box(0, 0, 10, 10)
    # the cut, typeless and open texts are made up for the test
    texts = [
        polygon(square, box(2, 2, 4, 4)), multipolygon([square], [box(20, 0, 30, 10)]), polygon(square)[:-9],
        json.dumps({"type": "Point", "coordinates": [1, 2]}), polygon(square[:-1]), polygon(square[:2] + square[:1]),
    ]
    got = loading.load_district_layers(_raw_layer(spark, texts), _raw_layer(spark, texts[:1])).drop("geometry")
    assert _set(got) == {("old", 0, " name 0", None, 1, 2, 10), ("old", 1, " name 1", None, 2, 2, 10), ("new", 0, " name 0", None, 1, 2, 10)}
    bad = spark.read.parquet(f"{table_root(spark)}/districts_quarantine")
    assert {r.feature_id: r.reason for r in bad.collect()} == {2: "unparseable", 3: "unsupported_type", 4: "unclosed_ring", 5: "ring_too_short"}


def test_ring_defects_are_counted(spark):
    square, hole = box(0, 0, 10, 10), box(2, 2, 4, 4)
    texts = [
        polygon(square, hole[::-1]), polygon(square[::-1], hole), polygon([square[0], *square]), polygon([*square, square[-1]]),
        polygon(square[:-1]), polygon(square)[:-9], json.dumps({"type": "Point", "coordinates": [1, 2]}),
    ]
    assert _set(loading.geometry_quality_report(_raw_layer(spark, texts), _raw_layer(spark, texts[:1]))) == {
        ("old", 1, "clockwise_shell", 1), ("old", 1, "counterclockwise_hole", 1), ("old", 2, "repeated_vertex", 1),
        ("old", 4, "unclosed_ring", 1), ("old", 5, "unparseable", 1),
    }


def test_results_by_year_are_whole_and_sorted(spark, data_dir):
    raw = raw_tables(spark, f"{data_dir}/odd")
    assert _same(loading.write_results_by_year_job(spark, raw.folder), raw.results())
    folder = f"{table_root(spark)}/results_by_year"
    names = [[r[0] for r in duckdb.sql(f"SELECT ed_name FROM read_parquet('{base}/{f}')").fetchall()]
             for base, _, files in os.walk(folder) for f in files if f.endswith(".parquet")]
    assert names and all(n == sorted(n, key=lambda v: (v is not None, (v or "").encode())) for n in names)


def test_point_layer_keeps_every_row(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/voting_places.parquet")
    want = raw.select("voting_place_id", "street_address", "locality", "ed_name", "geometry.x", "geometry.y")
    assert _same(loading.load_voting_places(raw), want)
