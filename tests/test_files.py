"""GeoJSON and CSV readers: exact round trips of the given tables, and hand-made odd rows."""

import json
import os
import tempfile

import pytest

from ballotmap.sources.files import read_geojson_layer, read_results_csv
from ballotmap.sources.geojson import parse_layer
from ballotmap.sources.tables import RESULT_COLUMNS


def _feature(props, geometry, fid=None):
    f = {"type": "Feature", "properties": props, "geometry": geometry}
    if fid is not None:
        f["id"] = fid
    return f


def _write(path, features):
    with open(path, "w", encoding="utf-8") as out:
        json.dump({"type": "FeatureCollection", "features": features}, out)


def test_polygon_layer_round_trip(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="geojson-")
    table = spark.read.parquet(f"{data_dir}/sf0.001/districts_old.parquet")
    rows = sorted(table.collect(), key=lambda r: r["feature_id"])
    feats = [
        _feature({"ED_NAME": r["ed_name"], "ed_abbreviation": r["ed_abbreviation"]}, json.loads(r["geometry_json"]) if r["geometry_json"] else None)
        for r in rows
    ]
    half = len(feats) // 2
    _write(os.path.join(folder, "a.geojson"), feats[:half])
    _write(os.path.join(folder, "b.geojson"), feats[half:])
    got = read_geojson_layer(spark, [os.path.join(folder, "a.geojson"), os.path.join(folder, "b.geojson")])
    assert got.columns == ["feature_id", "ed_abbreviation", "ed_name", "geometry_json"]
    assert sorted(r[0] for r in got.select("feature_id").collect()) == list(range(1, len(rows) + 1))
    # same features in file order, with geometry that parses to the same shape
    want = parse_layer(table).select("ed_name", "ed_abbreviation", "problem", "geometry")
    back = parse_layer(got).select("ed_name", "ed_abbreviation", "problem", "geometry")
    assert sorted(map(str, back.collect())) == sorted(map(str, want.collect()))
    by_id = {r["feature_id"]: r["ed_name"] for r in got.collect()}
    assert [by_id[i + 1] for i in range(len(rows))] == [r["ed_name"] for r in rows]


def test_point_layer_and_odd_features(spark):
    folder = tempfile.mkdtemp(prefix="geojson-")
    feats = [
        _feature({"Voting_Place_ID": 7, "Name": "Hall, East"}, {"type": "Point", "coordinates": [1.5, 2.5]}),
        _feature({"voting_place_id": 8, "name": None}, None),
        _feature({"voting_place_id": 9, "name": "Line"}, {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}),
        _feature({"voting_place_id": 10, "extra": {"nested": [1, 2]}}, {"type": "Point", "coordinates": [3, 4, 5]}),
    ]
    _write(os.path.join(folder, "places.geojson"), feats)
    got = read_geojson_layer(spark, os.path.join(folder, "places.geojson"), kind="point")
    assert got.columns == ["feature_id", "extra", "name", "voting_place_id", "geometry"]
    rows = {r["feature_id"]: r for r in got.collect()}
    assert rows[1]["voting_place_id"] == "7" and rows[1]["name"] == "Hall, East"
    assert (rows[1]["geometry"]["x"], rows[1]["geometry"]["y"]) == (1.5, 2.5)
    assert rows[2]["geometry"] is None and rows[2]["name"] is None
    assert rows[3]["geometry"] is None
    assert json.loads(rows[4]["extra"]) == {"nested": [1, 2]}
    assert (rows[4]["geometry"]["x"], rows[4]["geometry"]["y"]) == (3.0, 4.0)


def test_line_layout_uses_feature_ids(spark):
    folder = tempfile.mkdtemp(prefix="geojson-")
    box = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    with open(os.path.join(folder, "layer.geojsonl"), "w", encoding="utf-8") as out:
        for fid, name in ((40, "A"), (41, "B")):
            out.write(json.dumps(_feature({"ed_name": name}, box, fid)) + "\n")
    got = read_geojson_layer(spark, os.path.join(folder, "layer.geojsonl"), layout="lines", properties=["ed_name"])
    assert sorted((r["feature_id"], r["ed_name"]) for r in got.collect()) == [(40, "A"), (41, "B")]


def test_results_csv_round_trip(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/odd/voting_results.parquet").select(*RESULT_COLUMNS)
    folder = tempfile.mkdtemp(prefix="csv-")
    # Spark's writer marks nulls as empty fields and empty strings as "", the convention the reader expects;
    # padding is kept, as the table holds padded names
    (
        table.write.mode("overwrite").option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(folder + "/results")
    )
    back = read_results_csv(spark, folder + "/results", multi_line=True)
    assert back.schema == table.schema
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_results_csv_odd_fields_and_failure(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(f"header_{i}" for i in range(len(RESULT_COLUMNS)))
    good = [
        # made-up rows: quoted comma, doubled quotes, quoted empty and unquoted empty fields
        '1,"General, 2031",2031,AB,"Say ""Hi""",,"",loc,addr,Advance,Cand,Y,Party,12,Valid,,x',
        '2,Gen,2031,AB,Name,,,loc,addr,Mail,,N,,0,Rejected,,',
    ]
    path = os.path.join(folder, "ok.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join([header, *good]) + "\n")
    rows = {r["id"]: r for r in read_results_csv(spark, path).collect()}
    first = rows["1"]
    assert first["event_name"] == "General, 2031" and first["ed_name"] == 'Say "Hi"'
    assert first["va_code"] is None and first["edva_code"] == ""
    assert first["event_year"] == 2031 and first["votes_considered"] == 12
    assert rows["2"]["candidate"] is None and rows["2"]["results_reported_under"] is None
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w", encoding="utf-8") as out:
        out.write(header + "\n" + good[1].replace(",0,", ",many,") + "\n")
    with pytest.raises(Exception):
        read_results_csv(spark, bad).collect()
