"""Published boundaries: text ids, heights, projection, area and the quarantine of unusable features."""

import json
import math
import os

import pytest

from ballotmap.plans.loading import load_published_boundaries
from ballotmap.session import table_root
from ballotmap.sources import read_geojson_layer
from tests.conftest import box


def _feature(geometry, **members):
    return json.dumps({"type": "Feature", "properties": {"ED_NAME": " Ab-C "}, "geometry": geometry} | members)


def test_published_features_are_projected_or_quarantined(spark):
    shell, hole = box(-126, 50, -125, 51), box(-125.6, 50.4, -125.4, 50.6)
    good = {"type": "Polygon", "coordinates": [[[*v, 12.5] for v in shell], hole]}
    texts = [
        _feature(good, id="ED-7"), _feature({"type": "MultiPolygon", "coordinates": [[shell], [hole]]}, id=12), _feature(good),
        _feature(None, id="a"), _feature({"type": "Point", "coordinates": [-126, 50]}), _feature(good)[:-60],
        _feature({"type": "Polygon", "coordinates": [shell[:-1]]}), _feature({"type": "Polygon", "coordinates": [shell[:2] + shell[:1]]}), None,
    ]
    got = load_published_boundaries(spark.createDataFrame(list(enumerate(texts)), "record_id long, feature_json string"))
    rows = {r.record_id: r for r in got.collect()}
    assert {n: r.published_id for n, r in rows.items()} == {0: "ED-7", 1: "12", 2: None}
    assert rows[0].ed_name == " Ab-C " and [len(r.geometry) for r in rows.values()] == [1, 2, 1]
    corner = rows[0].geometry[0][0][0]
    assert corner.x == pytest.approx(1e6) and 550_000 < corner.y < 560_000

    def zone(west, south, east, north):
        """Area between two meridians and two parallels of the ellipsoid, which the projection keeps."""
        f = 1 / 298.257222101
        e = math.sqrt(2 * f - f * f)
        part = lambda s: s / (2 * (1 - (e * s) ** 2)) + math.atanh(e * s) / (2 * e)
        height = part(math.sin(math.radians(north))) - part(math.sin(math.radians(south)))
        return 6378137.0**2 * (1 - e * e) * math.radians(east - west) * height

    outer, inner = zone(-126, 50, -125, 51), zone(-125.6, 50.4, -125.4, 50.6)
    assert rows[0].area_m2 == pytest.approx(outer - inner, rel=1e-3)
    assert rows[1].area_m2 == pytest.approx(outer + inner, rel=1e-3)
    bad = {r.record_id: r.reason for r in spark.read.parquet(f"{table_root(spark)}/published_quarantine").collect()}
    assert bad == {
        3: "no_geometry", 4: "unsupported_type", 5: "unparseable", 6: "unclosed_ring", 7: "ring_too_short", 8: "unparseable",
    }


def test_line_layout_accepts_text_ids(spark, tmp_path):
    square = {"type": "Polygon", "coordinates": [box(0, 0, 1, 1)]}
    path = os.path.join(tmp_path, "layer.geojsonl")
    with open(path, "w") as out:
        out.write("\n".join([_feature(square, id="ED-7"), _feature(square, id=1), _feature(square)]))
    ids = [r.feature_id for r in read_geojson_layer(spark, path, layout="lines").collect()]
    assert len(set(ids)) == 3 and sorted(ids)[2] == 1
