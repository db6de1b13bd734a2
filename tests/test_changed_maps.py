"""Maps that change during a session, and names that two districts share."""

import tempfile

import pytest

from ballotmap.operators.contains import build_index
from ballotmap.operators.geometry import layer_pair
from ballotmap.plans import assignment
from ballotmap.plans.common import layers_index, parsed_layers, raw_tables
from tests.conftest import box, polygon
from tests.helpers import layer


def _write(spark, folder, name, shapes):
    rows = [(n, ed, None, shape) for n, ed, shape in shapes]
    spark.createDataFrame(rows, "feature_id long, ed_name string, ed_abbreviation string, geometry_json string").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_a_changed_map_file_shows_in_the_next_job(spark):
    folder = tempfile.mkdtemp(prefix="maps-")
    for name in ("districts_old", "districts_new"):
        _write(spark, folder, name, [(1, "A", polygon(box(0, 0, 10, 10)))])
    first = layers_index(raw_tables(spark, folder))
    assert layers_index(raw_tables(spark, folder)) is first
    _write(spark, folder, "districts_new", [(1, "A", polygon(box(0, 0, 10, 10))), (2, "B", polygon(box(10, 0, 20, 10)))])
    assert layers_index(raw_tables(spark, folder)) is not first
    assert parsed_layers(raw_tables(spark, folder))[1].count() == 2


def test_a_shared_name_fails_the_job_even_if_its_pair_is_not_reported(spark):
    old = layer(spark, [(n, ed, polygon(box(100 * n, 0, 100 * n + 100, 100))) for n, ed in enumerate(["A", "B", "Twin", " twin"])])
    assigned = lambda serves: spark.createDataFrame(
        [(1, "B", "A", 50.0, 50.0), (2, "B", "A", 60.0, 50.0), (3, serves, "A", 70.0, 50.0)],
        "voting_place_id long, official_ed_2017 string, spatial_ed_2017 string, x double, y double",
    )
    index = build_index(layer_pair(old, old))
    assert [r.facilities for r in assignment.assignment_mismatches(assigned("None such"), index, old, 1).collect()] == [2]
    with pytest.raises(Exception, match="more than one district has the name key TWIN"):
        assignment.assignment_mismatches(assigned("twin"), index, old, 1).collect()
