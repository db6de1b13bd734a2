from decimal import Decimal

from pyspark.sql import functions as F

from ballotmap.operators.contains import build_index
from ballotmap.operators.geometry import layer_pair
from ballotmap.operators.grid import Grid
from ballotmap.plans import assignment
from tests import fixtures
from tests.helpers import layer, places


def _setup(spark, grid=None):
    old, new = layer(spark, fixtures.OLD), layer(spark, fixtures.NEW)
    return places(spark), build_index(layer_pair(old, new), grid), old, new


def test_strict_containment_matches_hand_results(spark):
    for grid in (None, Grid(7.0, 0.0, 0.0), Grid(50.0, 0.0, 0.0), Grid(1000.0, -3.0, -3.0)):
        p, index, old, new = _setup(spark, grid)
        got = {r[0]: (r[1], r[2]) for r in assignment.assign_places(p, index, old, new).select(
            "voting_place_id", "spatial_ed_2017", "spatial_ed_2024").collect()}
        assert got == fixtures.EXPECTED_LOCATION, grid


def test_match_rate_mismatches_and_continuity(spark):
    p, index, old, new = _setup(spark)
    assign = assignment.assign_places(p, index, old, new)
    assert [tuple(r) for r in assignment.assignment_match_rate(assign).collect()] == [(10, 7, 2, Decimal("20.0"))]
    mism = sorted(tuple(r) for r in assignment.assignment_mismatches(assign, index, old).collect())
    assert mism == sorted([("A", "B", 2, Decimal("45")), ("B", "C", 1, Decimal("210")), ("Nowhere", "C", 1, None)])
    cont = sorted(tuple(r) for r in assignment.assignment_continuity(assign).collect())
    assert cont == [("District changed in redistribution", 4, Decimal("66.7")), ("Same district name", 2, Decimal("33.3"))]


def test_served_district_lookup_fails_on_duplicate_keys(spark):
    p, index, old, new = _setup(spark)
    dup = old.unionByName(old.filter(F.col("ed_name") == "A").withColumn("feature_id", F.lit(9).cast("long")).withColumn(
        "ed_name", F.lit("a ")))
    assign = assignment.assign_places(p, index, old, new)
    try:
        assignment.assignment_mismatches(assign, index, dup).collect()
    except Exception as e:  # the job must stop rather than pick one of the two
        assert "more than one district" in str(e)
    else:
        raise AssertionError("duplicate name keys were accepted")


def test_unassigned_and_nearest(spark):
    p, index, old, new = _setup(spark)
    reasons = {r[0]: r[1] for r in assignment.unassigned_places(p, index, old, new).collect()}
    assert reasons == {4: "outside_old", 5: "outside_old", 7: "outside_both", 10: "outside_new"}
    near = {r[0]: (r[1], r[3]) for r in assignment.nearest_district_for_unassigned(p, index, old, new).collect()}
    assert near[4] == ("A", 0.0)          # on the border: distance 0, smaller feature id wins the tie
    assert near[5] == ("C", 10.0)         # in the hole: distance to the hole's edge
    assert near[7][0] == "C" and abs(near[7][1] - ((500 - 300) ** 2 + (500 - 100) ** 2) ** 0.5) < 1e-9


def test_places_per_district_counts_empty_districts(spark):
    p, index, old, new = _setup(spark)
    got = {r[1]: r[2] for r in assignment.places_per_district(p, index, old, new).collect()}
    assert got == {"A": 3, "X": 1, "Y": 1, "Z": 2, "W": 1, "T": 0}


def test_outline_distance_equals_full_scan(spark, data_dir):
    """The cell search gives the same distance as scanning every segment of the served district."""
    from ballotmap.functions import name_key
    from ballotmap.operators.distance import point_segment_distance
    from ballotmap.operators.geometry import segments
    from ballotmap.plans.common import layers_index
    from ballotmap.sources.tables import RawTables

    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        raw = RawTables(spark, folder)
        old, new = raw.layer("old"), raw.layer("new")
        index = layers_index(raw)
        got = assignment.distance_to_own_boundary(raw.places(), index, old, new)
        served = got.withColumn("k", name_key("serves_district")).join(
            old.select(name_key("ed_name").alias("k"), "feature_id"), "k"
        ).join(raw.places().select("voting_place_id", F.col("x").alias("px"), F.col("y").alias("py")).distinct(), "voting_place_id")
        segs = segments(old, keep=["feature_id"])
        scan = served.join(segs, "feature_id").groupBy("voting_place_id").agg(
            F.min(point_segment_distance(F.col("px"), F.col("py"))).alias("scan")
        )
        rows = got.join(scan, "voting_place_id", "left").select("voting_place_id", "distance_m", "scan").collect()
        assert rows, folder
        for vid, dist, full in rows:
            assert (dist is None) == (full is None), (folder, vid)
            assert dist is None or abs(dist - full) < 1e-6, (folder, vid, dist, full)


def test_nearest_outline_over_all_features_equals_full_scan(spark, data_dir):
    """Searching every feature gives the nearest distance and the smallest tied feature id of a full scan."""
    from ballotmap.operators.distance import nearest_outline, point_segment_distance
    from ballotmap.operators.geometry import segments
    from ballotmap.plans.common import layers_index
    from ballotmap.sources.tables import RawTables

    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        raw = RawTables(spark, folder)
        old = raw.layer("old")
        index = layers_index(raw)
        pts = raw.places().select("voting_place_id", F.col("x").alias("px"), F.col("y").alias("py")).dropDuplicates(["voting_place_id"])
        got = nearest_outline(index, pts, ["voting_place_id"], "old")
        pairs = pts.filter(F.col("px").isNotNull()).join(segments(old, keep=["feature_id"]), how="cross")
        scan = pairs.groupBy("voting_place_id").agg(
            F.min(F.struct(point_segment_distance(F.col("px"), F.col("py")).alias("d"), "feature_id")).alias("m")
        ).select("voting_place_id", F.col("m.feature_id").alias("fid"), F.col("m.d").alias("d"))
        rows = scan.join(got, "voting_place_id", "left").select("voting_place_id", "fid", "d", "feature_id", "distance").collect()
        assert rows, folder
        for vid, fid, d, feature, dist in rows:
            assert dist is not None and abs(dist - d) < 1e-6, (folder, vid, d, dist)
            assert feature == fid, (folder, vid, fid, feature)
