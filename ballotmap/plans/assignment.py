"""Assignment: locate voting places on both maps and check them against official districts.

The official district of a place comes from address records, not geometry;
these jobs measure where the two disagree, how far off the places are, and how
the redrawn map moves places between districts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmap.functions import name_key, pct_round
from ballotmap.operators.contains import PolygonIndex, locate
from ballotmap.operators.distance import nearest_outline
from ballotmap.plans.common import layers_index, parsed_layers, raw_tables, single_match, unique_key_lookup
from ballotmap.sources.store import replace_table

ASSIGN_COLUMNS = [
    "voting_place_id", "street_address", "locality", "official_ed_2017", "spatial_ed_2017", "spatial_ed_2024", "x", "y",
]


def place_locations(places: DataFrame, index: PolygonIndex, old: DataFrame, new: DataFrame) -> DataFrame:
    """(voting_place_id, layer, feature_id, ed_name) for each distinct located place and containing district.

    Copies of a place share one position, so each place is located once.
    """
    pts = places.select("voting_place_id", "x", "y").filter(F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    found = locate(index, pts, ["voting_place_id"])
    names = old.select(F.lit("old").alias("layer"), "feature_id", "ed_name").unionByName(
        new.select(F.lit("new").alias("layer"), "feature_id", "ed_name")
    )
    return found.join(names, ["layer", "feature_id"])


def assign_places(places: DataFrame, index: PolygonIndex, old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per place row and combination of containing old and new districts (nulls if none).

    Places are located on both maps in one pass; each place's (short) lists of
    containing districts are then expanded into their combinations.
    """
    loc = place_locations(places, index, old, new)
    per_place = loc.groupBy("voting_place_id").agg(
        F.collect_list(F.when(F.col("layer") == "old", F.col("ed_name"))).alias("_old"),
        F.collect_list(F.when(F.col("layer") == "new", F.col("ed_name"))).alias("_new"),
    )
    combos = per_place.select("voting_place_id", F.explode_outer("_old").alias("spatial_ed_2017"), "_new").select(
        "voting_place_id", "spatial_ed_2017", F.explode_outer("_new").alias("spatial_ed_2024")
    )
    rows = places.select("voting_place_id", "street_address", "locality", F.col("ed_name").alias("official_ed_2017"), "x", "y")
    return rows.join(combos, "voting_place_id", "left").select(*ASSIGN_COLUMNS)


def assignment_match_rate(assign: DataFrame) -> DataFrame:
    match = (name_key("spatial_ed_2017") == name_key("official_ed_2017"))
    agg = assign.agg(
        F.count(F.lit(1)).alias("total_places"),
        F.count("spatial_ed_2017").alias("assigned"),
        F.sum(F.when(match, 1).otherwise(0)).cast("long").alias("match_official"),
    )
    return agg.select(
        "total_places", "assigned", F.coalesce("match_official", F.lit(0).cast("long")).alias("match_official"),
        pct_round(F.coalesce("match_official", F.lit(0)), "total_places", 1, 5).alias("pct_match"),
    )


def _mismatch_rows(assign: DataFrame) -> DataFrame:
    return assign.filter(
        F.col("spatial_ed_2017").isNotNull()
        & F.col("official_ed_2017").isNotNull()
        & (name_key("spatial_ed_2017") != name_key("official_ed_2017"))
    )


def served_outline_distance(rows: DataFrame, index: PolygonIndex, old: DataFrame, keys: list[str]) -> DataFrame:
    """Distance from each (keys, x, y, official_ed_2017) row's point to its served district's outline.

    The served district is the one old feature whose name key equals the
    official key (an error if several share it); null when none does.
    """
    lookup = unique_key_lookup(old, "served")
    pts = rows.select(*keys, F.col("x").alias("px"), F.col("y").alias("py"), name_key("official_ed_2017").alias("served_key")).distinct()
    with_feature = pts.join(lookup, "served_key", "left").withColumn("served_feature_id", single_match("served"))
    dist = nearest_outline(
        index, with_feature.filter(F.col("served_feature_id").isNotNull()), keys + ["served_key"], "old", "served_feature_id"
    )
    return with_feature.join(dist.select(*keys, "served_key", "distance"), keys + ["served_key"], "left").select(
        *keys, "served_key", "distance"
    )


def assignment_mismatches(assign: DataFrame, index: PolygonIndex, old: DataFrame, k: int = 15) -> DataFrame:
    # the mismatched rows feed both the distance search and the final grouping: store them once
    # rather than locating every place twice
    mism = _mismatch_rows(assign).checkpoint(eager=True)
    # a served name that two districts share fails the job, also where its pair is not reported
    served = mism.select(name_key("official_ed_2017").alias("served_key")).distinct().join(unique_key_lookup(old, "served"), "served_key")
    served.agg(F.count(single_match("served"))).collect()
    # the ranking does not need distances, so only places of the reported pairs are measured
    pair = ["official_ed_2017", "spatial_ed_2017"]
    largest = mism.groupBy(*pair).count().orderBy(F.desc("count"), *pair).limit(k).drop("count")
    mism = mism.join(F.broadcast(largest), pair)
    dist = served_outline_distance(mism.filter(F.col("x").isNotNull()), index, old, ["voting_place_id"])
    rows = mism.withColumn("served_key", name_key("official_ed_2017")).join(dist, ["voting_place_id", "served_key"], "left")
    grouped = rows.groupBy(
        F.col("official_ed_2017").alias("serves_district"), F.col("spatial_ed_2017").alias("located_in_district")
    ).agg(F.count(F.lit(1)).alias("facilities"), F.avg("distance").alias("_avg"))
    top = grouped.orderBy(F.desc("facilities"), F.asc("serves_district"), F.asc("located_in_district")).limit(k)
    return top.select(
        "serves_district", "located_in_district", "facilities",
        F.round(F.col("_avg").cast("decimal(38,12)"), 0).cast("decimal(12,0)").alias("avg_distance_to_own_district_m"),
    )


def assignment_continuity(assign: DataFrame) -> DataFrame:
    both = assign.filter(F.col("spatial_ed_2017").isNotNull() & F.col("spatial_ed_2024").isNotNull())
    status = F.when(name_key("spatial_ed_2017") == name_key("spatial_ed_2024"), F.lit("Same district name")).otherwise(
        F.lit("District changed in redistribution")
    )
    counts = both.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("voting_places"))
    # the grand total runs over at most two aggregated rows
    total = F.sum("voting_places").over(Window.partitionBy())
    return counts.select("status", "voting_places", pct_round(F.col("voting_places"), total, 1, 5).alias("pct"))


def distance_to_own_boundary(places: DataFrame, index: PolygonIndex, old: DataFrame, new: DataFrame) -> DataFrame:
    loc = place_locations(places, index, old, new).filter(F.col("layer") == "old")
    rows = (
        places.select("voting_place_id", "x", "y", F.col("ed_name").alias("official_ed_2017"))
        .distinct()
        .join(loc.select("voting_place_id", F.col("ed_name").alias("located_in_district")), "voting_place_id")
        .filter(F.col("official_ed_2017").isNotNull() & (name_key("official_ed_2017") != name_key("located_in_district")))
    )
    dist = served_outline_distance(rows, index, old, ["voting_place_id"])
    out = rows.withColumn("served_key", name_key("official_ed_2017")).join(dist, ["voting_place_id", "served_key"], "left")
    return out.select(
        "voting_place_id", F.col("official_ed_2017").alias("serves_district"), "located_in_district",
        F.col("distance").alias("distance_m"),
    ).dropDuplicates(["voting_place_id", "located_in_district"])


def unassigned_places(places: DataFrame, index: PolygonIndex, old: DataFrame, new: DataFrame) -> DataFrame:
    loc = place_locations(places, index, old, new)
    flags = loc.groupBy("voting_place_id").agg(
        F.max((F.col("layer") == "old").cast("int")).alias("in_old"),
        F.max((F.col("layer") == "new").cast("int")).alias("in_new"),
    )
    pts = places.select("voting_place_id", "x", "y").dropDuplicates(["voting_place_id"])
    j = pts.join(flags, "voting_place_id", "left")
    in_old = F.coalesce("in_old", F.lit(0)) == 1
    in_new = F.coalesce("in_new", F.lit(0)) == 1
    reason = (
        F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("no_location"))
        .when(~in_old & ~in_new, F.lit("outside_both"))
        .when(~in_old, F.lit("outside_old"))
        .when(~in_new, F.lit("outside_new"))
    )
    out = j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    no_loc = F.col("reason") == "no_location"
    return out.select(
        "voting_place_id", "reason",
        F.when(no_loc, F.lit(None)).otherwise(F.col("x")).cast("double").alias("x"),
        F.when(no_loc, F.lit(None)).otherwise(F.col("y")).cast("double").alias("y"),
    )


def official_name_audit(places: DataFrame, old: DataFrame) -> DataFrame:
    names = places.filter(F.col("ed_name").isNotNull()).groupBy(F.col("ed_name").alias("official_name")).agg(
        F.count(F.lit(1)).alias("places")
    )
    exact = old.select(F.col("ed_name").alias("official_name"), F.lit(True).alias("exact")).distinct()
    keys = old.select(name_key("ed_name").alias("name_key"), F.lit(True).alias("matched")).distinct()
    out = names.withColumn("name_key", name_key("official_name")).join(exact, "official_name", "left").join(
        keys, "name_key", "left"
    )
    return out.select(
        "official_name", "name_key",
        F.coalesce("exact", F.lit(False)).alias("exact"), F.coalesce("matched", F.lit(False)).alias("matched"), "places",
    )


def places_per_district(places: DataFrame, index: PolygonIndex, old: DataFrame, new: DataFrame) -> DataFrame:
    loc = place_locations(places, index, old, new).filter(F.col("layer") == "new")
    counts = loc.groupBy("feature_id").agg(F.countDistinct("voting_place_id").alias("places"))
    return new.select("feature_id", F.col("ed_name").alias("new_ed")).join(counts, "feature_id", "left").select(
        "feature_id", "new_ed", F.coalesce("places", F.lit(0).cast("long")).alias("places")
    )


def nearest_district_for_unassigned(places: DataFrame, index: PolygonIndex, old: DataFrame, new: DataFrame) -> DataFrame:
    loc = place_locations(places, index, old, new).filter(F.col("layer") == "old").select("voting_place_id").distinct()
    pts = (
        places.select("voting_place_id", F.col("x").alias("px"), F.col("y").alias("py"))
        .filter(F.col("px").isNotNull() & F.col("py").isNotNull())
        .dropDuplicates(["voting_place_id"])
        .join(loc, "voting_place_id", "left_anti")
    )
    near = nearest_outline(index, pts, ["voting_place_id"], "old")
    return near.join(old.select("feature_id", F.col("ed_name").alias("nearest_ed")), "feature_id").select(
        "voting_place_id", "nearest_ed", "feature_id", F.col("distance").alias("distance_m")
    )


def place_district_changes(places: DataFrame, index: PolygonIndex, old: DataFrame, new: DataFrame) -> DataFrame:
    loc = place_locations(places, index, old, new)
    o = loc.filter(F.col("layer") == "old").select("voting_place_id", F.col("ed_name").alias("old_ed"))
    n = loc.filter(F.col("layer") == "new").select("voting_place_id", F.col("ed_name").alias("new_ed"))
    return o.join(n, "voting_place_id").select(
        "voting_place_id", "old_ed", "new_ed", (name_key("old_ed") != name_key("new_ed")).alias("changed")
    ).distinct()


def mismatch_rate_by_locality(assign: DataFrame) -> DataFrame:
    located = F.col("spatial_ed_2017").isNotNull() & F.col("official_ed_2017").isNotNull()
    mism = located & (name_key("spatial_ed_2017") != name_key("official_ed_2017"))
    g = assign.groupBy(name_key("locality").alias("locality_key")).agg(
        F.sum(located.cast("long")).alias("located"), F.sum(mism.cast("long")).alias("mismatched")
    )
    return g.select("locality_key", "located", "mismatched", pct_round("mismatched", "located", 1, 4).alias("mismatch_pct"))


def place_crosswalk(places: DataFrame, index: PolygonIndex, old: DataFrame, new: DataFrame) -> DataFrame:
    loc = place_locations(places, index, old, new)
    o = loc.filter(F.col("layer") == "old").select("voting_place_id", F.col("feature_id").alias("old_feature_id"), F.col("ed_name").alias("old_ed"))
    n = loc.filter(F.col("layer") == "new").select("voting_place_id", F.col("feature_id").alias("new_feature_id"), F.col("ed_name").alias("new_ed"))
    both = o.join(n, "voting_place_id")
    pairs = both.groupBy("old_feature_id", "new_feature_id", "old_ed", "new_ed").agg(F.countDistinct("voting_place_id").alias("places"))
    per_old = both.groupBy("old_feature_id").agg(F.countDistinct("voting_place_id").alias("_old_places"))
    return pairs.join(per_old, "old_feature_id").select(
        "old_feature_id", "new_feature_id", "old_ed", "new_ed", "places",
        pct_round("places", "_old_places", 2, 5).alias("pct_of_old_places"),
    )


# ---- jobs over a folder of raw tables -------------------------------------------------

def _inputs(spark: SparkSession, folder: str):
    raw = raw_tables(spark, folder)
    return (raw.places(), layers_index(raw), *parsed_layers(raw))


def assign_places_job(spark: SparkSession, folder: str) -> DataFrame:
    """Locate every place on both maps and store the assignment table."""
    places, index, old, new = _inputs(spark, folder)
    return replace_table(assign_places(places, index, old, new), "voting_place_assignment")


def assignment_match_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    places, index, old, new = _inputs(spark, folder)
    return assignment_match_rate(assign_places(places, index, old, new))


def assignment_mismatches_job(spark: SparkSession, folder: str) -> DataFrame:
    places, index, old, new = _inputs(spark, folder)
    return assignment_mismatches(assign_places(places, index, old, new), index, old)


def assignment_continuity_job(spark: SparkSession, folder: str) -> DataFrame:
    places, index, old, new = _inputs(spark, folder)
    return assignment_continuity(assign_places(places, index, old, new))


def distance_to_own_boundary_job(spark: SparkSession, folder: str) -> DataFrame:
    return distance_to_own_boundary(*_inputs(spark, folder))


def unassigned_places_job(spark: SparkSession, folder: str) -> DataFrame:
    return unassigned_places(*_inputs(spark, folder))


def official_name_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return official_name_audit(raw.places(), raw.layer_raw("old"))


def places_per_district_job(spark: SparkSession, folder: str) -> DataFrame:
    places, index, old, _ = _inputs(spark, folder)
    return places_per_district(places, index, old, raw_tables(spark, folder).layer_raw("new"))


def nearest_district_for_unassigned_job(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_district_for_unassigned(*_inputs(spark, folder))


def place_district_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return place_district_changes(*_inputs(spark, folder))


def mismatch_rate_by_locality_job(spark: SparkSession, folder: str) -> DataFrame:
    places, index, old, new = _inputs(spark, folder)
    return mismatch_rate_by_locality(assign_places(places, index, old, new))


def place_crosswalk_job(spark: SparkSession, folder: str) -> DataFrame:
    return place_crosswalk(*_inputs(spark, folder))
