"""Redistribution: how the old boundary set maps onto the new one, and map-level checks.

Overlaps between the two maps come from the overlay-area join; the crosswalk
(overlaps of at least one percent of the old district) feeds the summaries of
splits, merges, renames and connected groups of districts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmap.functions import decimal_round, name_key, pct_round, share_label
from ballotmap.operators.arcs import simplify_shared
from ballotmap.operators.contains import locate
from ballotmap.operators.geometry import layer_pair, segments, shape_area, shape_centroid
from ballotmap.operators.graph import connected_components
from ballotmap.operators.grid import Grid
from ballotmap.operators.overlay import (
    box_pairs, contact_pairs, feature_boxes, overlay_areas, shared_border_lengths, strip_pieces,
)
from ballotmap.plans.common import layers_index, parsed_layers, raw_tables
from ballotmap.plans.results import GENERAL_ELECTION, candidate_totals, valid_candidate_rows
from ballotmap.sources.geojson import parse_layer
from ballotmap.sources.store import replace_table

MIN_OVERLAP_M2 = 1.0
SLIVER_PCT = 1.0
# measured areas carry floating-point error far below this; it keeps an exact 1% pair on its side of the cut
PCT_TOLERANCE = 1e-9


# ---- per-feature measures --------------------------------------------------------------

def district_areas(pair: DataFrame) -> DataFrame:
    return pair.select(
        "layer", "feature_id", "ed_name", F.size("geometry").cast("int").alias("n_parts"),
        shape_area(F.col("geometry")).alias("area_m2"),
    )


def boundary_segments(pair: DataFrame) -> DataFrame:
    return segments(pair, keep=["layer", "feature_id"]).drop("orient")


def district_compactness(pair: DataFrame) -> DataFrame:
    """Area, outline length and 4 pi area / length squared: 1 for a circle, lower for odder shapes."""
    sides = segments(pair, keep=["layer", "feature_id"]).groupBy("layer", "feature_id").agg(
        F.sum(F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))).alias("perimeter_m")
    )
    shapes = pair.select("layer", "feature_id", "ed_name", shape_area(F.col("geometry")).alias("area_m2"))
    return shapes.join(sides, ["layer", "feature_id"], "left").withColumn("perimeter_m", F.coalesce("perimeter_m", F.lit(0.0))).withColumn(
        "compactness", F.try_divide(F.lit(4 * math.pi) * F.col("area_m2"), F.col("perimeter_m") * F.col("perimeter_m"))
    )


def district_centroids(pair: DataFrame) -> DataFrame:
    c = shape_centroid(F.col("geometry"))
    return pair.select("layer", "feature_id", "ed_name", c["cx"].alias("cx"), c["cy"].alias("cy"))


def layer_area_balance(parsed_pair: DataFrame) -> DataFrame:
    """Districts, parts and total area per layer; area share relative to the old layer."""
    per = parsed_pair.groupBy("layer").agg(
        F.count(F.lit(1)).alias("districts"),
        F.coalesce(F.sum(F.size("geometry")), F.lit(0)).cast("long").alias("parts"),
        F.coalesce(F.sum(shape_area(F.col("geometry"))), F.lit(0.0)).alias("total_area_m2"),
    )
    old_total = F.max(F.when(F.col("layer") == "old", F.col("total_area_m2"))).over(Window.partitionBy())
    return per.select("layer", "districts", "parts", "total_area_m2", F.try_divide(F.lit(100.0) * F.col("total_area_m2"), old_total).alias("area_share_pct"))


# ---- overlay between the maps ----------------------------------------------------------

class MapPair:
    """The two parsed layers with one grid, shared by the overlay jobs of a run."""

    def __init__(self, old: DataFrame, new: DataFrame, grid: Grid | None = None):
        self.old = old
        self.new = new
        self.grid = grid or Grid.fit(segments(layer_pair(old, new), keep=["layer", "feature_id"]))

    def areas(self, layer: DataFrame) -> DataFrame:
        return layer.select("feature_id", shape_area(F.col("geometry")).alias("area"))

    def overlaps(self) -> DataFrame:
        """(old_feature_id, new_feature_id, old_ed, new_ed, overlap_area_m2, old_area_m2, new_area_m2), area >= 0."""
        pairs = box_pairs(feature_boxes(self.old, ["feature_id"]), feature_boxes(self.new, ["feature_id"]), self.grid)
        areas = overlay_areas(strip_pieces(self.old, self.grid), strip_pieces(self.new, self.grid), pairs)
        o = self.old.select(F.col("feature_id").alias("a_id"), F.col("ed_name").alias("old_ed"), shape_area(F.col("geometry")).alias("old_area_m2"))
        n = self.new.select(F.col("feature_id").alias("b_id"), F.col("ed_name").alias("new_ed"), shape_area(F.col("geometry")).alias("new_area_m2"))
        return areas.join(o, "a_id").join(n, "b_id").select(
            F.col("a_id").alias("old_feature_id"), F.col("b_id").alias("new_feature_id"), "old_ed", "new_ed",
            F.col("area").alias("overlap_area_m2"), "old_area_m2", "new_area_m2",
        )


def overlay_pairs(mp: MapPair, min_area: float = MIN_OVERLAP_M2) -> DataFrame:
    return mp.overlaps().filter(F.col("overlap_area_m2") >= min_area)


def _pct_of_old() -> F.Column:
    return F.try_divide(F.lit(100.0) * F.col("overlap_area_m2"), F.col("old_area_m2"))


def overlap_matrix(mp: MapPair, min_pct: float = SLIVER_PCT) -> DataFrame:
    rows = mp.overlaps().withColumn("_p", _pct_of_old()).filter(F.col("_p") >= min_pct - PCT_TOLERANCE)
    return rows.select(
        "old_feature_id", "new_feature_id", "old_ed", "new_ed", "overlap_area_m2",
        decimal_round(F.col("_p"), 2, 5).alias("pct_of_old_district"),
    )


def sliver_pairs(mp: MapPair, min_pct: float = SLIVER_PCT) -> DataFrame:
    rows = overlay_pairs(mp).withColumn("_p", _pct_of_old()).filter(F.col("_p") < min_pct - PCT_TOLERANCE)
    return rows.select(
        "old_feature_id", "new_feature_id", "old_ed", "new_ed", "overlap_area_m2",
        decimal_round(F.col("_p"), 2, 5).alias("pct_of_old_district"),
    )


def old_district_fates(overlap: DataFrame) -> DataFrame:
    pieces = overlap.groupBy("old_feature_id").agg(F.count(F.lit(1)).alias("n"))
    outcome = (
        F.when(F.col("n") == 1, F.lit("1 - intact (single successor)"))
        .when(F.col("n") == 2, F.lit("2 - split in two"))
        .otherwise(F.lit("3+ - heavily fragmented"))
    )
    return pieces.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("old_districts")).orderBy("outcome")


def most_fragmented(overlap: DataFrame, k: int = 10) -> DataFrame:
    entry = F.struct(
        (-F.col("pct_of_old_district")).alias("neg_pct"), F.col("new_ed").alias("new_ed"),
        share_label(F.col("new_ed"), F.col("pct_of_old_district")).alias("label"),
    )
    g = overlap.groupBy("old_feature_id", "old_ed").agg(
        F.count(F.lit(1)).alias("successor_districts"), F.sort_array(F.collect_list(entry)).alias("_list")
    )
    out = g.select(
        "old_ed", "successor_districts", F.array_join(F.transform("_list", lambda e: e["label"]), ", ").alias("where_it_went")
    )
    return out.orderBy(F.desc("successor_districts"), F.asc("old_ed")).limit(k)


def new_district_origins(overlap: DataFrame) -> DataFrame:
    sources = overlap.groupBy("new_feature_id").agg(F.count(F.lit(1)).alias("n"))
    origin = F.when(F.col("n") == 1, F.lit("Formed from a single old district")).otherwise(F.lit("Merged from multiple old districts"))
    return sources.groupBy(origin.alias("origin")).agg(F.count(F.lit(1)).alias("new_districts"))


def _new_shares(overlap: DataFrame) -> DataFrame:
    total = F.sum("overlap_area_m2").over(Window.partitionBy("new_feature_id"))
    return overlap.withColumn("share", F.try_divide(F.col("overlap_area_m2"), total))


def mixed_origin_all(overlap: DataFrame) -> DataFrame:
    g = _new_shares(overlap).groupBy("new_feature_id", "new_ed").agg(
        F.count(F.lit(1)).alias("source_districts"), F.max("share").alias("_max")
    )
    return g.select(
        "new_feature_id", "new_ed", "source_districts",
        decimal_round(F.lit(100.0) * (F.lit(1.0) - F.col("_max")), 1, 4).alias("mixed_origin_score"),
    )


def mixed_origin_scores(overlap: DataFrame, k: int = 10) -> DataFrame:
    return mixed_origin_all(overlap).orderBy(F.desc("mixed_origin_score"), F.asc("new_ed")).limit(k).select(
        "new_ed", "source_districts", "mixed_origin_score"
    )


def renamed_districts(overlap: DataFrame) -> DataFrame:
    w = Window.partitionBy("new_feature_id").orderBy(F.desc("overlap_area_m2"), F.asc("old_ed"))
    total = F.sum("overlap_area_m2").over(Window.partitionBy("new_feature_id"))
    ranked = overlap.withColumn("_rn", F.row_number().over(w)).withColumn("_total", total)
    main = ranked.filter(F.col("_rn") == 1)
    return main.select(
        "new_feature_id", "new_ed", F.col("old_ed").alias("main_source"),
        decimal_round(F.try_divide(F.lit(100.0) * F.col("overlap_area_m2"), F.col("_total")), 2, 5).alias("main_share_pct"),
        (name_key("new_ed") == name_key("old_ed")).alias("same_name"),
    )


def redistribution_components(overlap: DataFrame) -> DataFrame:
    """Connected groups of old and new districts linked by crosswalk rows."""
    old_node = F.concat(F.lit("old:"), F.col("old_feature_id").cast("string"))
    new_node = F.concat(F.lit("new:"), F.col("new_feature_id").cast("string"))
    edges = overlap.select(old_node.alias("src"), new_node.alias("dst"))
    nodes = overlap.select(old_node.alias("node"), F.col("old_feature_id").alias("label"), F.lit("old").alias("layer"),
                           F.col("old_feature_id").alias("feature_id"), F.col("old_ed").alias("ed_name")).unionByName(
        overlap.select(new_node.alias("node"), F.lit(None).cast("long").alias("label"), F.lit("new").alias("layer"),
                       F.col("new_feature_id").alias("feature_id"), F.col("new_ed").alias("ed_name"))
    ).dropDuplicates(["node"])
    comp = connected_components(edges, nodes.select("node", "label"))
    out = nodes.drop("label").join(comp, "node")
    size = F.count(F.lit(1)).over(Window.partitionBy("label"))
    return out.select("layer", "feature_id", "ed_name", F.col("label").alias("component"), size.alias("component_size"))


def intersecting_pairs(mp: MapPair, index) -> DataFrame:
    """Old/new pairs whose closed shapes meet: outlines touch, or one lies inside the other."""
    touch = contact_pairs(mp.old, mp.new, mp.grid)
    firsts_old = mp.old.select("feature_id", F.posexplode("geometry").alias("part", "rings")).select(
        F.col("feature_id").alias("a_id"), "part", F.element_at(F.element_at("rings", 1), 1).alias("v")
    )
    firsts_new = mp.new.select("feature_id", F.posexplode("geometry").alias("part", "rings")).select(
        F.col("feature_id").alias("b_id"), "part", F.element_at(F.element_at("rings", 1), 1).alias("v")
    )
    old_in_new = locate(index, firsts_old.select("a_id", "part", F.col("v.x").alias("x"), F.col("v.y").alias("y")), ["a_id", "part"]).filter(
        F.col("layer") == "new"
    ).select("a_id", F.col("feature_id").alias("b_id"))
    new_in_old = locate(index, firsts_new.select("b_id", "part", F.col("v.x").alias("x"), F.col("v.y").alias("y")), ["b_id", "part"]).filter(
        F.col("layer") == "old"
    ).select(F.col("feature_id").alias("a_id"), "b_id")
    pairs = touch.unionByName(old_in_new).unionByName(new_in_old).distinct()
    o = mp.old.select(F.col("feature_id").alias("a_id"), F.col("ed_name").alias("old_ed"))
    n = mp.new.select(F.col("feature_id").alias("b_id"), F.col("ed_name").alias("new_ed"))
    return pairs.join(o, "a_id").join(n, "b_id").select(
        F.col("a_id").alias("old_feature_id"), F.col("b_id").alias("new_feature_id"), "old_ed", "new_ed"
    )


def district_adjacency(layer: DataFrame, grid: Grid) -> DataFrame:
    lengths = shared_border_lengths(layer, grid)
    names = layer.select("feature_id", "ed_name")
    return lengths.join(names.select(F.col("feature_id").alias("a_id"), F.col("ed_name").alias("ed_a")), "a_id").join(
        names.select(F.col("feature_id").alias("b_id"), F.col("ed_name").alias("ed_b")), "b_id"
    ).select(F.col("a_id").alias("feature_a"), F.col("b_id").alias("feature_b"), "ed_a", "ed_b", F.col("length").alias("shared_length_m"))


def simplify_shared_borders(layer: DataFrame, tolerance: float = 500.0) -> DataFrame:
    """A lighter layer for web maps, in which neighbours still share every border."""
    simple = simplify_shared(layer, tolerance)
    return simple.join(layer.select("feature_id", "ed_name"), "feature_id").select(
        "feature_id", "ed_name", "geometry", "vertices_before", "vertices_after", shape_area(F.col("geometry")).alias("area_m2")
    )


def layer_overlap_defects(mp: MapPair, min_area: float = MIN_OVERLAP_M2) -> DataFrame:
    out = None
    for name, layer in (("old", mp.old), ("new", mp.new)):
        boxes = feature_boxes(layer, ["feature_id"])
        pairs = box_pairs(boxes, boxes, mp.grid, same_layer=True)
        pieces = strip_pieces(layer, mp.grid)
        areas = overlay_areas(pieces, pieces, pairs).filter(F.col("area") >= min_area).select(
            F.lit(name).alias("layer"), F.col("a_id").alias("feature_a"), F.col("b_id").alias("feature_b"),
            F.col("area").alias("overlap_area_m2"),
        )
        out = areas if out is None else out.unionByName(areas)
    return out


# ---- votes moved across maps -----------------------------------------------------------

def party_votes_on_old_map(results: DataFrame, mp: MapPair, event_name: str = GENERAL_ELECTION) -> DataFrame:
    votes = valid_candidate_rows(results, event_name).groupBy(name_key("ed_name").alias("_key"), "affiliation").agg(
        F.sum("votes_considered").alias("votes")
    )
    new_keys = mp.new.select(F.col("feature_id").alias("new_feature_id"), name_key("ed_name").alias("_key"))
    by_new = votes.join(new_keys, "_key").select("new_feature_id", "affiliation", "votes")
    ov = overlay_pairs(mp)
    moved = ov.join(by_new, "new_feature_id").withColumn(
        "part", F.try_divide(F.col("votes").cast("double") * F.col("overlap_area_m2"), F.col("new_area_m2"))
    )
    return moved.groupBy("old_feature_id", "old_ed", "affiliation").agg(F.sum("part").alias("notional_votes"))


def by_election_swing(results: DataFrame, mp: MapPair) -> DataFrame:
    by_rows = results.filter(
        F.lower(F.col("event_name")).contains("by-election") & (F.col("vote_category") == "Valid") & F.col("candidate").isNotNull()
    )
    old_keys = mp.old.select(F.col("feature_id").alias("old_feature_id"), name_key("ed_name").alias("_key"))
    by = by_rows.withColumn("_key", name_key("ed_name")).join(old_keys, "_key").groupBy(
        "event_name", "old_feature_id", "affiliation"
    ).agg(F.sum("votes_considered").alias("v"))
    by_total = F.sum("v").over(Window.partitionBy("event_name", "old_feature_id"))
    by_share = by.select("event_name", "old_feature_id", "affiliation", F.try_divide(F.lit(100.0) * F.col("v"), by_total).alias("by_share_pct"))
    events = by.select("event_name", "old_feature_id").distinct()
    gen = party_votes_on_old_map(results, mp)
    gen_total = F.sum("notional_votes").over(Window.partitionBy("old_feature_id"))
    gen_share = gen.select("old_feature_id", "affiliation", F.try_divide(F.lit(100.0) * F.col("notional_votes"), gen_total).alias("gen_share_pct"))
    gen_rows = events.join(gen_share, "old_feature_id")
    both = by_share.select("event_name", "old_feature_id", "affiliation", "by_share_pct", F.lit(None).cast("double").alias("gen_share_pct")).unionByName(
        gen_rows.select("event_name", "old_feature_id", "affiliation", F.lit(None).cast("double").alias("by_share_pct"), "gen_share_pct")
    )
    g = both.groupBy("event_name", "old_feature_id", "affiliation").agg(
        F.coalesce(F.sum("by_share_pct"), F.lit(0.0)).alias("by_share_pct"),
        F.coalesce(F.sum("gen_share_pct"), F.lit(0.0)).alias("gen_share_pct"),
    )
    return g.withColumn("swing", F.col("by_share_pct") - F.col("gen_share_pct"))


def feature_winners(totals: DataFrame, layer: DataFrame) -> DataFrame:
    """(feature_id, ed_name, winner): the party of each feature's highest total, over all spellings of its name.

    Features whose highest total has no party, or is shared by different
    parties, are left out.
    """
    merged = totals.groupBy(name_key("ed_name").alias("_key"), "candidate", "affiliation").agg(
        F.coalesce(F.sum("votes"), F.lit(0)).alias("votes")
    )
    firsts = merged.withColumn("_top", F.max("votes").over(Window.partitionBy("_key"))).filter(F.col("votes") == F.col("_top"))
    won = firsts.groupBy("_key").agg(
        F.min("affiliation").alias("winner"),
        ((F.countDistinct("affiliation") == 1) & (F.count("affiliation") == F.count(F.lit(1)))).alias("_clear"),
    )
    return layer.withColumn("_key", name_key("ed_name")).join(won.filter("_clear"), "_key").select("feature_id", "ed_name", "winner")


def party_contiguous_blocs(totals: DataFrame, new: DataFrame, grid: Grid) -> DataFrame:
    winners = feature_winners(totals, new)
    adj = shared_border_lengths(new, grid)
    wa = winners.select(F.col("feature_id").alias("a_id"), F.col("winner").alias("wa"))
    wb = winners.select(F.col("feature_id").alias("b_id"), F.col("winner").alias("wb"))
    same = adj.join(wa, "a_id").join(wb, "b_id").filter(F.col("wa") == F.col("wb"))
    edges = same.select(F.col("a_id").alias("src"), F.col("b_id").alias("dst"))
    comp = connected_components(edges, winners.select(F.col("feature_id").alias("node"), F.col("feature_id").alias("label")))
    out = winners.join(comp.select(F.col("node").alias("feature_id"), F.col("label").alias("bloc")), "feature_id")
    return out.select(
        "feature_id", "ed_name", "winner", "bloc", F.count(F.lit(1)).over(Window.partitionBy("bloc")).alias("bloc_size")
    )


def notional_results_by_place(results: DataFrame, places: DataFrame, index, new: DataFrame, event_name: str = GENERAL_ELECTION) -> DataFrame:
    """Party votes per new district by where each reporting address's places stand.

    Votes are first summed per (address, party), so an address holding a large
    share of rows becomes one row before any join.
    """
    rows = valid_candidate_rows(results, event_name).filter(F.col("address_standard_id").isNotNull())
    per_address = rows.groupBy("address_standard_id", "affiliation").agg(F.sum("votes_considered").alias("votes"))
    pts = places.select("voting_place_id", "address_standard_id", "x", "y").filter(
        F.col("address_standard_id").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    ).distinct()
    located = locate(index, pts.select("voting_place_id", "x", "y").distinct(), ["voting_place_id"]).filter(F.col("layer") == "new")
    address_district = pts.join(located, "voting_place_id").select(
        "address_standard_id", F.col("feature_id").alias("new_feature_id")
    ).distinct()
    g = per_address.join(address_district, "address_standard_id").groupBy("new_feature_id", "affiliation").agg(
        F.sum("votes").cast("long").alias("votes")
    )
    return g.join(new.select(F.col("feature_id").alias("new_feature_id"), F.col("ed_name").alias("new_ed")), "new_feature_id").select(
        "new_feature_id", "new_ed", "affiliation", "votes"
    )


def district_profile(results: DataFrame, places: DataFrame, index, mp: MapPair, new_raw: DataFrame) -> DataFrame:
    from ballotmap.plans.assignment import place_locations

    totals = candidate_totals(results)
    feats = mp.new.select("feature_id", "ed_name", shape_area(F.col("geometry")).alias("area_m2"), name_key("ed_name").alias("_key"))
    loc = place_locations(places, index, mp.old, mp.new).filter(F.col("layer") == "new")
    counts = loc.groupBy("feature_id").agg(F.countDistinct("voting_place_id").alias("places"))
    merged = feats.select("feature_id", "_key").join(totals.withColumn("_key", name_key("ed_name")), "_key").groupBy(
        "feature_id", "candidate", "affiliation"
    ).agg(F.sum("votes").alias("votes"))
    order = Window.partitionBy("feature_id").orderBy(F.desc_nulls_last("votes"))
    ranked = merged.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= 2)
    summary = merged.groupBy("feature_id").agg(F.sum("votes").cast("long").alias("valid_votes"))
    top = ranked.groupBy("feature_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("votes"))).alias("_first"),
        F.max(F.when(F.col("_rn") == 2, F.col("votes"))).alias("_second"),
        F.max(F.when(F.col("_rn") == 1, F.col("affiliation"))).alias("_party"),
        F.max((F.col("_rn") == 2).cast("int")).alias("_has_second"),
    )
    scores = mixed_origin_all(overlap_matrix(mp)).select(F.col("new_feature_id").alias("feature_id"), "mixed_origin_score")
    out = (
        new_raw.select("feature_id", "ed_name")
        .join(feats.select("feature_id", "area_m2"), "feature_id", "left")
        .join(counts, "feature_id", "left")
        .join(summary, "feature_id", "left")
        .join(top, "feature_id", "left")
        .join(scores, "feature_id", "left")
    )
    tied = F.col("_second").isNotNull() & (F.col("_first") == F.col("_second"))
    winner = F.when(F.col("_first").isNull() | tied, F.lit(None)).otherwise(F.col("_party"))
    margin = F.when(F.col("_first").isNull() | tied | F.col("_second").isNull(), F.lit(None)).otherwise(
        pct_round(F.col("_first") - F.col("_second"), F.col("valid_votes"), 2, 7)
    )
    return out.select(
        "feature_id", "ed_name", "area_m2", F.coalesce("places", F.lit(0).cast("long")).alias("places"), "valid_votes",
        winner.alias("winner"), margin.cast("decimal(7,2)").alias("margin_pct"), "mixed_origin_score",
    )


# ---- jobs over a folder of raw tables -------------------------------------------------

def _pair(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return layer_pair(*parsed_layers(raw))


def map_pair(spark: SparkSession, folder: str) -> MapPair:
    raw = raw_tables(spark, folder)
    return MapPair(*parsed_layers(raw), layers_index(raw).grid)


def district_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    return district_areas(_pair(spark, folder))


def district_compactness_job(spark: SparkSession, folder: str) -> DataFrame:
    return district_compactness(_pair(spark, folder)).select(
        "layer", "feature_id", "ed_name", "area_m2", "perimeter_m", "compactness"
    )


def boundary_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return boundary_segments(_pair(spark, folder))


def district_centroids_job(spark: SparkSession, folder: str) -> DataFrame:
    return district_centroids(_pair(spark, folder))


def layer_area_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    parsed = parse_layer(raw.layer_raw("old")).select(F.lit("old").alias("layer"), "geometry").unionByName(
        parse_layer(raw.layer_raw("new")).select(F.lit("new").alias("layer"), "geometry")
    )
    return layer_area_balance(parsed)


def overlay_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    return overlay_pairs(map_pair(spark, folder))


def overlap_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the old-to-new crosswalk and store it as ``redistribution_overlap``."""
    return replace_table(overlap_matrix(map_pair(spark, folder)), "redistribution_overlap")


def _overlap(spark: SparkSession, folder: str) -> DataFrame:
    return overlap_matrix(map_pair(spark, folder))


def sliver_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return sliver_pairs(map_pair(spark, folder))


def old_district_fates_job(spark: SparkSession, folder: str) -> DataFrame:
    return old_district_fates(_overlap(spark, folder))


def most_fragmented_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_fragmented(_overlap(spark, folder))


def new_district_origins_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_district_origins(_overlap(spark, folder))


def mixed_origin_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return mixed_origin_scores(_overlap(spark, folder))


def renamed_districts_job(spark: SparkSession, folder: str) -> DataFrame:
    return renamed_districts(_overlap(spark, folder))


def redistribution_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return redistribution_components(_overlap(spark, folder))


def intersecting_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return intersecting_pairs(map_pair(spark, folder), layers_index(raw))


def district_adjacency_job(spark: SparkSession, folder: str) -> DataFrame:
    mp = map_pair(spark, folder)
    return district_adjacency(mp.new, mp.grid)


def simplify_shared_borders_job(spark: SparkSession, folder: str) -> DataFrame:
    return simplify_shared_borders(parsed_layers(raw_tables(spark, folder))[1])


def layer_overlap_defects_job(spark: SparkSession, folder: str) -> DataFrame:
    return layer_overlap_defects(map_pair(spark, folder))


def party_votes_on_old_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return party_votes_on_old_map(raw_tables(spark, folder).results(), map_pair(spark, folder))


def by_election_swing_job(spark: SparkSession, folder: str) -> DataFrame:
    return by_election_swing(raw_tables(spark, folder).results(), map_pair(spark, folder))


def party_contiguous_blocs_job(spark: SparkSession, folder: str) -> DataFrame:
    mp = map_pair(spark, folder)
    return party_contiguous_blocs(candidate_totals(raw_tables(spark, folder).results()), mp.new, mp.grid)


def notional_results_by_place_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return notional_results_by_place(raw.results(), raw.places(), layers_index(raw), parsed_layers(raw)[1])


def district_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return district_profile(raw.results(), raw.places(), layers_index(raw), map_pair(spark, folder), raw.layer_raw("new"))
