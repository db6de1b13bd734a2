"""Voters: where registered voters live, where they vote, and what a proposed map would do to them.

All jobs read the register of address blocks. Repeated rows of a block count
once, and a block lies in a district only when strictly inside its shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmap.functions import name_key, pct_round
from ballotmap.operators.contains import PolygonIndex, build_index, locate
from ballotmap.operators.nearest import nearest_points
from ballotmap.plans.common import layers_index, parsed_layers, raw_tables
from ballotmap.plans.loading import load_published_boundaries
from ballotmap.plans.results import candidate_totals
from ballotmap.sources.store import replace_table, staged


def register(blocks: DataFrame) -> DataFrame:
    """One row per address block: block_id, registered_ed, registered_voters, x, y."""
    return blocks.select(
        "block_id", "registered_ed", "registered_voters", F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y")
    ).dropDuplicates(["block_id"])


def _voters() -> F.Column:
    return F.coalesce(F.sum("registered_voters"), F.lit(0)).cast("long")


def place_walk_distance(places: DataFrame) -> DataFrame:
    """Each voting place with the nearest other place that serves the same district.

    The distance is null for a place without a location or district, and where
    no other located place serves its district.
    """
    places = places.select("voting_place_id", "ed_name", "x", "y").dropDuplicates(["voting_place_id"])
    points = places.select(F.col("voting_place_id").alias("query_id"), name_key("ed_name").alias("group"), "x", "y")
    nearest = nearest_points(points, points.withColumnRenamed("query_id", "target_id"), skip_same_id=True)
    return places.join(nearest.withColumnRenamed("query_id", "voting_place_id"), "voting_place_id", "left").select(
        "voting_place_id", "ed_name", F.col("target_id").alias("nearest_place_id"), F.col("distance").alias("distance_m")
    )


def voter_place_allocation(blocks: DataFrame, places: DataFrame, index: PolygonIndex) -> DataFrame:
    """Each address block with the nearest voting place inside its own new district.

    A nearer place across the district border is never chosen. The blocks and
    voters of every chosen place are stored as ``voters_per_place``.
    """
    blocks = register(blocks)
    places = places.select("voting_place_id", "x", "y").dropDuplicates(["voting_place_id"])

    def in_new_districts(points: DataFrame, key: str) -> DataFrame:
        return locate(index, points, [key, "x", "y"]).filter(F.col("layer") == "new").withColumnRenamed("feature_id", "group")

    nearest = nearest_points(
        in_new_districts(blocks, "block_id").withColumnRenamed("block_id", "query_id"),
        in_new_districts(places, "voting_place_id").withColumnRenamed("voting_place_id", "target_id"),
    )
    sent = blocks.join(nearest.withColumnRenamed("query_id", "block_id"), "block_id", "left").select(
        "block_id", "registered_voters", F.col("target_id").alias("voting_place_id"), F.col("distance").alias("distance_m")
    )
    sent = replace_table(sent, "block_voting_places")
    per_place = sent.filter("voting_place_id is not null").groupBy("voting_place_id").agg(
        F.count(F.lit(1)).alias("blocks"), _voters().alias("registered_voters")
    )
    replace_table(per_place, "voters_per_place")
    return sent


def voter_assignment_audit(blocks: DataFrame, index: PolygonIndex, new: DataFrame, totals: DataFrame) -> DataFrame:
    """Per new district, the voters registered elsewhere or wrongly registered in it, against its winning margin.

    ``registered_elsewhere`` live in the district but are registered in another;
    ``registered_wrongly`` are registered in it but live in others. A seat is at
    risk when both together reach the margin. The blocks to correct, each with
    the districts it stands in, are stored as ``misregistered_blocks``.
    """
    blocks = register(blocks)
    names = new.select("feature_id", "ed_name", name_key("ed_name").alias("district_key"))
    inside = locate(index, blocks, ["block_id"]).filter(F.col("layer") == "new").select("block_id", "feature_id")
    stands = blocks.select("block_id", "registered_ed", "registered_voters").join(inside, "block_id").join(names, "feature_id")
    elsewhere = F.coalesce(name_key("registered_ed") != F.col("district_key"), F.lit(False))
    stands = stands.withColumn("elsewhere", elsewhere).checkpoint(eager=True)

    moved = stands.groupBy("block_id", "registered_ed", "registered_voters").agg(
        F.sort_array(F.collect_list("ed_name")).alias("stands_in"), F.min("elsewhere").alias("elsewhere")
    ).filter("elsewhere").drop("elsewhere")
    moved = replace_table(moved, "misregistered_blocks")

    living = stands.groupBy("feature_id").agg(
        _voters().alias("voters"), F.sum(F.when(F.col("elsewhere"), F.col("registered_voters"))).alias("registered_elsewhere")
    )
    wrongly = moved.groupBy(name_key("registered_ed").alias("district_key")).agg(_voters().alias("registered_wrongly"))
    votes = totals.filter("ed_name is not null").groupBy(name_key("ed_name").alias("district_key"), "candidate", "affiliation").agg(
        F.coalesce(F.sum("votes"), F.lit(0)).alias("votes")
    )
    order = Window.partitionBy("district_key").orderBy(F.desc("votes"))
    margins = votes.withColumns({"rank": F.row_number().over(order), "second": F.lead("votes").over(order)}).filter("rank = 1").select(
        "district_key", (F.col("votes") - F.col("second")).alias("margin")
    )
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("voters", "registered_elsewhere", "registered_wrongly")}
    joined = names.join(living, "feature_id", "left").join(wrongly, "district_key", "left").join(margins, "district_key", "left")
    return joined.withColumns(counts).select(
        "feature_id", "ed_name", *counts, "margin",
        (F.col("registered_elsewhere") + F.col("registered_wrongly") >= F.col("margin")).alias("at_risk"),
    )


def proposed_map_review(blocks: DataFrame, proposed: DataFrame, present: DataFrame) -> DataFrame:
    """Voters of each proposed district, their deviation from the average, and the mix of their present districts.

    The mixed-origin score is 100 less the percentage of voters who come from
    the present district that gives most of them.
    """
    layers = proposed.select(F.lit("proposed").alias("layer"), F.col("record_id").alias("feature_id"), "geometry").unionByName(
        present.select(F.lit("present").alias("layer"), "feature_id", "geometry")
    )
    blocks = register(blocks)
    inside = locate(build_index(layers), blocks, ["block_id"])
    future = inside.filter(F.col("layer") == "proposed").select("block_id", F.col("feature_id").alias("record_id"))
    future = future.join(blocks.select("block_id", "registered_voters"), "block_id").checkpoint(eager=True)
    now = inside.filter(F.col("layer") == "present").select("block_id", "feature_id")

    voters = future.groupBy("record_id").agg(_voters().alias("voters"))
    origins = future.join(now, "block_id").groupBy("record_id", "feature_id").agg(_voters().alias("from_one"))
    mix = origins.groupBy("record_id").agg(
        F.count_if(F.col("from_one") > 0).alias("source_districts"), F.max("from_one").alias("largest"), F.sum("from_one").alias("placed")
    )
    rows = proposed.select("record_id", "ed_name").join(voters, "record_id", "left").join(mix, "record_id", "left")
    rows = rows.withColumn("voters", F.coalesce("voters", F.lit(0)).cast("long"))
    # the average runs over one short row per district
    every = Window.partitionBy()
    total, districts = F.sum("voters").over(every), F.count(F.lit(1)).over(every)
    return rows.withColumns({"total": total, "above": F.col("voters") * districts - total}).select(
        "record_id", "ed_name", "voters", pct_round("above", "total", 2, 9).alias("deviation_pct"),
        F.coalesce("source_districts", F.lit(0)).cast("long").alias("source_districts"),
        pct_round(F.col("placed") - F.col("largest"), "placed", 1, 4).alias("mixed_origin_score"),
    )


def voter_card_mailing(blocks: DataFrame, places: DataFrame, index: PolygonIndex, old: DataFrame, new: DataFrame) -> DataFrame:
    """What to print on each address block's voter card: its district, whether that changed, and where to vote.

    A block is confirmed when it lies in the new district it is registered in.
    Cards of confirmed blocks are stored as ``voter_cards``, with one folder
    per new district for the printers. The other blocks are stored as
    ``voter_cards_held_back``: their registration or location needs correction,
    so they get no district and no place. A place is the nearest one inside the
    block's own new district.
    """
    blocks = register(blocks)
    inside = locate(index, blocks, ["block_id"]).checkpoint(eager=True)
    names = lambda layer, name: layer.select("feature_id", F.col("ed_name").alias(name))
    first = lambda name: F.min_by(name, "feature_id").alias(name)
    before = inside.filter("layer = 'old'").join(names(old, "old_ed"), "feature_id").groupBy("block_id").agg(first("old_ed"))
    stands = inside.filter("layer = 'new'").join(names(new, "new_ed"), "feature_id").join(blocks.select("block_id", "registered_ed"), "block_id")
    confirmed = stands.filter(name_key("new_ed") == name_key("registered_ed")).groupBy("block_id").agg(
        first("new_ed"), F.min("feature_id").alias("new_feature_id")
    ).checkpoint(eager=True)

    places = places.select("voting_place_id", "x", "y").dropDuplicates(["voting_place_id"])
    open_in = locate(index, places, ["voting_place_id", "x", "y"]).filter("layer = 'new'")
    nearest = nearest_points(
        confirmed.join(blocks, "block_id").select(F.col("block_id").alias("query_id"), F.col("new_feature_id").alias("group"), "x", "y"),
        open_in.select(F.col("voting_place_id").alias("target_id"), F.col("feature_id").alias("group"), "x", "y"),
    ).select(F.col("query_id").alias("block_id"), F.col("target_id").alias("voting_place_id"))

    cards = blocks.join(before, "block_id", "left").join(confirmed, "block_id", "left").join(nearest, "block_id", "left")
    cards = staged(cards.select(
        "block_id", "registered_voters", F.col("new_feature_id").isNotNull().alias("confirmed"), "old_ed", "new_ed",
        (name_key("old_ed") != name_key("new_ed")).alias("district_changed"), "voting_place_id", "registered_ed", "new_feature_id",
    ), "voter-cards")
    # the hint gathers a district's cards in few files, and Spark splits a very large district
    ready = cards.filter("confirmed").drop("confirmed", "registered_ed").hint("rebalance", "new_feature_id")
    replace_table(ready, "voter_cards", ["new_feature_id"])
    replace_table(cards.filter("not confirmed").select("block_id", "registered_voters", "registered_ed", "old_ed"), "voter_cards_held_back")
    return cards.drop("registered_ed", "new_feature_id")


# ---- jobs over a folder of raw tables -------------------------------------------------

def place_walk_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    return place_walk_distance(raw_tables(spark, folder).places())


def voter_place_allocation_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return voter_place_allocation(raw.read("address_blocks"), raw.places(), layers_index(raw))


def voter_assignment_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return voter_assignment_audit(raw.read("address_blocks"), layers_index(raw), raw.layer_raw("new"), candidate_totals(raw.results()))


def proposed_map_review_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    proposed = load_published_boundaries(raw.read("published_districts"))
    return proposed_map_review(raw.read("address_blocks"), proposed, parsed_layers(raw)[1])


def voter_card_mailing_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return voter_card_mailing(raw.read("address_blocks"), raw.places(), layers_index(raw), *parsed_layers(raw))
