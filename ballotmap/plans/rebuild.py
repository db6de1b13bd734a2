"""Rebuild every derived table and report in order, replacing earlier outputs.

Each step writes its own stored table, and later steps read the stored
tables rather than recomputing them, so a stopped run is simply started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.operators.contains import build_index
from ballotmap.operators.geometry import layer_pair
from ballotmap.plans import assignment, loading, redistribution, results
from ballotmap.plans.common import raw_tables
from ballotmap.sources.store import replace_table


def rebuild_all_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole chain; returns one row per stored output with its row count."""
    raw = raw_tables(spark, folder)
    done: list[tuple[int, str, int]] = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        stored = replace_table(df, f"report_{name}") if not name.startswith("table_") else df
        done.append((len(done) + 1, name, stored.count()))
        return stored

    layers = keep("table_district_layers", loading.load_district_layers(raw.layer_raw("old"), raw.layer_raw("new")))
    old = layers.filter(F.col("layer") == "old").select("feature_id", "ed_name", "ed_abbreviation", "geometry")
    new = layers.filter(F.col("layer") == "new").select("feature_id", "ed_name", "ed_abbreviation", "geometry")
    keep("table_voting_places_points", loading.load_voting_places(raw.read("voting_places")))
    keep("table_results_accepted", loading.conform_results(raw.results()))
    # a text longer than its column does not make a count wrong, so totals take every row of the file
    counted, places = raw.results(), raw.places()
    index = build_index(layer_pair(old, new))
    keep("layer_counts", results.layer_counts(raw.layer_raw("new"), raw.layer_raw("old"), raw.read("voting_places")))
    keep("event_counts", results.event_counts(counted))

    assign = keep("table_voting_place_assignment", replace_table(assignment.assign_places(places, index, old, new), "voting_place_assignment"))
    keep("assignment_match_rate", assignment.assignment_match_rate(assign))
    keep("assignment_mismatches", assignment.assignment_mismatches(assign, index, old))
    keep("assignment_continuity", assignment.assignment_continuity(assign))

    mp = redistribution.MapPair(old, new, index.grid)
    overlap = keep("table_redistribution_overlap", replace_table(redistribution.overlap_matrix(mp), "redistribution_overlap"))
    keep("old_district_fates", redistribution.old_district_fates(overlap))
    keep("most_fragmented", redistribution.most_fragmented(overlap))
    keep("new_district_origins", redistribution.new_district_origins(overlap))
    keep("mixed_origin_scores", redistribution.mixed_origin_scores(overlap))

    totals = keep("table_candidate_totals", replace_table(results.candidate_totals(counted), "candidate_totals"))
    keep("closest_races", results.closest_races(totals))
    keep("party_seats", results.party_seats(totals))
    keep("voting_channel_mix", results.voting_channel_mix(counted))
    margins = results.publish_district_margins(spark)
    done.append((len(done) + 1, "view_district_margins", margins.count()))
    return spark.createDataFrame(done, "step int, output string, rows long")
