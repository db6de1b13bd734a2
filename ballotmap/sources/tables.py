"""Access to the raw input tables of one election map, held as Parquet in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.sources.geojson import parse_layer, usable_layer

RESULT_COLUMNS = [
    "id", "event_name", "event_year", "ed_abbreviation", "ed_name", "va_code", "edva_code",
    "voting_location", "address_standard_id", "voting_opportunity", "candidate", "elected",
    "affiliation", "votes_considered", "vote_category", "combined_indicator", "results_reported_under",
]

REPORT_COLUMNS = [
    "report_id", "event_name", "ed_name", "voting_place_id", "candidate", "affiliation",
    "revision", "votes", "source_channel", "reported_at", "received_at",
]


@dataclass(frozen=True)
class RawTables:
    """The five raw tables (two district layers, places, results, count reports) in one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def layer_raw(self, which: str) -> DataFrame:
        """Raw district layer, ``which`` being 'old' or 'new'."""
        return self.read("districts_old" if which == "old" else "districts_new")

    def layer(self, which: str) -> DataFrame:
        """Parsed, usable features of one layer: feature_id, ed_name, ed_abbreviation, geometry."""
        return usable_layer(parse_layer(self.layer_raw(which))).select(
            "feature_id", "ed_name", "ed_abbreviation", "geometry"
        )

    def places(self) -> DataFrame:
        """Voting places with the point split into x and y (null when not geocoded)."""
        return self.read("voting_places").select(
            "voting_place_id", "place_name", "street_address", "locality", "ed_name",
            "address_standard_id", F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"),
        )

    def results(self) -> DataFrame:
        return self.read("voting_results").select(*RESULT_COLUMNS)

    def reports(self) -> DataFrame:
        return self.read("count_reports").select(*REPORT_COLUMNS)
