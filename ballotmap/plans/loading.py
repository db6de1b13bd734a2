"""Loading: parse and store the raw layers, points and results, with checks and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.operators.geometry import ring_signed_area, shape_area
from ballotmap.operators.projection import PROVINCE_ALBERS, Albers, project_shape
from ballotmap.plans.common import raw_tables
from ballotmap.sources.geojson import GEOMETRY_TYPE, parse_geometry, parse_layer
from ballotmap.sources.store import replace_table, write_results_layout
from ballotmap.sources.tables import RESULT_COLUMNS

# Declared text widths of the results file, in characters.
RESULT_WIDTHS = {
    "id": 20, "event_name": 60, "ed_abbreviation": 5, "ed_name": 50, "va_code": 10, "edva_code": 10,
    "voting_location": 120, "address_standard_id": 20, "voting_opportunity": 40, "candidate": 80, "elected": 1,
    "affiliation": 60, "vote_category": 20, "combined_indicator": 1, "results_reported_under": 20,
}

LAYER_COLUMNS = ["layer", "feature_id", "ed_name", "ed_abbreviation", "geometry", "n_parts", "n_rings", "n_vertices"]


def parsed_layer_rows(raw: DataFrame, layer: str) -> DataFrame:
    """Every feature with its parse outcome and structure counts."""
    p = parse_layer(raw)
    rings = F.flatten(F.col("geometry"))
    return p.select(
        F.lit(layer).alias("layer"), "feature_id", "ed_name", "ed_abbreviation",
        F.col("geometry").cast(GEOMETRY_TYPE).alias("geometry"),
        F.size("geometry").cast("int").alias("n_parts"),
        F.size(rings).cast("int").alias("n_rings"),
        F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r)).cast("int").alias("n_vertices"),
        "problem",
    )


def store_layer(raw: DataFrame, name: str) -> DataFrame:
    """Store the usable features of one layer as ``districts_<name>_parsed``."""
    usable = parsed_layer_rows(raw, name).filter(F.col("problem").isNull())
    return replace_table(usable.select(*LAYER_COLUMNS), f"districts_{name}_parsed")


def load_district_layers(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Store parsed old and new layers and a quarantine of unusable features; return both layers."""
    out = []
    quarantine = None
    for name, raw in (("old", old_raw), ("new", new_raw)):
        rows = parsed_layer_rows(raw, name)
        bad = rows.filter(F.col("problem").isNotNull()).select("layer", "feature_id", "ed_name", F.col("problem").alias("reason"))
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
        out.append(store_layer(raw, name))
    replace_table(quarantine, "districts_quarantine")
    return out[0].unionByName(out[1])


def load_voting_places(places_raw: DataFrame) -> DataFrame:
    rows = places_raw.select(
        "voting_place_id", "street_address", "locality", "ed_name",
        F.col("geometry.x").cast("double").alias("x"), F.col("geometry.y").cast("double").alias("y"),
    )
    return replace_table(rows, "voting_places_points")


def width_violations(results: DataFrame) -> list[str]:
    """Columns holding a non-null value longer than the declared width (one aggregate pass)."""
    row = results.agg(*[F.max(F.length(c)).alias(c) for c in RESULT_WIDTHS]).first()
    return [c for c, w in RESULT_WIDTHS.items() if row[c] is not None and row[c] > w]


def load_voting_results(results: DataFrame) -> DataFrame:
    """Store the results laid out by year, failing the whole load on any over-width value.

    The widths are checked in one aggregate pass before anything is written, so
    a failed load leaves no partial table behind.
    """
    bad = width_violations(results)
    if bad:
        raise ValueError("value longer than its declared width in column(s): " + ", ".join(bad))
    spark = results.sparkSession
    path = write_results_layout(results.select(*RESULT_COLUMNS), "voting_results")
    return _read_like(spark, path, results)


def failed_checks(df: DataFrame) -> F.Column:
    checks = [F.when(F.length(c) > w, F.lit(f"{c}_too_long")) for c, w in RESULT_WIDTHS.items()]
    checks += [
        F.when(F.col("votes_considered").isNull(), F.lit("votes_missing")),
        F.when(F.col("votes_considered") < 0, F.lit("votes_negative")),
        F.when(F.col("event_name").isNull(), F.lit("event_name_missing")),
        F.when(F.col("ed_name").isNull(), F.lit("ed_name_missing")),
        F.when(F.col("vote_category").isNull(), F.lit("vote_category_missing")),
    ]
    return F.filter(F.array(*checks), lambda c: c.isNotNull())


def conform_results(results: DataFrame) -> DataFrame:
    """Keep rows passing every check; store the rest in a quarantine with their failed checks."""
    checked = results.withColumn("failed_checks", failed_checks(results))
    replace_table(checked.filter(F.size("failed_checks") > 0).select("id", "failed_checks"), "results_quarantine")
    return replace_table(checked.filter(F.size("failed_checks") == 0).select(*RESULT_COLUMNS), "results_accepted")


def write_results_by_year(results: DataFrame) -> DataFrame:
    spark = results.sparkSession
    path = write_results_layout(results.select(*RESULT_COLUMNS), "results_by_year")
    return _read_like(spark, path, results)


def _read_like(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a partitioned copy back with the original column order and types."""
    types = dict(like.dtypes)
    return spark.read.parquet(path).select(*[F.col(c).cast(types[c]).alias(c) for c in RESULT_COLUMNS])


def geometry_quality_report(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """One row per (layer, feature, issue): ring direction, repeated vertices, unclosed rings, parse failures."""
    out = None
    for name, raw in (("old", old_raw), ("new", new_raw)):
        g = raw.select("feature_id", parse_geometry(F.col("geometry_json")).alias("g"))
        area_type = F.coalesce(F.col("g.kind").isin("Polygon", "MultiPolygon"), F.lit(True))
        unparsed = g.filter(F.col("g.coords").isNull() & area_type).select(
            F.lit(name).alias("layer"), "feature_id", F.lit("unparseable").alias("issue"), F.lit(1).cast("long").alias("count")
        )
        pts = g.filter(F.col("g.coords").isNotNull()).select(
            "feature_id",
            F.transform(
                "g.coords",
                lambda part: F.transform(part, lambda ring: F.transform(ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))),
            ).alias("geometry"),
        )
        parts = pts.select("feature_id", F.posexplode("geometry").alias("part", "rings"))
        rings = parts.select("feature_id", F.posexplode("rings").alias("ring", "v"))
        n = F.size("v")
        first, last = F.element_at("v", 1), F.element_at("v", -1)
        # the vertex that closes a ring repeats the first one and is no defect
        vertices = F.when(first == last, n - 1).otherwise(n)
        signed = F.when(n >= 3, ring_signed_area(F.col("v")))
        repeats = F.aggregate(
            F.zip_with(F.slice("v", 1, vertices - 1), F.slice("v", 2, vertices - 1), lambda a, b: ((a["x"] == b["x"]) & (a["y"] == b["y"])).cast("long")),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        flags = rings.select(
            "feature_id",
            F.when((F.col("ring") == 0) & (signed < 0), 1).alias("clockwise_shell"),
            F.when((F.col("ring") > 0) & (signed > 0), 1).alias("counterclockwise_hole"),
            F.when(vertices >= 2, repeats).alias("repeated_vertex"),
            F.when((n > 0) & ((first["x"] != last["x"]) | (first["y"] != last["y"])), 1).alias("unclosed_ring"),
        )
        issues = flags.select(
            "feature_id",
            F.explode(F.array(*[
                F.struct(F.lit(i).alias("issue"), F.col(i).cast("long").alias("n"))
                for i in ("clockwise_shell", "counterclockwise_hole", "repeated_vertex", "unclosed_ring")
            ])).alias("e"),
        ).filter(F.col("e.n") > 0)
        counted = issues.groupBy("feature_id", F.col("e.issue").alias("issue")).agg(F.sum("e.n").cast("long").alias("count"))
        rows = counted.select(F.lit(name).alias("layer"), "feature_id", "issue", "count").unionByName(unparsed)
        out = rows if out is None else out.unionByName(rows)
    return out


def reproject(df: DataFrame, lon: str = "lon", lat: str = "lat", projection: Albers = PROVINCE_ALBERS) -> DataFrame:
    """Adds easting and northing in the province's equal-area metres."""
    p = projection.project(F.col(lon), F.col(lat))
    return df.withColumn("easting", p["easting"]).withColumn("northing", p["northing"])


def load_published_boundaries(features: DataFrame, projection: Albers = PROVINCE_ALBERS) -> DataFrame:
    """Store published longitude/latitude boundaries as an equal-area layer and return it.

    ``features`` has record_id and feature_json, one GeoJSON Feature per row.
    Feature ids are kept as text. Features without a usable shape are stored in
    ``published_quarantine`` with the reason. Every text is parsed once, into a
    staging table that both outputs are taken from.
    """
    members = "type string, id string, properties map<string,string>, geometry string, _broken string"
    feature = F.from_json("feature_json", members, {"columnNameOfCorruptRecord": "_broken"})
    read = features.select("record_id", feature.alias("_f")).select(
        "record_id", F.col("_f.id").alias("published_id"), F.col("_f.properties")["ED_NAME"].alias("ed_name"),
        F.col("_f.geometry").alias("_geometry"), (F.col("_f").isNull() | F.col("_f._broken").isNotNull()).alias("_broken"),
    )
    reason = F.when(F.col("_broken"), "unparseable").when(F.col("_geometry").isNull(), "no_geometry").otherwise(F.col("problem"))
    checked = parse_layer(read, "_geometry").select(
        "record_id", "published_id", "ed_name", project_shape(F.col("geometry"), projection).alias("geometry"), reason.alias("reason")
    )
    checked = replace_table(checked, "published_features")
    replace_table(checked.filter(F.col("reason").isNotNull()).drop("geometry"), "published_quarantine")
    usable = checked.filter(F.col("reason").isNull()).drop("reason")
    return replace_table(usable.withColumn("area_m2", shape_area(F.col("geometry"))), "published_boundaries")


# ---- jobs over a folder of raw tables -------------------------------------------------

def load_district_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return load_district_layers(raw.layer_raw("old"), raw.layer_raw("new"))


def load_voting_places_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_voting_places(raw_tables(spark, folder).read("voting_places"))


def load_voting_results_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_voting_results(raw_tables(spark, folder).results())


def conform_results_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_results(raw_tables(spark, folder).results())


def write_results_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_results_by_year(raw_tables(spark, folder).results())


def geometry_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return geometry_quality_report(raw.layer_raw("old"), raw.layer_raw("new"))


def load_published_boundaries_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_published_boundaries(raw_tables(spark, folder).read("published_districts"))
