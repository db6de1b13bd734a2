import math
from decimal import Decimal

from pyspark.sql import functions as F

from ballotmap.sources.geojson import parse_layer, usable_layer
from ballotmap.sources.tables import RESULT_COLUMNS
from tests import fixtures


def layer(spark, rows):
    raw = spark.createDataFrame(
        [(fid, name, None, g) for fid, name, g in rows],
        "feature_id long, ed_name string, ed_abbreviation string, geometry_json string",
    )
    return usable_layer(parse_layer(raw)).select("feature_id", "ed_name", "ed_abbreviation", "geometry")


def places(spark):
    return spark.createDataFrame(
        [(pid, f"{pid} Main St", "Town", ed, f"addr{pid}", f"place {pid}", x, y) for pid, x, y, ed in fixtures.PLACES],
        "voting_place_id long, street_address string, locality string, ed_name string, address_standard_id string, "
        "place_name string, x double, y double",
    )


def results(spark):
    rows = []
    for n, (event, ed, cand, aff, opp, votes, cat) in enumerate(fixtures.RESULTS):
        rows.append((str(n), event, 2031, None, ed, None, None, "loc", None, opp, cand, None, aff, votes, cat, None, "Voting Place"))
    schema = ", ".join(
        f"{c} {'smallint' if c == 'event_year' else 'int' if c == 'votes_considered' else 'string'}" for c in RESULT_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


def rows(df, *order):
    out = df.orderBy(*order) if order else df
    return [tuple(r) for r in out.collect()]


def col_sorted(df):
    return sorted(tuple(r) for r in df.select(*[F.col(c) for c in df.columns]).collect())


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_row(row):
    """A result row with floats rounded and decimals as text, for comparing engines."""
    return tuple(_norm(v) for v in row)


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)
