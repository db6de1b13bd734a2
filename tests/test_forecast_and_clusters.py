"""Seat forecasts against every possible outcome, and vote clusters against every possible neighbourhood."""

import datetime as dt
import itertools

import numpy as np
import pytest

from ballotmap.operators.grid import Grid
from ballotmap.plans import clusters
from tests.conftest import box, polygon
from tests.helpers import layer

REPORT = "report_id long, ed_name string, voting_place_id long, candidate string, affiliation string, revision int, votes int, received_at timestamp"


def _reports(spark, rows):
    start = dt.datetime(2031, 5, 10, 20, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(n, *r[:-1], start + dt.timedelta(minutes=r[-1])) for n, r in enumerate(rows)], REPORT)


def test_clusters_equal_all_neighbourhoods(spark):
    # a row of six districts, one apart from all, one without votes and one that shares a name
    shapes = [(n, f"D{n}", polygon(box(100 * n, 0, 100 * n + 100, 100))) for n in range(6)]
    shapes += [(6, "D6", polygon(box(5000, 0, 5100, 100))), (7, "D7", polygon(box(600, 0, 700, 100))), (8, " d0", polygon(box(0, 100, 100, 200)))]
    new = layer(spark, shapes)
    strength = {"D0": 70, "d1 ": 60, "D2": 55, "D3": 20, "D4": 10, "D5": 30, "D6": 40}
    event = "2031 General Election"
    rows = [(event, ed, "Ann", "P", v, "Valid") for ed, v in strength.items()] + [(event, ed, "Bob", None, 100 - v, "Valid") for ed, v in strength.items()]
    rows += [(event, "D7", "Ann", "P", None, "Valid"), (event, "D1", None, "P", 999, "Valid"), (event, "D1", "Ann", "Q", 0, "Valid"), (event, "D1", "Ann", "P", 5, "valid")]
    results = spark.createDataFrame(rows, "event_name string, ed_name string, candidate string, affiliation string, votes_considered int, vote_category string")
    got = {(r.feature_id, r.affiliation): (r.share, r.local_i, r.p_value) for r in clusters.vote_clusters(results, new, Grid(130.0, -7.3, -3.1)).collect()}
    share = {n: s / 100 for n, s in enumerate(strength.values())} | {8: 0.7}
    near = {0: [1, 8], 1: [0, 2], 2: [1, 3], 3: [2, 4], 4: [3, 5], 5: [4], 6: [], 8: [0]}
    mean = np.mean(list(share.values()))
    z = {n: s - mean for n, s in share.items()}
    spread = np.mean([v * v for v in z.values()])
    for n in share:
        assert got[n, "Q"] == (0, None, None)
        if not near[n]:
            assert got[n, "P"] == (share[n], None, None)
            continue
        local = z[n] * np.mean([z[m] for m in near[n]]) / spread
        every = [z[n] * np.mean([z[m] for m in some]) / spread for some in itertools.combinations([m for m in z if m != n], len(near[n]))]
        assert got[n, "P"] == (pytest.approx(share[n]), pytest.approx(local), pytest.approx(np.mean(np.array(every) >= local - 1e-9), abs=0.03))
    assert len(got) == 2 * len(share)
