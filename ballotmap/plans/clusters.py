"""Find neighbouring districts that vote unusually alike, with a local statistic and a permutation test."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.functions import name_key
from ballotmap.operators.grid import Grid
from ballotmap.operators.overlay import shared_border_lengths
from ballotmap.plans.common import raw_tables
from ballotmap.plans.redistribution import map_pair
from ballotmap.plans.results import GENERAL_ELECTION, valid_candidate_rows

PERMUTATIONS = 5000
TIE = 1e-9


def random_subsets(rng: np.random.Generator, total: int, size: int, count: int) -> np.ndarray:
    """``count`` random subsets of ``size`` numbers below ``total``, all equally likely, one in each row."""
    chosen = np.full((count, size), -1)
    for n, last in enumerate(range(total - size, total)):
        drawn = rng.integers(0, last + 1, count)
        chosen[:, n] = np.where((chosen == drawn[:, None]).any(1), last, drawn)
    return chosen


def _local_statistics(rows: pd.DataFrame) -> pd.DataFrame:
    """Moran's local statistic of every district for one party, and how often chance gives as much."""
    rows = rows.sort_values("feature_id")
    share, ids = rows["share"].to_numpy(), rows["feature_id"].to_numpy()
    z = share - share.mean()
    spread, even = (z * z).mean(), share.min() == share.max()
    found = []
    for n, neighbours in enumerate(rows["neighbours"]):
        if even or not len(neighbours):
            found.append((None, None))
            continue
        local = z[n] * z[np.searchsorted(ids, neighbours)].mean() / spread
        others, rng = np.delete(z, n), np.random.default_rng(int(ids[n]) & 0xFFFFFFFF)
        chance = z[n] * others[random_subsets(rng, len(others), len(neighbours), PERMUTATIONS)].mean(1) / spread
        found.append((local, float((chance >= local - TIE).mean())))
    return rows[["feature_id", "affiliation", "share"]].assign(
        local_i=[local for local, _ in found], p_value=[chance for _, chance in found]
    ).astype({"local_i": float, "p_value": float})


def vote_clusters(results: DataFrame, new: DataFrame, grid: Grid, event_name: str = GENERAL_ELECTION) -> DataFrame:
    """Per district and party: its share, the local statistic and the chance of one at least as large.

    A high statistic with a small chance marks a district that sits among
    districts alike: a stronghold or a weak spot of the party. Both are null for
    districts without neighbours and for parties equally strong everywhere. A
    task holds one short row for each district of the map.
    """
    votes = valid_candidate_rows(results, event_name).groupBy(name_key("ed_name").alias("_key"), "affiliation").agg(
        F.coalesce(F.sum("votes_considered"), F.lit(0)).alias("votes")
    )
    won = new.select("feature_id", name_key("ed_name").alias("_key")).join(votes, "_key").drop("_key").checkpoint(eager=True)
    taking_part = won.groupBy("feature_id").agg(F.sum("votes").alias("total")).filter("total > 0")
    side = lambda one, other: F.struct(F.col(one).alias("feature_id"), F.col(other).alias("other"))
    borders = shared_border_lengths(new, grid).select(F.inline(F.array(side("a_id", "b_id"), side("b_id", "a_id"))))
    neighbours = borders.join(taking_part.select(F.col("feature_id").alias("other")), "other").groupBy("feature_id").agg(
        F.collect_set("other").alias("neighbours")
    )
    districts = taking_part.join(neighbours, "feature_id", "left").withColumn("neighbours", F.coalesce("neighbours", F.array().cast("array<bigint>")))
    # every party has a row in every district; parties are few
    parties = votes.filter("affiliation is not null").groupBy().agg(F.collect_set("affiliation").alias("parties"))
    rows = districts.join(parties).withColumn("affiliation", F.explode("parties")).drop("parties")
    rows = rows.join(won, ["feature_id", "affiliation"], "left").select(
        "feature_id", "affiliation", "neighbours", (F.coalesce("votes", F.lit(0)) / F.col("total")).alias("share")
    )
    return rows.groupBy("affiliation").applyInPandas(
        _local_statistics, "feature_id long, affiliation string, share double, local_i double, p_value double"
    ).select("feature_id", "affiliation", "share", F.nanvl("local_i", F.lit(None)).alias("local_i"), F.nanvl("p_value", F.lit(None)).alias("p_value"))


def vote_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    maps = map_pair(spark, folder)
    return vote_clusters(raw_tables(spark, folder).results(), maps.new, maps.grid)
