"""Draw the voting locations whose ballots are counted again by hand to confirm each district's winner."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmap.functions import name_key
from ballotmap.plans.common import raw_tables
from ballotmap.plans.results import GENERAL_ELECTION
from ballotmap.sources.store import staged

RISK = 0.05
#: Hexadecimal digits of a ticket's digest that are read as a number: 52 bits, which a double holds exactly.
TICKET_DIGITS = 13


def _error_bounds(results: DataFrame) -> DataFrame:
    """Per voting location how much of the winner's lead its errors could make up at most.

    That is judged against the runner-up for whom it is most. Districts with a
    tie for first or with a single contestant are left out.
    """
    votes = results.select(
        name_key("ed_name").alias("district_key"), "voting_location", F.struct("candidate", "affiliation").alias("who"),
        F.greatest(F.coalesce("votes_considered", F.lit(0)), F.lit(0)).alias("votes"),
    ).groupBy("district_key", "voting_location", "who").agg(F.sum("votes").alias("votes"))
    # both arrays are as long as a ballot paper
    totals = votes.groupBy("district_key", "who").agg(F.sum("votes").alias("votes"))
    ballots = totals.groupBy("district_key").agg(F.sort_array(F.collect_list(F.struct("votes", "who")), asc=False).alias("ballot"))
    ballots = ballots.filter("size(ballot) > 1 and ballot[0].votes > get(ballot, 1).votes")
    places = votes.groupBy("district_key", "voting_location").agg(
        F.sum("votes").alias("cast"), F.collect_list(F.struct("who", "votes")).alias("here")
    )

    def votes_here(who: Column) -> Column:
        own = F.filter("here", lambda c: c["who"].eqNullSafe(who))
        return F.coalesce(F.get(own, 0)["votes"], F.lit(0))

    first = F.col("ballot")[0]
    gains = F.transform(F.slice("ballot", 2, F.size("ballot") - 1), lambda loser: (
        (F.col("cast") + F.col("won_here") - votes_here(loser["who"])) / (first["votes"] - loser["votes"])
    ))
    return places.join(ballots, "district_key").withColumn("won_here", votes_here(first["who"])).select(
        "district_key", "voting_location", F.array_max(gains).alias("error_bound")
    )


def recount_audit_sample(results: DataFrame, seed: str | None = None, event: str = GENERAL_ELECTION, risk: float = RISK) -> DataFrame:
    """How often each voting location of ``event`` is drawn for a recount by hand.

    If all drawn locations prove right, a wrong winner would have gone
    unnoticed with a chance of at most ``risk``. Locations are drawn with
    replacement, each in proportion to its ``error_bound``, and a close race
    needs more draws. Every draw is a ticket: a SHA-256 digest of ``seed``, the
    district and the draw's number. Anyone who knows the seed can repeat the
    draw; without one, each call draws anew.

    Only valid votes for a named candidate count. Repeated rows count each
    time, and missing or negative votes as none.
    """
    counted = results.filter((F.col("event_name") == event) & (F.col("vote_category") == "Valid") & F.col("candidate").isNotNull())
    # a window holds the voting locations of one district
    upto = Window.partitionBy("district_key").orderBy("voting_location")
    bounds = _error_bounds(counted).withColumns({"place": F.row_number().over(upto), "end": F.sum("error_bound").over(upto)})
    bounds = bounds.withColumns({
        "start": F.coalesce(F.lag("end").over(upto), F.lit(0.0)), "total": F.max("end").over(Window.partitionBy("district_key")),
    })
    needed = F.ceil(F.lit(math.log(risk)) / F.log1p(-1 / F.col("total")))
    bounds = staged(bounds.withColumn("draws_needed", needed), "error-bounds")

    number = F.explode(F.sequence(F.lit(1).cast("long"), "draws_needed")).alias("number")
    tickets = bounds.filter("place = 1").select("district_key", "total", number)
    digest = F.sha2(F.concat_ws(":", F.lit(seed or uuid.uuid4().hex), "district_key", "number"), 256)
    share = F.conv(F.substring(digest, 1, TICKET_DIGITS), 16, 10).cast("double") / 16.0**TICKET_DIGITS
    tickets = tickets.select("district_key", (share * F.col("total")).alias("at")).withColumn("cell", F.floor("at"))
    # whole numbers between 0 and the total are the cells in which tickets meet locations
    spans = bounds.select("district_key", "place", "start", "end", F.explode(F.sequence(F.floor("start"), F.floor("end"))).alias("cell"))
    drawn = tickets.join(spans, ["district_key", "cell"]).filter("at >= start and at < end")
    drawn = drawn.groupBy("district_key", "place").agg(F.count(F.lit(1)).alias("times_drawn"))
    return bounds.join(drawn, ["district_key", "place"], "left").select(
        "district_key", "voting_location", "error_bound", "draws_needed", F.coalesce("times_drawn", F.lit(0)).cast("long").alias("times_drawn")
    )


def recount_audit_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return recount_audit_sample(raw_tables(spark, folder).results())
