"""Draft a new map: deal address blocks into compact districts with nearly equal numbers of voters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmap.operators.contains import PolygonIndex, locate
from ballotmap.plans.common import layers_index, raw_tables
from ballotmap.plans.voters import register
from ballotmap.sources.store import staged

#: An area's longer side is measured in STEPS * STEPS units: a cut is found among STEPS coarse stretches, then among the units of one.
STEPS = 4096


def _cut_areas(blocks: DataFrame) -> DataFrame:
    """Cut every area that is to hold several districts in two, across the direction in which its blocks spread most.

    An area is named by its first district's number and holds ``size``
    districts. Voters are summed along it in stretches, so no task sorts an
    area's blocks, however many it has.
    """
    x, y, wide = F.col("x"), F.col("y"), F.stddev_pop("x") >= F.stddev_pop("y")
    areas = staged(blocks.filter("size > 1").groupBy("first", "size").agg(
        wide.alias("wide"), F.when(wide, F.min(x)).otherwise(F.min(y)).alias("low"), F.when(wide, F.max(x)).otherwise(F.max(y)).alias("high"),
        F.sum("voters").alias("total"),
    ).select(
        "first", "wide", "low", "high", F.floor(F.col("size") / 2).cast("int").alias("left"),
        (F.col("total") * F.floor(F.col("size") / 2) / F.col("size")).alias("goal"),
    ), "areas")
    along = F.try_divide(F.when(F.col("wide"), x).otherwise(y) - F.col("low"), F.col("high") - F.col("low"))
    unit = F.least(F.floor(F.coalesce(along, F.lit(0.0)) * STEPS * STEPS), F.lit(STEPS * STEPS - 1)).cast("int")
    # one short row per area, never more than there are districts
    placed = blocks.join(F.broadcast(areas), "first").withColumns({"unit": unit, "stretch": F.floor(unit / STEPS).cast("int")})

    def reaching(sums: DataFrame, place: str, below) -> DataFrame:
        """For each area the first ``place`` up to which its voters reach the goal, and the voters before and up to it."""
        upto = below + F.sum("voters").over(Window.partitionBy("first").orderBy(place))
        found = F.when(F.col("upto") >= F.col("goal"), F.struct(place, (F.col("upto") - F.col("voters")).alias("before"), "upto"))
        return sums.withColumn("upto", upto).groupBy("first", "goal").agg(F.min(found).alias("at")).select("first", "goal", "at.*")

    stretches = reaching(placed.groupBy("first", "goal", "stretch").agg(F.sum("voters").alias("voters")), "stretch", F.lit(0))
    inner = placed.join(F.broadcast(stretches.select("first", "stretch", "before")), ["first", "stretch"])
    units = reaching(inner.groupBy("first", "goal", "before", "unit").agg(F.sum("voters").alias("voters")), "unit", F.col("before"))
    nearer = F.when(F.col("upto") - F.col("goal") <= F.col("goal") - F.col("before"), F.col("unit")).otherwise(F.col("unit") - 1)
    cuts = staged(units.select("first", nearer.alias("last")), "cuts")

    before = F.col("unit") <= F.col("last")
    cut = placed.join(F.broadcast(cuts), "first").select(
        "block_id", "voters", "x", "y", F.when(before, F.col("first")).otherwise(F.col("first") + F.col("left")).alias("first"),
        F.when(before, F.col("left")).otherwise(F.col("size") - F.col("left")).alias("size"),
    )
    return blocks.filter("size = 1").select(*cut.columns).unionByName(cut)


def balanced_draft_map(blocks: DataFrame, index: PolygonIndex, districts: int) -> DataFrame:
    """A draft district from 1 to ``districts`` for every address block that lies in a present district.

    The whole map is cut in two, then each part again, until every part is one
    district. Each cut gives both sides voters in proportion to their number
    of districts, as nearly as whole blocks allow. Missing or negative numbers
    of voters count as none. Blocks at one and the same spot stay together.
    """
    blocks = register(blocks)
    inside = locate(index, blocks, ["block_id"]).filter("layer = 'new'").select("block_id").distinct()
    voters = F.greatest(F.coalesce("registered_voters", F.lit(0)), F.lit(0)).alias("voters")
    drafted = blocks.join(inside, "block_id").select("block_id", voters, "x", "y", F.lit(1).alias("first"), F.lit(districts).alias("size"))
    for _ in range((districts - 1).bit_length()):
        drafted = _cut_areas(staged(drafted, "draft"))
    return drafted.select("block_id", "voters", F.col("first").alias("draft_district"))


def balanced_draft_map_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return balanced_draft_map(raw.read("address_blocks"), layers_index(raw), raw.layer_raw("new").count())
