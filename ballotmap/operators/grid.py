"""A uniform square grid over the plane, used to turn spatial joins into equi-joins.

Cell (i, j) covers ``[ox + i*s, ox + (i+1)*s) x [oy + j*s, oy + (j+1)*s)``.
Grid lines are computed by one expression everywhere (``ox + i*s``), so every
job sees bit-identical line positions. The origin is offset by an irrational
fraction of the cell size so that grid lines rarely coincide with the round
coordinates map data tends to use.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OFFSET = 0.3819660112501051  # 2 - golden ratio: keeps grid lines off round coordinates


@dataclass(frozen=True)
class Grid:
    size: float
    ox: float
    oy: float

    @staticmethod
    def fit(segs: DataFrame, cells_per_segment: float = 0.25, min_size: float = 1e-6) -> "Grid":
        """Choose a cell size from the outline: about one cell per ``1/cells_per_segment`` segments.

        One small aggregate over the segment table; the size keeps boundary
        cells to a handful of segments and interior cells linear in the outline.
        """
        row = segs.agg(
            F.min(F.least("x1", "x2")).alias("minx"), F.max(F.greatest("x1", "x2")).alias("maxx"),
            F.min(F.least("y1", "y2")).alias("miny"), F.max(F.greatest("y1", "y2")).alias("maxy"),
            F.count(F.lit(1)).alias("n"),
        ).first()
        if row is None or not row["n"]:
            return Grid(1.0, 0.0, 0.0)
        w = max(row["maxx"] - row["minx"], min_size)
        h = max(row["maxy"] - row["miny"], min_size)
        size = max(math.sqrt(w * h / (row["n"] * cells_per_segment)), min_size)
        return Grid(size, row["minx"] - _OFFSET * size, row["miny"] - _OFFSET * size)

    def xline(self, i: Column) -> Column:
        return F.lit(self.ox) + i.cast("double") * F.lit(self.size)

    def yline(self, j: Column) -> Column:
        return F.lit(self.oy) + j.cast("double") * F.lit(self.size)

    def col(self, x: Column) -> Column:
        """Column index with xline(i) <= x < xline(i + 1) exactly, in computed doubles."""
        i0 = F.floor((x - F.lit(self.ox)) / F.lit(self.size)).cast("long")
        return F.when(self.xline(i0) > x, i0 - 1).when(self.xline(i0 + 1) <= x, i0 + 1).otherwise(i0)

    def row(self, y: Column) -> Column:
        j0 = F.floor((y - F.lit(self.oy)) / F.lit(self.size)).cast("long")
        return F.when(self.yline(j0) > y, j0 - 1).when(self.yline(j0 + 1) <= y, j0 + 1).otherwise(j0)

    def segment_cells(self, segs: DataFrame) -> DataFrame:
        """Every cell each segment touches (closed cells, a hair of margin), as columns i, j.

        Columns are exploded first and the segment clipped to each column's
        x-range, so a long diagonal meets only the cells along it, not its box.
        """
        m = self.size * 1e-9
        minx, maxx = F.least("x1", "x2"), F.greatest("x1", "x2")
        dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
        with_i = segs.withColumn("i", F.explode(F.sequence(self.col(minx - m), self.col(maxx + m))))
        xa = F.greatest(minx, self.xline(F.col("i")) - m)
        xb = F.least(maxx, self.xline(F.col("i") + 1) + m)
        ya = F.when(dx == 0, F.col("y1")).otherwise(F.col("y1") + (xa - F.col("x1")) * dy / dx)
        yb = F.when(dx == 0, F.col("y2")).otherwise(F.col("y1") + (xb - F.col("x1")) * dy / dx)
        lo = F.least(ya, yb) - m
        hi = F.greatest(ya, yb) + m
        return with_i.withColumn("j", F.explode(F.sequence(self.row(lo), self.row(hi))))

    def box_cells(self, df: DataFrame, minx: str, miny: str, maxx: str, maxy: str) -> DataFrame:
        """Every cell a closed box touches, as columns i, j."""
        m = self.size * 1e-9
        return df.withColumn("i", F.explode(F.sequence(self.col(F.col(minx) - m), self.col(F.col(maxx) + m)))).withColumn(
            "j", F.explode(F.sequence(self.row(F.col(miny) - m), self.row(F.col(maxy) + m)))
        )
