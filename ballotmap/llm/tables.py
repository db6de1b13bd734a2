"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.session import checkpoint_root

BROADCAST_ROWS = 100_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for one run's files below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then share one computation, and a lost executor costs only
    a reread of files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_summary(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a grouped summary of short rows onto ``rows``, null keys matching null keys.

    The summary is stored first. It is broadcast only when it is counted to
    hold at most ``BROADCAST_ROWS`` rows; a larger one is joined by shuffling,
    where adaptive execution splits hot keys.
    """
    summary = stored(summary, "summary")
    if summary.count() <= BROADCAST_ROWS:
        summary = F.broadcast(summary)
    renamed = summary.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return rows.join(renamed, on, "left").drop(*[f"_key_{k}" for k in keys])
