"""Stored outputs: replace a table, publish a view, lay results out by year."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ballotmap.session import checkpoint_root, table_root


def table_path(spark: SparkSession, name: str) -> str:
    return f"{table_root(spark)}/{name}"


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the stored table ``name`` (replacing the previous one) and read it back.

    Reading back cuts the lineage, so later steps reuse the stored rows instead
    of recomputing them, and a restarted run simply overwrites the table.
    """
    spark = df.sparkSession
    path = table_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = spark.read.parquet(path)
    if partition_by:
        out = out.select(*df.columns)
    return out


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint folder and read it back, for use within one session."""
    path = f"{checkpoint_root(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publish an SQL query as a temporary view.

    Spark keeps the query's text, so each read also sees tables replaced since.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return spark.table(name)


def write_results_layout(
    df: DataFrame, name: str, year_col: str = "event_year", name_col: str = "ed_name", tiebreak: str | None = "id"
) -> str:
    """Store results with one folder per event year and rows sorted by district within files.

    Range partitioning on (year, district, tiebreak) spreads even a district
    holding a large share of rows over several tasks, and each task's rows are
    sorted by district before they are written, so every file is ordered.
    """
    spark = df.sparkSession
    path = table_path(spark, name)
    keys = [year_col, name_col] + ([tiebreak] if tiebreak and tiebreak in df.columns else [])
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .partitionBy(year_col)
        .parquet(path)
    )
    return path
