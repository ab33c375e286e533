"""Readers and writers for the project's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "match_results",
    "result_files",
    "schedule_docs",
    "team_aliases",
    "season_rosters",
    "fixture_forecasts",
    "fixture_odds",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table (for example the feature table)."""
    return spark.read.parquet(path)


def write_parquet_table(df: DataFrame, path: str) -> str:
    """Write a table as Parquet into a new folder."""
    df.write.mode("errorifexists").parquet(path)
    return path
