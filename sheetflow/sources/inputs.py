"""Reading the raw input tables of a harvest from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetflow.session import ship_package

INPUT_TABLES = ("index_pages", "http_responses", "landed_files", "bulletin_pages", "bulletin_files")


def input_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame (filters and projections push down)."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
