"""Storing intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetflow.session import new_run_dir, ship_package


def store(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared work folder and reads it back.

    Later steps then restart from the stored rows when an executor is lost.  ``options`` are the writer's.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table, with this package available to the Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def as_uri(folder: str) -> str:
    """The URI of a folder that may be given as a local path."""
    return folder if ":/" in folder else f"file://{folder}"
