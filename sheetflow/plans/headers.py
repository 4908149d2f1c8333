"""Column names derived from the raw headers of every decoded sheet.

Only the distinct header layouts are normalised, so the work is proportional to
the number of layouts, not to the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators import widen
from sheetflow.plans import bulletin as B
from sheetflow.plans import prices as P
from sheetflow.sources import workbooks as W


def slug_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw bulletin and price header with its slug column name."""
    bulletin = W.data_rows(B.loaded_bulletin(spark, tables_dir).rows).select("header")
    prices = W.data_rows(P.decoded_rows(spark, tables_dir)).select("header")
    return widen.header_pairs(bulletin.unionByName(prices), "slug", "slug")
