"""Following every linked workbook from its links to its stored rows.

A missing week in the price table can have many causes: a broken link, a name that the load ignores, a
damaged file.  The trace names the first step at which each linked file was lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.plans.harvest import crawled, harvest_rejects, harvested_root, price_links
from sheetflow.plans.prices import decoded_rows, price_rows
from sheetflow.sinks.files import read_landed
from sheetflow.sources import workbooks as W
from sheetflow.sources.inputs import input_table

TARGET = ["year", "file_name"]


def trace(links: DataFrame, held: DataFrame, failures: DataFrame, landed: DataFrame, rejects: DataFrame, stored: DataFrame) -> DataFrame:
    """``year, file_name, outcome, links, pages, price_rows, reason`` of every linked file.

    ``links`` are all price links, ``held`` and ``landed`` the files of earlier runs and of this one (``year,
    file_name``), ``failures`` the links that did not download with a ``reason``, ``rejects`` the files and
    sheets that did not decode, and ``stored`` the rows of the price table (``_path``).
    """
    linked = links.groupBy(*TARGET).agg(F.count("*").alias("links"), F.countDistinct("page_id").alias("pages"))
    mark = lambda files, name: files.select(*TARGET).distinct().withColumn(name, F.lit(True))
    broken = rejects.groupBy("path").agg(F.max(F.col("level") == "file").alias("whole"), F.min("error").alias("error"))
    counts = stored.groupBy(F.col("_path").alias("path")).agg(F.count("*").alias("price_rows"))
    rows = (linked.join(mark(held, "held"), TARGET, "left").join(mark(landed, "landed"), TARGET, "left")
            .join(failures.groupBy(*TARGET).agg(F.min("reason").alias("failure")), TARGET, "left")
            .withColumn("path", F.concat_ws("/", *TARGET)).join(broken, "path", "left").join(counts, "path", "left"))
    outcome = (F.when(F.col("held"), "held").when(F.col("landed").isNull(), "failed")
               .when(~F.col("file_name").endswith(".xlsx"), "ignored").when(F.col("whole"), "rejected")
               .when(~F.col("whole"), "partial").when(F.col("price_rows").isNull(), "empty").otherwise("loaded"))
    reason = (F.when(F.col("outcome") == "failed", F.coalesce("failure", F.lit("no answer")))
              .when(F.col("outcome").isin("rejected", "partial"), F.coalesce("error", F.lit("unreadable"))))
    return rows.withColumn("outcome", outcome).select(*TARGET, "outcome", "links", "pages", F.coalesce("price_rows", F.lit(0)).alias("price_rows"),
                                                      reason.alias("reason"))


def trace_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every file that the crawled pages link to."""
    return trace(price_links(crawled(input_table(spark, tables_dir, "index_pages"))), input_table(spark, tables_dir, "landed_files"),
                 harvest_rejects(spark, tables_dir), read_landed(spark, harvested_root(spark, tables_dir)),
                 W.rejects(decoded_rows(spark, tables_dir)), price_rows(spark, tables_dir))
