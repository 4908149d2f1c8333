"""The whole price history: files that earlier runs hold, and one curated table of everything.

A harvest leaves out files that an earlier run holds, so the price table lacks them.  The backfill finds
their bodies among the recorded responses and appends them by the rules of the price load.

The curated table is made from the cell texts of all workbooks.  It repairs decimal commas, counts
repeated rows of a sheet once and merges reports of the same price.  Rows that cannot be used, such
as footnotes, are kept apart with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.functions import columns as C
from sheetflow.operators.cleaning import project, q
from sheetflow.plans import prices
from sheetflow.plans.context import stored
from sheetflow.session import new_run_dir
from sheetflow.sinks.tables import TableSpace
from sheetflow.sources import transport
from sheetflow.sources import workbooks as W
from sheetflow.sources.inputs import input_table

CURATED, QUARANTINE = "curated_prices", "quarantined_price_rows"
REPORT = ["_sheet", "data_inicial", "estado", "municipio", "produto"]


def held_files(listing: DataFrame, responses: DataFrame) -> DataFrame:
    """``path, content`` of every held workbook that a price load would open.

    The body is that of the earliest download whose url ends in the file's year and name, from any host;
    it is null if there is none.
    """
    held = (W.scan_workbooks(listing.select("year", "file_name")).distinct()
            .select(F.concat_ws("/", "year", "file_name").alias("path")))
    named = transport.downloadable(responses).select(
        F.substring_index("url", "/", -2).alias("path"), "requested_at", "response_id")
    first = (named.join(held, "path", "left_semi").groupBy("path")
             .agg(F.min_by("response_id", F.struct("requested_at", "response_id")).alias("response_id")))
    bodies = first.join(responses.select("response_id", F.col("body").alias("content")), "response_id")
    return held.join(bodies.select("path", "content"), "path", "left")


@dataclass
class Backfill:
    """The load, the rows it appended, and held files without a body."""

    load: prices.PriceLoad
    rows: DataFrame
    missing: DataFrame


def backfill(files: DataFrame, sheet_rows: DataFrame, space: TableSpace, table: str = prices.PRICE_TABLE) -> Backfill:
    """Appends the decoded ``sheet_rows`` of held ``files`` to the price table; its own rows stay as they are.

    Files that the table has are left out, so a second run appends nothing.
    """
    before = space.max_value(table, "id") or 0
    load = prices.load_frame(prices.price_frame(sheet_rows), space, table)
    return Backfill(load, space.read(table).where(F.col("id") > before), files.where("content is null").select("path"))


def held_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Held files and their sheet rows, decoded once per application and stored."""
    def build() -> str:
        out = new_run_dir(spark, "held-prices")
        held_files(input_table(spark, tables_dir, "landed_files"), input_table(spark, tables_dir, "http_responses")).write.parquet(f"{out}/files")
        files = spark.read.parquet(f"{out}/files").where("content is not null")
        W.read_sheets(files, prices.HEADER_SKIP_ROWS).write.parquet(f"{out}/rows")
        return out
    out = stored(spark, ("held-prices", tables_dir), build)
    return spark.read.parquet(f"{out}/files"), spark.read.schema(W.SHEET_ROWS).parquet(f"{out}/rows")


def backfill_held_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that a backfill appends to a table which the price load has filled."""
    space = TableSpace(spark)
    prices.load_frame(prices.price_frame(prices.decoded_rows(spark, tables_dir)), space)
    return project(backfill(*held_rows(spark, tables_dir), space).rows, prices.PRICE_COLUMNS)


def _repaired(text: Column) -> Column:
    """A decimal comma between digits as a point."""
    return F.regexp_replace(text, r"^(\d+),(\d+)$", "$1.$2")


def curate(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged price reports and unusable rows, from the sheet rows of all workbooks.

    There is one row for each sheet name, first day, state, municipality and product.  ``price`` is the
    mean of the averages reported, ``reports`` their number, and ``repaired`` how many had a decimal comma.
    """
    text = prices.price_frame(sheet_rows).text
    cells = [c for c in text.columns if c != "_row"]
    once = text.groupBy(*[F.col(q(c)) for c in cells]).agg(F.min("_row").alias("_row"))
    names = ["data_inicial", "estado", "municipio", "produto", "preco_medio_revenda", "preco_minimo_revenda", "preco_maximo_revenda"]
    rows = project(once, [("_path", "string"), ("_sheet", "string"), ("_row", "int"), *[(n, "string") for n in names]])
    number = lambda name: C.number_or_null(_repaired(F.col(name)))
    read = rows.select("_path", "_sheet", "_row", C.timestamp_or_null(F.col("data_inicial")).alias("data_inicial"), "estado", "municipio", "produto",
                       number("preco_medio_revenda").alias("price"), number("preco_minimo_revenda").alias("low"),
                       number("preco_maximo_revenda").alias("high"), F.col("preco_medio_revenda").rlike(r"^\d+,\d+$").alias("comma"))
    reason = (F.when(F.col("data_inicial").isNull(), "no first day").when(F.col("produto").isNull(), "no product")
              .when(F.col("price").isNull(), "no average price"))
    out = new_run_dir(sheet_rows.sparkSession, "judged-prices")  # both results read it, so that cells are put in columns once
    read.withColumn("reason", reason).write.parquet(out)
    judged = sheet_rows.sparkSession.read.parquet(out)
    merged = (judged.where("reason is null").groupBy(*REPORT)
              .agg(F.avg("price").alias("price"), F.min("low").alias("lowest"), F.max("high").alias("highest"),
                   F.count("*").alias("reports"), F.count_if("comma").alias("repaired")))
    return merged, judged.where("reason is not null").select("_path", "_sheet", "_row", "reason")


def curate_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table of all harvested and held workbooks."""
    merged, unusable = curate(prices.decoded_rows(spark, tables_dir).unionByName(held_rows(spark, tables_dir)[1]))
    space = TableSpace(spark)
    space.create_table_as(unusable, QUARANTINE)
    return space.create_table_as(merged, CURATED)
