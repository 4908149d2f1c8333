"""The whole job on a schedule: harvest, load prices and bulletins, rebuild the integrated table.

Every run takes in only what the stores lack, so what failed in one run is tried again in the next.
A run ends by appending its row counts to a ledger.  A run that stops before that is not in the
ledger; the next one takes its number, keeps what it stored and completes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators.cleaning import project
from sheetflow.plans import bulletin
from sheetflow.plans.harvest import harvest
from sheetflow.plans.price_reports import weekly_state_prices
from sheetflow.plans.prices import PRICE_COLUMNS, SHEET_ORDER, shared_rows, stored_sheet_rows, with_digest
from sheetflow.plans.revenue_reports import dated_rows, edition_totals, latest_revenue, latest_sectors, state_months
from sheetflow.session import ship_package, work_root
from sheetflow.sinks.files import read_landed
from sheetflow.sinks.shared_table import SharedTable
from sheetflow.sources import transport
from sheetflow.sources import workbooks as W
from sheetflow.streaming.bulletin_stream import BulletinStream, arrivals
from sheetflow.streaming.price_stream import has_data

BULLETIN_TABLES = [bulletin.table_name(s) for s in (bulletin.UF_SHEET, bulletin.CNAE_SHEET, bulletin.SETOR_SHEET)]
#: The columns of the bulletin tables that the integrated table is made of.
BULLETIN_COLUMNS = [("c_d_uf", "bigint"), ("estado", "string"), ("uf", "string"), ("regi_o", "string"), ("data_ref", "string"),
                    ("se_o_cnae", "string"), ("valor_icms_r", "double"), ("valor_ipva_r", "double"), ("setor", "string"),
                    ("valor_r", "double")]
_COUNTS = "run int, store string, rows_added bigint, rows_total bigint"


@dataclass
class Sources:
    """What a run can see: crawled pages, recorded responses and the listing of files held from before."""

    index_pages: DataFrame
    responses: DataFrame
    held_files: DataFrame
    bulletin_pages: DataFrame
    bulletin_files: DataFrame


class Project:
    """The stores of a scheduled project, all under ``root``.  One run at a time may write to them."""

    def __init__(self, spark: SparkSession, root: str):
        work_root(spark)
        ship_package(spark)
        self.spark, self.root = spark, root.rstrip("/")
        self.prices = SharedTable(spark, f"{self.root}/prices")
        self.bulletin = BulletinStream(spark, f"{self.root}/bulletin")

    def files(self) -> DataFrame:
        """The landed price workbooks."""
        return read_landed(self.spark, f"{self.root}/files")

    def integrated(self) -> DataFrame | None:
        """The integrated table as the last complete run left it."""
        last = self._last_run()
        return self.spark.read.parquet(f"{self.root}/integrated/run={last}") if last else None

    def counts(self) -> DataFrame:
        """``run, store, rows_added, rows_total`` of every complete run."""
        folder = f"{self.root}/runs"
        return self.spark.read.schema(_COUNTS).parquet(folder) if has_data(self.spark, folder) else self.spark.createDataFrame([], _COUNTS)

    def failures(self, run: int) -> DataFrame:
        """``store, source, reason`` of all that ``run`` could not fetch or decode."""
        return self.spark.read.parquet(f"{self.root}/failures/run={run}")

    def run(self, sources: Sources) -> int:
        """Takes in what is new in ``sources`` and returns the number of the run, from 1."""
        number = (self._last_run() or 0) + 1
        harvested = harvest(self.spark, sources.index_pages, sources.responses, sources.held_files, f"{self.root}/files")
        undecoded = self._load_prices()
        self.bulletin.process(arrivals(sources.bulletin_pages, sources.bulletin_files), number)
        self._integrate().write.mode("overwrite").parquet(f"{self.root}/integrated/run={number}")

        unfetched = transport.fetch(self.bulletin.editions(), sources.bulletin_files, with_body=False).where(~F.col("ok"))
        reason = F.coalesce("error", F.concat(F.lit("status "), F.col("status").cast("string")))
        failed = lambda rows, store, source, reason: rows.select(F.lit(store).alias("store"), F.col(source).alias("source"), reason.alias("reason"))
        (failed(harvested.rejects, "files", "url", F.col("reason"))
         .unionByName(failed(undecoded, "prices", "path", F.col("error")))
         .unionByName(failed(unfetched, "bulletin", "url", reason))
         .unionByName(failed(self.bulletin.rejects(), "bulletin", "url", F.col("error"))).distinct()
         .write.mode("overwrite").parquet(f"{self.root}/failures/run={number}"))
        self._close(number)
        return number

    def _last_run(self) -> int | None:
        return self.counts().agg(F.max("run")).first()[0]

    def _load_prices(self) -> DataFrame:
        """Appends the landed workbooks that the price table lacks; returns files and sheets that do not decode."""
        held = self.prices.paths().select(F.col("_path").alias("path"))
        fresh = W.scan_workbooks(self.files()).select("path", "content").join(held, "path", "left_anti")
        rows = stored_sheet_rows(fresh)
        failed = W.rejects(rows)
        sound = fresh.join(failed.where("level = 'file'"), "path", "left_anti")
        if not W.data_rows(rows).isEmpty():
            self.prices.append(shared_rows(rows), SHEET_ORDER, with_digest(sound))
        return failed

    def _integrate(self) -> DataFrame:
        rows = self.bulletin.tables(BULLETIN_COLUMNS).join(self.bulletin.editions(), "url")
        states, revenue, sectors = (rows.where(F.col("table_name") == name) for name in BULLETIN_TABLES)
        return state_months(states, weekly_state_prices(project(self.prices.read(), PRICE_COLUMNS)),
                            latest_revenue(edition_totals(dated_rows(revenue))), latest_sectors(dated_rows(sectors)))

    def _close(self, number: int) -> None:
        """Counts the stores and enters the run in the ledger, which completes it."""
        count = lambda rows, store: rows.groupBy().agg(F.count("*").alias("rows_total")).select(F.lit(store).alias("store"), "rows_total")
        totals = (count(self.files(), "files").unionByName(count(self.prices.read(), "prices"))
                  .unionByName(count(self.spark.read.parquet(f"{self.root}/integrated/run={number}"), "integrated")))
        loaded = self.bulletin.tables([])
        for name in BULLETIN_TABLES:
            totals = totals.unionByName(count(loaded.where(F.col("table_name") == name), name))
        before = self.counts().where(F.col("run") == number - 1).select("store", F.col("rows_total").alias("before"))
        rows = [(number, r.store, r.rows_total - (r.before or 0), r.rows_total) for r in totals.join(before, "store", "left").collect()]
        self.spark.createDataFrame(rows, _COUNTS).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
