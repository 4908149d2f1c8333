"""Loading workbooks from plain year folders that keep filling.

``<root>/<year>/<name>.xlsx`` files are read as a stream, whose checkpoint remembers the files seen, so each
is loaded once, whoever put it there and however often the job runs.  Only files that lie directly in the
year folders count, and only lower-case ``.xlsx`` names.  A folder may be missing or appear later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.plans.prices import HEADER_SKIP_ROWS, PRICE_TABLE, load_frame, price_frame
from sheetflow.session import ship_package, work_root
from sheetflow.sinks.tables import TableSpace
from sheetflow.sources import workbooks as W
from sheetflow.streaming.price_stream import database_name

FILES = "path string, modificationTime timestamp, length bigint, content binary"


class FolderLoad:
    """The price table of one folder; its state lives under ``root``."""

    def __init__(self, spark: SparkSession, folder: str, root: str, years: tuple[str, ...] = ("2022", "2023")):
        work_root(spark)
        ship_package(spark)
        self.spark, self.root = spark, root.rstrip("/")
        self.pattern = f"{folder.rstrip('/')}/{{{','.join(years)}}}/*.xlsx"
        self.space = TableSpace(spark, database=database_name(self.root), location=f"{self.root}/tables")

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        rows_dir = f"{self.root}/sheet-rows/batch={batch_id}"
        files = batch.select(F.substring_index("path", "/", -2).alias("path"), "content")
        W.read_sheets(files, HEADER_SKIP_ROWS).write.mode("overwrite").parquet(rows_dir)
        rows = self.spark.read.schema(W.SHEET_ROWS).parquet(rows_dir)
        if not rows.isEmpty():
            load_frame(price_frame(rows), self.space)

    def run(self, files_per_batch: int = 1000) -> None:
        """Loads every file that has not been loaded, then stops.  A stopped run is completed by the next one."""
        query = (self.spark.readStream.format("binaryFile").schema(FILES).option("maxFilesPerTrigger", files_per_batch).load(self.pattern)
                 .writeStream.foreachBatch(self._load).option("checkpointLocation", f"{self.root}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def rejects(self) -> DataFrame:
        """Files and sheets that could not be decoded, with the reason."""
        return W.rejects(self.spark.read.schema(W.SHEET_ROWS).parquet(f"{self.root}/sheet-rows"))

    def table(self) -> DataFrame:
        """The price table; it has no columns but ``id`` before the first row."""
        if not self.space.exists(PRICE_TABLE):
            return self.spark.createDataFrame([], "id bigint")
        return self.space.read(PRICE_TABLE)
