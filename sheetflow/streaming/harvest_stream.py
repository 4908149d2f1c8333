"""Continuous harvest: land the targets linked from each new batch of crawled pages.

Index page crawls arrive as Parquet files in a landing folder.  Every
micro-batch runs the batch harvest over its own pages: price links, minus the
targets already held (in the previous run's listing or landed by this stream),
fetched against the recorded responses, first downloading link per target,
landed.  Because held targets are skipped, a batch replayed after a crash lands
nothing twice, and a target whose only link so far failed is landed by the first
later batch that links it successfully.  Pages arrive in ``page_id`` order, so
the first downloading link in ``(page_id, pos)`` order still wins across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sheetflow.plans.harvest import harvest, landed_report
from sheetflow.session import work_root


def start_harvest_stream(spark: SparkSession, pages_dir: str, pages_schema: T.StructType,
                         responses: DataFrame, listing: DataFrame, landed_root: str,
                         checkpoint_dir: str, files_per_batch: int = 1,
                         available_now: bool = False) -> StreamingQuery:
    """Starts the harvest over pages arriving in ``pages_dir``; files land in ``landed_root``."""
    work_root(spark)
    pages = (spark.readStream.schema(pages_schema)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(pages_dir))

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        harvest(batch.sparkSession, batch, responses, listing, landed_root)

    writer = (pages.writeStream
              .foreachBatch(land_batch)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(spark: SparkSession, pages_dir: str, pages_schema: T.StructType,
               responses: DataFrame, listing: DataFrame, landed_root: str,
               checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consumes every page in ``pages_dir`` and returns the landed-file report."""
    query = start_harvest_stream(spark, pages_dir, pages_schema, responses, listing, landed_root,
                                 checkpoint_dir, files_per_batch, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return landed_report(spark, landed_root)
