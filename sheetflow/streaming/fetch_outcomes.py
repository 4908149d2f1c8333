"""Hourly fetch outcomes per host, counted while responses stream in.

Responses arrive as Parquet files in a landing folder.  Each row is counted in
the tumbling hour of its ``requested_at`` (event time), however late it arrives,
as long as it is at most ``lateness`` behind the latest event time seen.  The
watermark bounds the aggregation state: an hour is emitted once, to an
append-only Parquet sink, when the watermark passes its end, and its state is
then dropped.  Progress and state live in the checkpoint folder, so a restarted
query continues where it stopped.

A replay of a finite folder ends with hours that the watermark has not closed
yet.  Hours close in order, so those after the last one in the sink are counted
from the landing folder itself, and the finished result holds every hour exactly
once, also when a finished replay is started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sheetflow.functions import columns as C

WINDOW = "1 hour"
LATENESS = "30 days"
RESULT_COLUMNS = ["host", "window_start", "attempts", "errors", "not_modified"]


def event_time(ts_ntz: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` as the same instant in UTC (watermarks need ``timestamp``)."""
    return F.make_timestamp_ltz(F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz),
                                F.minute(ts_ntz), F.second(ts_ntz), F.lit("UTC"))


def hourly_outcomes(responses: DataFrame, lateness: str | None = LATENESS) -> DataFrame:
    """Attempts, errors (no status or status ≥ 400) and 304 replies per host and hour.

    Works on a streaming or a static frame; with ``lateness`` the event-time
    watermark is set on ``requested_at``.  Hours are UTC-aligned on the
    wall-clock time, so ``window_start`` is ``requested_at`` truncated to its hour.
    """
    status = F.col("status")
    rows = responses.select(C.url_host(F.col("url")).alias("host"),
                            event_time(F.col("requested_at")).alias("event_time"),
                            F.date_trunc("HOUR", "requested_at").cast("timestamp_ntz").alias("hour"),
                            "status")
    if lateness is not None:
        rows = rows.withWatermark("event_time", lateness)
    return (rows.groupBy("host", F.window("event_time", WINDOW).alias("w"))
            .agg(F.min("hour").alias("window_start"),
                 F.count("*").alias("attempts"),
                 F.count(F.when(status.isNull() | (status >= 400), 1)).alias("errors"),
                 F.count(F.when(status == 304, 1)).alias("not_modified"))
            .select("host", "window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "attempts", "errors", "not_modified"))


def start_hourly_outcomes(spark: SparkSession, landing_dir: str, schema: T.StructType,
                          sink_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
                          available_now: bool = False) -> StreamingQuery:
    """Starts the streaming count over ``landing_dir``; closed hours go to ``sink_dir``."""
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = (hourly_outcomes(stream).writeStream
              .outputMode("append")
              .format("parquet")
              .option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(spark: SparkSession, landing_dir: str, schema: T.StructType, sink_dir: str,
               checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consumes everything in ``landing_dir`` and returns every hour's final counts."""
    query = start_hourly_outcomes(spark, landing_dir, schema, sink_dir, checkpoint_dir,
                                  files_per_batch, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    responses = spark.read.schema(schema).parquet(landing_dir)
    closed = spark.read.schema(hourly_outcomes(responses, lateness=None).schema).parquet(sink_dir)
    last = closed.agg(F.max("window_start").cast("string")).first()[0]
    if last is not None:
        after = F.to_timestamp_ntz(F.lit(last)) + F.expr("INTERVAL 1 HOUR")
        responses = responses.where(F.col("requested_at") >= after)
    return closed.unionByName(hourly_outcomes(responses, lateness=None)).select(*RESULT_COLUMNS)
