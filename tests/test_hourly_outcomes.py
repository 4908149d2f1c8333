"""Hourly fetch outcomes: a replay that is started again repeats and loses no hour."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetflow.session import new_run_dir
from sheetflow.streaming import fetch_outcomes


def test_restarts_count_every_hour_once(spark):
    # Made-up attempts: one every 7 hours over 120 days, so that the watermark closes most hours.
    rows = spark.range(400).select(
        F.concat(F.lit("https://host"), F.col("id") % 2, F.lit(".example.org/a")).alias("url"),
        (F.lit("2022-01-01 00:30:00").cast("timestamp_ntz") + F.make_dt_interval(hours=(F.col("id") * 7).cast("int")))
        .alias("requested_at"),
        F.when(F.col("id") % 3 > 0, F.lit(200) + (F.col("id") % 3 - 1) * 104).cast("int").alias("status"), "id")
    landing, root = new_run_dir(spark, "landing"), new_run_dir(spark, "hourly")

    def replayed() -> list[tuple]:
        found = fetch_outcomes.run_to_end(spark, landing, rows.schema, f"{root}/sink", f"{root}/checkpoint")
        return sorted(map(tuple, found.collect()))

    def counted(upto: int) -> list[tuple]:
        every = fetch_outcomes.hourly_outcomes(rows.where(F.col("id") < upto), lateness=None)
        return sorted(map(tuple, every.select(*fetch_outcomes.RESULT_COLUMNS).collect()))

    for low, high in ((0, 150), (150, 300)):
        rows.where(F.col("id").between(low, high - 1)).coalesce(1).write.mode("append").parquet(landing)
        assert replayed() == counted(high)
        assert replayed() == counted(high)
