"""Fetching live: any function that answers a url, called in tasks that are dealt by host.

The function takes a url and request headers and returns a status and the body's bytes (or null), or
raises.  Whatever it does, one row comes back per url, so that no failure stops the others.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.functions import columns as C

Fetch = Callable[[str, dict[str, str]], tuple[int | None, bytes | None]]

HEADERS = {"User-Agent": "sheetflow (harvester of published spreadsheets)"}
ERROR_CHARS = 100
ANSWERS = "url string, status int, ok boolean, body binary, error string"
TIMEOUT = 60


def http_get(url: str, headers: dict[str, str]) -> tuple[int | None, bytes | None]:
    """A plain GET; certificates are verified, and error answers are answers, too."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=TIMEOUT) as answer:
            return answer.status, answer.read()
    except urllib.error.HTTPError as error:
        return error.code, None


def _ask(fetch: Fetch, headers: dict[str, str]) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch["url"].to_pylist():
                status, body, error = None, None, None
                try:
                    status, body = fetch(url, dict(headers))
                    if status != 200 or body is None:
                        error = f"status {status}" if status != 200 else "no body"
                except Exception as raised:
                    error = f"{type(raised).__name__}: {raised}"[:ERROR_CHARS]
                yield pa.record_batch([pa.array([url]), pa.array([status], pa.int32()), pa.array([error is None]),
                                       pa.array([body if error is None else None], pa.binary()), pa.array([error], pa.string())],
                                      ["url", "status", "ok", "body", "error"])
    return task


def ask(urls: DataFrame, fetch: Fetch, path: str, headers: dict[str, str] | None = None,
        per_host: int = 4, tasks: int | None = None) -> DataFrame:
    """Asks each distinct ``url`` of ``urls`` once and stores the answers under ``path``.

    Columns are ``url, status, ok, body, error``; ``ok`` means status 200 with a body.  Urls of one
    host go to at most ``per_host`` tasks, each asking one at a time.  Null urls are left out.  Later
    steps read the stored answers, so none of them asks again.
    """
    spark = urls.sparkSession
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lane = F.pmod(F.xxhash64("url"), F.lit(per_host))
    (urls.select("url").where("url is not null").distinct()
     .repartition(tasks, C.url_host(F.col("url")), lane)
     .mapInArrow(_ask(fetch, {**HEADERS, **(headers or {})}), ANSWERS).write.parquet(path))
    return spark.read.schema(ANSWERS).parquet(path)
