"""A recorded HTTP transport: answers requests from a table of past responses.

Fetching at scale is a join, not a loop: each distinct requested url is matched
with its recorded attempts.  The answer for a url is its earliest attempt
(``requested_at``, then ``response_id``) with status 200 and a body, or else its
latest attempt.  Choosing the attempt only touches metadata columns and is
pre-aggregated per map task, so a url polled millions of times costs one row per
task in the shuffle; bodies are then read for the chosen attempts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_RESPONSE = "no response"


def downloadable(responses: DataFrame) -> DataFrame:
    """Rows that count as a successful download: status 200 with a body."""
    return responses.where((F.col("status") == 200) & F.col("body").isNotNull())


def chosen_attempts(responses: DataFrame) -> DataFrame:
    """One row per url: ``url, response_id`` of the attempt that answers it, and ``ok``."""
    order = F.struct("requested_at", "response_id")
    ok = (F.col("status") == 200) & F.col("body").isNotNull()
    return (responses.select("url", "requested_at", "response_id", ok.alias("ok"))
            .groupBy("url")
            .agg(F.min_by("response_id", F.when(F.col("ok"), order)).alias("first_ok"),
                 F.max_by("response_id", order).alias("last"))
            .select("url", F.coalesce("first_ok", "last").alias("response_id"),
                    F.col("first_ok").isNotNull().alias("ok")))


def fetch(urls: DataFrame, responses: DataFrame, with_body: bool = True) -> DataFrame:
    """Answers each distinct url of ``urls``.

    Columns: ``url, response_id, status, ok, body, error`` (``body`` only when
    ``with_body``).  A url with no recorded attempt gets status null, ok false and
    error ``no response``.
    """
    wanted = urls.select("url").distinct()
    chosen = chosen_attempts(responses.join(wanted, "url", "left_semi"))
    cols = ["response_id", "status", "error"] + (["body"] if with_body else [])
    answered = chosen.join(responses.select(*cols), "response_id", "left")
    out = wanted.join(answered, "url", "left").select(
        "url", "response_id", "status",
        F.coalesce("ok", F.lit(False)).alias("ok"),
        *([F.when(F.col("ok"), F.col("body")).alias("body")] if with_body else []),
        F.when(F.col("response_id").isNull(), F.lit(NO_RESPONSE))
         .when(~F.col("ok"), F.col("error")).alias("error"))
    return out


def fetch_report(fetched: DataFrame) -> DataFrame:
    """``url, status, ok, size_bytes, content_md5, error`` of fetched answers."""
    return fetched.select(
        "url", "status", "ok",
        F.length("body").cast("bigint").alias("size_bytes"),
        F.md5("body").alias("content_md5"), "error")
