"""A whole harvest through a fetch function of the caller's choice.

Index pages are fetched, their workbook links followed, and new files landed by year.  The function
may ask the real web (``sources.web.http_get``) or anything else that answers urls; nothing else
changes with it.  Pages and files that fail are reported with a reason, and the others go on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators import links as L
from sheetflow.plans.harvest import held_targets
from sheetflow.session import new_run_dir, ship_package
from sheetflow.sinks.files import land_files
from sheetflow.sources.web import Fetch, ask


@dataclass
class LiveHarvest:
    """``files`` has one row per linked file that was not held, ``failures`` one per url that failed."""

    files: DataFrame
    failures: DataFrame


def harvest(spark: SparkSession, pages: DataFrame, held: DataFrame, fetch: Fetch, landed_root: str,
            headers: dict[str, str] | None = None) -> LiveHarvest:
    """Lands every file that ``pages`` (``page_id, url``) link to and that is not held.

    ``held`` lists ``year, file_name`` of files from earlier runs; those in ``landed_root`` count, too, so
    a stopped harvest goes on where it was.  Of a file's links, in ``(page_id, position)`` order, the
    first that answers 200 with a body is landed.
    """
    ship_package(spark)
    work = new_run_dir(spark, "live-harvest")
    answered = ask(pages, fetch, f"{work}/pages", headers)
    html = (pages.join(answered.where("ok"), "url")
            .select("page_id", "url", F.make_valid_utf8(F.col("body").cast("string")).alias("html")))
    L.resolve_links(L.filter_links(L.extract_links(html))).write.parquet(f"{work}/links")
    links = L.skip_landed(spark.read.parquet(f"{work}/links"), held_targets(spark, held, landed_root)).checkpoint()
    fetched = ask(links, fetch, f"{work}/files", headers)
    chosen = L.first_link_per_file(links, fetched).select("year", "file_name", "url")
    chosen.join(fetched.select("url", F.col("body").alias("content")), "url").write.parquet(f"{work}/chosen")
    landed = spark.read.parquet(f"{work}/chosen")
    land_files(landed, landed_root)
    first = links.groupBy("year", "file_name").agg(F.min_by("url", F.struct("page_id", "pos")).alias("first_url"))
    done = landed.select("year", "file_name", "url", F.octet_length("content").cast("long").alias("size_bytes"),
                         F.md5("content").alias("content_md5"))
    files = (first.join(done, ["year", "file_name"], "left")
             .select("year", "file_name", F.when(F.col("url").isNull(), "failed").otherwise("landed").alias("outcome"),
                     F.coalesce("url", "first_url").alias("url"), "size_bytes", "content_md5"))
    failed = lambda answers, kind: answers.where("not ok").select(F.lit(kind).alias("kind"), "url", "status", F.col("error").alias("reason"))
    return LiveHarvest(files, failed(answered, "page").unionByName(failed(fetched, "file")))
