"""Link operators: from crawled pages to candidate download targets.

All steps are narrow projections and filters except ``extract_links`` and ``resolve_links`` (deal pages
and links to tasks), ``skip_landed`` (an anti join against the held-file listing) and
``first_link_per_file`` (one aggregate per target).  HTML parsing and URL resolution are Arrow-batched UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.functions import columns as C
from sheetflow.functions import udfs


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per ``<a href>`` of each page: ``page_id, page_url, pos, href`` (pos 0-based).

    Markup compresses so well that one small file can hold most pages, so they are dealt to tasks before they are parsed.
    """
    tasks = 4 * pages.sparkSession.sparkContext.defaultParallelism
    return (pages.where(F.col("html").isNotNull()).select("page_id", "url", "html").repartition(tasks)
            .select("page_id", F.col("url").alias("page_url"),
                    F.posexplode(udfs.anchor_hrefs("html")).alias("pos", "href")))


def filter_links(links: DataFrame) -> DataFrame:
    """Links whose raw href names a surveyed-year weekly price workbook."""
    return links.where(C.is_price_link(F.col("href")))


def resolve_links(links: DataFrame) -> DataFrame:
    """Adds ``url`` (href resolved against the page), ``year`` and ``file_name``.

    Links are dealt to tasks first: a task that also parsed the pages would hold two Python workers at once.
    """
    links = links.repartition(4 * links.sparkSession.sparkContext.defaultParallelism)
    url = udfs.resolve_url(F.col("page_url"), F.col("href"))
    return (links.withColumn("url", url)
            .withColumn("year", C.link_year(F.col("href")))
            .withColumn("file_name", C.url_basename(F.col("url"))))


def skip_landed(links: DataFrame, landed: DataFrame, keys=("year", "file_name")) -> DataFrame:
    """Drops links whose target a previous run already holds (content not compared)."""
    held = landed.select(*keys).distinct()
    return links.join(held, list(keys), "left_anti")


def first_link_per_file(links: DataFrame, downloads: DataFrame) -> DataFrame:
    """For each ``(year, file_name)``, the first link in ``(page_id, pos)`` order that downloads.

    ``downloads`` has one row per url with a boolean ``ok``.  ``links`` counts
    every link to the target, downloading or not.  Targets with no downloading
    link give no row.
    """
    order = F.struct("page_id", "pos")
    flagged = links.join(downloads.select("url", "ok"), "url", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    best = F.min_by(F.struct("url", "page_id", "pos"), F.when(ok, order))
    return (flagged.groupBy("year", "file_name")
            .agg(best.alias("w"), F.count(F.lit(1)).alias("links"))
            .where(F.col("w").isNotNull())
            .select("year", "file_name", F.col("w.url").alias("url"),
                    F.col("w.page_id").alias("first_page_id"),
                    F.col("w.pos").alias("first_pos"), "links"))
