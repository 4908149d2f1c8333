"""Harvesting weekly price workbooks from crawled index pages.

Pages → anchors → price links → resolved targets → drop held targets → fetch
each distinct url once → first downloading link per ``(year, file_name)`` →
land the chosen bodies.  Landing commits in batches of targets; a run that stops
after some batches is resumed by running again, because every landed target
counts as held.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators import links as L
from sheetflow.plans.context import stored
from sheetflow.session import new_run_dir
from sheetflow.sinks.files import land_files, read_landed
from sheetflow.sources import transport
from sheetflow.sources.inputs import input_table


@dataclass
class HarvestRun:
    """Outcome of one harvest run: targets written and links that did not download."""

    written: int
    rejects: DataFrame


def crawled_links(index_pages: DataFrame) -> DataFrame:
    """Every anchor of every successfully crawled page, resolved (no filter)."""
    pages = index_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    return L.resolve_links(L.extract_links(pages))


def price_links(index_pages: DataFrame) -> DataFrame:
    """Surveyed-year price workbook links: ``page_id, page_url, pos, href, url, year, file_name``."""
    return L.resolve_links(L.filter_links(L.extract_links(index_pages)))


def crawled(index_pages: DataFrame) -> DataFrame:
    """Pages whose crawl succeeded; a harvest follows only their links."""
    return index_pages.where(F.col("http_status") == 200)


def held_targets(spark: SparkSession, listing: DataFrame, landed_root: str | None) -> DataFrame:
    held = listing.select("year", "file_name")
    if landed_root is not None:
        held = held.unionByName(read_landed(spark, landed_root).select("year", "file_name"))
    return held


def harvest(spark: SparkSession, index_pages: DataFrame, responses: DataFrame,
            listing: DataFrame, landed_root: str, batches: int = 1,
            max_batches: int | None = None) -> HarvestRun:
    """Lands every linked target not already held into ``landed_root``.

    Targets are split into ``batches`` commits by a hash of ``(year, file_name)``;
    ``max_batches`` bounds how many commits this run makes (a time-boxed run).
    A later run skips everything already landed, so it resumes where this stopped.
    """
    return harvest_links(spark, price_links(crawled(index_pages)), responses, listing, landed_root,
                         batches, max_batches)


def harvest_links(spark: SparkSession, links: DataFrame, responses: DataFrame,
                  listing: DataFrame, landed_root: str, batches: int = 1,
                  max_batches: int | None = None) -> HarvestRun:
    """:func:`harvest` starting from resolved price links (``price_links`` rows)."""
    remaining = L.skip_landed(links, held_targets(spark, listing, landed_root))
    remaining = remaining.checkpoint()
    fetched = transport.fetch(remaining, responses, with_body=False).checkpoint()
    winners = L.first_link_per_file(remaining, fetched)
    chosen = winners.join(fetched.select("url", "response_id"), "url")
    bodies = chosen.join(responses.select("response_id", F.col("body").alias("content")),
                         "response_id")
    bucket = F.pmod(F.xxhash64("year", "file_name"), F.lit(batches))
    to_land = bodies.select("year", "file_name", "url", "content", bucket.alias("_batch"))
    to_land = to_land.checkpoint()
    written = 0
    counts = {r["_batch"]: r["n"] for r in to_land.groupBy("_batch").agg(F.count("*").alias("n")).collect()}
    for done, b in enumerate(sorted(counts)):
        if max_batches is not None and done >= max_batches:
            break
        land_files(to_land.where(F.col("_batch") == b).drop("_batch"), landed_root)
        written += counts[b]
    rejects = (remaining.join(fetched, "url")
               .where(~F.col("ok"))
               .select("page_id", "pos", "url", "year", "file_name", "status",
                       F.coalesce("error", F.concat(F.lit("status "), F.col("status").cast("string")))
                       .alias("reason")))
    return HarvestRun(written, rejects)


def landed_report(spark: SparkSession, landed_root: str) -> DataFrame:
    """``year, file_name, url, size_bytes, content_md5`` of the landed-file table."""
    return read_landed(spark, landed_root).select(
        "year", "file_name", "url", F.length("content").cast("bigint").alias("size_bytes"),
        F.md5("content").alias("content_md5"))


def harvested_root(spark: SparkSession, tables_dir: str) -> str:
    """Landed-file table of one complete harvest of ``tables_dir`` (run once per application)."""
    def build() -> str:
        root = new_run_dir(spark, "landed")
        run = harvest(spark, input_table(spark, tables_dir, "index_pages"),
                      input_table(spark, tables_dir, "http_responses"),
                      input_table(spark, tables_dir, "landed_files"), root)
        run.rejects.write.parquet(f"{root}-rejects")
        return root
    return stored(spark, ("harvest", tables_dir), build)


def harvest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed by a harvest of the crawled index pages, one row per ``(year, file_name)``."""
    return landed_report(spark, harvested_root(spark, tables_dir))


def harvest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of that harvest that did not download, with the reason."""
    return spark.read.parquet(f"{harvested_root(spark, tables_dir)}-rejects")


def harvest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A harvest stopped after its first commit, resumed to completion, then run once more.

    The union of all attempts equals one uninterrupted harvest; the run after
    completion must write nothing.
    """
    pages = input_table(spark, tables_dir, "index_pages")
    responses = input_table(spark, tables_dir, "http_responses")
    listing = input_table(spark, tables_dir, "landed_files")
    root = new_run_dir(spark, "landed-restart")
    harvest(spark, pages, responses, listing, root, batches=4, max_batches=1)
    harvest(spark, pages, responses, listing, root, batches=4)
    again = harvest(spark, pages, responses, listing, root, batches=4)
    if again.written:
        raise RuntimeError(f"a harvest after completion wrote {again.written} files")
    return landed_report(spark, root)
