"""Link and fetch jobs: each harvest step on its own, and reports over the responses.

The recorded responses hold one very hot url (about a tenth of all rows).
Every per-url or per-host result here is a ``groupBy`` with partial
aggregation, so the hot url collapses map-side.  Ordered per-url logic (poll
savings) uses day buckets: local windows per ``(url, day)`` plus one carried
value per bucket, instead of one window over all of a url's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetflow.functions import columns as C
from sheetflow.operators import links as L
from sheetflow.operators.components import connected_components
from sheetflow.plans.harvest import crawled_links, harvested_root, price_links
from sheetflow.sinks.files import read_landed
from sheetflow.sources import transport
from sheetflow.sources.inputs import input_table


# Reference SQL (DuckDB dialect) over the raw input tables, used to test the reports below.
URL_BASENAME_SQL = """
SELECT DISTINCT url, regexp_extract(url, '[^/]*$') AS file_name
FROM http_responses
"""

FETCH_HEALTH_BY_HOST_SQL = """
SELECT lower(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1), '')) AS host,
       CAST(requested_at AS DATE) AS day,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 304) AS not_modified,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status IS NULL) AS failed,
       count(DISTINCT url) AS distinct_urls,
       quantile_cont(elapsed_ms, 0.5) AS median_ms
FROM http_responses
GROUP BY 1, 2
"""

LANDED_INTEGRITY_CHECK_SQL = """
WITH listing AS (
    SELECT DISTINCT path, year, file_name, size_bytes FROM landed_files
), served AS (
    SELECT l.path, octet_length(r.body) AS served_size
    FROM listing l
    JOIN http_responses r
      ON r.status = 200 AND r.body IS NOT NULL
     AND suffix(r.url, '/' || l.year || '/' || l.file_name)
    QUALIFY row_number() OVER (PARTITION BY l.path ORDER BY r.requested_at, r.response_id) = 1
)
SELECT l.path, l.size_bytes, s.served_size,
       CASE WHEN l.size_bytes = 0 THEN 'empty'
            WHEN s.served_size IS NULL THEN 'unserved'
            WHEN s.served_size <> l.size_bytes THEN 'mismatch'
            ELSE 'ok' END AS status
FROM listing l LEFT JOIN served s USING (path)
"""

POLL_SAVINGS_SQL = """
WITH polled AS (
    SELECT url, status, body,
           row_number() OVER (PARTITION BY url ORDER BY requested_at, response_id) AS rn
    FROM http_responses
), changes AS (
    SELECT url, count(*) FILTER (WHERE prev_rn IS NULL OR prev_body IS DISTINCT FROM body) AS changes
    FROM (SELECT url, body,
                 lag(rn) OVER w AS prev_rn, lag(body) OVER w AS prev_body
          FROM polled WHERE status = 200
          WINDOW w AS (PARTITION BY url ORDER BY rn))
    GROUP BY url
), saved AS (
    SELECT url, sum(CASE WHEN status = 304 THEN coalesce(prev_ok.size, 0) ELSE 0 END) AS saved_bytes
    FROM (SELECT url, status,
                 last_value(CASE WHEN status = 200 THEN {'size': octet_length(body)} END IGNORE NULLS)
                     OVER (PARTITION BY url ORDER BY rn
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ok
          FROM polled)
    GROUP BY url
)
SELECT p.url, count(*) AS polls, count(*) FILTER (WHERE p.status = 304) AS not_modified,
       coalesce(any_value(c.changes), 0) AS changes,
       CAST(coalesce(any_value(s.saved_bytes), 0) AS BIGINT) AS saved_bytes
FROM polled p LEFT JOIN changes c USING (url) LEFT JOIN saved s USING (url)
GROUP BY p.url
HAVING count(*) >= 2
"""


def _pages(spark, tables_dir):
    return input_table(spark, tables_dir, "index_pages")


def _responses(spark, tables_dir):
    return input_table(spark, tables_dir, "http_responses")


def _listing(spark, tables_dir):
    return input_table(spark, tables_dir, "landed_files")


def _remaining(spark, tables_dir) -> DataFrame:
    return L.skip_landed(price_links(_pages(spark, tables_dir)), _listing(spark, tables_dir))


# -- one harvest step each -------------------------------------------------------

def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor href of every crawled index page, in document order."""
    return L.extract_links(_pages(spark, tables_dir))


def filter_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links pointing to 2022 or 2023 weekly price workbooks."""
    return L.filter_links(L.extract_links(_pages(spark, tables_dir))).select("page_id", "pos", "href")


def resolve_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each href resolved against its page."""
    return L.resolve_links(L.extract_links(_pages(spark, tables_dir))).select("page_id", "pos", "url")


def link_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link filed under the first survey year in its raw href."""
    return (L.extract_links(_pages(spark, tables_dir))
            .select("page_id", "pos", C.link_year(F.col("href")).alias("year")))


def url_basename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct requested url with its last path segment."""
    return (_responses(spark, tables_dir).select("url").distinct()
            .select("url", C.url_basename(F.col("url")).alias("file_name")))


def skip_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price links whose target is not already held."""
    return _remaining(spark, tables_dir).select("page_id", "pos", "url", "year", "file_name")


def fetch_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct candidate url fetched once through the recorded responses."""
    fetched = transport.fetch(_remaining(spark, tables_dir), _responses(spark, tables_dir))
    return transport.fetch_report(fetched)


def first_link_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each target, the first link whose download succeeds."""
    remaining = _remaining(spark, tables_dir)
    fetched = transport.fetch(remaining, _responses(spark, tables_dir), with_body=False)
    return L.first_link_per_file(remaining, fetched)


def land_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed-file table of a harvest: one row per stored target."""
    return read_landed(spark, harvested_root(spark, tables_dir)).select(
        "year", "file_name", "path", "url", F.length("content").cast("bigint").alias("size_bytes"),
        F.md5("content").alias("content_md5"))


# -- reports ----------------------------------------------------------------------

def resolve_links_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link with its url, year, file name, filter verdict and download outcome."""
    pages = _pages(spark, tables_dir)
    responses = _responses(spark, tables_dir)
    links = L.resolve_links(L.extract_links(pages)).withColumn("kept", C.is_price_link(F.col("href")))
    held = _listing(spark, tables_dir).select("year", "file_name").distinct().withColumn("_held", F.lit(True))
    ok_urls = transport.downloadable(responses).select("url").distinct().withColumn("_ok", F.lit(True))
    winners = (read_landed(spark, harvested_root(spark, tables_dir)).select("year", "file_name", "url")
               .withColumn("_won", F.lit(True)))
    first = (L.skip_landed(links.where("kept"), _listing(spark, tables_dir))
             .join(winners, ["year", "file_name", "url"])
             .groupBy("year", "file_name").agg(F.min(F.struct("page_id", "pos")).alias("w"))
             .select(F.col("w.page_id").alias("page_id"), F.col("w.pos").alias("pos"),
                     F.lit(True).alias("_winner")))
    out = (links.join(held, ["year", "file_name"], "left").join(ok_urls, "url", "left")
           .join(first, ["page_id", "pos"], "left"))
    kept = F.col("kept")
    return out.select(
        "page_id", "pos", "url", "year", "file_name", "kept",
        (kept & F.coalesce("_held", F.lit(False))).alias("held"),
        (kept & F.coalesce("_ok", F.lit(False))).alias("downloads"),
        (kept & F.coalesce("_winner", F.lit(False))).alias("winner"))


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price links that never downloaded, with the last outcome seen for their url."""
    links = price_links(_pages(spark, tables_dir))
    responses = _responses(spark, tables_dir)
    ok_urls = transport.downloadable(responses).select("url").distinct()
    broken = (links.join(ok_urls, "url", "left_anti").groupBy("url")
              .agg(F.countDistinct("page_id").alias("pages")))
    order = F.struct("requested_at", "response_id")
    last = (responses.join(broken.select("url"), "url", "left_semi").groupBy("url")
            .agg(F.count("*").alias("attempts"),
                 F.max_by(F.struct("status", "error"), order).alias("last")))
    return broken.join(last, "url", "left").select(
        "url", "pages", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last.status").alias("last_status"), F.col("last.error").alias("last_error"))


def orphan_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held files that no crawled index page links to any more."""
    listing = _listing(spark, tables_dir).dropDuplicates(["path"])
    linked = L.resolve_links(L.extract_links(_pages(spark, tables_dir))).select("year", "file_name")
    return (listing.join(linked, ["year", "file_name"], "left_anti")
            .select("year", "file_name", "path", "modified_at"))


def landed_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held files compared with what the publisher serves under the same folder and name."""
    listing = _listing(spark, tables_dir).dropDuplicates(["path"])
    served = (transport.downloadable(_responses(spark, tables_dir))
              .select(F.regexp_extract("url", r"/([^/]*)/[^/]*$", 1).alias("year"),
                      C.url_basename(F.col("url")).alias("file_name"),
                      F.length("body").cast("bigint").alias("size"), "requested_at", "response_id")
              .groupBy("year", "file_name")
              .agg(F.min_by("size", F.struct("requested_at", "response_id")).alias("served_size")))
    joined = listing.join(served, ["year", "file_name"], "left")
    status = (F.when(F.col("size_bytes") == 0, "empty")
              .when(F.col("served_size").isNull(), "unserved")
              .when(F.col("served_size") != F.col("size_bytes"), "mismatch")
              .otherwise("ok"))
    return joined.select("path", "size_bytes", "served_size", status.alias("status"))


def fetch_health_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes per host and day."""
    r = _responses(spark, tables_dir).select(
        C.url_host(F.col("url")).alias("host"), F.to_date("requested_at").alias("day"),
        "url", "status", "elapsed_ms")
    s = F.col("status")
    return r.groupBy("host", "day").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(s == 200, 1)).alias("ok"),
        F.count(F.when(s == 304, 1)).alias("not_modified"),
        F.count(F.when(s.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(s.between(500, 599), 1)).alias("server_errors"),
        F.count(F.when(s.isNull(), 1)).alias("failed"),
        F.countDistinct("url").alias("distinct_urls"),
        F.median("elapsed_ms").cast("double").alias("median_ms"))


def approx_distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct urls requested per host and month (HyperLogLog++, 1% target)."""
    r = _responses(spark, tables_dir).select(
        C.url_host(F.col("url")).alias("host"),
        F.trunc("requested_at", "month").alias("month"), "url")
    return r.groupBy("host", "month").agg(
        F.count("*").alias("attempts"),
        F.approx_count_distinct("url", 0.01).alias("urls"))


def poll_savings(spark: SparkSession, tables_dir: str, bucket: str = "1 day") -> DataFrame:
    """Per url polled twice or more: unchanged replies and bytes saved by conditional requests."""
    r = _responses(spark, tables_dir).select(
        "url", "requested_at", "response_id", "status",
        F.when(F.col("status") == 200, F.md5("body")).alias("digest"),
        F.when(F.col("status") == 200, F.length("body")).alias("size"),
        F.window("requested_at", bucket).start.alias("bucket"))
    is200 = F.col("status") == 200
    order = ["requested_at", "response_id"]
    local = Window.partitionBy("url", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("prev_digest", F.last(F.when(is200, F.struct("digest")), ignorenulls=True).over(local)) \
         .withColumn("prev_size", F.last(F.when(is200, F.struct("size")), ignorenulls=True).over(local))
    # One summary row per (url, bucket), so buckets holding only 304 replies still
    # receive the body carried from an earlier bucket.
    summary = (r.groupBy("url", "bucket")
               .agg(F.max_by(F.struct("digest", "size"),
                             F.when(is200, F.struct(*order))).alias("last200")))
    carry_w = Window.partitionBy("url").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("url", "bucket", F.last("last200", ignorenulls=True).over(carry_w).alias("carry"))
    full = r.join(carry, ["url", "bucket"], "left")
    prev_digest = F.coalesce(F.col("prev_digest.digest"), F.col("carry.digest"))
    has_prev = F.col("prev_digest").isNotNull() | F.col("carry").isNotNull()
    prev_size = F.when(F.col("prev_size").isNotNull(), F.col("prev_size.size")).otherwise(F.col("carry.size"))
    changed = is200 & (~has_prev | ~prev_digest.eqNullSafe(F.col("digest")))
    return (full.groupBy("url")
            .agg(F.count("*").alias("polls"),
                 F.count(F.when(F.col("status") == 304, 1)).alias("not_modified"),
                 F.count(F.when(changed, 1)).alias("changes"),
                 F.sum(F.when(F.col("status") == 304, F.coalesce(prev_size, F.lit(0)))).alias("saved"))
            .where(F.col("polls") >= 2)
            .select("url", "polls", "not_modified", "changes",
                    F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved_bytes")))


def mirror_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls that are copies of one file, grouped transitively by identical bodies or target name."""
    ok = transport.downloadable(_responses(spark, tables_dir))
    nodes = ok.select("url").distinct()
    by_body = ok.select("url", F.concat_ws(":", F.lit("body"), F.sha2("body", 256),
                                           F.length("body").cast("string")).alias("key"))
    by_name = (price_links(_pages(spark, tables_dir)).join(nodes, "url", "left_semi")
               .select("url", F.concat_ws("/", F.lit("name"), "year", "file_name").alias("key")))
    memberships = by_body.unionByName(by_name).where(F.col("key").isNotNull()).distinct()
    groups = connected_components(nodes.select(F.col("url").alias("node")),
                                  memberships.select(F.col("url").alias("node"), "key"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("url"), F.col("component").alias("group_id"), "group_size")
