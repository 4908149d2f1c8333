"""Loading the state tax-revenue bulletin, one table per workbook sheet.

Dataset-page crawls → update label at a positional path → ``label: value`` →
``yyyymmdd`` edition key → file url → earliest successful fetch → land the file →
typed decode (header in row 1 for ``uf``, row 2 otherwise) → slugged headers →
missing-value tokens → ``d/M/yyyy`` dates as ISO text → conform to the columns
and types fixed by the first edition loaded → drop rows repeated within an
edition → append each sheet's rows to its table.

Editions are independent files, so all of them are decoded in one parallel pass
and each sheet's table receives all editions in one append.  Rows of each
edition stay available, tagged with their url, for the revenue reports.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.functions import columns as C
from sheetflow.functions import udfs
from sheetflow.functions.names import fold_name, slug_name
from sheetflow.functions.xlsx import BOOLEAN, DATETIME, FLOAT, INTEGER
from sheetflow.operators import cleaning, widen
from sheetflow.operators.cleaning import q
from sheetflow.plans.context import stored
from sheetflow.session import new_run_dir
from sheetflow.sinks.tables import TableExistsError, TableSpace
from sheetflow.sources import transport
from sheetflow.sources import workbooks as W
from sheetflow.sources.inputs import input_table

LABEL_PATH = "/html/body/main/section/div[2]/p[2]/span[2]"
URL_PREFIX = "https://fazenda.example.net/arquivos/"
URL_SUFFIX = "-sig-att.xls"
# Physical rows skipped before the header: one title row, except on sheet ``uf``.
SKIP_ROWS = 1
SKIP_OVERRIDES = {"uf": 0}

UF_SHEET, CNAE_SHEET, SETOR_SHEET = "uf", "Arrecadaçao por Cnae", "arrecadacao por setor "


def table_name(sheet: str) -> str:
    """Catalog table for a sheet: folded, then slugged (``Arrecadaçao por Cnae`` → ``arrecadacao_por_cnae``)."""
    return slug_name(fold_name(sheet))


# -- editions -----------------------------------------------------------------

def edition_pages(pages: DataFrame, path: str = LABEL_PATH, prefix: str = URL_PREFIX,
                  suffix: str = URL_SUFFIX) -> DataFrame:
    """``page_id, crawled_at, label, value, edition_key, url`` for each crawl of the page."""
    labelled = pages.select("page_id", "crawled_at", udfs.text_at_path(F.col("html"), path).alias("label"))
    value = C.labelled_value(F.col("label"))
    return (labelled.withColumn("value", value)
            .withColumn("edition_key", C.date_key(F.col("value")))
            .withColumn("url", C.dated_url(F.col("edition_key"), prefix, suffix)))


def editions(pages: DataFrame) -> DataFrame:
    """Distinct edition urls named by the crawls, with their keys."""
    return (edition_pages(pages).where(F.col("url").isNotNull())
            .select("url", "edition_key").distinct())


# -- typing ---------------------------------------------------------------------

def _type_of_kinds(kinds: Column) -> Column:
    """The type that holds all kinds of non-null cells, given as bits."""
    only = lambda *allowed: kinds.bitwiseAND(F.lit(~sum(1 << k for k in allowed))) == 0
    return (F.when(kinds == 0, "string").when(only(INTEGER), "bigint").when(only(INTEGER, FLOAT), "double")
            .when(only(DATETIME), "timestamp_ntz").when(only(BOOLEAN), "boolean").otherwise("string"))


def infer_types(sheet_rows: DataFrame, keys=("path", "sheet")) -> DataFrame:
    """``*keys, ordinal, column_name, data_type`` from the kinds of all non-null cells.

    Each sheet brings one set of bits for each column, so sheets are merged without their cells.
    """
    columns = W.column_kinds(sheet_rows).select(*keys, "header", F.posexplode("kinds").alias("pos", "kinds"))
    no_null = F.col("kinds").cast("int").bitwiseAND(F.lit(~1))
    return (columns.groupBy(*keys, "pos").agg(F.first("header").alias("header"), F.bit_or(no_null).alias("kinds"))
            .select(*keys, (F.col("pos") + 1).cast("int").alias("ordinal"),
                    F.get(F.col("header"), F.col("pos")).alias("column_name"), _type_of_kinds(F.col("kinds")).alias("data_type")))


# -- the load ---------------------------------------------------------------------

@dataclass
class BulletinLoad:
    space: TableSpace
    report: DataFrame
    tagged: dict[str, DataFrame]        # sheet -> cleaned, deduplicated rows with url
    conformed: dict[str, DataFrame]     # sheet -> cleaned rows before deduplication, with url, row_number
    schemas: dict[str, T.StructType]    # sheet -> fixed table schema
    rows: DataFrame                     # typed sheet rows (url as path)


def fetched_editions(spark: SparkSession, pages: DataFrame, files: DataFrame, land_root: str) -> DataFrame:
    """Fetches each edition url once and lands the answers; returns ``url, edition_key, ok, status, error``."""
    ed = editions(pages)
    fetched = transport.fetch(ed, files).join(ed, "url")
    (fetched.where("ok").select("url", "edition_key", C.url_basename(F.col("url")).alias("file_name"),
                                F.col("body").alias("content"))
     .write.mode("append").parquet(land_root))
    return fetched.drop("body").checkpoint()


def decode_editions(spark: SparkSession, land_root: str, out: str) -> DataFrame:
    files = spark.read.parquet(land_root).select(F.col("url").alias("path"), "content")
    W.read_sheets(files, SKIP_ROWS, SKIP_OVERRIDES).write.parquet(out)
    return spark.read.schema(W.SHEET_ROWS).parquet(out)


def fixed_schemas(sheet_rows: DataFrame, keys: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Per sheet, the slugged columns and types of the first edition (by key) holding it."""
    first = (W.column_kinds(sheet_rows).select("path", "sheet").join(keys, "path")
             .groupBy("sheet").agg(F.min_by("path", "edition_key").alias("path")))
    first_rows = sheet_rows.join(first, ["sheet", "path"], "left_semi")
    types = infer_types(first_rows).collect()
    layouts = widen.normalize_headers(W.column_kinds(first_rows).select("path", "sheet", "header"), "slug").collect()
    by_sheet: dict[str, list[tuple[str, str]]] = {}
    kind = {(r["sheet"], r["ordinal"]): r["data_type"] for r in types}
    for lay in layouts:
        by_sheet[lay["sheet"]] = [(name, kind.get((lay["sheet"], i + 1), "string"))
                                  for i, name in enumerate(lay["columns"])]
    return by_sheet


def clean_sheet(normalized: DataFrame, sheet: str, columns: list[tuple[str, str]]) -> DataFrame:
    """One sheet's rows of all editions, widened to the fixed columns and cleaned."""
    names = [n for n, _ in columns]
    rows = normalized.where(F.col("sheet") == sheet)
    wide = widen.widen(rows, names, keep=[F.col("path").alias("url"), "row_number"])
    cleaned = []
    for name, dtype in columns:
        c = F.col(q(name))
        if dtype == "string":
            c = C.iso_date_text(F.when(~c.isin(list(cleaning.NULL_TOKENS)), c))
        else:
            c = c.try_cast(dtype)
        cleaned.append(c.alias(name))
    return wide.select("url", "row_number", *cleaned)


def dedupe_within(df: DataFrame, within=("url",), order_col: str = "row_number") -> DataFrame:
    """One row per distinct row within ``within`` (nulls equal): ``first_row`` and ``copies``."""
    data = [c for c in df.columns if c not in within and c != order_col]
    return (df.groupBy(*within, *[F.col(q(c)) for c in data])
            .agg(F.min(order_col).alias("first_row"), F.count("*").alias("copies")))


def cleaned_sheets(rows: DataFrame, keys: DataFrame,
                   stored_schema: Callable[[str], T.StructType | None]) -> dict[str, DataFrame]:
    """Each sheet's cleaned rows with ``url`` and ``row_number``, from typed sheet ``rows``.

    ``keys`` gives the ``edition_key`` of each ``path``.  A sheet has the columns of its table, which
    ``stored_schema`` finds by name, or else those of the first edition.
    """
    good = W.data_rows(rows)
    schemas = fixed_schemas(rows, keys)
    for sheet in schemas:
        if (held := stored_schema(table_name(sheet))) is not None:
            schemas[sheet] = [(f.name, f.dataType.simpleString()) for f in held.fields]
    normalized = widen.normalize_headers(good, "slug")
    return {sheet: clean_sheet(normalized, sheet, columns) for sheet, columns in schemas.items()}


def load_editions(spark: SparkSession, pages: DataFrame, files: DataFrame,
                  space: TableSpace | None = None) -> BulletinLoad:
    """Loads every edition named by ``pages`` into one table per sheet of ``space``."""
    space = space or TableSpace(spark)
    land_root = new_run_dir(spark, "bulletin-files")
    fetched = fetched_editions(spark, pages, files, land_root)
    keys = fetched.select(F.col("url").alias("path"), "edition_key")
    if fetched.where("ok").limit(1).count():
        rows = decode_editions(spark, land_root, new_run_dir(spark, "bulletin-sheet-rows"))
    else:
        rows = spark.createDataFrame([], W.SHEET_ROWS)
    tagged, conformed, fixed = {}, {}, {}
    stored_schema = lambda table: space.schema(table) if space.exists(table) else None
    for sheet, clean in cleaned_sheets(rows, keys, stored_schema).items():
        conformed[sheet] = clean = clean.checkpoint()
        distinct = dedupe_within(clean).checkpoint()
        tagged[sheet] = distinct
        space.append(distinct.drop("url", "first_row", "copies"), table_name(sheet))
        fixed[sheet] = space.schema(table_name(sheet))
    counts = [d.groupBy("url").agg(F.count("*").alias("rows_appended"))
              .select("url", F.lit(s).alias("sheet"), "rows_appended") for s, d in tagged.items()]
    loaded = counts[0] if counts else spark.createDataFrame([], "url string, sheet string, rows_appended bigint")
    for c in counts[1:]:
        loaded = loaded.unionByName(c)
    sheet_fail = W.rejects(rows).where(F.col("level") == "sheet").select(
        F.col("path").alias("url"), "sheet", F.lit(0).cast("bigint").alias("rows_appended"))
    file_fail = W.rejects(rows).where(F.col("level") == "file").select(F.col("path").alias("url"))
    rejected = (fetched.where(~F.col("ok")).select("url").unionByName(file_fail)
                .select("url", F.lit(None).cast("string").alias("sheet"),
                        F.lit(0).cast("bigint").alias("rows_appended")))
    sheets = list(tagged) + [r["sheet"] for r in sheet_fail.select("sheet").distinct().collect()]
    names = {s: table_name(s) for s in sheets if s is not None}
    name = F.create_map(*[F.lit(x) for kv in names.items() for x in kv]) if names else None
    report = (loaded.withColumn("status", F.lit("loaded"))
              .unionByName(sheet_fail.withColumn("status", F.lit("rejected")))
              .unionByName(rejected.withColumn("status", F.lit("rejected")))
              .join(fetched.select("url", "edition_key"), "url", "left")
              .select("url", "edition_key", "sheet", (F.element_at(name, F.col("sheet")) if name is not None
                               else F.lit(None).cast("string")).alias("table_name"),
                      "rows_appended", "status")).checkpoint()
    return BulletinLoad(space, report, tagged, conformed, fixed, rows)


def loaded_bulletin(spark: SparkSession, tables_dir: str) -> BulletinLoad:
    """The bulletin tables after loading every edition (once per application)."""
    return stored(spark, ("bulletin", tables_dir), lambda: load_editions(
        spark, input_table(spark, tables_dir, "bulletin_pages"), input_table(spark, tables_dir, "bulletin_files")))


def _table(spark, tables_dir, sheet) -> DataFrame:
    load = loaded_bulletin(spark, tables_dir)
    return load.space.read(table_name(sheet))


def _tagged(spark, tables_dir, sheet) -> DataFrame:
    return loaded_bulletin(spark, tables_dir).tagged[sheet]


# -- queries ------------------------------------------------------------------------

def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update label of each dataset-page crawl."""
    return edition_pages(input_table(spark, tables_dir, "bulletin_pages")).select("page_id", "label")


def labelled_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value part of each update label."""
    return edition_pages(input_table(spark, tables_dir, "bulletin_pages")).select("page_id", "value")


def date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each update date as the ``yyyymmdd`` key naming the edition file."""
    return edition_pages(input_table(spark, tables_dir, "bulletin_pages")).select("page_id", "edition_key")


def dated_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulletin download url built from each page's edition key."""
    return edition_pages(input_table(spark, tables_dir, "bulletin_pages")).select("page_id", "url")


def bulletin_edition_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each edition was first and last seen, and whether its file could be fetched."""
    pages = edition_pages(input_table(spark, tables_dir, "bulletin_pages"))
    files = input_table(spark, tables_dir, "bulletin_files")
    zipped = (files.where((F.col("status") == 200) & (F.substring("body", 1, 4) == F.lit(b"PK\x03\x04")))
              .select("url").distinct().withColumn("_fetched", F.lit(True)))
    seen = pages.groupBy("url").agg(F.min("crawled_at").alias("first_seen"),
                                   F.max("crawled_at").alias("last_seen"), F.count("*").alias("crawls"))
    return seen.join(zipped, "url", "left").select(
        "url", "first_seen", "last_seen", "crawls",
        (F.col("url").isNotNull() & F.coalesce("_fetched", F.lit(False))).alias("fetched"))


def read_sheets_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet of every fetched edition, cells with their stored kinds."""
    rows = loaded_bulletin(spark, tables_dir).rows
    return rows.where(F.col("level").isNull() | (F.col("level") == "file")).select(
        F.col("path").alias("url"), "sheet_index", "sheet", "row_number", "header", "cells", "kinds", "error")


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bulletin sheet column's type, decided from the kinds of its non-null cells."""
    return infer_types(loaded_bulletin(spark, tables_dir).rows).withColumnRenamed("path", "url")


def _sheet_rows_cnae(spark, tables_dir) -> DataFrame:
    return loaded_bulletin(spark, tables_dir).conformed[CNAE_SHEET]


def null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CNAE status cells with the missing-value tokens nulled."""
    rows = W.data_rows(loaded_bulletin(spark, tables_dir).rows).where(F.col("sheet") == CNAE_SHEET)
    norm = widen.normalize_headers(rows, "slug")
    wide = widen.widen(norm, ["situa_o"], keep=[F.col("path").alias("url"), "row_number"])
    return cleaning.null_sentinels(wide, ["situa_o"])


def standardize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference dates of the CNAE and sector sheets rewritten as ISO text."""
    load = loaded_bulletin(spark, tables_dir)
    parts = [load.conformed[s].select("url", F.lit(s).alias("sheet"), "row_number", "data_ref")
             for s in (CNAE_SHEET, SETOR_SHEET) if s in load.conformed]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All editions' cleaned CNAE rows fitted to the columns fixed by the first edition."""
    return _sheet_rows_cnae(spark, tables_dir).drop("row_number")


def dedupe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct bulletin row within each edition's sheet."""
    load = loaded_bulletin(spark, tables_dir)
    parts = [d.select("url", F.lit(s).alias("sheet"), F.col("first_row").cast("int"), "copies")
             for s, d in load.tagged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_bulletin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loaded edition and sheet, plus one per rejected edition."""
    return loaded_bulletin(spark, tables_dir).report


def bulletin_cnae_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CNAE revenue table after all editions."""
    return _table(spark, tables_dir, CNAE_SHEET)


def bulletin_setor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sector revenue table after all editions."""
    return _table(spark, tables_dir, SETOR_SHEET)


def bulletin_uf_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state table after all editions."""
    return _table(spark, tables_dir, UF_SHEET)


def load_latest_bulletin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads only the edition named by the most recent crawl, as one scheduled run does."""
    pages = input_table(spark, tables_dir, "bulletin_pages")
    latest = pages.orderBy(F.col("crawled_at").desc(), F.col("page_id").desc()).limit(1)
    info = edition_pages(latest).select("url", "edition_key").first()
    if info is None or info["url"] is None:
        return spark.createDataFrame(
            [(None if info is None else info["url"], None if info is None else info["edition_key"],
              None, None, 0, "rejected")],
            "url string, edition_key string, sheet string, table_name string, rows_appended bigint, status string")
    return load_editions(spark, latest, input_table(spark, tables_dir, "bulletin_files")).report


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sector table built by appending each edition by name, the first append creating it."""
    rows = _tagged(spark, tables_dir, SETOR_SHEET)
    keys = loaded_bulletin(spark, tables_dir).report.select("url", "edition_key").distinct()
    ordered = rows.join(keys, "url")
    first_key = ordered.agg(F.min("edition_key")).first()[0]
    space = TableSpace(spark)
    data = [c for c in rows.columns if c not in ("url", "first_row", "copies")]
    space.append(ordered.where(F.col("edition_key") == first_key).select(*[q(c) for c in data]),
                 table_name(SETOR_SHEET))
    space.append(ordered.where(F.col("edition_key") != first_key).select(*[q(c) for c in reversed(data)]),
                 table_name(SETOR_SHEET))
    return space.read(table_name(SETOR_SHEET))


def create_table_as(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A snapshot table of the state rows, created in one step; a second create must fail."""
    space = TableSpace(spark)
    snapshot = space.create_table_as(bulletin_uf_table(spark, tables_dir), "uf_snapshot")
    try:
        space.create_table_as(bulletin_uf_table(spark, tables_dir).limit(0), "uf_snapshot")
    except TableExistsError:
        return snapshot
    raise RuntimeError("creating an existing table did not fail")


def describe_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existence and columns of the bulletin tables and of a missing one."""
    load = loaded_bulletin(spark, tables_dir)
    rows = []
    for name in ("uf", "arrecadacao_por_cnae", "arrecadacao_por_setor", "missing_table"):
        if load.space.exists(name):
            for i, f in enumerate(load.space.schema(name).fields, start=1):
                rows.append((name, True, i, f.name, f.dataType.simpleString()))
        else:
            rows.append((name, False, None, None, None))
    return spark.createDataFrame(
        rows, "table_name string, exists boolean, ordinal int, column_name string, data_type string")


def read_table(spark: SparkSession, tables_dir: str, name: str = SETOR_SHEET) -> DataFrame:
    """A loaded table by its exact source sheet name (spaces, accents, trailing space kept)."""
    load = loaded_bulletin(spark, tables_dir)
    by_sheet = {s: table_name(s) for s in load.schemas}
    if name in by_sheet:
        return load.space.read(by_sheet[name])
    return load.space.read(name)


def prefix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bulletin table's columns renamed ``<sheet name>_<column>``, types kept."""
    rows = []
    for sheet in (UF_SHEET, CNAE_SHEET, SETOR_SHEET):
        df = cleaning.prefix_columns(_table(spark, tables_dir, sheet), sheet)
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((sheet, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")
