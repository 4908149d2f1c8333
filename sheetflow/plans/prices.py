"""Loading weekly fuel-price workbooks into one typed, evolving price table.

Landed files → ``.xlsx`` names in the surveyed year folders → decode every sheet
(skip 9 rows, row 10 is the header, cells as text) → drop blank rows → fold
headers → widen to the union of all columns → numbers and timestamps by column
name → dense ids continuing the table → add unseen columns → append.

Decoded sheet rows are written once to the work folder; the widening, id and
audit steps all read that copy, so no workbook is decoded twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.functions import columns as C
from sheetflow.operators import cleaning, widen
from sheetflow.operators.cleaning import project, q
from sheetflow.plans.context import stored
from sheetflow.plans.harvest import harvested_root
from sheetflow.session import new_run_dir
from sheetflow.sinks.files import read_landed
from sheetflow.sinks.shared_table import SharedTable
from sheetflow.sinks.tables import TableSpace
from sheetflow.sources import workbooks as W

PRICE_TABLE = "precos_combustiveis"
HEADER_SKIP_ROWS = 9
LINEAGE = ("_path", "_sheet", "_row")

# The price table's usual columns and types; others (unnamed:_N, produto.1) are kept as text.
PRICE_COLUMNS = [
    ("id", "bigint"), ("_path", "string"), ("_sheet", "string"), ("_row", "int"),
    ("data_inicial", "timestamp_ntz"), ("data_final", "timestamp_ntz"), ("estado", "string"),
    ("municipio", "string"), ("produto", "string"), ("numero_de_postos_pesquisados", "string"),
    ("unidade_de_medida", "string"), ("preco_medio_revenda", "double"),
    ("desvio_padrao_revenda", "string"), ("preco_minimo_revenda", "double"),
    ("preco_maximo_revenda", "double"), ("margem_media_revenda", "string"),
    ("coef_de_variacao_revenda", "string"), ("valor_de_referencia", "double"),
    ("data_de_publicacao", "timestamp_ntz"),
]


# -- decoding ------------------------------------------------------------------

def price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of this harvest that a price load opens (``path, year, file_name, content``)."""
    return W.scan_workbooks(read_landed(spark, harvested_root(spark, tables_dir)))


def decoded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows of every price file, decoded once per application and stored."""
    def build() -> str:
        out = new_run_dir(spark, "price-sheet-rows")
        W.read_sheets(price_files(spark, tables_dir), HEADER_SKIP_ROWS).write.parquet(out)
        return out
    return spark.read.schema(W.SHEET_ROWS).parquet(stored(spark, ("price-rows", tables_dir), build))


# -- the wide, typed frame ------------------------------------------------------

@dataclass
class PriceFrame:
    """Folded, non-blank rows of all sheets, as text (``text``) and typed (``typed``)."""

    text: DataFrame
    typed: DataFrame
    columns: list[tuple[str, str]]  # (folded name, path that introduced it), first-seen order
    rejects: DataFrame  # files that do not open and sheets that do not decode


def price_frame(sheet_rows: DataFrame) -> PriceFrame:
    order = widen.column_order(W.folded_headers(sheet_rows))
    names = [n for n, _ in order if n not in LINEAGE and n != "_sheet_index"]
    kept = W.data_rows(sheet_rows).where(F.exists("cells", lambda x: x.isNotNull())).withColumn("columns", F.col("folded"))
    text = widen.widen(kept, names, keep=[F.col("path").alias("_path"), F.col("sheet").alias("_sheet"),
                                          F.col("sheet_index").alias("_sheet_index"),
                                          F.col("row_number").alias("_row")])
    typed = text.select(*[F.col(q(c)) for c in text.columns[:4]],
                        *[_typed(n) for n in names])
    return PriceFrame(text, typed, [(n, p) for n, p in order if n in names], W.rejects(sheet_rows))


def _typed(name: str):
    kind = cleaning.price_column_type(name)
    c = F.col(q(name))
    if kind == "double":
        return C.number_or_null(c).alias(name)
    if kind == "timestamp_ntz":
        return C.timestamp_or_null(c).alias(name)
    return c.alias(name)


# -- loading ---------------------------------------------------------------------

@dataclass
class PriceLoad:
    space: TableSpace
    table: str
    appended_files: int
    added_columns: list[str]
    rejects: DataFrame


ID_RANGES = T.StructType([T.StructField("_path", T.StringType()), T.StructField("_sheet_index", T.IntegerType()),
                          T.StructField("first_id", T.LongType()), T.StructField("n_rows", T.LongType())])


def id_ranges(rows: DataFrame, space: TableSpace, table: str) -> DataFrame:
    """The id range of every sheet in ``rows``, from the table ``<table>_ids``.

    A sheet seen for the first time gets the next free range, in ``(_path, sheet order)``, and
    keeps it, so a load that stops and starts again gives every row the id it would have had.
    """
    ledger = f"{table}_ids"
    space.create_empty(ledger, ID_RANGES)
    known, held = space.read(ledger), space.read(table)
    paths = known.select("_path")
    if "_path" in held.columns:
        paths = paths.unionByName(held.select("_path"))
    last = known.agg(F.max(F.col("first_id") + F.col("n_rows") - 1)).first()[0]
    start = max(last or 0, space.max_value(table, "id") or 0) + 1
    before = Window.orderBy("_path", "_sheet_index").rowsBetween(Window.unboundedPreceding, -1)
    fresh = (rows.groupBy("_path", "_sheet_index").agg(F.count("*").alias("n_rows"))
             .join(paths.distinct(), "_path", "left_anti")
             .withColumn("first_id", F.lit(start) + F.coalesce(F.sum("n_rows").over(before), F.lit(0)))
             .select(ID_RANGES.names)).checkpoint()
    if not fresh.isEmpty():
        space.append(fresh, ledger)
    return space.read(ledger)


def load_frame(frame: PriceFrame, space: TableSpace, table: str = PRICE_TABLE,
               commits: int = 1, max_commits: int | None = None) -> PriceLoad:
    """Appends ``frame`` to ``table``, skipping files whose ``_path`` is already stored.

    Ids number the new files' rows in ``(_path, sheet order, _row)`` order, from one past
    the largest id that the table or a planned file has.  The ranges are stored before the
    first append.  Whole files are appended, in ``commits`` commits by a hash of ``_path``;
    ``max_commits`` bounds how many this run makes.
    """
    spark = space.spark
    space.create_empty(table, T.StructType([T.StructField("id", T.LongType())]))
    stored_rows = space.read(table)
    paths = frame.typed.select("_path").distinct()
    done = stored_rows.select("_path").distinct().join(paths, "_path", "left_semi") \
        if "_path" in stored_rows.columns else spark.createDataFrame([], "_path string")
    rows = frame.typed.withColumnRenamed("id", "source_id")
    place = F.row_number().over(Window.partitionBy("_path", "_sheet_index").orderBy("_row"))
    ranges = id_ranges(rows, space, table).select("_path", "_sheet_index", "first_id")
    numbered = (rows.join(ranges, ["_path", "_sheet_index"]).withColumn("id", F.col("first_id") + place - 1)
                .select("id", *[q(c) for c in rows.columns]))
    todo = numbered.join(done, "_path", "left_anti")
    bucket = F.pmod(F.xxhash64("_path"), F.lit(commits))
    todo = todo.withColumn("_commit", bucket)
    out_cols = [c for c in numbered.columns if c != "_sheet_index"]
    added = space.evolve_schema(table, numbered.select(*[q(c) for c in out_cols]).schema)
    pending = [r["_commit"] for r in paths.join(done, "_path", "left_anti").select(bucket.alias("_commit")).distinct().collect()]
    appended = 0
    for n, commit in enumerate(sorted(pending)):
        if max_commits is not None and n >= max_commits:
            break
        part = todo.where(F.col("_commit") == commit).select(*[q(c) for c in out_cols])
        space.append(part, table)
        appended += 1
    return PriceLoad(space, table, appended, added, frame.rejects)


def load_shared(files: DataFrame, table: SharedTable) -> int:
    """Loads ``files`` (``path, content``) that ``table`` lacks while other loads may do the same."""
    fresh = files.join(table.paths().select(F.col("_path").alias("path")), "path", "left_anti")
    return table.append(shared_rows(stored_sheet_rows(fresh)), SHEET_ORDER, with_digest(fresh))


SHEET_ORDER = ["_sheet_index", "_row"]


def with_digest(files: DataFrame) -> DataFrame:
    return files.withColumn("digest", F.md5("content"))


def stored_sheet_rows(files: DataFrame) -> DataFrame:
    """The sheet rows of ``files``, decoded once."""
    out = new_run_dir(files.sparkSession, "price-sheet-rows")
    W.read_sheets(files, HEADER_SKIP_ROWS).write.parquet(out)
    return files.sparkSession.read.schema(W.SHEET_ROWS).parquet(out)


def shared_rows(sheet_rows: DataFrame) -> DataFrame:
    return price_frame(sheet_rows).typed.withColumnRenamed("id", "source_id")


@dataclass
class Republished:
    """Files whose rows were replaced, and those whose new content does not decode, with the reason."""

    replaced: DataFrame
    failed: DataFrame


def replace_republished(files: DataFrame, table: SharedTable) -> Republished:
    """Replaces the rows of those ``files`` (``path, content``) that ``table`` holds with other content.

    A file that does not open, or has a sheet that does not decode, keeps its old rows.  Replaced rows
    get new ids; all others stay as they are.
    """
    held = table.paths().select(F.col("_path").alias("path"), F.col("digest").alias("held"))
    changed = with_digest(files).join(held, "path").where(F.col("digest") != F.col("held")).drop("held").checkpoint()
    sheet_rows = stored_sheet_rows(changed)
    failed = W.rejects(sheet_rows)
    sound = changed.join(failed, "path", "left_anti")
    table.append(shared_rows(sheet_rows.join(failed.select("path"), "path", "left_anti")), SHEET_ORDER, sound, replace=True)
    return Republished(sound.select("path"), failed)


def loaded_prices(spark: SparkSession, tables_dir: str) -> PriceLoad:
    """The price table after one load of this harvest (run once per application)."""
    def build() -> PriceLoad:
        space = TableSpace(spark)
        return load_frame(price_frame(decoded_rows(spark, tables_dir)), space)
    return stored(spark, ("price-load", tables_dir), build)


def price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored price table with the usual columns."""
    load = loaded_prices(spark, tables_dir)
    return project(load.space.read(load.table), PRICE_COLUMNS)


# -- queries -----------------------------------------------------------------------

def load_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet of the newly landed price workbooks as one typed table with dense ids."""
    return price_rows(spark, tables_dir)


def load_prices_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load stopped after its first commit, resumed, then run again (which appends nothing)."""
    frame = price_frame(decoded_rows(spark, tables_dir))
    space = TableSpace(spark)
    load_frame(frame, space, commits=3, max_commits=1)
    load_frame(frame, space, commits=3)
    again = load_frame(frame, space, commits=3)
    if again.appended_files:
        raise RuntimeError("a load after completion appended rows")
    cols = [c for c in PRICE_COLUMNS if c[0] in
            ("id", "_path", "_sheet", "_row", "data_inicial", "produto", "preco_medio_revenda")]
    return project(space.read(PRICE_TABLE), cols)


def load_prices_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two loads of the same files that start together on a table which does not exist yet."""
    root = new_run_dir(spark, "shared-prices")
    files = price_files(spark, tables_dir).select("path", "content")
    with ThreadPoolExecutor(2) as pool:
        for load in [pool.submit(load_shared, files, SharedTable(spark, root)) for _ in range(2)]:
            load.result()
    names = ("id", "_path", "_sheet", "_row", "data_inicial", "estado", "municipio", "produto", "preco_medio_revenda",
             "valor_de_referencia", "data_de_publicacao")
    return project(SharedTable(spark, root).read(), [c for c in PRICE_COLUMNS if c[0] in names])


def evolve_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the price table after a load, with the file whose load added each."""
    load = loaded_prices(spark, tables_dir)
    frame = price_frame(decoded_rows(spark, tables_dir))
    first_path = frame.columns[0][1] if frame.columns else None
    added_by = {name: path for name, path in frame.columns}
    rows = []
    for i, f in enumerate(load.space.schema(load.table).fields, start=1):
        by = None if f.name == "id" else added_by.get(f.name, first_path)
        rows.append((i, f.name, f.dataType.simpleString(), by))
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string, added_by string")


def add_surrogate_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the loaded price rows with their lineage."""
    return price_rows(spark, tables_dir).select("id", "_path", "_sheet", "_row")


def scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files a price load opens: lower-case ``.xlsx`` names in the 2022 and 2023 folders."""
    return price_files(spark, tables_dir).select(
        "path", "year", "file_name", F.length("content").cast("bigint").alias("size_bytes"))


def validate_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each scanned file opens as a workbook, and why not."""
    return W.validate_workbooks(price_files(spark, tables_dir))


def list_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet of every valid price workbook, name verbatim, 0-based position."""
    return W.list_sheets(price_files(spark, tables_dir))


def read_sheets_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price sheet's rows after its header, cells as text."""
    return W.data_rows(decoded_rows(spark, tables_dir)).select(
        "path", "sheet_index", "sheet", "row_number", "header", "cells")


def split_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that do not open and sheets that do not decode, each once."""
    return W.rejects(decoded_rows(spark, tables_dir))


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price sheet rows that hold at least one non-null cell."""
    rows = W.data_rows(decoded_rows(spark, tables_dir))
    return rows.where(F.exists("cells", lambda x: x.isNotNull())).select("path", "sheet_index", "row_number")


def fold_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw price header with its folded column name."""
    return widen.header_pairs(W.data_rows(decoded_rows(spark, tables_dir)), "fold", "folded")


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric price columns, text turned into numbers (non-numbers null)."""
    text = price_frame(decoded_rows(spark, tables_dir)).text
    cols = ["preco_medio_revenda", "preco_minimo_revenda", "preco_maximo_revenda", "valor_de_referencia"]
    frame = project(text, [(c, "string") for c in LINEAGE + tuple(cols)])
    return project(cleaning.coerce_numeric(frame), [("_path", "string"), ("_sheet", "string"),
                                                    ("_row", "int")] + [(c, "double") for c in cols])


def coerce_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date price columns, text turned into timestamps (non-dates null)."""
    text = price_frame(decoded_rows(spark, tables_dir)).text
    cols = ["data_inicial", "data_final", "data_de_publicacao"]
    frame = project(text, [(c, "string") for c in LINEAGE + tuple(cols)])
    return project(cleaning.coerce_timestamps(frame), [("_path", "string"), ("_sheet", "string"),
                                                       ("_row", "int")] + [(c, "timestamp_ntz") for c in cols])


def union_evolving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of all price sheets stacked by name, first-seen order, with non-null counts."""
    frame = price_frame(decoded_rows(spark, tables_dir))
    names = [n for n, _ in frame.columns]
    counts = frame.text.agg(*[F.count(F.col(q(n))).alias(f"c{i}") for i, n in enumerate(names)]).first()
    rows = [(i + 1, n, int(counts[f"c{i}"])) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, non_null_rows bigint")


def schema_drift_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded columns carried by each decoded price sheet, with its first survey week."""
    rows = W.data_rows(decoded_rows(spark, tables_dir))
    layouts = widen.normalize_headers(rows.select("path", "sheet", "header").dropDuplicates(["path", "sheet"]),
                                      "fold")
    sheets = layouts.select(F.col("path").alias("_path"), "sheet",
                            F.array_sort(F.array_distinct("columns")).alias("columns"))
    weeks = (price_rows(spark, tables_dir).groupBy("_path", F.col("_sheet").alias("sheet"))
             .agg(F.min("data_inicial").alias("first_week")))
    return sheets.join(weeks, ["_path", "sheet"], "left").select(
        "_path", "sheet", "first_week", F.size("columns").alias("n_columns"), "columns")


def sheet_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical, blank, kept and priced rows per decoded price sheet."""
    rows = W.data_rows(decoded_rows(spark, tables_dir))
    blank = ~F.exists("cells", lambda x: x.isNotNull())
    counts = rows.groupBy("path", "sheet").agg(
        F.count("*").alias("data_rows"), F.count(F.when(blank, 1)).alias("blank_rows"))
    priced = (price_rows(spark, tables_dir).where(F.col("preco_medio_revenda").isNotNull())
              .groupBy(F.col("_path").alias("path"), F.col("_sheet").alias("sheet"))
              .agg(F.count("*").alias("priced_rows")))
    return counts.join(priced, ["path", "sheet"], "left").select(
        "path", "sheet", "data_rows", "blank_rows",
        (F.col("data_rows") - F.col("blank_rows")).alias("kept_rows"),
        F.coalesce("priced_rows", F.lit(0)).cast("bigint").alias("priced_rows"))
