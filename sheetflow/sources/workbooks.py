"""Workbook sources: scanning landed files and decoding their sheets in parallel.

The file is the unit of parallelism: ``mapInArrow`` hands each Python worker an
Arrow batch of ``(path, content)`` rows, and every workbook is decoded once, in
one task.  Decoding emits the fixed *sheet rows* schema, so the plan's schema
is known before any workbook is opened:

``path, sheet_index, sheet, row_number, header, folded, cells, kinds, error, level``

A file that does not open emits one row with ``level = 'file'`` and its error; a
sheet that does not decode emits one row with ``level = 'sheet'``; such failures
contribute no data rows.  A sheet with data rows also emits one row with
``level = 'columns'``, whose ``kinds`` tell which kinds of cells each column holds:
bit k for kind k.  Data rows carry their sheet's header, as written and ``folded`` to unique
column names, so that later steps need no join to find a cell's column.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.functions import xlsx
from sheetflow.functions.names import fold_name, unique_names

ERROR_CHARS = 100
_BATCH_ROWS = 4096
# Workbook bytes that one decoding task gets at most, about; its Python worker receives them all at once.
TASK_BYTES = 4 << 20

SHEET_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("folded", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("kinds", T.ArrayType(T.ByteType())),
    T.StructField("error", T.StringType()),
    T.StructField("level", T.StringType()),
])

_ARROW_ROWS = pa.schema([
    ("path", pa.string()), ("sheet_index", pa.int32()), ("sheet", pa.string()),
    ("row_number", pa.int32()), ("header", pa.list_(pa.string())), ("folded", pa.list_(pa.string())),
    ("cells", pa.list_(pa.string())), ("kinds", pa.list_(pa.int8())),
    ("error", pa.string()), ("level", pa.string()),
])

VALIDATION = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

SHEETS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet", T.StringType()),
])


def _short(exc: Exception) -> str:
    return str(exc)[:ERROR_CHARS]


def scan_workbooks(landed: DataFrame, years=("2022", "2023"), suffix: str = ".xlsx") -> DataFrame:
    """Landed files a price load opens: names ending in ``suffix`` (case-sensitive) in ``years``."""
    return landed.where(F.col("year").isin(list(years)) & F.col("file_name").endswith(suffix))


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes | None]]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            yield path, contents[i].as_py()


def _validate(batches):
    out = {"path": [], "ok": [], "error": []}
    for path, data in _files(batches):
        try:
            xlsx.Workbook(data or b"")
            ok, err = True, None
        except xlsx.WorkbookError as exc:
            ok, err = False, _short(exc)
        out["path"].append(path)
        out["ok"].append(ok)
        out["error"].append(err)
    yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
        [("path", pa.string()), ("ok", pa.bool_()), ("error", pa.string())]))


def validate_workbooks(files: DataFrame) -> DataFrame:
    """``path, ok, error``: whether each file's bytes open as a workbook listing its sheets."""
    return files.select("path", "content").mapInArrow(_validate, VALIDATION)


def _list(batches):
    out = {"path": [], "sheet_index": [], "sheet": []}
    for path, data in _files(batches):
        try:
            book = xlsx.Workbook(data or b"")
        except xlsx.WorkbookError:
            continue
        for i, (name, _) in enumerate(book.sheets):
            out["path"].append(path)
            out["sheet_index"].append(i)
            out["sheet"].append(name)
    yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
        [("path", pa.string()), ("sheet_index", pa.int32()), ("sheet", pa.string())]))


def list_sheets(files: DataFrame) -> DataFrame:
    """``path, sheet_index, sheet`` for every sheet of every workbook that opens, in order."""
    return files.select("path", "content").mapInArrow(_list, SHEETS)


def _spread(files: DataFrame) -> DataFrame:
    """``path, content`` dealt to tasks by file, however few Parquet splits hold them."""
    count, size = files.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("content").cast("long")), F.lit(0))).first()
    tasks = max(4 * files.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    return files.select("path", "content").repartition(max(1, min(count, tasks)), "path")


def _shared_lists(values: list) -> pa.Array:
    """A column of text lists, most of which are one object in many rows; each object is converted once."""
    distinct = {id(v): v for v in values}
    place = {key: i for i, key in enumerate(distinct)}
    return pa.array(list(distinct.values()), pa.list_(pa.string())).take(pa.array([place[id(v)] for v in values], pa.int32()))


class _RowBuffer:
    def __init__(self) -> None:
        self.cols: dict[str, list] = {name: [] for name in _ARROW_ROWS.names}

    def add(self, path, index, sheet, row_number, header, folded, cells, kinds, error, level):
        c = self.cols
        c["path"].append(path)
        c["sheet_index"].append(index)
        c["sheet"].append(sheet)
        c["row_number"].append(row_number)
        c["header"].append(header)
        c["folded"].append(folded)
        c["cells"].append(cells)
        c["kinds"].append(kinds)
        c["error"].append(error)
        c["level"].append(level)

    def __len__(self) -> int:
        return len(self.cols["path"])

    def flush(self) -> pa.RecordBatch:
        shared = {name: _shared_lists(self.cols[name]) for name in ("header", "folded")}
        batch = pa.RecordBatch.from_pydict({**self.cols, **shared}, schema=_ARROW_ROWS)
        self.cols = {name: [] for name in _ARROW_ROWS.names}
        return batch


def _reader(skip_rows: int, overrides: dict[str, int]):
    def run(batches):
        buf = _RowBuffer()
        for path, data in _files(batches):
            try:
                book = xlsx.Workbook(data or b"")
            except xlsx.WorkbookError as exc:
                buf.add(path, None, None, None, None, None, None, None, _short(exc), "file")
                continue
            for index, (name, _) in enumerate(book.sheets):
                try:
                    rows = book.physical_rows(index)
                except xlsx.SheetError as exc:
                    buf.add(path, index, name, None, None, None, None, None, _short(exc), "sheet")
                    continue
                table = xlsx.sheet_table(rows, overrides.get(name, skip_rows))
                if table is None:
                    continue
                header, data_rows = table
                folded = unique_names([fold_name(x) for x in header])
                layouts: set[bytes] = set()
                for row_number, cells, kinds in data_rows:
                    layouts.add(bytes(kinds))
                    buf.add(path, index, name, row_number, header, folded, cells, kinds, None, None)
                    if len(buf) >= _BATCH_ROWS:
                        yield buf.flush()
                if layouts:
                    met = [sum(1 << k for k in set(column)) for column in zip(*layouts)]
                    buf.add(path, index, name, None, header, folded, None, met, None, "columns")
        if len(buf):
            yield buf.flush()
    return run


def read_sheets(files: DataFrame, skip_rows: int, overrides: dict[str, int] | None = None) -> DataFrame:
    """Sheet rows of every workbook in ``files`` (columns ``path``, ``content``).

    Each sheet skips ``skip_rows`` physical rows (blank rows count), or
    ``overrides[sheet name]`` when given; the next row is the header.  Every
    physical row after the header is a data row, blank ones included.
    """
    return _spread(files).mapInArrow(_reader(skip_rows, dict(overrides or {})),
                                                      SHEET_ROWS)


def data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Only the data rows (no file or sheet rejects)."""
    return sheet_rows.where(F.col("level").isNull())


def rejects(sheet_rows: DataFrame) -> DataFrame:
    """``path, level, sheet, error``: one row per file that does not open or sheet that fails."""
    return sheet_rows.where(F.col("level").isin("file", "sheet")).select("path", "level", "sheet", "error")


def column_kinds(sheet_rows: DataFrame) -> DataFrame:
    """``path, sheet, header, kinds``: the kinds of cells in each column of a sheet, as bits."""
    return _sheets(sheet_rows).select("path", "sheet", "header", "kinds")


def folded_headers(sheet_rows: DataFrame) -> DataFrame:
    """``path, sheet_index, columns``: the folded column names of every sheet with data rows."""
    return _sheets(sheet_rows).select("path", "sheet_index", F.col("folded").alias("columns"))


def _sheets(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.where(F.col("level") == "columns")
