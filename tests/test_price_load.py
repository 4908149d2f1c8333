"""Loading workbooks: ids across stopped and overlapping loads, and damaged files among good ones.

The workbooks are hand-written packages, made up for the tests.
"""

from __future__ import annotations

import io
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sheetflow.functions import udfs, xlsx
from sheetflow.functions.names import unique_names
from sheetflow.plans import price_reports, prices
from sheetflow.session import ship_package
from sheetflow.sinks.tables import TableSpace
from sheetflow.sources import workbooks
from tests.helpers import assert_same_rows
from tests.test_price_reports_sql import price_view

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: list[list[str]], damaged: bool = False, sheets: int = 1) -> bytes:
    """A package whose sheets hold ``rows`` as inline text below nine blank rows."""
    cells = "".join(f'<row r="{10 + i}">' + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in row) + "</row>"
                    for i, row in enumerate(rows))
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("_rels/.rels", f'<Relationships><Relationship Id="r" Type="{RELS}/officeDocument" '
                                        'Target="xl/workbook.xml"/></Relationships>')
        names = "".join(f'<sheet name="S{i}" r:id="s{i}"/>' for i in range(sheets))
        package.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{names}</sheets></workbook>')
        package.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="s{i}" Type="{RELS}/worksheet" Target="s{i}.xml"/>' for i in range(sheets)) + "</Relationships>")
        for i in range(sheets):
            package.writestr(f"xl/s{i}.xml", sheet)
    data = bytearray(out.getvalue())
    if damaged:
        at = data.index(b"xl/s0.xml") + len("xl/s0.xml")
        data[at:at + 8] = b"\xff" * 8
    return bytes(data)


@pytest.fixture(scope="module")
def files(spark):
    ship_package(spark)

    def frame(contents: dict[str, bytes]):
        return spark.createDataFrame([(p, bytearray(c)) for p, c in contents.items()], "path string, content binary")
    return frame


def book(name: str, n: int) -> bytes:
    return workbook([["PRODUTO", "PREÇO", "PREÇO"], *[[f"{name}{i}", f"{i}.5", "x"] for i in range(n)]])


def ids(space: TableSpace) -> list[tuple]:
    return sorted(tuple(r) for r in space.read(prices.PRICE_TABLE).select("id", "_path", "produto").collect())


def test_overlapping_and_resumed_loads_repeat_no_id(spark, files):
    frame = lambda *names: prices.price_frame(workbooks.read_sheets(files({n: book(n, 3) for n in names}), 9))
    space = TableSpace(spark)
    prices.load_frame(frame("m"), space)
    prices.load_frame(frame("a", "m", "z"), space, commits=4, max_commits=1)
    prices.load_frame(frame("a", "m", "z"), space, commits=4)
    assert ids(space) == [(3 * k + i + 1, n, f"{n}{i}") for k, n in enumerate("maz") for i in range(3)]
    assert prices.load_frame(frame("a", "m", "z"), space).appended_files == 0


def test_damaged_files_are_rejects_and_others_load(files):
    encrypted = bytearray(book("e", 2))
    for mark in (b"PK\x03\x04", b"PK\x01\x02"):
        at = encrypted.find(mark)
        while at >= 0:
            encrypted[at + (6 if mark == b"PK\x03\x04" else 8)] |= 1
            at = encrypted.find(mark, at + 4)
    rows = [["PRODUTO"], ["g"]]
    found = workbooks.read_sheets(files({"good": book("g", 2), "cut": workbook(rows, damaged=True, sheets=2),
                                         "locked": bytes(encrypted), "none": b""}), 9).cache()
    assert Counter(r.path for r in workbooks.data_rows(found).collect()) == {"good": 2, "cut": 1}
    assert {(r.path, r.level) for r in workbooks.rejects(found).collect()} == {
        ("cut", "sheet"), ("locked", "file"), ("none", "file")}
    opened = workbooks.validate_workbooks(files({"good": book("g", 2), "locked": bytes(encrypted)}))
    assert {r.path: r.ok for r in opened.collect()} == {"good": True, "locked": False}


def test_cells_keep_their_place_and_dates_are_converted_once(monkeypatch):
    sheet = (f'<x:worksheet xmlns:x="{MAIN}"><x:sheetData><x:row r="2"><x:c r="B2" s="0"><x:v>44927</x:v></x:c><x:c r="D2" t="inlineStr"><x:is>'
             '<x:r><x:t>a&amp;</x:t></x:r><x:r><x:t>b</x:t></x:r><x:rPh><x:t>spoken</x:t></x:rPh></x:is></x:c><x:c t="str"><x:v>NA</x:v></x:c></x:row>'
             '<x:row><x:c s="0"><x:v>44927</x:v></x:c><x:c><x:v>007</x:v></x:c><x:c><x:v>.50</x:v></x:c><x:c t="b"><x:v>1</x:v></x:c></x:row>'
             '</x:sheetData></x:worksheet>')
    package = io.BytesIO(workbook([["x"]]))
    with zipfile.ZipFile(package) as old, zipfile.ZipFile(out := io.BytesIO(), "w") as new:
        for name in old.namelist():
            new.writestr(name, sheet if name == "xl/s0.xml" else old.read(name))
    calls, convert = [], xlsx.serial_to_datetime
    monkeypatch.setattr(xlsx, "serial_to_datetime", lambda *a: calls.append(a) or convert(*a))
    book = xlsx.Workbook(out.getvalue())
    monkeypatch.setattr(book, "date_styles", lambda: {0})
    _, rows = xlsx.sheet_table(book.physical_rows(0), 0)
    day = "2023-01-01 00:00:00"
    assert list(rows) == [(2, [None, day, None, "a&b"], [0, 5, 0, 1]), (3, [day, "7", "0.5", "True"], [5, 2, 3, 4])]
    assert len(calls) == 1


@pytest.mark.parametrize("cell, plain", [
    ('<c r="C3" t="str"><v>x</v></c>', True), ('<c r="C3" t="str"><v>a&amp;b</v></c>', False),
    ('<c r="C3"><f>1+1</f><v>2</v></c>', False), ('<!-- <row> --><c r="C3"><v>5</v></c>', False)])
def test_plain_sheets_need_no_parser_and_have_the_same_rows(monkeypatch, cell, plain):
    sheet = (f'<worksheet xmlns="{MAIN}"><cols><col min="1" max="3"/></cols><sheetData><row r="1" spans="1:3"/><row spans="1:3" r="3">'
             f'<c r="A3"><v>007</v></c><c r="B3" s="1"/>{cell}</row><row><c><v>.50</v></c></row></sheetData></worksheet>')
    package = io.BytesIO(workbook([["x"]]))
    with zipfile.ZipFile(package) as old, zipfile.ZipFile(out := io.BytesIO(), "w") as new:
        for name in old.namelist():
            new.writestr(name, sheet if name == "xl/s0.xml" else old.read(name))
    book, parsed, parse = xlsx.Workbook(out.getvalue()), [], xlsx.Workbook._row_cells
    monkeypatch.setattr(xlsx.Workbook, "_row_cells", lambda *a: parsed.append(a) or parse(*a))
    rows = book.physical_rows(0)
    assert bool(parsed) != plain
    assert rows == book._rows(parse(book, "xl/s0.xml"))
    assert [len(texts) for texts, _ in rows] == [0, 0, 3, 1]


def test_a_decoding_task_gets_few_megabytes(spark):
    tasks = 4 * spark.sparkContext.defaultParallelism + 4
    files = spark.range(4 * tasks).select(F.col("id").cast("string").alias("path"), F.expr("cast(repeat('x', 1 << 20) as binary)").alias("content"))
    assert f"hashpartitioning(path#" in (plan := workbooks._spread(files)._jdf.queryExecution().toString())
    assert f", {tasks})" in plan


def test_names_stay_unique_and_malformed_links_are_null(spark):
    assert unique_names(["a_2", "a", "a", "", "col_3"]) == ["a_2", "a", "a_3", "col_3", "col_3_2"]
    links = spark.createDataFrame([("http://a.example/x/", "http://[link]/x"), ("http://a.example/x/", "y")], "b string, h string")
    assert [r[0] for r in links.select(udfs.resolve_url("b", "h")).collect()] == [None, "http://a.example/x/y"]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_resumed_load_equals_one_load(request, spark, folder):
    tables_dir = request.getfixturevalue(folder)
    resumed = prices.load_prices_resume(spark, tables_dir)
    whole = prices.load_prices(spark, tables_dir).select(resumed.columns)
    assert resumed.count() == whole.count() and not resumed.exceptAll(whole).count()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_coverage_matches_sql(request, spark, folder):
    tables_dir = request.getfixturevalue(folder)
    found = price_reports.price_coverage_by_week(spark, tables_dir)
    want = price_view(spark, tables_dir).execute(price_reports.PRICE_COVERAGE_BY_WEEK_SQL).df()
    assert_same_rows(found.withColumn("missing", F.size("missing_states").cast("long")).drop("missing_states"), want)
