"""The bulletin load and its steps on pages and workbooks that are made up for the tests."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

import pytest

from sheetflow.operators import cleaning
from sheetflow.plans import bulletin
from sheetflow.session import new_run_dir, ship_package
from sheetflow.sinks.files import land_files, read_landed
from sheetflow.sinks.tables import TableExistsError, TableSpace
from sheetflow.sources import workbooks
from tests.test_price_load import MAIN, RELS

PAGE = ("<html><body><main><section><div>a</div><div><p>first<p><span>x</span><span> Atualizado em: {} </span></div>"
        "</section></main></body></html>")
URL = "https://fazenda.example.net/arquivos/{}-sig-att.xls"


def typed_workbook(sheets: dict[str, list[list]]) -> bytes:
    """A package of sheets; texts, numbers and truth values keep their kind, null cells are left out."""
    def cell(column: int, row: int, value) -> str:
        place = f'{chr(65 + column)}{row}'
        if isinstance(value, bool):
            return f'<c r="{place}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, (int, float)):
            return f'<c r="{place}"><v>{value}</v></c>'
        return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("_rels/.rels", f'<Relationships><Relationship Id="r" Type="{RELS}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        names = "".join(f'<sheet name={quoteattr(name)} r:id="s{i}"/>' for i, name in enumerate(sheets))
        package.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{names}</sheets></workbook>')
        package.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="s{i}" Type="{RELS}/worksheet" Target="s{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        for i, rows in enumerate(sheets.values()):
            body = "".join(f'<row r="{r}">' + "".join(cell(c, r, v) for c, v in enumerate(row) if v is not None) + "</row>"
                           for r, row in enumerate(rows, 1))
            package.writestr(f"xl/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return out.getvalue()


FIRST = typed_workbook({
    "uf": [["Cód. UF", "UF"], [11, "RO"], [35, "SP"], [35, "SP"]],
    "Taxa ": [["title"], ["Cód. UF", "Data Ref", "Valor (R$)", "Situação"], [11, "5/3/2024", 1.5, "NA"], [11, "05/03/2024", 1.5, "N/A"],
              [35, "31/02/2024", 2, "na"]]})
LATER = typed_workbook({"Taxa ": [["title"], ["Situação", "Cód. UF", "Extra", "Valor (R$)"], ["ok", "x", 1, 3], ["ok", 35, 1, 4.25]]})


@pytest.fixture(scope="module")
def load(spark):
    ship_package(spark)
    pages = spark.createDataFrame([(k, datetime(2024, 1, k), PAGE.format(d)) for k, d in enumerate(["06/04/2024", "06/03/2024", "06/03/2024", "7/5/2024", "?"], 1)],
                                  "page_id long, crawled_at timestamp_ntz, html string")
    files = spark.createDataFrame([
        (1, URL.format("20240306"), datetime(2024, 5, 2), 200, bytearray(FIRST), None), (2, URL.format("20240306"), datetime(2024, 5, 3), 200, bytearray(LATER), None),
        (3, URL.format("20240406"), datetime(2024, 5, 2), 200, bytearray(LATER), None), (4, URL.format("202457"), datetime(2024, 5, 2), 404, None, "not found")],
        "response_id long, url string, requested_at timestamp_ntz, status int, body binary, error string")
    return bulletin.load_editions(spark, pages, files)


def test_every_edition_is_reported(load):
    assert {tuple(r)[1:] for r in load.report.collect()} == {
        ("20240306", "uf", "uf", 2, "loaded"), ("20240306", "Taxa ", "taxa", 2, "loaded"), ("20240406", "Taxa ", "taxa", 2, "loaded"),
        ("202457", None, None, 0, "rejected")}


def test_first_edition_fixes_columns_and_types(load):
    table = load.space.read("taxa")
    assert [(f.name, f.dataType.simpleString()) for f in table.schema] == [
        ("c_d_uf", "bigint"), ("data_ref", "string"), ("valor_r", "double"), ("situa_o", "string")]
    assert sorted(map(tuple, table.collect()), key=str) == sorted([
        (11, "2024-03-05", 1.5, None), (35, "31/02/2024", 2.0, "na"), (None, None, 3.0, "ok"), (35, None, 4.25, "ok")], key=str)
    assert sorted(map(tuple, load.space.read("uf").collect())) == [(11, "RO"), (35, "SP")]


def test_repeated_rows_are_counted_within_an_edition(load):
    assert sorted((r.c_d_uf, r.first_row, r.copies) for r in load.tagged["uf"].collect()) == [(11, 2, 1), (35, 3, 2)]


def test_types_hold_all_kinds_of_a_column(spark):
    ship_package(spark)
    rows = [["i", "f", "b", "mixed", "none", "gaps"], [1, 1, True, 1, None, None], [2, 2.5, False, "x", None, 7]]
    book = spark.createDataFrame([("p", bytearray(typed_workbook({"s": rows, "headers only": [["a"]]})))], "path string, content binary")
    found = bulletin.infer_types(workbooks.read_sheets(book, 0)).orderBy("ordinal").collect()
    assert [(r.sheet, r.ordinal, r.column_name, r.data_type) for r in found] == [
        ("s", k, n, t) for k, (n, t) in enumerate(zip(rows[0], ["bigint", "double", "boolean", "string", "string", "bigint"]), 1)]


def test_sheets_are_listed_as_named(spark):
    ship_package(spark)
    book = spark.createDataFrame([("p", bytearray(FIRST)), ("q", bytearray(b"x"))], "path string, content binary")
    assert [tuple(r) for r in workbooks.list_sheets(book).orderBy("sheet_index").collect()] == [("p", 0, "uf"), ("p", 1, "Taxa ")]


def test_tables_grow_append_and_refuse(spark):
    space = TableSpace(spark)
    assert not space.exists("t") and not space.exists("no table")
    space.append(spark.createDataFrame([(1, "a")], "id long, `produto.1` string"), "t")
    wider = spark.createDataFrame([("b", 2, 5.0)], "`produto.1` string, id int, `unnamed:_3` double")
    with pytest.raises(ValueError):
        space.append(wider, "t")
    assert space.evolve_schema("t", wider.schema) == ["unnamed:_3"] and space.evolve_schema("t", wider.schema) == []
    space.append(wider, "t")
    space.append(spark.createDataFrame([(3,)], "id long"), "t")
    assert sorted(map(tuple, space.read("t").collect())) == [(1, "a", None), (2, "b", 5.0), (3, None, None)]
    with pytest.raises(TableExistsError):
        space.create_table_as(wider, "t")
    assert space.read("t").count() == 3 and space.create_table_as(wider, "u").count() == 1


def test_prefixed_names_keep_types(spark):
    found = cleaning.prefix_columns(spark.createDataFrame([(1, "x")], "a long, `b c` string"), "por setor ")
    assert [(f.name, f.dataType.simpleString()) for f in found.schema] == [("por setor _a", "bigint"), ("por setor _b c", "string")]


def test_landed_files_keep_what_is_held(spark):
    root = new_run_dir(spark, "landed")
    assert read_landed(spark, root).count() == 0
    rows = lambda *r: spark.createDataFrame(r, "year string, file_name string, url string, content binary")
    land_files(rows(("2022", "a.xlsx", "u", bytearray(b"1"))), root)
    land_files(rows(("2023", "a.xlsx", "v", bytearray(b"22"))), root)
    assert sorted((r.path, r.url, bytes(r.content), r.year) for r in read_landed(spark, root).collect()) == [
        ("2022/a.xlsx", "u", b"1", "2022"), ("2023/a.xlsx", "v", b"22", "2023")]
