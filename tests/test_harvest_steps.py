"""The harvest and its steps on pages and responses that are made up for the tests."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sheetflow.functions import columns as C
from sheetflow.functions import udfs
from sheetflow.operators import links as L
from sheetflow.operators import widen
from sheetflow.plans import bulletin, prices
from sheetflow.plans.harvest import crawled, harvest, landed_report, price_links
from sheetflow.session import new_run_dir, ship_package
from sheetflow.sources import transport, workbooks
from tests.test_bulletin_load import PAGE
from tests.test_price_load import files, workbook

A, B, D = (f"resumo_semanal_lpc_2022-0{k}.xlsx" for k in (1, 2, 3))
HTML = (f'<p><a href="{A}">1</a> <!-- <a href="{B}">no</a> --><script>"<a href={B}>"</script><a href="/2023/{B.upper()}">2</a>'
        f'<a name="x">none</a><a href="//m.example/2022/{A}?dl=1">3</a><a href="//m.example/2022/{A}">4</a><a href="mailto:a@b">5</a>'
        f'<a href="../{D}&amp;x.xlsx">6</a>')


@pytest.fixture(scope="module")
def pages(spark):
    ship_package(spark)
    return spark.createDataFrame([(1, "http://p.example/2022/i", 200, HTML), (2, "http://p.example/x/y/", 503, f'<a href="{D}">'), (3, "http://p.example/", 200, None)],
                                 "page_id long, url string, http_status int, html string")


def test_links_are_found_kept_and_resolved(pages):
    found = L.extract_links(pages).where("page_id = 1").orderBy("pos").collect()
    assert [(r.pos, r.href) for r in found] == list(enumerate([
        A, f"/2023/{B.upper()}", f"//m.example/2022/{A}?dl=1", f"//m.example/2022/{A}", "mailto:a@b", f"../{D}&x.xlsx"]))
    kept = price_links(pages).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos, r.url, r.year, r.file_name) for r in kept] == [
        (1, 0, f"http://p.example/2022/{A}", "2022", A), (1, 1, f"http://p.example/2023/{B.upper()}", "2023", B.upper()),
        (1, 3, f"http://m.example/2022/{A}", "2022", A), (1, 5, f"http://p.example/{D}&x.xlsx", "2022", f"{D}&x.xlsx"),
        (2, 0, f"http://p.example/x/y/{D}", "2022", D)]
    assert {r.page_id for r in price_links(crawled(pages)).collect()} == {1}


def test_pages_of_one_file_are_parsed_by_many_tasks(spark):
    ship_package(spark)
    pages = spark.range(64).coalesce(1).selectExpr("id as page_id", "'http://p.example/' as url", "'<a href=x>' as html")
    found = L.extract_links(pages).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.page_id for r in found) == list(range(64))
    assert len({r.task for r in found}) > 4


def test_first_working_link_of_each_file_is_landed_once(spark, pages):
    day = lambda d: datetime(2023, 1, d)
    responses = spark.createDataFrame([
        (1, f"http://p.example/2022/{A}", day(1), 404, None, "gone"), (2, f"http://m.example/2022/{A}", day(5), 200, bytearray(b"late"), None),
        (3, f"http://m.example/2022/{A}", day(4), 200, bytearray(b"first"), None), (4, f"http://m.example/2022/{A}", day(3), 200, None, None),
        (5, f"http://p.example/{D}&x.xlsx", day(1), None, None, "reset"), (6, f"http://p.example/2023/{B.upper()}", day(1), 200, bytearray(b"held"), None)],
        "response_id long, url string, requested_at timestamp_ntz, status int, body binary, error string")
    held = spark.createDataFrame([("2023", B.upper()), ("2022", B)], "year string, file_name string")
    answers = {r.url.rsplit("/", 3)[-1]: (r.status, r.ok, r.error) for r in transport.fetch(price_links(pages), responses).collect()}
    assert answers[f"{D}&x.xlsx"] == (None, False, "reset") and answers[D] == (None, False, "no response")
    root = new_run_dir(spark, "landed")
    run = harvest(spark, pages, responses, held, root)
    assert [tuple(r)[:4] for r in landed_report(spark, root).collect()] == [("2022", A, f"http://m.example/2022/{A}", 5)]
    assert run.written == 1 and {r.reason for r in run.rejects.collect()} == {"gone", "reset"}
    assert harvest(spark, pages, responses, held, root).written == 0


def test_sheets_are_stacked_by_name_in_order_of_first_sight(files):
    rows = workbooks.read_sheets(files({"b": workbook([["Preço-Médio", "X"], ["1", ""], ["", ""]]), "a": workbook([["DATA", "preco medio"], ["1/2/2023", "-"], ["2023-02-01 00:00:00", "7"]])}), 9)
    frame = prices.price_frame(rows)
    assert [n for n, _ in frame.columns] == ["data", "preco_medio", "x"]
    day = datetime(2023, 2, 1)
    assert sorted(map(tuple, frame.typed.select("_path", "_row", "data", "preco_medio", "x").collect()), key=str) == sorted(
        [("a", 11, day, None, None), ("a", 12, day, 7.0, None), ("b", 11, None, 1.0, None)], key=str)
    plan = frame.typed._jdf.queryExecution().optimizedPlan().toString()
    assert "EvalPython" not in plan  # names are folded once a sheet
    assert plan.count("array_position(") == 1  # and looked up in one expression, however many columns there are
    assert {(r.raw, r.name) for r in widen.header_pairs(workbooks.data_rows(rows), "slug", "name").collect()} == {
        ("Preço-Médio", "pre_o_m_dio"), ("X", "x"), ("DATA", "data"), ("preco medio", "preco_medio")}


def test_edition_urls_come_from_the_label(spark):
    ship_package(spark)
    pages = spark.createDataFrame([(1, None, PAGE.format("05/03/2024")), (2, None, PAGE.format("x: y")), (3, None, "<html>"), (4, None, None)],
                                  "page_id long, crawled_at timestamp_ntz, html string")
    assert [(r.label, r.edition_key, r.url and r.url.rsplit("/", 1)[1]) for r in bulletin.edition_pages(pages).orderBy("page_id").collect()] == [
        ("Atualizado em: 05/03/2024", "20240305", "20240305-sig-att.xls"), ("Atualizado em: x: y", None, None), (None, None, None), (None, None, None)]
    years = spark.createDataFrame([("/2023/x_2022.xlsx",), ("2021",)], "h string").select(C.link_year(F.col("h"))).collect()
    assert [r[0] for r in years] == ["2023", None]
    assert spark.createDataFrame([("http://a/b/", "../c")], "b string, h string").select(udfs.resolve_url("b", "h")).first()[0] == "http://a/c"


def test_pages_and_links_are_read_by_tasks_of_their_own(spark):
    page = '<a href="b/resumo_semanal_lpc_2022-01.xlsx">made up for the test</a>'
    ship_package(spark)
    found = price_links(spark.createDataFrame([(1, "https://example.org/a/", page)], "page_id long, url string, html string"))
    steps = re.findall("ArrowEvalPython|Exchange", found._jdf.queryExecution().executedPlan().toString())
    assert steps == ["ArrowEvalPython", "Exchange", "ArrowEvalPython", "Exchange"]
    assert [r.url for r in found.collect()] == ["https://example.org/a/b/resumo_semanal_lpc_2022-01.xlsx"]
