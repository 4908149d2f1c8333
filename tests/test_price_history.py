"""Held files and curated prices; the workbooks and rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from sheetflow.plans import price_history as H
from sheetflow.plans import prices
from sheetflow.sinks.tables import TableSpace
from sheetflow.sources import workbooks
from tests.test_price_load import book, files, workbook


def test_held_files_are_appended_once_with_rising_ids(spark, files):
    space = TableSpace(spark)
    prices.load_frame(prices.price_frame(workbooks.read_sheets(files({"2022/new.xlsx": book("new", 2)}), 9)), space)
    listing = spark.createDataFrame([("2022", n) for n in ("b.xlsx", "a.xlsx", "a.xlsx", "gone.xlsx", "A.XLSX")] + [("2021", "b.xlsx")],
                                    "year string, file_name string")
    answers = [(1, "http://x/2022/a.xlsx", datetime(2023, 1, 3), 200, bytearray(book("late", 1))),
               (2, "http://y/z/2022/a.xlsx", datetime(2023, 1, 2), 200, bytearray(book("a", 2))),
               (3, "http://x/2022/b.xlsx", datetime(2023, 1, 1), 200, bytearray(book("b", 1))),
               (4, "http://x/2022/gone.xlsx", datetime(2023, 1, 1), 404, None)]
    held = H.held_files(listing, spark.createDataFrame(answers, "response_id long, url string, requested_at timestamp_ntz, status int, body binary")).cache()
    rows = workbooks.read_sheets(held.where("content is not null"), 9)
    done = H.backfill(held, rows, space)
    assert [tuple(r) for r in done.rows.orderBy("id").select("id", "_path", "produto").collect()] == [
        (3, "2022/a.xlsx", "a0"), (4, "2022/a.xlsx", "a1"), (5, "2022/b.xlsx", "b0")]
    assert [r.path for r in done.missing.collect()] == ["2022/gone.xlsx"]
    assert H.backfill(held, rows, space).rows.isEmpty() and space.read(prices.PRICE_TABLE).count() == 5


def test_reports_are_merged_and_unusable_rows_kept_apart(files):
    head = ["DATA INICIAL", "ESTADO", "PRODUTO", "PREÇO MÉDIO REVENDA", "PREÇO MÍNIMO REVENDA"]
    one = [head, ["01/02/2023", "SP", "GAS", "5,5", "5,1"], ["01/02/2023", "SP", "GAS", "5,5", "5,1"], ["01/02/2023", "SP", "GAS", "6.5", "-"],
           ["01/02/2023", "", "GAS", "7", "1"], ["Fonte: x", "", "", "", ""], ["01/02/2023", "SP", "GAS", "-", "2"], ["01/02/2023", "SP", "", "1", "1"]]
    two = [head, ["01/02/2023", "SP", "GAS", "5,5", "5"]]
    merged, unusable = H.curate(workbooks.read_sheets(files({"a": workbook(one), "b": workbook(two)}), 9))
    day = datetime(2023, 2, 1)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted([
        ("S0", day, "SP", None, "GAS", pytest.approx(17.5 / 3), 5.0, None, 3, 2), ("S0", day, None, None, "GAS", 7.0, 1.0, None, 1, 0)], key=str)
    assert sorted((r._path, r._row, r.reason) for r in unusable.collect()) == [
        ("a", 15, "no first day"), ("a", 16, "no average price"), ("a", 17, "no product")]


def test_rows_are_judged_once_for_both_results(files):
    merged, unusable = H.curate(workbooks.read_sheets(files({"a": book("a", 2)}), 9))
    assert merged.inputFiles() and sorted(merged.inputFiles()) == sorted(unusable.inputFiles())
