"""The matched index and the trace; prices and files are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import duckdb
import pytest

from sheetflow.plans import harvest, price_index, prices, trace
from tests.helpers import assert_same_rows

ROWS = "produto string, data_inicial timestamp_ntz, estado string, municipio string, price double"


def test_index_equals_its_sql_and_ignores_scale(spark):
    draw = random.Random(1)
    weeks = [datetime(2023, 1, 1) + timedelta(weeks=k) for k in (0, 1, 2, 4, 5, 9)]
    rows = [(p, w, "S", f"m{m}", draw.uniform(3, 9)) for p in ("GAS", "LPG") for w in weeks for m in range(12) if draw.random() < 0.5]
    rows += [("GAS", datetime(2024, 1, 1), "S", "new", 5.0), ("GAS", datetime(2024, 1, 8), "S", "new", 6.0), ("ONCE", weeks[0], "S", "m", 1.0)]
    frame = spark.createDataFrame(rows, ROWS)
    found = price_index.matched_index(frame).cache()
    con = duckdb.connect()
    con.register("prices", frame.toPandas())
    assert_same_rows(found, con.execute(price_index.MATCHED_INDEX_SQL).df())
    last = found.where("produto = 'GAS'").orderBy("data_inicial").collect()[-2:]
    assert [(r.matched, round(r.price_index, 9)) for r in last] == [(0, 100.0), (1, 120.0)]
    scaled = price_index.matched_index(frame.withColumn("price", frame.price * 7)).toPandas()
    assert_same_rows(found, scaled)


def test_each_file_is_lost_at_its_first_fault(spark):
    make = lambda schema, *rows: spark.createDataFrame(list(rows), schema)
    names = ["held.xlsx", "gone.xlsx", "big.XLSX", "bad.xlsx", "half.xlsx", "none.xlsx", "good.xlsx"]
    links = make("page_id long, year string, file_name string", *[(k % 2, "2022", n) for k, n in enumerate(names * 2)], (0, "2022", "good.xlsx"))
    target = "year string, file_name string"
    found = trace.trace(
        links, make(target, ("2022", "held.xlsx"), ("2022", "held.xlsx")), make(f"{target}, reason string", ("2022", "gone.xlsx", "status 404")),
        make(target, *[("2022", n) for n in names[2:]]),
        make("path string, level string, sheet string, error string", ("2022/bad.xlsx", "file", None, "not a zip"), ("2022/half.xlsx", "sheet", "S", "cut off")),
        make("_path string", ("2022/half.xlsx",), ("2022/good.xlsx",), ("2022/good.xlsx",)))
    assert {r.file_name: (r.outcome, r.links, r.pages, r.price_rows, r.reason) for r in found.collect()} == {
        "held.xlsx": ("held", 2, 2, 0, None), "gone.xlsx": ("failed", 2, 2, 0, "status 404"), "big.XLSX": ("ignored", 2, 2, 0, None),
        "bad.xlsx": ("rejected", 2, 2, 0, "not a zip"), "half.xlsx": ("partial", 2, 2, 1, "cut off"), "none.xlsx": ("empty", 2, 2, 0, None),
        "good.xlsx": ("loaded", 3, 2, 2, None)}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_trace_accounts_for_every_file_and_row(request, spark, folder):
    tables_dir = request.getfixturevalue(folder)
    found = trace.trace_workbooks(spark, tables_dir).collect()
    landed = {(r.year, r.file_name) for r in harvest.harvest_files(spark, tables_dir).collect()}
    assert {(r.year, r.file_name) for r in found if r.outcome not in ("held", "failed")} == landed
    assert sum(r.price_rows for r in found) == prices.load_prices(spark, tables_dir).count()
    assert all((r.reason is not None) == (r.outcome in ("failed", "rejected", "partial")) for r in found)
