"""Loads that run at the same time on one table; the workbooks are made up for the tests."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from sheetflow.plans import prices
from sheetflow.session import new_run_dir
from sheetflow.sinks.shared_table import SharedTable
from tests.test_price_load import book, files, workbook


def test_a_number_is_taken_once(spark):
    table = SharedTable(spark, new_run_dir(spark, "shared"))
    with ThreadPoolExecutor(8) as pool:
        taken = list(pool.map(lambda k: table._take(0, {"load": str(k)}), range(24)))
    assert sum(taken) == 1 and table.entries() == [{"load": str(taken.index(True))}]


def test_loads_that_overlap_share_no_id_and_lose_no_file(spark, files, monkeypatch):
    root = new_run_dir(spark, "shared")
    table = lambda: SharedTable(spark, root)
    wide = workbook([["PRODUTO", "VALOR EXTRA"], ["w0", "7"]])
    prices.load_shared(files({"a": book("a", 2)}), table())
    stopped = table()
    monkeypatch.setattr(stopped, "_take", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        prices.load_shared(files({"b": book("b", 3)}), stopped)
    with ThreadPoolExecutor(3) as pool:
        lots = [{"a": book("a", 2), "b": book("b", 3), "c": wide}, {"c": wide, "b": book("b", 3)}, {"d": book("d", 1), "bad": b""}]
        list(pool.map(lambda lot: prices.load_shared(files(lot), table()), lots))
    rows = table().read().select("id", "_path", "_row", "produto", "valor_extra").collect()
    assert sorted((r._path, r.produto, r.valor_extra) for r in rows) == [
        ("a", "a0", None), ("a", "a1", None), *[("b", f"b{k}", None) for k in range(3)], ("c", "w0", 7.0), ("d", "d0", None)]
    assert len({r.id for r in rows}) == len(rows) and None not in {r.id for r in rows}
    assert [r.produto for r in sorted(rows, key=lambda r: r.id) if r._path == "b"] == ["b0", "b1", "b2"]
    assert prices.load_shared(files({"b": book("b", 3)}), table()) == 0


def test_two_loads_give_the_table_of_one(spark, sf001):
    both = prices.load_prices_overlap(spark, sf001)
    one = prices.load_prices(spark, sf001).select(both.columns).drop("id")
    assert both.count() == one.count() == both.select("id").distinct().count()
    assert both.drop("id").exceptAll(one).isEmpty()


def test_only_changed_files_are_replaced(spark, files):
    table = SharedTable(spark, new_run_dir(spark, "shared"))
    cut, same = workbook([["PRODUTO"], ["x"]], damaged=True, sheets=2), book("a", 2)
    prices.load_shared(files({"a": same, "b": book("b", 1), "c": book("c", 1), "d": b"", "e": book("e", 1)}), table)
    new = files({"a": same, "b": book("new", 2), "c": cut, "d": book("d", 1), "e": workbook([]), "other": book("o", 1)})
    for _ in range(2):
        done = prices.replace_republished(new, table)
        assert sorted(map(tuple, table.read().select("id", "_path", "produto").collect())) == [
            (1, "a", "a0"), (2, "a", "a1"), (4, "c", "c0"), (6, "b", "new0"), (7, "b", "new1"), (8, "d", "d0")]
        assert {r.path for r in done.failed.collect()} == {"c"}
    assert done.replaced.isEmpty()
