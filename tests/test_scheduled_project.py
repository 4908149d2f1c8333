"""Scheduled runs over pages, responses and workbooks that are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from sheetflow.plans.scheduled import Project, Sources
from sheetflow.session import new_run_dir
from tests.test_bulletin_load import FIRST, PAGE, URL
from tests.test_price_load import book, workbook

A, B, C = (f"resumo_semanal_lpc_2022-0{k}.xlsx" for k in (1, 2, 3))
RESPONSES = "response_id long, url string, requested_at timestamp_ntz, status int, body binary, error string"


@pytest.fixture
def sources(spark):
    pages = spark.createDataFrame([(1, "http://p.example/2022/i", 200, "".join(f'<a href="{f}">x</a>' for f in (A, B, C)))],
                                  "page_id long, url string, http_status int, html string")
    editions = spark.createDataFrame([(k, datetime(2024, 1, k), PAGE.format(d)) for k, d in enumerate(["06/03/2024", "06/04/2024"], 1)],
                                     "page_id long, crawled_at timestamp_ntz, html string")
    held = spark.createDataFrame([], "year string, file_name string")

    def frame(answers: list[tuple]):
        rows = [(k, url, datetime(2024, 1, 1, k), status, body and bytearray(body), None) for k, (url, status, body) in enumerate(answers, 1)]
        return spark.createDataFrame(rows, RESPONSES)
    return lambda responses, files: Sources(pages, frame([(f"http://p.example/2022/{f}", *r) for f, *r in responses]), held, editions,
                                            frame([(URL.format(d), *r) for d, *r in files]))


def added(project: Project, run: int) -> dict[str, int]:
    return {r.store: r.rows_added for r in project.counts().where(f"run = {run}").collect()}


def test_each_run_takes_in_what_is_new(spark, sources, monkeypatch):
    project = Project(spark, new_run_dir(spark, "project"))
    assert project.integrated() is None
    first = [(A, 200, book("a", 3)), (B, 500, None), (C, 200, workbook([["x"]], damaged=True)[:40])]
    nothing = {"files": 0, "prices": 0, "uf": 0, "arrecadacao_por_cnae": 0, "arrecadacao_por_setor": 0, "integrated": 0}
    assert project.run(sources(first, [])) == 1
    assert added(project, 1) == nothing | {"files": 2, "prices": 3}
    assert {(r.store, r.source.rsplit("/", 1)[-1]) for r in project.failures(1).collect()} == {
        ("files", B), ("prices", C), ("bulletin", "20240306-sig-att.xls"), ("bulletin", "20240406-sig-att.xls")}

    later = sources([*first, (B, 200, book("b", 2))], [("20240306", 200, FIRST)])
    with monkeypatch.context() as stopped:
        stopped.setattr(Project, "_close", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            project.run(later)
    assert project.run(later) == 2
    assert added(project, 2) == nothing | {"files": 1, "prices": 2, "uf": 2}
    assert sorted(r.id for r in project.prices.read().collect()) == [1, 2, 3, 4, 5]
    assert {r.store for r in project.failures(2).collect()} == {"prices", "bulletin"}
    assert project.run(later) == 3 and added(project, 3) == nothing
