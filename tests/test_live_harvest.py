"""A harvest through plain functions; pages, files and failures are made up for the tests."""

from __future__ import annotations

import hashlib

from sheetflow.plans import live_harvest
from sheetflow.session import new_run_dir
from sheetflow.sinks.files import read_landed
from sheetflow.sources.web import http_get

NAME = "resumo_semanal_lpc_2022-01-0{}.xlsx"


def web():
    """Answers from a dictionary; some urls raise."""
    one, two, three, four = (NAME.format(k) for k in (1, 2, 3, 4))
    page = lambda *hrefs: "".join(f'<a href="{h}">x</a>' for h in hrefs).encode()
    answers = {
        "http://a.example/p1": (200, page(f"2022/{one}", f"http://b.example/2022/{one}", f"2022/{two}", "other.pdf")),
        "http://a.example/p2": (200, page(f"/2022/{three}", f"2022/{four}")),
        "http://a.example/p3": (503, None),
        f"http://a.example/2022/{one}": (404, None), f"http://b.example/2022/{one}": (200, b"one"),
        f"http://a.example/2022/{four}": (200, b"four")}

    def fetch(url, headers):
        if not headers["User-Agent"] or headers["X-Own"] != "1":
            raise ValueError("headers are missing")
        if url.endswith(("p4", two)):
            raise TimeoutError("too slow")
        return answers.get(url, (404, None))
    return fetch


def test_failures_stop_nothing_and_a_second_run_lands_nothing_new(spark):
    pages = spark.createDataFrame([(k, f"http://a.example/p{k}") for k in (1, 2, 3, 4)] + [(5, None)], "page_id long, url string")
    held = spark.createDataFrame([("2022", NAME.format(4))], "year string, file_name string")
    root = new_run_dir(spark, "live")
    run = live_harvest.harvest(spark, pages, held, web(), root, {"X-Own": "1"})
    md5 = lambda content: hashlib.md5(content).hexdigest()
    assert sorted(map(tuple, run.files.collect())) == [
        ("2022", NAME.format(1), "landed", f"http://b.example/2022/{NAME.format(1)}", 3, md5(b"one")),
        ("2022", NAME.format(2), "failed", f"http://a.example/2022/{NAME.format(2)}", None, None),
        ("2022", NAME.format(3), "failed", f"http://a.example/2022/{NAME.format(3)}", None, None)]
    assert {(r.kind, r.url.rsplit("/", 1)[1], r.reason) for r in run.failures.collect()} == {
        ("page", "p3", "status 503"), ("page", "p4", "TimeoutError: too slow"), ("file", NAME.format(1), "status 404"),
        ("file", NAME.format(2), "TimeoutError: too slow"), ("file", NAME.format(3), "status 404")}
    assert [(r.path, bytes(r.content)) for r in read_landed(spark, root).collect()] == [(f"2022/{NAME.format(1)}", b"one")]
    again = live_harvest.harvest(spark, pages, held, web(), root, {"X-Own": "1"})
    assert {r.outcome for r in again.files.collect()} == {"failed"}
    assert read_landed(spark, root).count() == 1


def test_plain_requests_read_bodies():
    assert http_get("data:text/plain,some%20text", {"User-Agent": "x"})[1] == b"some text"
