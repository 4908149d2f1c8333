"""Reports over the raw fetch tables equal their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from sheetflow.plans import links
from tests.helpers import assert_same_rows, duckdb_frame

CASES = [
    ("url_basename", links.url_basename, links.URL_BASENAME_SQL, ["http_responses"]),
    ("fetch_health_by_host", links.fetch_health_by_host, links.FETCH_HEALTH_BY_HOST_SQL,
     ["http_responses"]),
    ("landed_integrity_check", links.landed_integrity_check, links.LANDED_INTEGRITY_CHECK_SQL,
     ["landed_files", "http_responses"]),
    ("poll_savings", links.poll_savings, links.POLL_SAVINGS_SQL, ["http_responses"]),
]


@pytest.mark.parametrize("name,query,sql,tables", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_report_matches_sql(request, spark, folder, name, query, sql, tables):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables_dir), duckdb_frame(sql, tables_dir, tables))
