"""Reports whose values are estimates: checked against exact or baseline figures."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from sheetflow.plans import links, price_reports


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_urls_within_five_percent(request, spark, folder):
    tables_dir = request.getfixturevalue(folder)
    path = os.path.join(tables_dir, "http_responses.parquet")
    exact = {(h, m): (a, u) for h, m, a, u in duckdb.sql(f"""
        SELECT lower(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1), '')),
               CAST(date_trunc('month', requested_at) AS DATE), count(*), count(DISTINCT url)
        FROM read_parquet('{path}') GROUP BY 1, 2""").fetchall()}
    got = links.approx_distinct_urls(spark, tables_dir).collect()
    assert len(got) == len(exact)
    for row in got:
        attempts, urls = exact[(row["host"], row["month"])]
        assert row["attempts"] == attempts
        assert abs(row["urls"] - urls) <= 0.05 * urls


def test_forecast_beats_last_value(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    weekly = price_reports.weekly_state_product_price(spark, tables_dir).toPandas()
    got = price_reports.forecast_weekly_price(spark, tables_dir).toPandas()
    assert len(got) > 0
    errors, naive_errors, pairs = [], [], 0
    for (estado, produto), hist in weekly.sort_values("data_inicial").groupby(["estado", "produto"]):
        train, held = hist.iloc[:-8], hist.iloc[-8:]
        rows = got[(got.estado == estado) & (got.produto == produto)].sort_values("data_inicial")
        if len(train) < 20:
            assert rows.empty
            continue
        pairs += 1
        assert list(rows.data_inicial) == list(held.data_inicial)
        assert np.allclose(rows.actual.to_numpy(), held.avg_price.to_numpy())
        actual = held.avg_price.to_numpy()
        errors.extend(np.abs(rows.forecast.to_numpy() - actual) / np.abs(actual))
        naive_errors.extend(np.abs(train.avg_price.iloc[-1] - actual) / np.abs(actual))
    assert len(got) == 8 * pairs
    assert np.mean(errors) <= np.mean(naive_errors)
