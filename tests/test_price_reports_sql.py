"""Price reports equal their reference SQL over the same loaded price table.

The price table is decoded from workbooks by Spark; it is written once to a
scratch folder and read by DuckDB as view ``load_prices``.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from sheetflow.plans import prices, price_reports as R
from tests.helpers import assert_same_rows

CASES = [
    ("weekly_state_product_price", R.weekly_state_product_price, R.WEEKLY_STATE_PRODUCT_PRICE_SQL),
    ("price_change_week_over_week", R.price_change_week_over_week, R.PRICE_CHANGE_WEEK_OVER_WEEK_SQL),
    ("latest_price_per_municipality", R.latest_price_per_municipality,
     R.LATEST_PRICE_PER_MUNICIPALITY_SQL),
    ("cheapest_municipalities", R.cheapest_municipalities, R.CHEAPEST_MUNICIPALITIES_SQL),
    ("price_band_violations", R.price_band_violations, R.PRICE_BAND_VIOLATIONS_SQL),
    ("duplicate_price_observations", R.duplicate_price_observations, R.DUPLICATE_PRICE_OBSERVATIONS_SQL),
    ("price_outliers", R.price_outliers, R.PRICE_OUTLIERS_SQL),
    ("reconcile_price_levels", R.reconcile_price_levels, R.RECONCILE_PRICE_LEVELS_SQL),
]

_EXPORTED: dict[str, duckdb.DuckDBPyConnection] = {}


def price_view(spark, tables_dir: str) -> duckdb.DuckDBPyConnection:
    if tables_dir not in _EXPORTED:
        out = os.path.join(tempfile.mkdtemp(prefix="prices-"), "load_prices")
        prices.load_prices(spark, tables_dir).write.parquet(out)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW load_prices AS SELECT * FROM read_parquet('{out}/*.parquet')")
        _EXPORTED[tables_dir] = con
    return _EXPORTED[tables_dir]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_report_matches_sql(request, spark, folder, name, query, sql):
    tables_dir = request.getfixturevalue(folder)
    expected = price_view(spark, tables_dir).execute(sql).df()
    assert_same_rows(query(spark, tables_dir), expected)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quantiles_within_one_percent_of_rank(request, spark, folder):
    tables_dir = request.getfixturevalue(folder)
    con = price_view(spark, tables_dir)
    groups = con.execute("""
        SELECT produto, CAST(year(data_inicial) AS INTEGER) AS year,
               list(preco_medio_revenda ORDER BY preco_medio_revenda) AS prices
        FROM load_prices
        WHERE _sheet = 'MUNICIPIOS' AND preco_medio_revenda IS NOT NULL AND data_inicial IS NOT NULL
        GROUP BY ALL""").fetchall()
    exact = {(p, y): v for p, y, v in groups}
    got = R.approx_price_quantiles(spark, tables_dir).collect()
    assert len(got) == len(exact)
    for row in got:
        values = exact[(row["produto"], row["year"])]
        n = len(values)
        assert row["n"] == n
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not a price of its group"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
