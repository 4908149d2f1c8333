"""Comparing Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql.types import DateType


def duckdb_frame(sql: str, tables_dir: str, names: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    for name in names:
        path = os.path.join(tables_dir, f"{name}.parquet").replace("'", "''")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # 12 significant digits: sums taken in another order differ only beyond that.
        return float(f"{v:.12g}")
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        return _norm(v.item())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None
                         for v in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    columns = spark_df.columns
    expected = expected.copy()
    for field in spark_df.schema.fields:
        # pandas carries SQL DATE values as midnight timestamps; compare them as dates.
        if isinstance(field.dataType, DateType) and field.name in expected:
            expected[field.name] = pd.to_datetime(expected[field.name]).dt.date.astype(object)
            expected[field.name] = expected[field.name].where(expected[field.name].notna(), None)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"row {g} != expected {w}"


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
