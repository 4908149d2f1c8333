"""Integrating the state, price, CNAE and sector tables into one prefixed product.

The four tables share no key, so the integration is their Cartesian product
with every column renamed ``<table>_<column>``.  Its size is the product of the
four row counts, computed exactly (as a decimal) before anything runs; above
``max_rows`` the integration is refused and nothing is written.  When it runs,
the product is planned largest side first, so the small sides are broadcast and
the largest is streamed, and the table is created in one step (fails if it exists).
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators.cleaning import prefix_columns
from sheetflow.plans import bulletin as B
from sheetflow.plans.prices import PRICE_TABLE, loaded_prices
from sheetflow.sinks.tables import TableSpace

MAX_ROWS = 1_000_000_000
TARGET = "dados_integrados"
# Broadcast sides of a product only up to this many rows each.
MAX_BROADCAST_ROWS = 1_000_000


class ProductTooLarge(RuntimeError):
    """The product of the inputs exceeds the row limit."""


def cross_join_all(frames: list[tuple[str, DataFrame]], counts: dict[str, int]) -> DataFrame:
    """Prefixed product of ``frames`` in input column order; the largest side is streamed."""
    prefixed = [(name, prefix_columns(df, name)) for name, df in frames]
    order = sorted(prefixed, key=lambda p: -counts[p[0]])
    big = order[0][1]
    rest = [F.broadcast(df) if counts[name] <= MAX_BROADCAST_ROWS else df for name, df in order[1:]]
    product = reduce(lambda a, b: a.crossJoin(b), rest, big)
    return product.select(*[F.col(f"`{c}`") for _, df in prefixed for c in df.columns])


def integration_inputs(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame]]:
    load = B.loaded_bulletin(spark, tables_dir)
    prices = loaded_prices(spark, tables_dir)
    return [("uf", load.space.read(B.table_name(B.UF_SHEET))),
            (PRICE_TABLE, prices.space.read(prices.table)),
            (B.table_name(B.CNAE_SHEET), load.space.read(B.table_name(B.CNAE_SHEET))),
            (B.table_name(B.SETOR_SHEET), load.space.read(B.table_name(B.SETOR_SHEET)))]


def integrate(spark: SparkSession, frames: list[tuple[str, DataFrame]], space: TableSpace,
              target: str = TARGET, max_rows: int | None = MAX_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """Counts the inputs, refuses above ``max_rows``, else creates ``target``.

    Returns the size report and the created table (``None`` when refused).
    """
    counts = {name: df.count() for name, df in frames}
    product = reduce(lambda a, b: a * b, counts.values(), 1)
    refused = max_rows is not None and product > max_rows
    rows = [(name, Decimal(n), None) for name, n in counts.items()] + [("product", Decimal(product), refused)]
    report = spark.createDataFrame(rows, "table_name string, rows decimal(38,0), refused boolean")
    if refused:
        return report, None
    return report, space.create_table_as(cross_join_all(frames, counts), target)


def integrate_tables_guarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the four inputs and of their product, and whether the integration was refused."""
    report, _ = integrate(spark, integration_inputs(spark, tables_dir), TableSpace(spark))
    return report


def integrate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integrated table, or, when the guard refuses it, its empty prefixed schema."""
    frames = integration_inputs(spark, tables_dir)
    _, table = integrate(spark, frames, TableSpace(spark))
    if table is not None:
        return table
    prefixed = [prefix_columns(df, name).limit(0) for name, df in frames]
    return reduce(lambda a, b: a.crossJoin(b), prefixed)
