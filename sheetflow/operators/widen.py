"""From sheet rows to one wide DataFrame whose columns depend on the headers seen.

Headers are metadata: rows keep their sheet's header, and an Arrow UDF normalises it (folded or
slugged, empty names filled, repeats suffixed) once per distinct layout of a batch, without a join.
Only the distinct column names, which define the output schema, reach the driver.  One JVM expression then puts a row's cells in
the order of those names, and each wide column takes its place from it.  A search in every column's own expression would make
the generated code too large for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.functions.names import fold_name, slug_name, unique_names
from sheetflow.operators.cleaning import q

RULES: dict[str, Callable[[str], str]] = {"fold": fold_name, "slug": slug_name}


def _normalizer(rule: Callable[[str], str]):
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def normalize(headers: pd.Series) -> pd.Series:
        known: dict[tuple, list[str]] = {}

        def names(header):
            if header is None:
                return None
            layout = tuple(header)
            if layout not in known:
                known[layout] = unique_names([rule(x or "") for x in layout])
            return known[layout]
        return headers.map(names)
    return normalize


def normalize_headers(rows: DataFrame, rule: str = "fold") -> DataFrame:
    """Adds ``columns``: each row's header with ``rule`` applied, computed once per layout and batch."""
    return rows.withColumn("columns", _normalizer(RULES[rule])("header"))


def column_order(rows: DataFrame, keys=("path", "sheet_index")) -> list[tuple[str, str]]:
    """Distinct normalised names in first-seen order over ``keys`` then position.

    Returns ``(name, first key[0])`` pairs, e.g. the path that introduced each column.
    """
    sheets = rows.select(*keys, "columns").dropDuplicates(list(keys))
    first = (sheets.select(*keys, F.posexplode("columns").alias("pos", "name"))
             .groupBy("name").agg(F.min(F.struct(*keys, "pos")).alias("first")))
    found = first.collect()
    found.sort(key=lambda r: tuple(r["first"]))
    return [(r["name"], r["first"][0]) for r in found]


def widen(rows: DataFrame, names: list[str], keep: list) -> DataFrame:
    """``keep`` columns plus one text column per name, null where a sheet lacks it."""
    if not names:
        return rows.select(*keep)
    at = lambda name: F.array_position(F.col("columns"), name).cast("int") - 1
    cells = F.transform(F.array(*[F.lit(n) for n in names]), lambda name: F.get(F.col("cells"), at(name)))
    ordered = rows.select(*keep, cells.alias("_cells"))
    return ordered.select(*[F.col(q(c)) for c in ordered.columns[:-1]], *[F.get("_cells", F.lit(i)).alias(n) for i, n in enumerate(names)])


def header_pairs(rows: DataFrame, rule: str, name: str) -> DataFrame:
    """Distinct ``(raw, <name>)`` pairs of the headers in ``rows`` under ``rule`` (``fold`` or ``slug``)."""
    layouts = normalize_headers(rows.select("header").where(F.col("header").isNotNull()).distinct(), rule)
    return (layouts.select(F.explode(F.arrays_zip("header", "columns")).alias("p"))
            .select(F.col("p.header").alias("raw"), F.col("p.columns").alias(name)).distinct())
