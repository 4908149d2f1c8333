"""Cleaning operators over DataFrames: names, missing values, dates, numbers, schemas.

Each returns a new DataFrame built from one ``select`` (a single projection,
inside whole-stage codegen).  Column names are computed on the driver from the
schema only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.functions import columns as C

# Cell texts that the bulletin cleaning treats as missing (whole cell, case-sensitive).
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL")
# Name keywords of price columns that become numbers.
NUMERIC_KEYWORDS = ("valor", "preco")
# Name keywords of price columns that become timestamps (unless numeric).
TIMESTAMP_KEYWORDS = ("data",)


def q(name: str) -> str:
    """Backtick-quoted column reference, safe for dots, colons and spaces."""
    return "`" + name.replace("`", "``") + "`"


def rename_all(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select(*[F.col(q(old)).alias(new) for old, new in zip(df.columns, names)])


def null_sentinels(df: DataFrame, columns: list[str] | None = None,
                   tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Text cells equal to a token (whole cell, case-sensitive, untrimmed) become null."""
    targets = set(columns if columns is not None else
                  [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
    return df.select(*[
        F.when(~F.col(q(c)).isin(list(tokens)), F.col(q(c))).alias(c) if c in targets else F.col(q(c))
        for c in df.columns])


def price_column_type(name: str) -> str:
    """``double`` for names with a numeric keyword, ``timestamp_ntz`` for ``data``, else ``string``."""
    if any(k in name for k in NUMERIC_KEYWORDS):
        return "double"
    if any(k in name for k in TIMESTAMP_KEYWORDS):
        return "timestamp_ntz"
    return "string"


def coerce_numeric(df: DataFrame, contains=NUMERIC_KEYWORDS) -> DataFrame:
    """Columns whose name contains a keyword become double; non-numbers become null."""
    return df.select(*[C.number_or_null(F.col(q(c))).alias(c) if any(k in c for k in contains)
                       else F.col(q(c)) for c in df.columns])


def coerce_timestamps(df: DataFrame, contains=TIMESTAMP_KEYWORDS,
                      unless=NUMERIC_KEYWORDS) -> DataFrame:
    """Other columns whose name contains ``data`` become timestamps; non-dates become null."""
    def target(c: str) -> bool:
        return any(k in c for k in contains) and not any(k in c for k in unless)
    return df.select(*[C.timestamp_or_null(F.col(q(c))).alias(c) if target(c) else F.col(q(c))
                       for c in df.columns])


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Renames each column to ``<prefix>_<column>``; types are kept."""
    return rename_all(df, [f"{prefix}_{c}" for c in df.columns])


def project(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Exactly ``columns`` (name, type), null where ``df`` lacks one."""
    have = set(df.columns)
    return df.select(*[(F.col(q(n)).cast(t) if n in have else F.lit(None).cast(t)).alias(n)
                       for n, t in columns])
