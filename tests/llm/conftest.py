"""Small tables for the text operators; their texts are made up for the tests."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import DataFrame

from sheetflow.session import ship_package, work_root

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def stored(spark):
    """Stores rows as a Parquet table and reads it back."""
    ship_package(spark)

    def store(rows: list[tuple], schema: str = DOCUMENTS, files: int = 2) -> DataFrame:
        path = f"{work_root(spark)}/made-{uuid.uuid4().hex}"
        spark.createDataFrame(rows, schema).repartition(files).write.parquet(path)
        return spark.read.schema(schema).parquet(path)
    return store


@pytest.fixture(scope="session")
def prose():
    """``prose(seed, n)``: ``n`` made-up words, the same for the same seed."""
    import random

    def words(seed: int, n: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(["ka", "ro", "mi", "ten", "su", "la"], k=draw.randint(1, 4))) for _ in range(n))
    return words


@pytest.fixture(scope="session")
def odd_documents(stored, prose):
    """Nulls in every column, empty, white and long texts, ties, repeated rows and repeated ids."""
    long = prose(1, 30_000)
    near = prose(2, 200)
    line = prose(3, 40)
    rows = [(1, near, "en", "a"), (2, near, "en", "a"), (2, near, "en", "a"), (3, near.replace("ka", "KA", 1), None, "b"),
            (None, near, "en", None), (4, None, None, None), (5, "", "en", "b"), (6, " \n\t ", "en", "b"),
            (7, long, "en", "c"), (8, long[5000:] + " end", "de", "c"), (9, line + "\n" + prose(4, 60), "de", "a"),
            (9, prose(5, 60) + "\n" + line, "de", "a"), (10, "aaaa" * 100, "en", "a"), (11, "é😀 ñ" * 50, "fr", "b"),
            (12, "one two", "en", "a"), (13, "one two", "en", "a")]
    return stored([(*r, len(r[1] or "")) for r in rows])


@pytest.fixture(scope="session")
def no_documents(stored):
    return stored([], files=1)
