"""Joins in which null keys are equal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_with_nulls(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``left`` joined to ``right`` on ``keys``, where two nulls match; the keys of ``left`` are kept."""
    renamed = {key: f"_right_{key}" for key in keys}
    right = right.withColumnsRenamed(renamed)
    same = reduce(lambda a, b: a & b, (F.col(key).eqNullSafe(F.col(other)) for key, other in renamed.items()))
    joined = left.join(right, same, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*renamed.values())
