"""Per-application reuse of stored job outputs.

A data team loads the price and bulletin tables once and runs its reports
against the stored tables.  ``stored`` remembers, per Spark application and
input folder, where a job wrote its output, so later reports in the same
application read that output instead of running the load again.  A table that was
written since makes the load run again.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from typing import TypeVar, cast

from pyspark.sql import SparkSession

T = TypeVar("T")
_STORE: dict[tuple, object] = {}
_LOCK = threading.RLock()


def _tables(spark: SparkSession, folder: str) -> tuple:
    """Name, size and time of every table in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(path)))


def stored(spark: SparkSession, key: tuple, build: Callable[[], T]) -> T:
    """``build()`` once per application and key, which ends with a folder of tables; later calls return its result."""
    full = (spark.sparkContext.applicationId, *key, _tables(spark, key[-1]))
    with _LOCK:
        if full not in _STORE:
            _STORE[full] = build()
        return cast(T, _STORE[full])
