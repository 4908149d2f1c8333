"""Landing downloaded files as a Parquet table partitioned by year folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("year", T.StringType()),
])


def land_files(files: DataFrame, root: str) -> None:
    """Appends ``(path, file_name, url, content)`` under ``root``, partitioned by ``year``.

    ``path`` is ``<year>/<file_name>``.  Appending never touches files already held.
    """
    (files.select(F.concat_ws("/", "year", "file_name").alias("path"), "file_name", "url",
                  "content", "year")
     .write.mode("append").partitionBy("year").parquet(root))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed-file table; empty (with its schema) when nothing was landed yet."""
    try:
        return spark.read.schema(LANDED_SCHEMA).parquet(root)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LANDED_SCHEMA)
        raise
