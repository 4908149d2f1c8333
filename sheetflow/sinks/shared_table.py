"""A table that several loads may fill at the same time.

A load writes its rows to a folder of its own and then publishes them with an entry in the table's log.
Entries are numbered without gaps, and a number can be taken only once: the entry is written aside and
then moved to its name, which fails if the name exists.  A load that comes second takes the next number.
Each file belongs to the first entry that has it, so files that two loads brought are stored by one of
them only.  An entry that replaces files takes them over, so a reader sees a file's old rows or its new
ones.  An entry also fixes its range of ids, right after that of the entry before.

A load that is stopped has no entry, and nothing of it can be seen.  The table's folder has to be on a
local disk or on a file system whose moves are atomic, such as HDFS.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetflow.operators.cleaning import q

_FILES = "load string, path string, digest string"


class SharedTable:
    """Rows of files (``_path``) with an ``id``, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._local = self._files.getScheme() == "file"

    def entries(self) -> list[dict]:
        """Published loads in order: ``load, first_id, rows, replaces``."""
        found = []
        while self._files.exists(name := self._path(self._entry(len(found)))):
            stream = self._files.open(name)
            try:
                found.append(json.loads(bytes(stream.readAllBytes())))
            finally:
                stream.close()
        return found

    def _entry(self, number: int) -> str:
        return f"{self.root}/log/{number:010d}.json"

    def _take(self, number: int, entry: dict) -> bool:
        """Publishes ``entry`` under ``number``, unless another load was first."""
        aside = f"{self.root}/log/_{uuid.uuid4().hex}"
        out = self._files.create(self._path(aside))
        out.write(bytearray(json.dumps(entry).encode()))
        out.close()
        if self._local:
            local = lambda path: self._path(path).toUri().getPath()
            try:
                os.link(local(aside), local(self._entry(number)))
                return True
            except FileExistsError:
                return False
            finally:
                os.unlink(local(aside))
        context = self.spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path(self.root).toUri())
        options = self.spark.sparkContext._gateway.new_array(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(self._path(aside), self._path(self._entry(number)), options)
            return True
        except Exception:
            if not self._files.exists(self._path(self._entry(number))):
                raise
            self._files.delete(self._path(aside), False)
            return False

    def paths(self) -> DataFrame:
        """``_path, load, first_id, digest`` of every published file, from the load that its rows belong to."""
        entries = self.entries()
        rank = lambda k, entry: k + 1 if entry["replaces"] else -k
        numbered = self.spark.createDataFrame([(e["load"], rank(k, e), e["first_id"]) for k, e in enumerate(entries)],
                                              "load string, rank int, first_id bigint")
        files = self.spark.read.schema(_FILES).parquet(f"{self.root}/files") if entries else self.spark.createDataFrame([], _FILES)
        return (files.join(F.broadcast(numbered), "load").groupBy(F.col("path").alias("_path"))
                .agg(F.max_by(F.struct("load", "first_id", "digest"), "rank").alias("own")).select("_path", "own.*"))

    def append(self, rows: DataFrame, order: list[str], files: DataFrame, replace: bool = False) -> int:
        """Stores and publishes ``rows``; ids rise in the order of ``_path`` and ``order``.  Returns the number of rows.

        ``files`` (``path, digest``) lists all files of the load, also those without rows.  With ``replace``,
        their earlier rows are no longer shown.
        ``order`` is a part of the file, whose rows are numbered apart from those of others, and a row number.
        """
        load = uuid.uuid4().hex
        part, row = order
        before = Window.orderBy("_path", part).rowsBetween(Window.unboundedPreceding, -1)
        sizes = (rows.groupBy("_path", part).agg(F.count("*").alias("_size"))
                 .withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))).checkpoint())
        count = sizes.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
        files.select("path", "digest").distinct().write.parquet(f"{self.root}/files/load={load}")
        if self.spark.read.parquet(f"{self.root}/files/load={load}").isEmpty():
            return 0
        place = F.row_number().over(Window.partitionBy("_path", part).orderBy(row))
        data = [F.col(q(c)) for c in rows.columns if c not in ("id", part)]
        (rows.join(sizes, ["_path", part]).select((F.col("_before") + place - 1).alias("id"), *data)
         .write.parquet(f"{self.root}/rows/load={load}"))
        while True:
            entries = self.entries()
            first = entries[-1]["first_id"] + entries[-1]["rows"] if entries else 1
            if self._take(len(entries), {"load": load, "first_id": first, "rows": count, "replaces": replace}):
                return count

    def read(self) -> DataFrame:
        """All published rows with their ids; columns that a load lacks are null."""
        if not self.entries():
            return self.spark.createDataFrame([], "id bigint, _path string")
        rows = self.spark.read.option("mergeSchema", "true").parquet(f"{self.root}/rows")
        names = [c for c in rows.columns if c not in ("id", "load")]
        return (rows.join(self.paths(), ["_path", "load"])
                .select((F.col("first_id") + F.col("id")).alias("id"), *[F.col(q(c)) for c in names]))
