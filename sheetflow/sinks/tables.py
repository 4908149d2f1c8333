"""Stored tables: append by name, additive schema evolution, create-or-fail.

A :class:`TableSpace` is one catalog database whose files live in a folder under
the shared work root.  Writes go through Spark's file committers (a task retry
never leaves partial files visible) and tables become visible in the catalog
only after their data is written.  Identifiers are always backtick-quoted, so
column names with punctuation (``unnamed:_12``, ``produto.1``) are accepted.

The same operations are offered for an external database over JDBC.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.operators.cleaning import q
from sheetflow.session import new_run_dir

_CATALOG_NAME = re.compile(r"^[A-Za-z0-9_]+$")


#: The external table that notes which loads are stored.
LOADS = "sheetflow_loads"


class TableExistsError(RuntimeError):
    """The target table of a create already exists."""


class TableSpace:
    """A catalog database of Parquet tables located in the shared work folder."""

    def __init__(self, spark: SparkSession, database: str | None = None, location: str | None = None):
        self.spark = spark
        self.database = database or f"sheetflow_{uuid.uuid4().hex[:12]}"
        location = location or new_run_dir(spark, "tables")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {q(self.database)} LOCATION '{location}'")

    def name(self, table: str) -> str:
        if not _CATALOG_NAME.match(table):
            raise ValueError(f"{table!r} is not a valid catalog table name; slug it first")
        return f"{q(self.database)}.{q(table)}"

    def exists(self, table: str) -> bool:
        return _CATALOG_NAME.match(table) is not None and self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def schema(self, table: str) -> T.StructType:
        return self.read(table).schema

    def create_empty(self, table: str, schema: T.StructType) -> None:
        """Creates ``table`` with ``schema`` and no rows, if it does not exist."""
        cols = ", ".join(f"{q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet")

    def create_table_as(self, df: DataFrame, table: str) -> DataFrame:
        """Creates and fills ``table`` in one step; fails, writing nothing, if it exists.

        The catalog entry appears only after all data files are committed, so no
        reader sees a partly written table.
        """
        if self.exists(table):
            raise TableExistsError(f"table {table!r} already exists")
        df.write.mode("errorifexists").format("parquet").saveAsTable(self.name(table))
        return self.read(table)

    def add_columns(self, table: str, fields: list[T.StructField]) -> None:
        """``ALTER TABLE ADD COLUMNS`` in the given order; old rows read null."""
        if not fields:
            return
        cols = ", ".join(f"{q(f.name)} {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({cols})")

    def evolve_schema(self, table: str, schema: T.StructType, skip=("id",),
                      as_text: bool = False) -> list[str]:
        """Adds every column of ``schema`` the table lacks (except ``skip``), in schema order.

        Nothing is dropped, renamed or retyped.  Returns the added names.
        """
        have = set(self.schema(table).fieldNames())
        new = [T.StructField(f.name, T.StringType() if as_text else f.dataType)
               for f in schema.fields if f.name not in have and f.name not in skip]
        self.add_columns(table, new)
        return [f.name for f in new]

    def append(self, df: DataFrame, table: str) -> None:
        """Appends by column name, creating the table from ``df`` on first use.

        Columns the table lacks raise; table columns missing from ``df`` are null.
        """
        if not self.exists(table):
            df.write.mode("append").format("parquet").saveAsTable(self.name(table))
            return
        target = self.schema(table)
        extra = set(df.columns) - set(target.fieldNames())
        if extra:
            raise ValueError(f"columns {sorted(extra)} are not in table {table!r}; evolve it first")
        present = set(df.columns)
        aligned = df.select(*[
            (F.col(q(f.name)).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
            .alias(f.name) for f in target.fields])
        aligned.write.insertInto(self.name(table))

    def max_value(self, table: str, column: str) -> int | None:
        if not self.exists(table):
            return None
        return self.read(table).agg(F.max(q(column))).first()[0]


class JdbcTables:
    """The same append and evolution operations against an external database over JDBC.

    Spark's JDBC writer commits per partition, so a failed ``append`` can leave part
    of its rows.  ``append_loads`` stores each load whole or not at all, and only once.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def _execute(self, *statements: str) -> None:
        self._transaction([(sql, ()) for sql in statements])

    def _transaction(self, statements: list[tuple[str, tuple[str, ...]]]) -> None:
        """Runs statements with their text parameters; all take effect, or none does."""
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            for sql, values in statements:
                statement = conn.prepareStatement(sql)
                for i, value in enumerate(values, start=1):
                    statement.setString(i, value)
                statement.execute()
                statement.close()
            conn.commit()
        finally:
            conn.rollback()
            conn.close()

    def column_type(self, dtype: T.DataType) -> str:
        """The column type Spark's JDBC dialect for this database uses for ``dtype``.

        Spark binds values (and nulls) with the same mapping when it appends, so
        columns added here accept its inserts.
        """
        jvm = self.spark.sparkContext._jvm
        jdbc = jvm.org.apache.spark.sql.jdbc
        spark_type = jvm.org.apache.spark.sql.types.DataType.fromJson(dtype.json())
        found = jdbc.JdbcDialects.get(self.url).getJDBCType(spark_type)
        if found.isDefined():
            return found.get().databaseTypeDefinition()
        common = jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils.getCommonJDBCType(spark_type)
        if common.isDefined():
            return common.get().databaseTypeDefinition()
        raise TypeError(f"no JDBC column type for {dtype.simpleString()}")

    def read(self, table: str, column: str | None = None, points: list[float] | None = None) -> DataFrame:
        """The table, over one connection or over one for each range of a number ``column`` between ``points``."""
        read = self.spark.read.option("preferTimestampNTZ", "true")
        if not column or not points:
            return read.jdbc(self.url, _dq(table), properties=self.properties)
        name, cuts = _dq(column), sorted({int(p) for p in points})
        ranges = [f"{name} > {lo} AND {name} <= {hi}" for lo, hi in zip(cuts, cuts[1:])]
        return read.jdbc(self.url, _dq(table), properties=self.properties,
                         predicates=[f"{name} IS NULL OR {name} <= {cuts[0]}", *ranges, f"{name} > {cuts[-1]}"])

    def exists(self, table: str) -> bool:
        try:
            self.read(table).schema
            return True
        except Exception as exc:
            if "does not exist" in str(exc) or "not found" in str(exc).lower():
                return False
            raise

    def evolve_schema(self, table: str, schema: T.StructType, skip=("id",)) -> list[str]:
        have = set(self.read(table).schema.fieldNames()) if self.exists(table) else set()
        added = []
        for f in schema.fields:
            if f.name in have or f.name in skip:
                continue
            self._execute(f"ALTER TABLE {_dq(table)} ADD COLUMN {_dq(f.name)} {self.column_type(f.dataType)}")
            added.append(f.name)
        return added

    def create_if_absent(self, table: str, schema: T.StructType) -> None:
        if self.exists(table):
            return
        cols = ", ".join(f"{_dq(f.name)} {self.column_type(f.dataType)}" for f in schema.fields)
        self._execute(f"CREATE TABLE {_dq(table)} ({cols})")

    def append(self, df: DataFrame, table: str, batchsize: int = 10_000) -> None:
        props = dict(self.properties, batchsize=str(batchsize))
        df.write.mode("append").jdbc(self.url, _dq(table), properties=props)


    def append_loads(self, df: DataFrame, table: str, load: str) -> list[str]:
        """Appends ``df`` by column name, one load for each value of its text column ``load``, in that order.

        All rows go to a staging table first, in parallel.  One transaction for each load then moves its
        rows and notes it in the table ``LOADS``, so a load that is killed leaves nothing behind and one
        that is run again appends nothing.  The first load creates the table with the columns of ``df``.
        Later on, columns that the table lacks are dropped, and those that ``df`` lacks are null.
        Returns the loads appended now.
        """
        if not self.exists(LOADS):
            names = f"{_dq('table_name')} VARCHAR(200) NOT NULL, {_dq('load_key')} VARCHAR(200) NOT NULL"
            self._execute(f"CREATE TABLE {_dq(LOADS)} ({names}, PRIMARY KEY ({_dq('table_name')}, {_dq('load_key')}))")
        done = [r[0] for r in self.read(LOADS).where(F.col("table_name") == table).select("load_key").collect()]
        fresh = df.where(F.col(q(load)).isNotNull() & ~F.col(q(load)).isin(done))
        loads = sorted(r[0] for r in fresh.select(q(load)).distinct().collect())
        if not loads:
            return []
        self.create_if_absent(table, df.drop(load).schema)
        held = set(self.read(table).columns)
        columns = [c for c in df.columns if c != load and c in held]
        staging = f"staging_{uuid.uuid4().hex}"
        names = ", ".join(map(_dq, columns))
        try:
            (fresh.select(F.col(q(load)).alias("_load"), *[q(c) for c in columns]).write
             .option("createTableColumnTypes", "_load VARCHAR(200)").jdbc(self.url, _dq(staging), properties=self.properties))
            for key in loads:
                self._transaction([
                    (f"INSERT INTO {_dq(LOADS)} VALUES (?, ?)", (table, key)),
                    (f"INSERT INTO {_dq(table)} ({names}) SELECT {names} FROM {_dq(staging)} WHERE {_dq('_load')} = ?", (key,))])
        finally:
            if self.exists(staging):
                self._execute(f"DROP TABLE {_dq(staging)}")
        return loads


def _dq(name: str) -> str:
    if len(name.encode("utf-8")) > 63:
        raise ValueError(f"identifier {name!r} is too long for a JDBC database")
    return '"' + name.replace('"', '""') + '"'

