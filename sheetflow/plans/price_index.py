"""Price changes measured on the same municipalities in both weeks.

The survey's sample changes from week to week, so a change of the mean price can come from the sample
alone.  This index compares each week only with municipalities that the week before has, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetflow.plans.price_history import curate_prices

START = 100.0

#: The same index in DuckDB SQL over ``prices`` (``produto, data_inicial, estado, municipio, price``).
MATCHED_INDEX_SQL = """
WITH RECURSIVE weeks AS (
  SELECT produto, data_inicial, lag(data_inicial) OVER (PARTITION BY produto ORDER BY data_inicial) AS prev_week,
         row_number() OVER (PARTITION BY produto ORDER BY data_inicial) AS n
  FROM (SELECT DISTINCT produto, data_inicial FROM prices)),
ratios AS (
  SELECT w.produto, w.data_inicial, w.prev_week, w.n, count(b.price) AS matched, exp(avg(ln(a.price / b.price))) AS ratio
  FROM weeks w JOIN prices a USING (produto, data_inicial)
  LEFT JOIN prices b ON b.produto = w.produto AND b.data_inicial = w.prev_week AND b.estado = a.estado AND b.municipio = a.municipio
  GROUP BY ALL),
linked AS (
  SELECT *, 100.0::DOUBLE AS price_index FROM ratios WHERE n = 1
  UNION ALL
  SELECT r.*, CASE WHEN r.ratio IS NULL THEN 100.0 ELSE l.price_index * r.ratio END
  FROM ratios r JOIN linked l ON r.produto = l.produto AND r.n = l.n + 1)
SELECT produto, data_inicial, prev_week, matched, ratio, price_index FROM linked
"""


def matched_index(prices: DataFrame) -> DataFrame:
    """``produto, data_inicial, prev_week, matched, ratio, price_index`` of every product and week.

    ``prices`` has one positive ``price`` for each ``produto, data_inicial, estado, municipio``, none of them
    null.  ``ratio`` is the geometric mean of the price changes of the ``matched`` municipalities since
    the week before.  A week that shares none with it starts a new index at ``START``.
    """
    place = ["produto", "estado", "municipio"]
    by_week = Window.partitionBy("produto").orderBy("data_inicial")
    weeks = (prices.select("produto", "data_inicial").distinct()
             .withColumn("prev_week", F.lag("data_inicial").over(by_week)))
    before = prices.select(*place, F.col("data_inicial").alias("prev_week"), F.col("price").alias("prev_price"))
    changes = (prices.join(weeks, ["produto", "data_inicial"]).join(before, [*place, "prev_week"])
               .groupBy("produto", "data_inicial")
               .agg(F.count("*").alias("matched"), F.avg(F.log(F.col("price") / F.col("prev_price"))).alias("change")))
    rows = weeks.join(changes, ["produto", "data_inicial"], "left").withColumn("run", F.count_if(F.col("change").isNull()).over(by_week))
    since_start = F.coalesce(F.sum("change").over(Window.partitionBy("produto", "run").orderBy("data_inicial")), F.lit(0.0))
    return rows.select("produto", "data_inicial", "prev_week", F.coalesce("matched", F.lit(0)).alias("matched"),
                       F.exp("change").alias("ratio"), (F.lit(START) * F.exp(since_start)).alias("price_index"))


def municipal_prices(curated: DataFrame) -> DataFrame:
    return curated.where((F.col("_sheet") == "MUNICIPIOS") & F.col("estado").isNotNull() & F.col("municipio").isNotNull() & (F.col("price") > 0))


def matched_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of every product over all harvested and held workbooks."""
    return matched_index(municipal_prices(curate_prices(spark, tables_dir)))
