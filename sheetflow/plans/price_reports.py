"""Reports over the loaded price table: weekly state prices, changes, rankings, checks.

All are aggregations over the stored price table with partial aggregation;
windows run over already-aggregated rows (one per week, product and place), whose
partitions are bounded by the number of places, not by the raw row count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetflow.functions import columns as C
from sheetflow.operators import cleaning
from sheetflow.operators.joins import join_with_nulls
from sheetflow.plans.prices import decoded_rows, price_frame, price_rows, project

HOLDOUT_WEEKS = 8
MIN_TRAIN_WEEKS = 20
OUTLIER_MADS = 5.0
TOP_K = 5


# Reference SQL (DuckDB dialect) of the reports, over the loaded price table as
# view ``load_prices``; tests compare each report with it.
WEEKLY_STATE_PRODUCT_PRICE_SQL = """
SELECT data_inicial, estado, produto, avg(preco_medio_revenda) AS avg_price,
       count(DISTINCT _path) AS files, count(*) AS observations
FROM load_prices
WHERE _sheet = 'ESTADOS' AND data_inicial IS NOT NULL AND estado IS NOT NULL
  AND produto IS NOT NULL AND preco_medio_revenda IS NOT NULL
GROUP BY data_inicial, estado, produto
"""

PRICE_CHANGE_WEEK_OVER_WEEK_SQL = """
WITH weekly AS (""" + WEEKLY_STATE_PRODUCT_PRICE_SQL + """)
SELECT estado, produto, data_inicial, avg_price,
       lag(data_inicial) OVER w AS prev_week, lag(avg_price) OVER w AS prev_price,
       avg_price - lag(avg_price) OVER w AS change,
       (avg_price - lag(avg_price) OVER w) / lag(avg_price) OVER w AS pct_change
FROM weekly
WINDOW w AS (PARTITION BY estado, produto ORDER BY data_inicial)
"""

LATEST_PRICE_PER_MUNICIPALITY_SQL = """
WITH m AS (
    SELECT estado, municipio, produto, data_inicial, preco_medio_revenda AS price
    FROM load_prices
    WHERE _sheet = 'MUNICIPIOS' AND estado IS NOT NULL AND municipio IS NOT NULL
      AND produto IS NOT NULL AND data_inicial IS NOT NULL AND preco_medio_revenda IS NOT NULL
), latest AS (
    SELECT estado, municipio, produto, max(data_inicial) AS last_week FROM m GROUP BY ALL
)
SELECT l.estado, l.municipio, l.produto, l.last_week, avg(m.price) AS last_price, count(*) AS reports
FROM latest l JOIN m USING (estado, municipio, produto)
WHERE m.data_inicial = l.last_week
GROUP BY ALL
"""

CHEAPEST_MUNICIPALITIES_SQL = """
WITH places AS (
    SELECT data_inicial, produto, estado, municipio, min(preco_medio_revenda) AS price
    FROM load_prices
    WHERE _sheet = 'MUNICIPIOS' AND preco_medio_revenda IS NOT NULL
      AND municipio IS NOT NULL AND data_inicial IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY data_inicial, produto
                                 ORDER BY price, estado NULLS FIRST, municipio) AS rank
    FROM places
)
SELECT data_inicial, produto, CAST(rank AS INTEGER) AS rank, estado, municipio, price
FROM ranked WHERE rank <= 5
"""

PRICE_BAND_VIOLATIONS_SQL = """
SELECT id, _path, _sheet, _row,
       CASE WHEN preco_minimo_revenda > preco_maximo_revenda THEN 'inverted' ELSE 'outside' END AS reason
FROM load_prices
WHERE preco_medio_revenda IS NOT NULL AND preco_minimo_revenda IS NOT NULL
  AND preco_maximo_revenda IS NOT NULL
  AND (preco_minimo_revenda > preco_maximo_revenda
       OR preco_medio_revenda < preco_minimo_revenda OR preco_medio_revenda > preco_maximo_revenda)
"""

DUPLICATE_PRICE_OBSERVATIONS_SQL = """
SELECT _sheet, data_inicial, estado, municipio, produto, count(*) AS copies,
       count(DISTINCT _path) AS files, count(DISTINCT preco_medio_revenda) <= 1 AS same_price
FROM load_prices
WHERE data_inicial IS NOT NULL AND produto IS NOT NULL
GROUP BY _sheet, data_inicial, estado, municipio, produto
HAVING count(*) > 1
"""

PRICE_OUTLIERS_SQL = """
WITH m AS (
    SELECT id, data_inicial, produto, preco_medio_revenda AS price
    FROM load_prices
    WHERE _sheet = 'MUNICIPIOS' AND preco_medio_revenda IS NOT NULL AND data_inicial IS NOT NULL
), centre AS (
    SELECT data_inicial, produto, median(price) AS median FROM m GROUP BY ALL
), dev AS (
    SELECT m.*, c.median, abs(m.price - c.median) AS d
    FROM m JOIN centre c
      ON m.data_inicial = c.data_inicial AND m.produto IS NOT DISTINCT FROM c.produto
), spread AS (
    SELECT data_inicial, produto, median(d) AS mad FROM dev GROUP BY ALL
)
SELECT dev.id, dev.data_inicial, dev.produto, dev.price, dev.median, s.mad,
       (dev.price - dev.median) / s.mad AS score
FROM dev JOIN spread s
  ON dev.data_inicial = s.data_inicial AND dev.produto IS NOT DISTINCT FROM s.produto
WHERE s.mad > 0 AND dev.d > 5 * s.mad
"""

RECONCILE_PRICE_LEVELS_SQL = """
WITH r AS (
    SELECT DISTINCT * EXCLUDE (id, _row) FROM load_prices
    WHERE data_inicial IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL AND preco_medio_revenda IS NOT NULL
), state AS (
    SELECT _path, data_inicial, estado, produto, avg(preco_medio_revenda) AS published
    FROM r WHERE _sheet = 'ESTADOS' GROUP BY ALL
), town AS (
    SELECT _path, data_inicial, estado, produto, sum(w) AS stations, sum(preco_medio_revenda * w) / sum(w) AS municipal
    FROM (SELECT *, try_cast(numero_de_postos_pesquisados AS DOUBLE) AS w FROM r WHERE _sheet = 'MUNICIPIOS')
    WHERE w > 0 GROUP BY ALL
)
SELECT _path, data_inicial, estado, produto, published, municipal, coalesce(stations, 0) AS stations,
       published / nullif(municipal, 0) AS ratio
FROM state FULL JOIN town USING (_path, data_inicial, estado, produto)
"""

PRICE_COVERAGE_BY_WEEK_SQL = """
WITH dated AS (SELECT * FROM load_prices WHERE data_inicial IS NOT NULL),
books AS (SELECT _path, min(data_inicial) AS week FROM dated GROUP BY _path),
sheets AS (SELECT DISTINCT _sheet FROM dated),
held AS (
  SELECT b._path, s._sheet, b.week, count(d._path) AS price_rows, count(DISTINCT d.estado) AS states,
         count(DISTINCT CASE WHEN d.municipio IS NOT NULL THEN coalesce(d.estado, '?') || '/' || d.municipio END)
           AS municipalities,
         coalesce(list(DISTINCT d.estado) FILTER (d.estado IS NOT NULL), []) AS own
  FROM books b CROSS JOIN sheets s LEFT JOIN dated d ON d._path = b._path AND d._sheet = s._sheet
  GROUP BY ALL)
SELECT h._path, h._sheet, h.week, h.price_rows, h.states, h.municipalities,
       (SELECT median(e.price_rows) FROM held e WHERE e._sheet = h._sheet AND e.week < h.week) AS usual_rows,
       (SELECT median(e.states) FROM held e WHERE e._sheet = h._sheet AND e.week < h.week) AS usual_states,
       (SELECT median(e.municipalities) FROM held e WHERE e._sheet = h._sheet AND e.week < h.week)
         AS usual_municipalities,
       (SELECT count(DISTINCT x) FROM held e, unnest(e.own) u(x)
        WHERE e._sheet = h._sheet AND e.week < h.week AND NOT list_contains(h.own, x)) AS missing
FROM held h
"""


def _sheet(spark, tables_dir, sheet: str) -> DataFrame:
    return price_rows(spark, tables_dir).where(F.col("_sheet") == sheet)


def weekly_state_product_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly state-level resale price per product over every loaded workbook."""
    return weekly_state_prices(price_rows(spark, tables_dir))


def weekly_state_prices(rows: DataFrame) -> DataFrame:
    """The mean price of each week, state and product among the state sheets' ``rows``."""
    rows = rows.where(
        (F.col("_sheet") == "ESTADOS") & F.col("data_inicial").isNotNull() & F.col("estado").isNotNull()
        & F.col("produto").isNotNull() & F.col("preco_medio_revenda").isNotNull())
    return rows.groupBy("data_inicial", "estado", "produto").agg(
        F.avg("preco_medio_revenda").alias("avg_price"),
        F.countDistinct("_path").alias("files"),
        F.count("*").alias("observations"))


def price_change_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's weekly product price against its previous surveyed week."""
    weekly = weekly_state_product_price(spark, tables_dir)
    w = Window.partitionBy("estado", "produto").orderBy("data_inicial")
    prev = weekly.select("estado", "produto", "data_inicial", "avg_price",
                         F.lag("data_inicial").over(w).alias("prev_week"),
                         F.lag("avg_price").over(w).alias("prev_price"))
    change = F.col("avg_price") - F.col("prev_price")
    return prev.select("*", change.alias("change"), (change / F.col("prev_price")).alias("pct_change"))


def _municipal(spark, tables_dir) -> DataFrame:
    return _sheet(spark, tables_dir, "MUNICIPIOS").where(
        F.col("preco_medio_revenda").isNotNull() & F.col("data_inicial").isNotNull())


def latest_price_per_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent surveyed mean price of each product in each municipality."""
    rows = _municipal(spark, tables_dir).where(
        F.col("estado").isNotNull() & F.col("municipio").isNotNull() & F.col("produto").isNotNull())
    weekly = rows.groupBy("estado", "municipio", "produto", "data_inicial").agg(
        F.avg("preco_medio_revenda").alias("price"), F.count("*").alias("n"))
    last = weekly.groupBy("estado", "municipio", "produto").agg(
        F.max_by(F.struct("data_inicial", "price", "n"), "data_inicial").alias("w"))
    return last.select("estado", "municipio", "produto", F.col("w.data_inicial").alias("last_week"),
                       F.col("w.price").alias("last_price"), F.col("w.n").alias("reports"))


def cheapest_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cheapest municipalities for each product and survey week."""
    rows = _municipal(spark, tables_dir).where(F.col("municipio").isNotNull())
    best = rows.groupBy("data_inicial", "produto", "estado", "municipio").agg(
        F.min("preco_medio_revenda").alias("price"))
    w = Window.partitionBy("data_inicial", "produto").orderBy("price", "estado", "municipio")
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_K)
    return ranked.select("data_inicial", "produto", F.col("rank").cast("int"), "estado", "municipio", "price")


def price_band_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose mean lies outside their own min–max band, or whose band is inverted."""
    avg, lo, hi = F.col("preco_medio_revenda"), F.col("preco_minimo_revenda"), F.col("preco_maximo_revenda")
    rows = price_rows(spark, tables_dir).where(avg.isNotNull() & lo.isNotNull() & hi.isNotNull())
    reason = F.when(lo > hi, "inverted").when((avg < lo) | (avg > hi), "outside")
    return rows.select("id", "_path", "_sheet", "_row", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_price_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations reported more than once, within a sheet or across files and mirrors."""
    rows = price_rows(spark, tables_dir).where(F.col("data_inicial").isNotNull() & F.col("produto").isNotNull())
    key = ["_sheet", "data_inicial", "estado", "municipio", "produto"]
    return (rows.groupBy(*key)
            .agg(F.count("*").alias("copies"), F.countDistinct("_path").alias("files"),
                 (F.countDistinct("preco_medio_revenda") <= 1).alias("same_price"))
            .where(F.col("copies") > 1))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipal prices more than five median absolute deviations from the week's median."""
    return outliers(_municipal(spark, tables_dir).select("id", "data_inicial", "produto", F.col("preco_medio_revenda").alias("price")))


def outliers(rows: DataFrame) -> DataFrame:
    """Rows of ``id, data_inicial, produto, price`` far from the median of their week and product; a null product is one, too."""
    key = ["data_inicial", "produto"]
    med = rows.groupBy(*key).agg(F.median("price").alias("median"))
    dev = join_with_nulls(rows, med, key).withColumn("dev", F.abs(F.col("price") - F.col("median")))
    mad = dev.groupBy(*key).agg(F.median("dev").alias("mad"))
    out = join_with_nulls(dev, mad, key).where((F.col("mad") > 0) & (F.col("dev") > OUTLIER_MADS * F.col("mad")))
    return out.select("id", "data_inicial", "produto", "price", "median", "mad",
                      ((F.col("price") - F.col("median")) / F.col("mad")).alias("score"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of municipal prices per product and year."""
    rows = _municipal(spark, tables_dir)
    q = F.percentile_approx("preco_medio_revenda", [0.5, 0.9], 10_000)
    return (rows.groupBy("produto", F.year("data_inicial").alias("year"))
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("produto", "year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def _forecast_pair(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per (estado, produto): hold out the last weeks, pick a model by backtest, forecast."""
    pdf = pdf.sort_values("data_inicial")
    empty = pd.DataFrame(columns=["estado", "produto", "data_inicial", "actual", "forecast"])
    if len(pdf) < MIN_TRAIN_WEEKS + HOLDOUT_WEEKS:
        return empty
    train = pdf.iloc[:-HOLDOUT_WEEKS]["avg_price"].to_numpy(float)
    test = pdf.iloc[-HOLDOUT_WEEKS:]
    h = HOLDOUT_WEEKS
    models = {
        "last": lambda y, k: np.full(k, y[-1]),
        "mean4": lambda y, k: np.full(k, y[-4:].mean()),
        "drift": lambda y, k: y[-1] + (y[-1] - y[-13]) / 12 * np.arange(1, k + 1) * 0.5,
        "smooth": lambda y, k: np.full(k, _ewm_level(y, 0.5)),
    }

    def backtest(model) -> float:
        errs = []
        for cut in range(len(train) - h, len(train) - 4 * h, -h):
            if cut < 13:
                break
            pred = model(train[:cut], h)
            actual = train[cut:cut + h]
            errs.append(np.mean(np.abs((actual - pred[:len(actual)]) / actual)))
        return float(np.mean(errs)) if errs else np.inf

    scores = {name: backtest(m) for name, m in models.items()}
    best = min(scores, key=lambda k: (scores[k], k != "last"))
    forecast = models[best](train, h)
    return pd.DataFrame({"estado": test["estado"].to_numpy(), "produto": test["produto"].to_numpy(),
                         "data_inicial": test["data_inicial"].to_numpy(),
                         "actual": test["avg_price"].to_numpy(float), "forecast": forecast})


def _ewm_level(y: np.ndarray, alpha: float) -> float:
    level = y[0]
    for v in y[1:]:
        level = alpha * v + (1 - alpha) * level
    return float(level)


def forecast_weekly_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-week state price forecasts per product, scored on each pair's last eight weeks.

    Each (estado, produto) history is one small group (one row per week); a model
    is chosen per pair by rolling backtests on its training weeks only.
    """
    weekly = weekly_state_product_price(spark, tables_dir).select("estado", "produto", "data_inicial", "avg_price")
    return weekly.groupBy("estado", "produto").applyInPandas(
        _forecast_pair, "estado string, produto string, data_inicial timestamp_ntz, actual double, forecast double")


def price_coverage_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each sheet of each workbook covers beside what it usually covers, to find lost rows."""
    rows = price_rows(spark, tables_dir).where("data_inicial is not null")
    books = rows.groupBy("_path").agg(F.min("data_inicial").alias("week"))
    sheets = [r[0] for r in rows.select("_sheet").distinct().collect()]
    place = F.when(F.col("municipio").isNotNull(), F.struct(F.coalesce("estado", F.lit("")), "municipio"))
    counts = rows.groupBy("_path", "_sheet").agg(
        F.count("*").alias("price_rows"), F.countDistinct(place).alias("municipalities"),
        F.collect_set("estado").alias("own"))
    every = books.withColumn("_sheet", F.explode(F.array(*map(F.lit, sheets)).cast("array<string>")))
    nothing = F.array().cast("array<string>")
    held = every.join(counts, ["_path", "_sheet"], "left").select(
        "_path", "_sheet", "week", F.coalesce("price_rows", F.lit(0)).alias("price_rows"),
        F.coalesce(F.size("own"), F.lit(0)).cast("long").alias("states"),
        F.coalesce("municipalities", F.lit(0)).alias("municipalities"), F.coalesce("own", nothing).alias("own"))
    ranked = held.withColumn("rank", F.dense_rank().over(Window.partitionBy("_sheet").orderBy("week")))
    earlier = Window.partitionBy("_sheet").orderBy("rank").rangeBetween(Window.unboundedPreceding, -1)
    usual = {"usual_rows": "price_rows", "usual_states": "states", "usual_municipalities": "municipalities"}
    since = (rows.join(books, "_path").where("estado is not null").groupBy("_sheet", "estado")
             .agg(F.min("week").alias("since")).groupBy("_sheet")
             .agg(F.collect_list(F.struct("estado", "since")).alias("known")))
    missing = F.transform(F.filter("known", lambda s: (s["since"] < F.col("week"))
                                   & ~F.array_contains("own", s["estado"])), lambda s: s["estado"])
    return (ranked.select("*", *[F.percentile(c, 0.5).over(earlier).alias(n) for n, c in usual.items()])
            .join(since, "_sheet", "left")
            .select("_path", "_sheet", "week", "price_rows", "states", "municipalities", *usual,
                    F.coalesce(F.sort_array(missing), nothing).alias("missing_states")))


def reconcile_price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workbook's state prices beside its municipal prices, weighted by the stations surveyed.

    Rows printed twice in a sheet count once.  A ratio far from 1 points to a wrong or incomplete sheet.
    """
    text = price_frame(decoded_rows(spark, tables_dir)).text
    once = text.dropDuplicates([c for c in text.columns if c != "_row"])
    key = ["_path", "data_inicial", "estado", "produto"]
    named = project(once, [(c, "string") for c in (*key, "_sheet", "preco_medio_revenda", "numero_de_postos_pesquisados")])
    rows = (cleaning.coerce_timestamps(cleaning.coerce_numeric(named))
            .dropna(subset=["data_inicial", "estado", "produto", "preco_medio_revenda"])
            .withColumn("weight", C.number_or_null(F.col("numero_de_postos_pesquisados"))))
    price, town = F.col("preco_medio_revenda"), (F.col("_sheet") == "MUNICIPIOS") & (F.col("weight") > 0)
    levels = rows.groupBy(*key).agg(
        F.avg(F.when(F.col("_sheet") == "ESTADOS", price)).alias("published"),
        (F.sum(F.when(town, price * F.col("weight"))) / F.sum(F.when(town, F.col("weight")))).alias("municipal"),
        F.coalesce(F.sum(F.when(town, F.col("weight"))), F.lit(0.0)).alias("stations"))
    return (levels.where("published is not null or municipal is not null")
            .withColumn("ratio", F.when(F.col("municipal") != 0, F.col("published") / F.col("municipal"))))
