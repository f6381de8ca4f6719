"""Market price series: returns, volatility and a naive forecast's error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.operators.models import regression_summary
from chainscope.operators.prices import daily_price
from chainscope.sources.tables import Ledger

PRICE_VOLATILITY_SQL = """
WITH p AS (SELECT date, avg(adj_close) AS price FROM prices WHERE adj_close IS NOT NULL GROUP BY date),
r AS (SELECT date, price, ln(price / lag(price) OVER (ORDER BY date)) AS log_return FROM p)
SELECT date, price, log_return,
       stddev_samp(log_return) OVER (ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS volatility
FROM r
"""


def volatility_series(prices: DataFrame, days: int = 30) -> DataFrame:
    """(date, price, log_return, volatility) per priced date.

    The input is one row per calendar day, so the ordered windows run over a
    series bounded by the calendar rather than by ledger volume.
    """
    price = daily_price(prices)
    ordered = Window.orderBy("date")
    with_ret = price.withColumn("log_return", F.ln(F.try_divide(F.col("price"), F.lag("price").over(ordered))))
    trailing = Window.orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return with_ret.select("date", "price", "log_return",
                           F.stddev_samp("log_return").over(trailing).alias("volatility"))


def price_volatility(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Daily log return and trailing ``days``-day volatility of the USD price."""
    return volatility_series(Ledger(spark, tables_dir).prices, days)


REGRESSION_METRICS_SQL = """
WITH p AS (SELECT close AS label, open AS prediction FROM prices
           WHERE open IS NOT NULL AND close IS NOT NULL),
s AS (SELECT count(*) AS n_rows, sum((label - prediction) * (label - prediction)) AS sse,
             avg(label) AS mean_label FROM p)
SELECT s.n_rows, s.sse, s.sse / s.n_rows AS mse,
       1 - s.sse / (SELECT sum((label - s.mean_label) * (label - s.mean_label)) FROM p) AS r2
FROM s
"""


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the day's open price as a forecast of its close."""
    prices = Ledger(spark, tables_dir).prices.where(
        F.col("open").isNotNull() & F.col("close").isNotNull())
    scored = prices.select(F.col("close").alias("label"), F.col("open").alias("prediction"))
    return regression_summary(scored, "label", "prediction")
