"""How coin comes into being and how long it rests before it is spent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.functions.time import SECONDS_PER_DAY, utc_day
from chainscope.operators.activity import exact_double_sum
from chainscope.operators.flows import SUM_TYPE
from chainscope.plans.flows import distinct_outputs
from chainscope.sources.tables import Ledger

_DAY = "DATE '1970-01-01' + CAST(floor({t} / 86400) AS INTEGER)"

COIN_DAYS_DESTROYED_SQL = f"""
WITH t AS (SELECT x.tx_hash, min(b.time) AS time FROM transactions x JOIN blocks b ON b.hash = x.block_hash
           WHERE b.time IS NOT NULL GROUP BY x.tx_hash),
o AS (SELECT DISTINCT hash, n, value FROM vout WHERE value IS NOT NULL),
i AS (SELECT DISTINCT txid, tx_hash, vout FROM vin),
s AS (SELECT {_DAY.format(t='spent.time')} AS date, o.value, greatest(spent.time - made.time, 0) AS seconds
      FROM i JOIN o ON o.hash = i.tx_hash AND o.n = i.vout
      JOIN t spent ON spent.tx_hash = i.txid JOIN t made ON made.tx_hash = i.tx_hash),
d AS (SELECT date, CAST(sum(value) AS DECIMAL(30,8)) AS spent_btc,
             CAST(sum(CAST(value AS DECIMAL(28,8)) * CAST(seconds AS DECIMAL(10,0))) AS DOUBLE) / 86400 AS coin_days
      FROM s GROUP BY date)
SELECT date, spent_btc, coin_days, CASE WHEN spent_btc <> 0 THEN coin_days / CAST(spent_btc AS DOUBLE) END AS mean_age_days FROM d
"""


def block_times(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """(tx_hash, time): the earliest time of a block that holds the transaction."""
    times = blocks.where(F.col("time").isNotNull()).groupBy("hash").agg(F.min("time").alias("time"))
    held = transactions.where(F.col("tx_hash").isNotNull()).select("tx_hash", F.col("block_hash").alias("hash"))
    return held.join(times, "hash").groupBy("tx_hash").agg(F.min("time").alias("time"))


def coin_days_destroyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the coin spent and how long it had rested since it was received.

    Times are those of the blocks, as the transactions' own can be missing or
    wrong.  A transaction without a block counts nowhere.  Products of coin and
    seconds are summed exactly, so the result doesn't depend on their order.
    """
    ledger = Ledger(spark, tables_dir)
    times = block_times(ledger.transactions, ledger.blocks)
    made = (distinct_outputs(ledger.vout.where(F.col("value").isNotNull()).select("hash", "n", "value"))
            .join(times.select(F.col("tx_hash").alias("hash"), F.col("time").alias("made")), "hash"))
    spends = (ledger.vin.select("txid", F.col("tx_hash").alias("hash"), F.col("vout").alias("n")).distinct()
              .join(made, ["hash", "n"])
              .join(times.withColumnRenamed("tx_hash", "txid"), "txid"))
    seconds = F.greatest(F.col("time") - F.col("made"), F.lit(0)).cast("decimal(10,0)")
    return (spends.groupBy(utc_day("time").alias("date"))
            .agg(F.sum("value").cast(SUM_TYPE).alias("spent_btc"),
                 (F.sum(F.col("value") * seconds).cast("double") / SECONDS_PER_DAY).alias("coin_days"))
            .where(F.col("date").isNotNull())
            .withColumn("mean_age_days", F.try_divide("coin_days", F.col("spent_btc").cast("double"))))


COINBASE_REWARDS_SQL = f"""
WITH b AS (SELECT hash, min(time) AS time, min(difficulty) AS difficulty FROM blocks GROUP BY hash),
o AS (SELECT hash, sum(value) AS value FROM (SELECT DISTINCT hash, n, value FROM vout) GROUP BY hash),
r AS (SELECT x.block_hash, sum(o.value) AS value
      FROM (SELECT DISTINCT tx_hash, block_hash FROM transactions) x JOIN o ON o.hash = x.tx_hash
      WHERE NOT EXISTS (SELECT 1 FROM vin i WHERE i.txid = x.tx_hash) GROUP BY x.block_hash),
d AS (SELECT {_DAY.format(t='b.time')} AS date, count(*) AS n_blocks, CAST(coalesce(sum(r.value), 0) AS DECIMAL(30,8)) AS reward_btc,
             count(b.difficulty) AS n_difficulties,
             CAST(sum(CAST(CAST(b.difficulty AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE) AS difficulty
      FROM b LEFT JOIN r ON r.block_hash = b.hash WHERE b.time IS NOT NULL GROUP BY 1)
SELECT date, n_blocks, reward_btc, CASE WHEN n_difficulties > 0 THEN difficulty / n_difficulties END AS mean_difficulty,
       CASE WHEN difficulty <> 0 THEN CAST(reward_btc AS DOUBLE) / difficulty END AS btc_per_difficulty
FROM d
"""


def coinbase_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the coin that the blocks' first transactions created, against the mining difficulty.

    A first transaction is one that spends nothing.  Stale blocks count, and a
    transaction that stands in two blocks counts in both.
    """
    ledger = Ledger(spark, tables_dir)
    blocks = ledger.blocks.groupBy("hash").agg(F.min("time").alias("time"), F.min("difficulty").alias("difficulty"))
    first = (ledger.transactions.select(F.col("tx_hash").alias("hash"), "block_hash").where("block_hash IS NOT NULL").distinct()
             .join(ledger.vin.select(F.col("txid").alias("hash")), "hash", "left_anti"))
    # Only the first transactions' outputs are told apart and summed.
    values = distinct_outputs(ledger.vout.select("hash", "n", "value").join(first.select("hash").distinct(), "hash", "left_semi"))
    rewards = (first.join(values.groupBy("hash").agg(F.sum("value").alias("value")), "hash")
               .groupBy(F.col("block_hash").alias("hash")).agg(F.sum("value").alias("value")))
    daily = (blocks.where(F.col("time").isNotNull()).join(rewards, "hash", "left")
             .groupBy(utc_day("time").alias("date"))
             .agg(F.count(F.lit(1)).alias("n_blocks"), F.coalesce(F.sum("value"), F.lit(0)).cast(SUM_TYPE).alias("reward_btc"),
                  F.count("difficulty").alias("n_difficulties"), exact_double_sum("difficulty").alias("difficulty"))
             .where(F.col("date").isNotNull()))
    return daily.select("date", "n_blocks", "reward_btc", F.try_divide("difficulty", "n_difficulties").alias("mean_difficulty"),
                        F.try_divide(F.col("reward_btc").cast("double"), "difficulty").alias("btc_per_difficulty"))
