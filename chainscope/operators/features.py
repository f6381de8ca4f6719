"""The daily ledger feature table and its join to market prices.

Three per-day series come out of three independent aggregations (transaction
count, output volume, block statistics).  Each has one row per day, so the
final joins are between tables bounded by the calendar; adaptive execution
sees their real sizes and broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.operators import activity as act
from chainscope.operators.prices import daily_price

FEATURE_COLUMNS = [
    "date",
    "number_transactions",
    "volume_transacted_btc",
    "blocks_average_difficulty_per_day",
    "number_blocks",
    "combined_block_difficulty_per_day",
]
FEATURE_TYPES = ["date", "bigint", "decimal(30,8)", "double", "bigint", "double"]
TRAINING_COLUMNS = FEATURE_COLUMNS + ["value_usd"]
TRAINING_TYPES = FEATURE_TYPES + ["double"]


def bounded(df: DataFrame, start=None, end=None) -> DataFrame:
    return act.filter_dates(df, start, end) if (start or end) else df


def build_daily_features(transactions: DataFrame, vout: DataFrame, blocks: DataFrame,
                         start=None, end=None) -> DataFrame:
    """Per UTC day present in all three series: counts, volume and difficulty.

    Optional inclusive ``start``/``end`` dates filter transactions and blocks
    on raw epoch seconds, so the bounds reach the Parquet scans.
    """
    tx = bounded(transactions.select("tx_hash", "time"), start, end)
    blocks = bounded(blocks.select("time", "difficulty"), start, end)
    # One aggregation of transactions serves both the daily count and the
    # volume join: Spark reuses its exchange for both branches.
    days = act.transaction_day_counts(tx)
    counts = days.groupBy("date").agg(F.sum("copies").alias("number_transactions"))
    volume = act.volume_by_day(act.output_sums_by_hash(vout.select("hash", "value")), days
                               ).drop("n_outputs")
    stats = act.daily_block_stats(blocks)
    return counts.join(volume, "date").join(stats, "date").select(*FEATURE_COLUMNS)


def attach_prices(features: DataFrame, prices: DataFrame) -> DataFrame:
    """Pair each feature day with every same-day price row having adj_close."""
    priced = prices.where(F.col("adj_close").isNotNull()).select(
        "date", F.col("adj_close").alias("value_usd"))
    return features.join(priced, "date").select(*TRAINING_COLUMNS)


def day_sets(transactions: DataFrame, vout: DataFrame, blocks: DataFrame,
             prices: DataFrame) -> DataFrame:
    """(date, has_transactions, has_volume, has_blocks, has_price) over all days."""
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("date").distinct().withColumn(name, F.lit(True))

    days = act.transaction_day_counts(transactions.select("tx_hash", "time"))
    per_tx = act.output_sums_by_hash(vout.select("hash", "value"))
    sets = [
        flag(days, "has_transactions"),
        flag(act.volume_by_day(per_tx, days), "has_volume"),
        flag(act.daily_block_stats(blocks.select("time", "difficulty")), "has_blocks"),
        flag(daily_price(prices), "has_price"),
    ]
    out = sets[0]
    for s in sets[1:]:
        out = out.join(s, "date", "full")
    names = ["has_transactions", "has_volume", "has_blocks", "has_price"]
    return out.select("date", *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names])
