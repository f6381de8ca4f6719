"""Daily ledger features, the training table and the gaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.operators import activity as act
from chainscope.operators import features as feat
from chainscope.operators.prices import as_of
from chainscope.plans.activity import sql_day
from chainscope.session import new_output_dir, shared_root
from chainscope.sources.tables import Ledger

DAILY_TRANSACTION_COUNT_SQL = f"""
SELECT {sql_day('time')} AS date, count(*) AS number_transactions
FROM transactions WHERE time IS NOT NULL GROUP BY 1
"""


def daily_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows per UTC day, copies and junk times included."""
    return act.daily_transaction_count(Ledger(spark, tables_dir).transactions)


DAILY_VOLUME_SQL = f"""
SELECT {sql_day('t.time')} AS date, CAST(sum(v.value) AS DECIMAL(30,8)) AS volume_transacted_btc,
       count(*) AS n_outputs
FROM vout v JOIN transactions t ON v.hash = t.tx_hash WHERE t.time IS NOT NULL GROUP BY 1
"""


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total output value per UTC day of each output's transaction."""
    ledger = Ledger(spark, tables_dir)
    return act.daily_volume(ledger.vout, ledger.transactions)


DAILY_BLOCK_STATS_SQL = f"""
SELECT {sql_day('time')} AS date, count(*) AS number_blocks,
       CAST(sum(CAST(CAST(difficulty AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE) AS combined_block_difficulty_per_day,
       CAST(sum(CAST(CAST(difficulty AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS blocks_average_difficulty_per_day
FROM blocks WHERE time IS NOT NULL GROUP BY 1
"""


def daily_block_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks per UTC day with their total and mean difficulty."""
    return act.daily_block_stats(Ledger(spark, tables_dir).blocks)


DATED_OUTPUTS_SQL = f"""
SELECT v.hash, v.n, {sql_day('t.time')} AS date, v.value
FROM vout v JOIN transactions t ON v.hash = t.tx_hash WHERE t.time IS NOT NULL
"""


def dated_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (hash, n, date, value) row per output and dated transaction row."""
    ledger = Ledger(spark, tables_dir)
    return act.dated_outputs(ledger.vout, ledger.transactions)


DAILY_FEATURES_SQL = f"""
WITH c AS ({DAILY_TRANSACTION_COUNT_SQL}), v AS ({DAILY_VOLUME_SQL}), b AS ({DAILY_BLOCK_STATS_SQL})
SELECT c.date, c.number_transactions, v.volume_transacted_btc, b.blocks_average_difficulty_per_day,
       b.number_blocks, b.combined_block_difficulty_per_day
FROM c JOIN v ON v.date = c.date JOIN b ON b.date = c.date
"""


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet, refusing to overwrite, and continue from the stored copy."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def daily_features(spark: SparkSession, tables_dir: str, start=None, end=None,
                   output_dir: str | None = None) -> DataFrame:
    """The daily feature table, written to ``output_dir`` (a new folder by default).

    Plan: three aggregations that each combine map-side (the volume one joins
    per-transaction output sums to per-transaction day counts), then joins of
    three calendar-sized tables.
    """
    ledger = Ledger(spark, tables_dir)
    table = feat.build_daily_features(ledger.transactions, ledger.vout, ledger.blocks, start, end)
    return write_table(table, output_dir or new_output_dir(spark, "daily_features"))


TRAINING_TABLE_SQL = f"""
WITH f AS ({DAILY_FEATURES_SQL})
SELECT f.*, p.adj_close AS value_usd FROM f JOIN prices p ON p.date = f.date
WHERE p.adj_close IS NOT NULL
"""


def training_rows(ledger: Ledger) -> DataFrame:
    features = feat.build_daily_features(ledger.transactions, ledger.vout, ledger.blocks)
    return feat.attach_prices(features, ledger.prices)


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily features with the same day's adjusted close as ``value_usd``."""
    return training_rows(Ledger(spark, tables_dir))


FEATURE_GAPS_SQL = f"""
WITH c AS (SELECT DISTINCT date FROM ({DAILY_TRANSACTION_COUNT_SQL})),
v AS (SELECT DISTINCT date FROM ({DAILY_VOLUME_SQL})),
b AS (SELECT DISTINCT date FROM ({DAILY_BLOCK_STATS_SQL})),
p AS (SELECT DISTINCT date FROM prices WHERE adj_close IS NOT NULL),
u AS (SELECT date FROM c UNION SELECT date FROM v UNION SELECT date FROM b UNION SELECT date FROM p)
SELECT u.date, c.date IS NOT NULL AS has_transactions, v.date IS NOT NULL AS has_volume,
       b.date IS NOT NULL AS has_blocks, p.date IS NOT NULL AS has_price
FROM u LEFT JOIN c ON c.date = u.date LEFT JOIN v ON v.date = u.date
LEFT JOIN b ON b.date = u.date LEFT JOIN p ON p.date = u.date
WHERE c.date IS NULL OR v.date IS NULL OR b.date IS NULL OR p.date IS NULL
"""


def feature_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that some daily series or the price file has and another lacks."""
    ledger = Ledger(spark, tables_dir)
    sets = feat.day_sets(ledger.transactions, ledger.vout, ledger.blocks, ledger.prices)
    return sets.where(~(F.col("has_transactions") & F.col("has_volume")
                        & F.col("has_blocks") & F.col("has_price")))


def external_series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily features widened with external daily series for the price models.

    Adds the market's traded volume and high-low range for the day (mean over
    that day's quote rows) and the pounds-per-dollar rate, taken from the
    latest quote at or before the day because rates are missing on weekends
    and holidays.  Every feature day is kept; missing series give nulls.
    """
    ledger = Ledger(spark, tables_dir)
    # Stored once: the features feed both the result and the rate lookup.
    shared_root(spark)
    features = feat.build_daily_features(ledger.transactions, ledger.vout, ledger.blocks).checkpoint()
    market = (ledger.prices.groupBy("date")
              .agg(F.avg("volume").alias("market_volume_usd"),
                   F.avg(F.col("high") - F.col("low")).alias("price_range_usd"),
                   F.avg("adj_close").alias("price_usd")))
    rate = as_of(features, ledger.fx_rates, "gbp_per_usd", "gbp_per_usd")
    return (features.join(market, "date", "left").join(rate, "date", "left")
            .select(*feat.FEATURE_COLUMNS, "price_usd", "market_volume_usd",
                    "price_range_usd", "gbp_per_usd"))




def affected_days(transactions: DataFrame, new_transactions: DataFrame,
                  new_vout: DataFrame, new_blocks: DataFrame) -> DataFrame:
    """Days whose features new rows can change: their own days, plus the days
    of every transaction row that a new output pairs with."""
    tx_days = new_transactions.where(F.col("time").isNotNull()).select(act.utc_day("time").alias("date"))
    block_days = new_blocks.where(F.col("time").isNotNull()).select(act.utc_day("time").alias("date"))
    paired = (transactions.where(F.col("time").isNotNull())
              .join(new_vout.select(F.col("hash").alias("tx_hash")).distinct(), "tx_hash", "left_semi")
              .select(act.utc_day("time").alias("date")))
    return tx_days.unionByName(block_days).unionByName(paired).distinct()


def upsert_daily_features(table, transactions: DataFrame, vout: DataFrame, blocks: DataFrame,
                          new_transactions: DataFrame, new_vout: DataFrame,
                          new_blocks: DataFrame) -> bool:
    """Bring a stored feature table (a ``DailyTable``) up to date after new
    rows were added to the ledger (``transactions``/``vout``/``blocks`` hold
    all rows, new ones included).

    Only affected days are recomputed, from the ledger rows of those days,
    and only they are written.  The merge id is a fingerprint of the new rows,
    so running the same merge twice changes nothing.
    """
    from chainscope.sources.daytable import content_id

    merge_id = content_id(new_transactions, new_vout, new_blocks)
    if table.has_merge(merge_id):
        return False
    days = affected_days(transactions, new_transactions, new_vout, new_blocks).cache()
    tx = (transactions.where(F.col("time").isNotNull())
          .withColumn("date", act.utc_day("time")).join(days, "date", "left_semi").drop("date"))
    bl = (blocks.where(F.col("time").isNotNull())
          .withColumn("date", act.utc_day("time")).join(days, "date", "left_semi").drop("date"))
    out = vout.join(tx.select(F.col("tx_hash").alias("hash")).distinct(), "hash", "left_semi")
    rows = feat.build_daily_features(tx, out, bl)
    return table.merge(rows, days, merge_id)


def daily_features_upsert(spark: SparkSession, tables_dir: str, cutoff: str = "2013-09-30",
                          output_dir: str | None = None) -> DataFrame:
    """Store features of the ledger before ``cutoff``, then merge the rest in.

    Rows at or after the cutoff (by transaction and block time; outputs go
    with their transaction) arrive as new rows.  The
    result equals a full rebuild.
    """
    from chainscope.functions.time import day_start_epoch
    from chainscope.sources.daytable import DailyTable

    ledger = Ledger(spark, tables_dir)
    edge = day_start_epoch(cutoff)
    tx, vout, blocks = ledger.transactions, ledger.vout, ledger.blocks
    old_tx = tx.where(F.col("time").isNull() | (F.col("time") < edge))
    new_tx = tx.where(F.col("time") >= edge)
    old_blocks = blocks.where(F.col("time").isNull() | (F.col("time") < edge))
    new_blocks = blocks.where(F.col("time") >= edge)
    old_hashes = old_tx.select(F.col("tx_hash").alias("hash")).distinct()
    old_vout = vout.join(old_hashes, "hash", "left_semi")
    new_vout = vout.join(old_hashes, "hash", "left_anti")
    table = DailyTable(spark, output_dir or new_output_dir(spark, "daily_features_store"),
                       feat.FEATURE_COLUMNS)
    table.create(feat.build_daily_features(old_tx, old_vout, old_blocks))
    upsert_daily_features(table, tx, vout, blocks, new_tx, new_vout, new_blocks)
    return table.current()


DAILY_FEATURES_UPSERT_SQL = DAILY_FEATURES_SQL
