"""Dating ledger rows and counting them per UTC day or month.

Every aggregate here is an algebraic sum or count, so Spark combines it
map-side before the shuffle: a hot day or month costs one partial row per
task, never a skewed reduce partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.functions.time import (
    date_range_epochs,
    month_range_epochs,
    utc_day,
    utc_month,
)
from chainscope.operators.flows import expand

DEFAULT_START_MONTH = "2009-01"
DEFAULT_END_MONTH = "2014-12"
SUM_TYPE = "decimal(30,8)"


def in_epoch_range(df: DataFrame, lo: int | None, hi: int | None,
                   time_col: str = "time") -> DataFrame:
    """Rows with lo <= time < hi; bounds on the raw column push into the scan."""
    t = F.col(time_col)
    if lo is not None:
        df = df.where(t >= F.lit(lo))
    if hi is not None:
        df = df.where(t < F.lit(hi))
    return df


def filter_months(df: DataFrame, start: str = DEFAULT_START_MONTH,
                  end: str = DEFAULT_END_MONTH, time_col: str = "time") -> DataFrame:
    lo, hi = month_range_epochs(start, end)
    return in_epoch_range(df, lo, hi, time_col)


def filter_dates(df: DataFrame, start=None, end=None, time_col: str = "time") -> DataFrame:
    """Inclusive UTC date range on epoch seconds; None leaves a side open."""
    lo = date_range_epochs(start, start)[0] if start is not None else None
    hi = date_range_epochs(end, end)[1] if end is not None else None
    return in_epoch_range(df.where(F.col(time_col).isNotNull()), lo, hi, time_col)


def with_day(df: DataFrame, time_col: str = "time", name: str = "date") -> DataFrame:
    return df.where(F.col(time_col).isNotNull()).withColumn(name, utc_day(time_col))


def count_by_month(transactions: DataFrame, start: str = DEFAULT_START_MONTH,
                   end: str = DEFAULT_END_MONTH) -> DataFrame:
    """Transaction rows per UTC month within [start, end]; repeats count."""
    return (filter_months(transactions.select("time"), start, end)
            .groupBy(utc_month("time").alias("month"))
            .agg(F.count(F.lit(1)).alias("number_transactions")))


def daily_transaction_count(transactions: DataFrame) -> DataFrame:
    """Transaction rows per UTC day, junk times included; a time too far off to be a date has no day."""
    return (transactions.where(utc_day("time").isNotNull())
            .groupBy(utc_day("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("number_transactions")))


def daily_block_stats(blocks: DataFrame) -> DataFrame:
    """Blocks per UTC day with their total and mean difficulty (one pass)."""
    return (blocks.where(utc_day("time").isNotNull())
            .groupBy(utc_day("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("number_blocks"),
                 exact_double_sum("difficulty").alias("combined_block_difficulty_per_day"))
            .withColumn("blocks_average_difficulty_per_day",
                        F.col("combined_block_difficulty_per_day") / F.col("number_blocks")))


EXACT_SUM_TYPE = "decimal(38,10)"


def exact_double_sum(name: str) -> F.Column:
    """Sum of a double column that does not depend on summation order.

    Values are added as decimals (exact for values written with up to ten
    decimal places, like difficulties and prices) and the total is rounded to
    a double once, so every partitioning gives the same bits.  A value too
    large for the decimal falls back to the plain double sum for that group.
    """
    c = F.col(name)
    as_decimal = c.try_cast(EXACT_SUM_TYPE)
    overflow = F.count(F.when(c.isNotNull() & as_decimal.isNull(), F.lit(1)))
    return F.when(overflow > 0, F.sum(c)).otherwise(F.sum(as_decimal).cast("double"))


def transaction_day_counts(transactions: DataFrame) -> DataFrame:
    """(tx_hash, date, copies): how many dated transaction rows share a hash and day.

    Outputs pair with every transaction row of their hash, so a copy count is
    all a join needs; it keeps the join one-to-few even when rows repeat.

    The count combines map-side before the shuffle, so even a transaction
    copied into a large share of all rows reaches the shuffle as one partial
    row per task; the join that follows re-partitions only these counts.
    """
    return transaction_period_counts(transactions, utc_day("time"), "date")


def transaction_period_counts(transactions: DataFrame, period, name: str) -> DataFrame:
    """(tx_hash, <name>, copies) for any period expression of ``time``."""
    return (transactions.where(period.isNotNull() & F.col("tx_hash").isNotNull())
            .groupBy("tx_hash", period.alias(name))
            .agg(F.count(F.lit(1)).alias("copies")))


def output_sums_by_hash(vout: DataFrame) -> DataFrame:
    """(hash, value_sum, n_rows) per transaction: vout collapsed before any join.

    Outputs of one transaction sit together in the export, so the partial
    aggregate shrinks the largest table about twelvefold before it shuffles.
    """
    return (vout.groupBy("hash")
            .agg(F.sum("value").cast("decimal(27,8)").alias("value_sum"),
                 F.count(F.lit(1)).alias("n_rows")))


def _times(amount, copies):
    return (amount * copies.cast("decimal(10,0)"))


def daily_volume(vout: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sum of output values per UTC day of their transaction, change included.

    Equivalent to joining every output to every dated transaction row with the
    same hash and summing per day, but both sides are pre-aggregated by hash so
    the join moves one row per transaction instead of one per output.
    """
    return volume_by_day(output_sums_by_hash(vout), transaction_day_counts(transactions))


def volume_by_day(per_tx: DataFrame, days: DataFrame) -> DataFrame:
    """Daily volume from per-transaction output sums and per-transaction day counts."""
    joined = per_tx.join(days, per_tx["hash"] == days["tx_hash"])
    return (joined.groupBy("date")
            .agg(F.sum(_times(F.col("value_sum"), F.col("copies"))).cast(SUM_TYPE)
                 .alias("volume_transacted_btc"),
                 F.sum(F.col("n_rows") * F.col("copies")).alias("n_outputs")))


def dated_outputs(vout: DataFrame, transactions: DataFrame) -> DataFrame:
    """One (hash, n, date, value) row per output and dated transaction row."""
    days = transaction_day_counts(transactions)
    pairs = vout.select("hash", "n", "value").join(
        days, F.col("hash") == F.col("tx_hash"))
    return expand(pairs.select("hash", "n", "date", "value", "copies"), "copies")
