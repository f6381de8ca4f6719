"""Ledger activity over time: monthly and daily transaction counts and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.functions.time import month_range_epochs, utc_day, utc_month
from chainscope.operators import activity as act
from chainscope.session import new_output_dir, shared_root
from chainscope.sources.tables import Ledger
from chainscope.sources.text_io import read_lines, write_lines

# UTC day and month of epoch seconds, written for DuckDB.
_DAY = "(DATE '1970-01-01' + CAST(floor({t} / 86400) AS INTEGER))"
_MONTH = "strftime(" + _DAY + ", '%Y-%m')"


def sql_day(t: str) -> str:
    return _DAY.format(t=t)


def sql_month(t: str) -> str:
    return _MONTH.format(t=t)


MONTHLY_TRANSACTIONS_SQL = f"""
SELECT {sql_month('time')} AS month, count(*) AS number_transactions
FROM transactions
WHERE time >= 1230768000 AND time < 1420070400
GROUP BY 1
"""


def monthly_transactions(spark: SparkSession, tables_dir: str,
                         start: str = act.DEFAULT_START_MONTH,
                         end: str = act.DEFAULT_END_MONTH) -> DataFrame:
    """Transaction rows per UTC month from ``start`` to ``end`` inclusive.

    Plan: Parquet scan of ``time`` only with the range pushed down, partial
    count per month, one small exchange, final count.
    """
    return act.count_by_month(Ledger(spark, tables_dir).transactions, start, end)


TRANSACTION_DATES_SQL = f"""
SELECT tx_hash, time, {sql_day('time')} AS date, {sql_month('time')} AS month
FROM transactions WHERE time IS NOT NULL
"""


def transaction_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction row of non-null time with its UTC day and month."""
    tx = Ledger(spark, tables_dir).transactions.where(F.col("time").isNotNull())
    return tx.select("tx_hash", "time", utc_day("time").alias("date"),
                     utc_month("time").alias("month"))


TRANSACTIONS_IN_PERIOD_SQL = """
SELECT tx_hash, block_hash, time, tx_in_count, tx_out_count
FROM transactions WHERE time >= 1230768000 AND time < 1420070400
"""


def transactions_in_period(spark: SparkSession, tables_dir: str,
                           start: str = "2009-01-01", end: str = "2014-12-31") -> DataFrame:
    """Transactions whose time lies in the inclusive UTC date range."""
    tx = Ledger(spark, tables_dir).transactions
    return act.filter_dates(tx, start, end).select(
        "tx_hash", "block_hash", "time", "tx_in_count", "tx_out_count")


PERIOD_FILTER_REJECTS_SQL = """
SELECT reason, count(*) AS n_rows, min(time) AS min_time, max(time) AS max_time
FROM (SELECT time, CASE WHEN time IS NULL THEN 'null_time'
                        WHEN time < 1230768000 THEN 'before_range'
                        WHEN time >= 1420070400 THEN 'after_range'
                        ELSE 'in_range' END AS reason
      FROM transactions)
GROUP BY reason
"""


def period_filter_rejects(spark: SparkSession, tables_dir: str,
                          start: str = act.DEFAULT_START_MONTH,
                          end: str = act.DEFAULT_END_MONTH) -> DataFrame:
    """Why each transaction row is in or out of the monthly report, counted."""
    lo, hi = month_range_epochs(start, end)
    t = F.col("time")
    reason = (F.when(t.isNull(), "null_time").when(t < lo, "before_range")
              .when(t >= hi, "after_range").otherwise("in_range"))
    return (Ledger(spark, tables_dir).transactions.select("time")
            .groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("time").alias("min_time"),
                 F.max("time").alias("max_time")))


MONTHLY_VOLUME_SQL = f"""
WITH t AS (SELECT tx_hash, {sql_month('time')} AS month FROM transactions
           WHERE time >= 1230768000 AND time < 1420070400),
counts AS (SELECT month, count(*) AS number_transactions FROM t GROUP BY month),
vol AS (SELECT t.month, sum(v.value) AS volume_btc FROM t JOIN vout v ON v.hash = t.tx_hash
        GROUP BY t.month)
SELECT c.month, c.number_transactions,
       CAST(coalesce(vol.volume_btc, 0) AS DECIMAL(30,8)) AS volume_btc
FROM counts c LEFT JOIN vol ON vol.month = c.month
"""


def monthly_volume(spark: SparkSession, tables_dir: str,
                   start: str = act.DEFAULT_START_MONTH,
                   end: str = act.DEFAULT_END_MONTH) -> DataFrame:
    """Monthly transaction count and total output value, for the usage trend."""
    ledger = Ledger(spark, tables_dir)
    tx = act.filter_months(ledger.transactions.select("tx_hash", "time"), start, end)
    per_tx = act.output_sums_by_hash(ledger.vout)
    tx_months = act.transaction_period_counts(tx, utc_month("time"), "month")
    # The monthly count comes from the same per-transaction counts that the
    # volume join uses, so transactions are scanned and shuffled once.
    counts = tx_months.groupBy("month").agg(F.sum("copies").alias("number_transactions"))
    vol = (per_tx.join(tx_months, per_tx["hash"] == tx_months["tx_hash"])
           .groupBy("month")
           .agg(F.sum(F.col("value_sum") * F.col("copies").cast("decimal(10,0)"))
                .alias("volume_btc")))
    return (counts.join(vol, "month", "left")
            .select("month", "number_transactions",
                    F.coalesce(F.col("volume_btc"), F.lit(0)).cast(act.SUM_TYPE)
                    .alias("volume_btc")))


MONTHLY_TREND_SQL = f"""
WITH m AS ({MONTHLY_TRANSACTIONS_SQL}),
span AS (SELECT CAST(min(month) || '-01' AS DATE) AS lo, CAST(max(month) || '-01' AS DATE) AS hi FROM m),
months AS (SELECT strftime(CAST(d AS DATE), '%Y-%m') AS month
           FROM span, range(lo, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r(d)),
filled AS (SELECT months.month, coalesce(m.number_transactions, 0) AS number_transactions
           FROM months LEFT JOIN m ON m.month = months.month)
SELECT month, number_transactions,
       number_transactions - lag(number_transactions) OVER (ORDER BY month) AS change,
       CAST(sum(number_transactions) OVER (ORDER BY month) AS BIGINT) AS cumulative
FROM filled
"""


def monthly_trend(spark: SparkSession, tables_dir: str,
                  start: str = act.DEFAULT_START_MONTH,
                  end: str = act.DEFAULT_END_MONTH) -> DataFrame:
    """Monthly counts with empty months filled, month-over-month change and
    running total.

    The series has one row per calendar month (72 for the default range), so
    the ordered windows run on a bounded input after the aggregation.
    """
    # Stored once (one row per month): it feeds both the span and the fill.
    shared_root(spark)
    monthly = act.count_by_month(Ledger(spark, tables_dir).transactions, start, end).checkpoint()
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence(
        F.to_date(F.concat(F.col("lo"), F.lit("-01"))),
        F.to_date(F.concat(F.col("hi"), F.lit("-01"))),
        F.expr("INTERVAL 1 MONTH"))).alias("d")).select(
        F.date_format("d", "yyyy-MM").alias("month"))
    filled = months.join(monthly, "month", "left").select(
        "month", F.coalesce("number_transactions", F.lit(0)).alias("number_transactions"))
    w = Window.orderBy("month")
    return filled.select(
        "month", "number_transactions",
        (F.col("number_transactions") - F.lag("number_transactions").over(w)).alias("change"),
        F.sum("number_transactions").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("cumulative"))


MONTHLY_COUNTS_TEXT_SQL = f"""
SELECT '(''' || month || ''', ' || CAST(number_transactions AS VARCHAR) || ')' AS line
FROM ({MONTHLY_TRANSACTIONS_SQL})
"""


def monthly_count_lines(monthly: DataFrame) -> DataFrame:
    """"('yyyy-MM', n)" text per month, sorted by month."""
    return (monthly.orderBy("month")
            .select(F.format_string("('%s', %d)", F.col("month"),
                                    F.col("number_transactions")).alias("line")))


def monthly_counts_text(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Write monthly counts as tuple text in month order and read them back."""
    path = output_dir or new_output_dir(spark, "monthly_counts_text")
    monthly = act.count_by_month(Ledger(spark, tables_dir).transactions)
    write_lines(monthly_count_lines(monthly), path)
    return read_lines(spark, path)


HOURLY_ACTIVITY_PROFILE_SQL = """
WITH t AS (SELECT tx_hash, CAST((CAST(floor(time / 86400) AS BIGINT) + 3) % 7 + 1 AS INTEGER) AS weekday,
                  CAST(floor((time % 86400) / 3600) AS INTEGER) AS hour
           FROM transactions WHERE time >= 1230768000 AND time < 1420070400),
c AS (SELECT weekday, hour, count(*) AS n_transactions FROM t GROUP BY 1, 2),
v AS (SELECT t.weekday, t.hour, sum(o.value) AS volume_btc FROM t JOIN vout o ON o.hash = t.tx_hash
      GROUP BY 1, 2)
SELECT c.weekday, c.hour, c.n_transactions,
       CAST(coalesce(v.volume_btc, 0) AS DECIMAL(30,8)) AS volume_btc
FROM c LEFT JOIN v ON v.weekday = c.weekday AND v.hour = c.hour
"""


def hourly_activity_profile(spark: SparkSession, tables_dir: str,
                            start: str = act.DEFAULT_START_MONTH,
                            end: str = act.DEFAULT_END_MONTH) -> DataFrame:
    """Transactions and output value per UTC weekday (1 = Monday) and hour.

    Shows when in the week the network is used.  The weekday and hour come
    from epoch-second arithmetic (1970-01-01 was a Thursday), so the session
    time zone does not matter; outputs pair with every transaction row of
    their hash, as in the monthly volume.
    """
    ledger = Ledger(spark, tables_dir)
    tx = act.filter_months(ledger.transactions.select("tx_hash", "time"), start, end)
    day = F.floor(F.col("time") / F.lit(86400))
    slot = ((F.pmod(day + 3, F.lit(7)) + 1) * 100
            + F.floor(F.pmod(F.col("time"), F.lit(86400)) / F.lit(3600))).cast("int")
    per_slot = act.transaction_period_counts(tx, slot, "slot")
    per_tx = act.output_sums_by_hash(ledger.vout)
    counts = per_slot.groupBy("slot").agg(F.sum("copies").alias("n_transactions"))
    vol = (per_tx.join(per_slot, per_tx["hash"] == per_slot["tx_hash"])
           .groupBy("slot")
           .agg(F.sum(F.col("value_sum") * F.col("copies").cast("decimal(10,0)")).alias("volume_btc")))
    return (counts.join(vol, "slot", "left")
            .select((F.col("slot") / 100).cast("int").alias("weekday"),
                    (F.col("slot") % 100).cast("int").alias("hour"), "n_transactions",
                    F.coalesce(F.col("volume_btc"), F.lit(0)).cast(act.SUM_TYPE).alias("volume_btc")))
