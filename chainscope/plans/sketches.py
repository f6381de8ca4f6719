"""Approximate monthly and skew reports over outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.functions.time import utc_month
from chainscope.operators import activity as act
from chainscope.operators import sketches as sk
from chainscope.operators.flows import expand
from chainscope.sources.tables import Ledger


def _output_months(ledger: Ledger) -> DataFrame:
    """(hash, month, copies): dated transaction rows in the report range."""
    tx = act.filter_months(ledger.transactions.select("tx_hash", "time"))
    return (act.transaction_period_counts(tx, utc_month("time"), "month")
            .withColumnRenamed("tx_hash", "hash"))


def approx_monthly_active_addresses(spark: SparkSession, tables_dir: str,
                                    rel_error: float = 0.01) -> DataFrame:
    """Distinct receiving addresses per month, HyperLogLog estimate (1% standard error)."""
    ledger = Ledger(spark, tables_dir)
    months = _output_months(ledger).select("hash", "month")
    outputs = ledger.vout.select("hash", "address").join(months, "hash")
    return (sk.distinct_count(outputs.where(F.col("address").isNotNull()), "month", "address", rel_error)
            .select("month", F.col("estimate").alias("active_addresses")))


def approx_monthly_value_quantiles(spark: SparkSession, tables_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile output value per month, rank error ~1/accuracy."""
    ledger = Ledger(spark, tables_dir)
    months = _output_months(ledger)
    outputs = expand(ledger.vout.select("hash", "value").join(months, "hash"), "copies")
    q = sk.quantiles(outputs, "month", "value", [0.5, 0.9], accuracy)
    return q.select("month", "n_values",
                    F.col("q")[0].cast("decimal(20,8)").alias("median_btc"),
                    F.col("q")[1].cast("decimal(20,8)").alias("p90_btc"))


def approx_hot_addresses(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses receiving more than ``share`` of all outputs, with their counts."""
    vout = Ledger(spark, tables_dir).vout
    hot = sk.heavy_hitters(vout, "address", share)
    return hot.select(F.col("value").alias("address"), F.col("n_rows").alias("n_outputs"))
