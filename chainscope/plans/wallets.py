"""Wallets and addresses: who spends together, which addresses are used again, and where donated coin goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.functions.hashing import short_key
from chainscope.functions.text import contains_address
from chainscope.functions.time import utc_month
from chainscope.operators import activity as act
from chainscope.operators import flows as fl
from chainscope.operators.components import connected_components
from chainscope.plans.flows import TARGET_CTE, _target, distinct_outputs
from chainscope.session import stored
from chainscope.sources.tables import Ledger


def cluster_addresses(vout: DataFrame, vin: DataFrame) -> DataFrame:
    """(address, wallet, n_addresses) for every address that was ever paid.

    Addresses whose coin one transaction spends belong to one wallet, and so
    do all that a chain of such transactions links.  A wallet is named after
    its smallest address.  Each address of a transaction is linked with one
    centre, not with all others.  Short keys stand for the transactions, whose
    hashes would make up most of what is shuffled and stored.
    """
    spent = (vin.where(F.col("vout").isNotNull())
             .select(short_key("txid").alias("txid"), short_key("tx_hash").alias("tx_hash"), "vout").distinct())
    outputs = vout.where(F.col("address").isNotNull()).withColumn("hash", short_key("hash"))
    together = stored(fl.resolve_inputs(spent, outputs).select("txid", "address").distinct(), "spenders")
    shared = together.groupBy("txid").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("txid")
    together = stored(together.join(shared, "txid"), "joint-spenders")
    # Numbers are short and exact; they stand for addresses of up to thousands of characters.
    numbered = stored(together.select("address").distinct().withColumn("node", F.monotonically_increasing_id()), "spender-numbers")
    nodes = stored(together.join(numbered, "address").select("txid", "node"), "spender-nodes")
    centres = nodes.groupBy("txid").agg(F.min("node").alias("centre"))
    roots = connected_components(nodes.join(centres, "txid").select(F.col("node").alias("a"), F.col("centre").alias("b")))
    members = stored(numbered.join(roots, "node").select("address", "root"), "wallet-members")
    wallets = members.groupBy("root").agg(F.min("address").alias("wallet"), F.count(F.lit(1)).alias("n_addresses"))
    known = members.join(wallets, "root").select("address", "wallet", "n_addresses")
    every = vout.select("address").where(F.col("address").isNotNull()).distinct()
    return every.join(known, "address", "left").select(
        "address", F.coalesce("wallet", "address").alias("wallet"), F.coalesce("n_addresses", F.lit(1).cast("bigint")).alias("n_addresses"))


def wallet_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paid address with the wallet it belongs to, judged by common spending."""
    ledger = Ledger(spark, tables_dir)
    return cluster_addresses(ledger.vout, ledger.vin)


ADDRESS_REUSE_SQL = """
WITH o AS (SELECT v.address, strftime(DATE '1970-01-01' + CAST(floor(t.time / 86400) AS INTEGER), '%Y-%m') AS month
           FROM vout v JOIN transactions t ON t.tx_hash = v.hash
           WHERE v.address IS NOT NULL AND t.time >= 1230768000 AND t.time < 1420070400),
f AS (SELECT address, min(month) AS first FROM o GROUP BY address)
SELECT month, count(*) AS n_outputs, count(*) FILTER (WHERE month > first) AS n_reused,
       count(*) FILTER (WHERE month > first) / count(*) AS reuse_share
FROM o JOIN f ON f.address = o.address GROUP BY month
"""


def address_reuse(spark: SparkSession, tables_dir: str, start: str = act.DEFAULT_START_MONTH,
                  end: str = act.DEFAULT_END_MONTH) -> DataFrame:
    """Per month, the share of outputs paid to an address that an earlier month already paid.

    Outputs are counted by address and month first, so that the search for an
    address's first month sees at most one row per month, however hot it is.
    """
    ledger = Ledger(spark, tables_dir)
    months = act.transaction_period_counts(act.filter_months(ledger.transactions.select("tx_hash", "time"), start, end),
                                           utc_month("time"), "month")
    paid = (ledger.vout.where(F.col("address").isNotNull()).groupBy("hash", "address").agg(F.count(F.lit(1)).alias("n"))
            .join(months, F.col("hash") == F.col("tx_hash"))
            .groupBy("address", "month").agg(F.sum(F.col("n") * F.col("copies")).alias("n")))
    first = F.min("month").over(Window.partitionBy("address"))
    return (paid.withColumn("reused", F.col("month") > first).groupBy("month")
            .agg(F.sum("n").alias("n_outputs"), F.coalesce(F.sum(F.when(F.col("reused"), F.col("n"))), F.lit(0)).alias("n_reused"))
            .withColumn("reuse_share", F.col("n_reused") / F.col("n_outputs")))


DONATION_SPENDING_SQL = f"""
WITH {TARGET_CTE},
o AS (SELECT DISTINCT hash, n, value, address FROM vout),
d AS (SELECT o.hash, o.n FROM o, tgt WHERE contains(o.address, '{{' || tgt.target || '}}')),
s AS (SELECT DISTINCT i.txid FROM vin i JOIN d ON d.hash = i.tx_hash AND d.n = i.vout)
SELECT o.address, CAST(coalesce(sum(o.value), 0) AS DECIMAL(30,8)) AS received_btc, count(DISTINCT o.hash) AS n_transactions
FROM o JOIN s ON s.txid = o.hash
WHERE o.address IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d WHERE d.hash = o.hash AND d.n = o.n)
GROUP BY o.address
"""


def donation_spending(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every address paid by a transaction that spent coin of ``target``, with what it received.

    Payments count in full, whoever else funded the transaction, and once each;
    what returns to ``target`` is change and doesn't count.  The donations and
    the transactions that spend them are stored first, so the ledger is only
    filtered by them.
    """
    ledger = Ledger(spark, tables_dir)
    target = _target(ledger, target)
    donations = stored(fl.outputs_to(ledger.vout, target).select(F.col("hash").alias("tx_hash"), F.col("n").alias("vout")).distinct(), "donations")
    spenders = stored(ledger.vin.join(donations, ["tx_hash", "vout"], "left_semi").select(F.col("txid").alias("hash")).distinct(), "donation-spenders")
    paid = ledger.vout.where(F.col("address").isNotNull() & ~contains_address("address", target)).join(spenders, "hash", "left_semi")
    return (distinct_outputs(paid).groupBy("address", "hash").agg(F.sum("value").alias("value"))
            .groupBy("address").agg(F.coalesce(F.sum("value"), F.lit(0)).cast(fl.SUM_TYPE).alias("received_btc"),
                                    F.count(F.lit(1)).alias("n_transactions")))
