"""Data-quality reports on the ledger export: copies, conflicts, orphans and
reported counts that disagree with the exported rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.functions.text import add_braces, strip_braces, trim_space
from chainscope.operators import activity as act
from chainscope.plans.activity import sql_month
from chainscope.session import new_output_dir, stored
from chainscope.sources.tables import Ledger

# Table and the key whose conflicting rows the duplicate report counts.
DUPLICATE_KEYS = {
    "transactions": ["tx_hash"],
    "vout": ["hash", "n"],
    "vin": ["txid", "tx_hash", "vout"],
    "blocks": ["height"],
    "prices": ["date"],
    "wallet_labels": ["address"],
}


def duplicate_summary(df: DataFrame, name: str, key: list[str]) -> DataFrame:
    """One row: rows, distinct rows, repeated rows and keys held by 2+ distinct rows.

    Rows are first collapsed to distinct rows with their copy count, then to
    keys; both steps combine map-side, so a heavily repeated row or key costs
    one partial row per task.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_variants"),
                                              F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.count(F.when(F.col("_variants") >= 2, F.lit(1))).alias("n_key_conflicts"),
    ).select("table_name", "n_rows", "n_distinct",
             (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"), "n_key_conflicts")


def _dup_sql(name: str, key: list[str]) -> str:
    k = ", ".join(key)
    return f"""SELECT '{name}' AS table_name, CAST(coalesce(sum(r), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS n_distinct,
       CAST(coalesce(sum(r), 0) - coalesce(sum(v), 0) AS BIGINT) AS n_repeated,
       count(*) FILTER (WHERE v >= 2) AS n_key_conflicts
FROM (SELECT {k}, count(*) AS v, sum(c) AS r FROM
      (SELECT *, count(*) AS c FROM {name} GROUP BY ALL) d GROUP BY {k}) g"""


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    _dup_sql(n, k) for n, k in DUPLICATE_KEYS.items())


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows and conflicting keys in each ledger table."""
    ledger = Ledger(spark, tables_dir)
    parts = [duplicate_summary(ledger.table(n), n, k) for n, k in DUPLICATE_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


STALE_BLOCKS_SQL = """
WITH b AS (SELECT DISTINCT height, hash, time FROM blocks),
c AS (SELECT height FROM b GROUP BY height HAVING count(DISTINCT hash) >= 2),
cb AS (SELECT b.* FROM b JOIN c ON c.height = b.height)
SELECT cb.height, cb.hash, cb.time, count(DISTINCT t.tx_hash) AS n_transactions
FROM cb LEFT JOIN transactions t ON t.block_hash = cb.hash
GROUP BY cb.height, cb.hash, cb.time
"""


def stale_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks at heights held by two or more distinct blocks, with their
    distinct transaction counts.  Only the contested blocks (few) meet the
    transactions table, as a filter on block_hash."""
    ledger = Ledger(spark, tables_dir)
    blocks = ledger.blocks.select("height", "hash", "time").distinct()
    contested = (blocks.groupBy("height").agg(F.count_distinct("hash").alias("k"))
                 .where(F.col("k") >= 2).select("height"))
    # Contested blocks are few; the planner sees the size of the stored table,
    # so the transactions are filtered by it before they are shuffled.
    cb = stored(blocks.join(contested, "height", "left_semi"), "contested_blocks")
    tx = (ledger.transactions.select("tx_hash", "block_hash")
          .join(cb.select(F.col("hash").alias("block_hash")), "block_hash", "left_semi")
          .groupBy("block_hash").agg(F.count_distinct("tx_hash").alias("n_transactions")))
    return (cb.join(tx, cb["hash"] == tx["block_hash"], "left")
            .select("height", "hash", "time",
                    F.coalesce("n_transactions", F.lit(0)).alias("n_transactions")))


WALLET_LABEL_CONFLICTS_SQL = r"""
WITH l AS (SELECT DISTINCT regexp_replace(address, '^\{(.*)\}$', '\1') AS address,
                  lower(regexp_replace(owner, '^\s+|\s+$', '', 'g')) AS owner
           FROM wallet_labels WHERE owner IS NOT NULL)
SELECT address, count(*) AS n_owners, list_sort(list(owner)) AS owners
FROM l GROUP BY address HAVING count(*) >= 2
"""


def wallet_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose labels name two or more owners after normalising."""
    labels = Ledger(spark, tables_dir).wallet_labels.where(F.col("owner").isNotNull())
    norm = labels.select(strip_braces("address").alias("address"),
                         F.lower(trim_space("owner")).alias("owner")).distinct()
    return (norm.groupBy("address")
            .agg(F.count(F.lit(1)).alias("n_owners"),
                 F.sort_array(F.collect_list("owner")).alias("owners"))
            .where(F.col("n_owners") >= 2))


ORPHAN_OUTPUTS_SQL = """
SELECT v.hash, v.n, v.value, v.address,
       CASE WHEN NOT EXISTS (SELECT 1 FROM transactions t WHERE t.tx_hash = v.hash)
            THEN 'no_transaction' ELSE 'undated' END AS reason
FROM vout v
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.tx_hash = v.hash AND t.time IS NOT NULL)
"""


def orphan_outputs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Outputs whose transaction is missing or has no time, written to a quarantine table."""
    ledger = Ledger(spark, tables_dir)
    status = (ledger.transactions.groupBy(F.col("tx_hash").alias("hash"))
              .agg(F.max(F.col("time").isNotNull()).alias("dated")))
    rows = (ledger.vout.select("hash", "n", "value", "address")
            .join(status, "hash", "left")
            .where(~F.coalesce(F.col("dated"), F.lit(False)))
            .select("hash", "n", "value", "address",
                    F.when(F.col("dated").isNull(), "no_transaction").otherwise("undated")
                    .alias("reason")))
    path = output_dir or new_output_dir(spark, "orphan_outputs")
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


TX_COUNT_MISMATCHES_SQL = """
WITH t AS (SELECT tx_hash, max(tx_in_count) AS reported_in, max(tx_out_count) AS reported_out
           FROM transactions GROUP BY tx_hash),
i AS (SELECT txid, count(DISTINCT tx_hash || ':' || coalesce(CAST(vout AS VARCHAR), '-')) AS actual_in
      FROM vin GROUP BY txid),
o AS (SELECT hash, count(DISTINCT n) AS actual_out FROM vout GROUP BY hash),
m AS (SELECT t.tx_hash, t.reported_in, coalesce(i.actual_in, 0) AS actual_in,
             t.reported_out, coalesce(o.actual_out, 0) AS actual_out
      FROM t LEFT JOIN i ON i.txid = t.tx_hash LEFT JOIN o ON o.hash = t.tx_hash)
SELECT * FROM m
WHERE reported_out IS DISTINCT FROM actual_out
   OR (reported_in IS DISTINCT FROM actual_in AND actual_in > 0)
"""


def tx_count_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose reported input/output counts differ from exported rows.

    All three aggregates are hash-partitioned on the transaction hash, so the
    two joins that bring them together reuse that partitioning.
    """
    ledger = Ledger(spark, tables_dir)
    t = ledger.transactions.groupBy("tx_hash").agg(
        F.max("tx_in_count").alias("reported_in"), F.max("tx_out_count").alias("reported_out"))
    # Distinct inputs first shuffle on the whole row and are then counted per
    # transaction: a transaction holding a huge share of all inputs is spread
    # over many tasks and reaches the count as one partial row per task.
    i = (ledger.vin.select("txid", "tx_hash", "vout").distinct()
         .groupBy(F.col("txid")).agg(F.count(F.lit(1)).alias("actual_in")))
    o = (ledger.vout.select("hash", "n").distinct()
         .groupBy("hash").agg(F.count(F.lit(1)).alias("actual_out")))
    m = (t.join(i, t["tx_hash"] == i["txid"], "left").join(o, t["tx_hash"] == o["hash"], "left")
         .select("tx_hash", "reported_in",
                 F.coalesce("actual_in", F.lit(0)).alias("actual_in"), "reported_out",
                 F.coalesce("actual_out", F.lit(0)).alias("actual_out")))
    differs_out = ~F.col("reported_out").eqNullSafe(F.col("actual_out"))
    differs_in = ~F.col("reported_in").eqNullSafe(F.col("actual_in")) & (F.col("actual_in") > 0)
    return m.where(differs_out | differs_in)


CATEGORY_MONTHLY_FLOWS_SQL = f"""
WITH cats AS (SELECT DISTINCT CASE WHEN address LIKE '{{%}}' THEN address ELSE '{{' || address || '}}' END AS address,
                     category FROM wallet_labels WHERE category IS NOT NULL),
t AS (SELECT tx_hash, {sql_month('time')} AS month FROM transactions
      WHERE time >= 1230768000 AND time < 1420070400),
p AS (SELECT t.month, v.address, v.value FROM vout v JOIN t ON t.tx_hash = v.hash)
SELECT p.month, coalesce(c.category, 'unlabelled') AS category, count(*) AS n_outputs,
       CAST(sum(p.value) AS DECIMAL(30,8)) AS received_btc
FROM p LEFT JOIN cats c ON c.address = p.address
GROUP BY 1, 2
"""


def category_monthly_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin received per month by labelled address category ('unlabelled' else).

    Outputs are aggregated to (address, month) before meeting the labels, so
    a hot address reaches that join as a handful of rows, not millions.
    """
    ledger = Ledger(spark, tables_dir)
    tx = act.filter_months(ledger.transactions.select("tx_hash", "time"))
    months = act.transaction_period_counts(tx, act.utc_month("time"), "month")
    vout = ledger.vout.select("hash", "address", "value")
    per_addr = (vout.join(months, vout["hash"] == months["tx_hash"])
                .groupBy("address", "month")
                .agg(F.sum("copies").alias("n_outputs"),
                     F.sum(F.col("value") * F.col("copies").cast("decimal(10,0)")).alias("btc")))
    cats = (ledger.wallet_labels.where(F.col("category").isNotNull())
            .select(add_braces("address").alias("address"), "category").distinct())
    labelled = per_addr.join(cats, "address", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit("unlabelled")))
    return (labelled.groupBy("month", "category")
            .agg(F.sum("n_outputs").cast("bigint").alias("n_outputs"),
                 F.sum("btc").cast("decimal(30,8)").alias("received_btc")))
