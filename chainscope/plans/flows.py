"""Money flows: who paid an address, balances, hot receivers and donations.

The target of the donation jobs defaults to the address that the label table
gives the donation owner; every job also takes ``target`` explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.functions.text import add_braces, braced, strip_braces, trim_space
from chainscope.operators import activity as act
from chainscope.operators import flows as fl
from chainscope.operators.prices import as_of, daily_price
from chainscope.session import new_output_dir, shared_root, stored
from chainscope.sources.tables import Ledger

SUM_TYPE = fl.SUM_TYPE


def _target(ledger: Ledger, target: str | None) -> str:
    return target if target is not None else ledger.address_of_owner()


# The donation target for the SQL checks: the address labelled with the
# donation owner, braces removed.
TARGET_CTE = r"""tgt AS (SELECT DISTINCT regexp_replace(address, '^\{(.*)\}$', '\1') AS target
        FROM wallet_labels WHERE owner = 'Kettle Donations')"""

_TARGET_OUTPUTS = "SELECT v.* FROM vout v, tgt WHERE contains(v.address, '{' || tgt.target || '}')"

OUTPUTS_TO_ADDRESS_SQL = f"""
WITH {TARGET_CTE}
SELECT hash, n, value, address FROM ({_TARGET_OUTPUTS})
"""


def outputs_to_address(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Outputs paying ``target`` by the braces-and-substring rule."""
    ledger = Ledger(spark, tables_dir)
    return fl.outputs_to(ledger.vout, _target(ledger, target)).select("hash", "n", "value", "address")


FUNDING_INPUTS_SQL = f"""
WITH {TARGET_CTE}, t AS ({_TARGET_OUTPUTS})
SELECT i.txid, i.tx_hash, i.vout FROM t JOIN vin i ON i.txid = t.hash
"""


def funding_inputs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Inputs of every paying transaction, once per target output it holds."""
    ledger = Ledger(spark, tables_dir)
    return fl.funding_inputs(ledger.vout, ledger.vin, _target(ledger, target))


RESOLVED_FUNDING_INPUTS_SQL = f"""
WITH {TARGET_CTE}, t AS ({_TARGET_OUTPUTS}),
f AS (SELECT i.* FROM t JOIN vin i ON i.txid = t.hash)
SELECT f.txid, f.tx_hash, f.vout, s.address, s.value
FROM f JOIN vout s ON s.hash = f.tx_hash AND s.n = f.vout
"""


def resolved_funding_inputs(spark: SparkSession, tables_dir: str,
                            target: str | None = None) -> DataFrame:
    """Each funding input with the address and value of the output it spends."""
    ledger = Ledger(spark, tables_dir)
    weighted = fl.weighted_resolved_inputs(ledger.vout, ledger.vin, _target(ledger, target))
    return fl.expand(weighted.select("txid", "tx_hash", "vout", "address", "value", "weight"))


def _donor_sql(dedupe: bool) -> str:
    funding = ("SELECT i.* FROM vin i WHERE i.txid IN (SELECT hash FROM t)" if dedupe
               else "SELECT i.* FROM t JOIN vin i ON i.txid = t.hash")
    return f"""WITH {TARGET_CTE}, t AS ({_TARGET_OUTPUTS}),
f AS ({funding}),
r AS (SELECT s.address, s.value FROM f JOIN vout s ON s.hash = f.tx_hash AND s.n = f.vout
      WHERE s.address IS NOT NULL)"""


DONOR_TOTALS_SQL = _donor_sql(False) + """
SELECT address, CAST(coalesce(sum(value), 0) AS DECIMAL(30,8)) AS total_btc,
       count(*) AS funding_inputs
FROM r GROUP BY address
"""

TOP_DONORS_SQL = _donor_sql(False) + """
SELECT address, CAST(coalesce(sum(value), 0) AS DECIMAL(30,8)) AS total_btc
FROM r GROUP BY address ORDER BY total_btc DESC, address ASC LIMIT 10
"""

TOP_DONORS_DEDUP_SQL = _donor_sql(True) + """
SELECT address, CAST(coalesce(sum(value), 0) AS DECIMAL(30,8)) AS total_btc
FROM r GROUP BY address ORDER BY total_btc DESC, address ASC LIMIT 10
"""


def donor_totals(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every donor address of ``target`` with its total and matched pair count."""
    ledger = Ledger(spark, tables_dir)
    return fl.donor_totals(ledger.vout, ledger.vin, _target(ledger, target))


def top_donors(spark: SparkSession, tables_dir: str, target: str | None = None,
               k: int = 10, dedupe: bool = False) -> DataFrame:
    """The ``k`` addresses whose spent outputs gave most to transactions paying
    ``target``; with ``dedupe`` each funding input counts once.

    Plan: the target filter pushes into the vout scan; target outputs collapse
    to one weight per paying transaction; inputs join that and then the output
    they spend; partial sums per address; TakeOrderedAndProject for the top k.
    """
    ledger = Ledger(spark, tables_dir)
    totals = fl.donor_totals(ledger.vout, ledger.vin, _target(ledger, target), dedupe)
    return fl.top_k(totals.select("address", "total_btc"), "total_btc", k)


def top_donors_dedup(spark: SparkSession, tables_dir: str, target: str | None = None,
                     k: int = 10) -> DataFrame:
    """Top donors counting each funding input once per paying transaction."""
    return top_donors(spark, tables_dir, target, k, dedupe=True)


TOP_RECEIVERS_SQL = """
SELECT address, CAST(coalesce(sum(value), 0) AS DECIMAL(30,8)) AS received_btc, count(*) AS n_outputs
FROM vout WHERE address IS NOT NULL GROUP BY address
ORDER BY received_btc DESC, address ASC LIMIT 10
"""


def top_receivers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Addresses that received the most coin, with their output counts.

    Grouping by address meets the hot exchange address head on; the partial
    aggregate turns its rows into one row per task before the shuffle.
    """
    vout = Ledger(spark, tables_dir).vout.where(F.col("address").isNotNull())
    totals = vout.groupBy("address").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast(SUM_TYPE).alias("received_btc"),
        F.count(F.lit(1)).alias("n_outputs"))
    return fl.top_k(totals, "received_btc", k)


LABELLED_TOP_DONORS_SQL = f"""
WITH donors AS ({TOP_DONORS_SQL}),
labels AS (SELECT DISTINCT CASE WHEN address LIKE '{{%}}' THEN address ELSE '{{' || address || '}}' END AS address,
                  regexp_replace(owner, '^\\s+|\\s+$', '', 'g') AS owner
           FROM wallet_labels WHERE owner IS NOT NULL)
SELECT d.address, d.total_btc, l.owner FROM donors d LEFT JOIN labels l ON l.address = d.address
"""


def normalised_labels(labels: DataFrame) -> DataFrame:
    """(address in braces, trimmed owner) for labels with an owner, distinct."""
    return (labels.where(F.col("owner").isNotNull())
            .select(add_braces("address").alias("address"), trim_space("owner").alias("owner"))
            .distinct())


def labelled_top_donors(spark: SparkSession, tables_dir: str, target: str | None = None,
                        k: int = 10) -> DataFrame:
    """Top donors with every distinct known owner of each donating wallet."""
    ledger = Ledger(spark, tables_dir)
    donors = top_donors(spark, tables_dir, target, k)
    return donors.join(normalised_labels(ledger.wallet_labels), "address", "left").select(
        "address", "total_btc", "owner")


TOP_DONORS_PER_LABELLED_ADDRESS_SQL = r"""
WITH targets AS (SELECT DISTINCT regexp_replace(address, '^\{(.*)\}$', '\1') AS target
                 FROM wallet_labels WHERE category = 'charity'),
t AS (SELECT targets.target, v.hash FROM vout v JOIN targets ON contains(v.address, '{' || targets.target || '}')),
f AS (SELECT t.target, i.tx_hash, i.vout FROM t JOIN vin i ON i.txid = t.hash),
r AS (SELECT f.target, s.address, s.value FROM f JOIN vout s ON s.hash = f.tx_hash AND s.n = f.vout
      WHERE s.address IS NOT NULL),
totals AS (SELECT target, address, CAST(coalesce(sum(value), 0) AS DECIMAL(30,8)) AS total_btc
           FROM r GROUP BY target, address),
ranked AS (SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY total_btc DESC, address ASC) AS INTEGER) AS rank,
                  address, total_btc FROM totals)
SELECT * FROM ranked WHERE rank <= 10
"""


def top_donors_per_labelled_address(spark: SparkSession, tables_dir: str, k: int = 10,
                                    category: str = "charity") -> DataFrame:
    """Ten largest donors of every address labelled ``category``, in one pass.

    A field contains ``{T}`` exactly when one of its brace groups equals
    ``{T}`` (for targets without braces), so target outputs are found with an
    equi-join on extracted brace groups instead of a pattern-per-row scan.
    The target list comes from the label table and is stored first, so the
    planner broadcasts it if it is small and the outputs are not shuffled.
    """
    ledger = Ledger(spark, tables_dir)
    targets = stored(
        ledger.wallet_labels.where(F.col("category") == category)
        .select(strip_braces("address").alias("target")).distinct()
        .withColumn("key", F.concat(F.lit("{"), F.col("target"), F.lit("}"))), "label-targets")
    groups = ledger.vout.select(
        "hash", F.explode(F.array_distinct(F.regexp_extract_all(
            F.col("address"), F.lit(r"(\{[^{}]*\})"), 1))).alias("key"))
    weights = stored(groups.join(targets, "key")
                     .groupBy("target", F.col("hash").alias("pay_hash"))
                     .agg(F.count(F.lit(1)).alias("weight")), "paying-transactions")
    vin = ledger.vin
    inputs = stored(vin.join(weights, vin["txid"] == weights["pay_hash"]).select(
        "target", "tx_hash", "vout", "weight"), "funding-inputs")
    resolved = fl.resolve_inputs(inputs, ledger.vout).where(F.col("address").isNotNull())
    totals = resolved.groupBy("target", "address").agg(
        F.coalesce(F.sum(F.col("value") * F.col("weight").cast("decimal(10,0)")), F.lit(0))
        .cast(SUM_TYPE).alias("total_btc"))
    return fl.top_k_per_group(totals, "target", "total_btc", k).select(
        "target", F.col("rank").cast("int").alias("rank"), "address", "total_btc")


def _funding_hop_sql(prev: str, seen: list[str]) -> str:
    excluded = " AND ".join(f"s.address NOT IN (SELECT address FROM {x})" for x in seen)
    return f"""SELECT DISTINCT s.address FROM vout p JOIN {prev} ON p.address = {prev}.address
    JOIN vin i ON i.txid = p.hash JOIN vout s ON s.hash = i.tx_hash AND s.n = i.vout
    WHERE s.address IS NOT NULL AND {excluded}"""


FUNDING_TRACE_HOPS_SQL = f"""
WITH {TARGET_CTE}, s0 AS (SELECT '{{' || target || '}}' AS address FROM tgt),
s1 AS ({_funding_hop_sql('s0', ['s0'])}),
s2 AS ({_funding_hop_sql('s1', ['s0', 's1'])}),
s3 AS ({_funding_hop_sql('s2', ['s0', 's1', 's2'])})
SELECT address, 1 AS hop FROM s1 UNION ALL SELECT address, 2 FROM s2
UNION ALL SELECT address, 3 FROM s3
"""


def funding_trace_hops(spark: SparkSession, tables_dir: str, target: str | None = None,
                       max_hops: int = 3) -> DataFrame:
    """Addresses that funded ``target`` directly (hop 1), funded those (hop 2), ...

    Each hop is a semi-join of outputs on the frontier's addresses, a join to
    the inputs of those transactions and a join to the outputs they spend.
    Every new frontier is checkpointed to the shared folder, so later hops and
    the final union read stored data rather than re-running earlier joins.
    """
    ledger = Ledger(spark, tables_dir)
    start = braced(_target(ledger, target))
    vout = ledger.vout.select("hash", "n", "address", "value")
    vin = ledger.vin.select("txid", "tx_hash", "vout")
    shared_root(spark)
    frontier = spark.createDataFrame([(start,)], "address string")
    seen = frontier.withColumn("hop", F.lit(0))
    for hop in range(1, max_hops + 1):
        paying = stored(vout.join(stored(frontier, "frontier"), "address", "left_semi")
                        .select(F.col("hash").alias("pay_hash")).distinct(), "paying-transactions")
        inputs = stored(vin.join(paying, vin["txid"] == paying["pay_hash"], "left_semi"), "funding-inputs")
        spent = (fl.resolve_inputs(inputs, vout).where(F.col("address").isNotNull())
                 .select("address").distinct())
        fresh = spent.join(seen.select("address"), "address", "left_anti").checkpoint()
        if fresh.isEmpty():
            break
        seen = seen.unionByName(fresh.withColumn("hop", F.lit(hop)))
        frontier = fresh
    return seen.where(F.col("hop") >= 1).select("address", F.col("hop").cast("int"))


def distinct_outputs(vout: DataFrame) -> DataFrame:
    """One row per (hash, n); rows sharing both are copies of each other.

    Copies are dropped map-side first, and the result is hash-partitioned on
    (hash, n), which the later join on (hash, n) reuses: one exchange in all.
    """
    return vout.dropDuplicates(["hash", "n"])


def spent_keys(vin: DataFrame) -> DataFrame:
    """Distinct (hash, n) that at least one input spends; null indexes excluded."""
    return (vin.where(F.col("vout").isNotNull())
            .select(F.col("tx_hash").alias("hash"), F.col("vout").alias("n"))
            .distinct().withColumn("spent", F.lit(True)))


ADDRESS_BALANCES_SQL = """
WITH o AS (SELECT DISTINCT hash, n, value, address FROM vout),
s AS (SELECT DISTINCT tx_hash, vout FROM vin WHERE vout IS NOT NULL),
m AS (SELECT o.*, s.tx_hash IS NOT NULL AS spent FROM o LEFT JOIN s ON s.tx_hash = o.hash AND s.vout = o.n)
SELECT address,
       CAST(coalesce(sum(value), 0) AS DECIMAL(30,8)) AS received_btc,
       CAST(coalesce(sum(value) FILTER (WHERE spent), 0) AS DECIMAL(30,8)) AS spent_btc,
       CAST(coalesce(sum(value), 0) - coalesce(sum(value) FILTER (WHERE spent), 0) AS DECIMAL(30,8)) AS balance_btc,
       count(*) FILTER (WHERE NOT spent) AS n_unspent
FROM m WHERE address IS NOT NULL GROUP BY address
"""


def address_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: coin received, coin spent, balance and unspent output count.

    Both the distinct outputs and the distinct spent keys are hash-partitioned
    on (hash, n), so the join between them adds no further exchange.
    """
    ledger = Ledger(spark, tables_dir)
    outputs = distinct_outputs(ledger.vout.select("hash", "n", "value", "address"))
    marked = outputs.join(spent_keys(ledger.vin), ["hash", "n"], "left")
    spent = F.coalesce(F.col("spent"), F.lit(False))
    received = F.coalesce(F.sum("value"), F.lit(0))
    spent_sum = F.coalesce(F.sum(F.when(spent, F.col("value"))), F.lit(0))
    return (marked.where(F.col("address").isNotNull()).groupBy("address")
            .agg(received.cast(SUM_TYPE).alias("received_btc"),
                 spent_sum.cast(SUM_TYPE).alias("spent_btc"),
                 (received - spent_sum).cast(SUM_TYPE).alias("balance_btc"),
                 F.count(F.when(~spent, F.lit(1))).alias("n_unspent")))


UNSPENT_OUTPUTS_SQL = """
SELECT DISTINCT hash, n, value, address FROM vout o
WHERE NOT EXISTS (SELECT 1 FROM vin i WHERE i.tx_hash = o.hash AND i.vout = o.n)
"""


def unspent_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct output that no input in the export spends."""
    ledger = Ledger(spark, tables_dir)
    outputs = distinct_outputs(ledger.vout.select("hash", "n", "value", "address"))
    return outputs.join(spent_keys(ledger.vin).drop("spent"), ["hash", "n"], "left_anti")


DANGLING_INPUTS_SQL = """
SELECT txid, tx_hash, vout FROM vin i
WHERE NOT EXISTS (SELECT 1 FROM vout o WHERE o.hash = i.tx_hash AND o.n = i.vout)
"""


def dangling_inputs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Inputs spending an output missing from the export, written to a quarantine table."""
    ledger = Ledger(spark, tables_dir)
    keys = ledger.vout.select(F.col("hash").alias("tx_hash"), F.col("n").alias("vout")).distinct()
    rows = ledger.vin.select("txid", "tx_hash", "vout").join(keys, ["tx_hash", "vout"], "left_anti")
    path = output_dir or new_output_dir(spark, "dangling_inputs")
    rows.select("txid", "tx_hash", "vout").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _among(transactions: DataFrame, stored_rows: DataFrame, hash_column: str) -> DataFrame:
    """The transactions named in a stored table."""
    return transactions.join(stored_rows.select(F.col(hash_column).alias("tx_hash")), "tx_hash", "left_semi")


def _target_receipts(ledger: Ledger, target: str) -> DataFrame:
    """(date, n_outputs, btc) of outputs paid to ``target``, dated by their transactions.

    The paying transactions are stored first, so only these are dated.
    """
    per_tx = stored(fl.outputs_to(ledger.vout.select("hash", "value", "address"), target)
                    .groupBy("hash").agg(F.sum("value").cast("decimal(27,8)").alias("value_sum"),
                                         F.count(F.lit(1)).alias("n_rows")), "paying-transactions")
    days = act.transaction_day_counts(_among(ledger.transactions, per_tx, "hash"))
    joined = per_tx.join(days, per_tx["hash"] == days["tx_hash"])
    copies = F.col("copies").cast("decimal(10,0)")
    return joined.groupBy("date").agg(
        F.sum(F.col("n_rows") * F.col("copies")).alias("n_outputs"),
        F.sum(F.col("value_sum") * copies).cast(SUM_TYPE).alias("btc"))


_RECEIPTS_SQL = f"""{TARGET_CTE}, t AS ({_TARGET_OUTPUTS}),
rc AS (SELECT DATE '1970-01-01' + CAST(floor(x.time / 86400) AS INTEGER) AS date,
              count(*) AS n_outputs, CAST(sum(t.value) AS DECIMAL(30,8)) AS btc
       FROM t JOIN transactions x ON x.tx_hash = t.hash WHERE x.time IS NOT NULL GROUP BY 1)"""

DONATIONS_RECEIVED_DAILY_SQL = f"""
WITH {_RECEIPTS_SQL}
SELECT date, n_outputs, btc,
       CAST(sum(btc) OVER (ORDER BY date) AS DECIMAL(30,8)) AS cumulative_btc
FROM rc
"""


def donations_received_daily(spark: SparkSession, tables_dir: str,
                             target: str | None = None) -> DataFrame:
    """Daily count and value of outputs paid to ``target``, with a running total.

    The running total orders one row per day, a series bounded by the calendar.
    """
    ledger = Ledger(spark, tables_dir)
    daily = _target_receipts(ledger, _target(ledger, target))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("date", "n_outputs", "btc",
                        F.sum("btc").over(w).cast(SUM_TYPE).alias("cumulative_btc"))


_ASOF_SQL = """price AS (SELECT date, avg(adj_close) AS price FROM prices WHERE adj_close IS NOT NULL GROUP BY date),
pd AS (SELECT d.date, (SELECT p.price FROM price p WHERE p.date <= d.date ORDER BY p.date DESC LIMIT 1) AS price_usd,
              (SELECT f.gbp_per_usd FROM fx_rates f WHERE f.date <= d.date ORDER BY f.date DESC LIMIT 1) AS gbp_per_usd
       FROM (SELECT DISTINCT date FROM {days}) d)"""

DONATIONS_IN_GBP_SQL = f"""
WITH {_RECEIPTS_SQL}, {_ASOF_SQL.format(days='rc')}
SELECT rc.date, rc.btc, pd.price_usd, pd.gbp_per_usd,
       CAST(rc.btc AS DOUBLE) * pd.price_usd * pd.gbp_per_usd AS gbp
FROM rc JOIN pd ON pd.date = rc.date
"""


def price_and_rate_as_of(ledger: Ledger, days: DataFrame) -> DataFrame:
    """(date, price_usd, gbp_per_usd) for each date, filled forward from earlier days."""
    price = as_of(days, daily_price(ledger.prices), "price", "price_usd")
    rate = as_of(days, ledger.fx_rates, "gbp_per_usd", "gbp_per_usd")
    return price.join(rate, "date")


def donations_in_gbp(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Pounds value of what ``target`` received per day, at that day's price and
    exchange rate (filled forward over days without quotes)."""
    ledger = Ledger(spark, tables_dir)
    # The receipts feed both the result and the date set of the price and
    # rate lookups; storing them (one row per day) runs the ledger join once.
    shared_root(spark)
    daily = _target_receipts(ledger, _target(ledger, target)).checkpoint()
    quotes = price_and_rate_as_of(ledger, daily)
    return daily.join(quotes, "date").select(
        "date", "btc", "price_usd", "gbp_per_usd",
        (F.col("btc").cast("double") * F.col("price_usd") * F.col("gbp_per_usd")).alias("gbp"))


DONOR_TOTALS_GBP_SQL = f"""
WITH {TARGET_CTE}, t AS ({_TARGET_OUTPUTS}),
f AS (SELECT i.* FROM t JOIN vin i ON i.txid = t.hash),
r AS (SELECT f.txid, s.address, s.value FROM f JOIN vout s ON s.hash = f.tx_hash AND s.n = f.vout
      WHERE s.address IS NOT NULL),
dated AS (SELECT r.address, r.value, DATE '1970-01-01' + CAST(floor(x.time / 86400) AS INTEGER) AS date
          FROM r JOIN transactions x ON x.tx_hash = r.txid WHERE x.time IS NOT NULL),
{_ASOF_SQL.format(days='dated')},
per_day AS (SELECT address, dated.date, CAST(sum(value) AS DECIMAL(30,8)) AS btc,
                   CAST(sum(value) AS DOUBLE) * price_usd * gbp_per_usd AS gbp
            FROM dated JOIN pd ON pd.date = dated.date
            WHERE price_usd IS NOT NULL AND gbp_per_usd IS NOT NULL
            GROUP BY address, dated.date, price_usd, gbp_per_usd)
SELECT address, CAST(coalesce(sum(btc), 0) AS DECIMAL(30,8)) AS total_btc,
       coalesce(CAST(sum(CAST(CAST(gbp AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE), 0) AS total_gbp
FROM per_day GROUP BY address ORDER BY total_gbp DESC, address ASC LIMIT 10
"""


def donor_totals_gbp(spark: SparkSession, tables_dir: str, target: str | None = None,
                     k: int = 10) -> DataFrame:
    """Top donors valued in pounds at the price and rate of the paying day."""
    ledger = Ledger(spark, tables_dir)
    resolved = fl.weighted_resolved_inputs(ledger.vout, ledger.vin, _target(ledger, target))
    per_payer = stored(resolved.where(F.col("address").isNotNull())
                       .groupBy("txid", "address")
                       .agg(F.sum(F.col("value") * F.col("weight").cast("decimal(10,0)"))
                            .cast("decimal(27,8)").alias("btc")), "donations-by-payer")
    days = act.transaction_day_counts(_among(ledger.transactions, per_payer, "txid"))
    # Stored once: it feeds both the valuation join and the lookup dates.
    shared_root(spark)
    dated = (per_payer.join(days, per_payer["txid"] == days["tx_hash"])
             .groupBy("address", "date")
             .agg(F.sum(F.col("btc") * F.col("copies").cast("decimal(10,0)"))
                  .cast(SUM_TYPE).alias("btc"))).checkpoint()
    quotes = price_and_rate_as_of(ledger, dated).where(
        F.col("price_usd").isNotNull() & F.col("gbp_per_usd").isNotNull())
    # Each (donor, day) is valued once; the daily values are then summed
    # exactly, so the total does not depend on the order days arrive in.
    valued = dated.join(quotes, "date").withColumn(
        "gbp", F.col("btc").cast("double") * F.col("price_usd") * F.col("gbp_per_usd"))
    totals = valued.groupBy("address").agg(
        F.coalesce(F.sum("btc"), F.lit(0)).cast(SUM_TYPE).alias("total_btc"),
        F.coalesce(act.exact_double_sum("gbp"), F.lit(0.0)).alias("total_gbp"))
    return fl.top_k(totals, "total_gbp", k)
