"""Money flows through the spend graph.

An input (vin row) names the output it spends by ``(tx_hash, vout)`` =
``(vout.hash, vout.n)``.  The donor question follows that edge one hop back
from the transactions that paid a target address.

Skew plan: a target address may receive a large share of all outputs, and a
transaction may pay it many times.  Rather than pairing every target output
with every input of its transaction, target outputs are first counted per
transaction (``weight``); each input then joins to at most one weight row, and
sums are multiplied by the weight.  The result equals the pair-wise definition
without ever materialising the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.functions.text import contains_address
from chainscope.session import stored

SUM_TYPE = "decimal(30,8)"
COPIES_AT_ONCE = 1000


def outputs_to(vout: DataFrame, target: str) -> DataFrame:
    """Outputs whose address field contains ``{target}`` (case-sensitive)."""
    return vout.where(contains_address("address", target))


def paying_weights(vout: DataFrame, target: str) -> DataFrame:
    """(pay_hash, weight): number of target outputs per paying transaction."""
    return (outputs_to(vout.select("hash", "address"), target)
            .groupBy(F.col("hash").alias("pay_hash"))
            .agg(F.count(F.lit(1)).alias("weight")))


def weighted_funding_inputs(vout: DataFrame, vin: DataFrame, target: str,
                            dedupe: bool = False) -> DataFrame:
    """Inputs of paying transactions with the number of pairs each stands for.

    ``dedupe=False`` weights each input by its transaction's target-output
    count (pair semantics); ``dedupe=True`` counts every funding input once.
    """
    weights = stored(paying_weights(vout, target), "paying-transactions")
    joined = vin.join(weights, vin["txid"] == weights["pay_hash"], "inner")
    w = F.lit(1).cast("bigint") if dedupe else F.col("weight")
    return joined.select("txid", "tx_hash", "vout", w.alias("weight"))


def expand(df: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Repeat each row ``weight`` times, for outputs defined as multisets.

    Only jobs whose result is the list of pairs itself call this, as their
    last step; every total is computed from the weights instead.  The copies
    are made ``COPIES_AT_ONCE`` at a time, so a heavy row needs little memory.
    """
    weight = F.col(weight_col)
    parts = F.sequence(F.lit(0).cast("bigint"), F.floor((weight - 1) / COPIES_AT_ONCE))
    size = F.least(F.lit(COPIES_AT_ONCE), weight - F.col("_part") * COPIES_AT_ONCE).cast("int")
    return (df.where(weight > 0).withColumn("_part", F.explode(parts))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), size)))
            .drop("_part", "_copy", weight_col))


def funding_inputs(vout: DataFrame, vin: DataFrame, target: str) -> DataFrame:
    """One vin row per pair of target output and input of its transaction."""
    return expand(weighted_funding_inputs(vout, vin, target))


def resolve_inputs(inputs: DataFrame, vout: DataFrame) -> DataFrame:
    """Attach the spent output's address and value; dangling inputs drop out.

    Integer equality on the output index; a null index never matches.
    """
    spent = vout.select(F.col("hash").alias("s_hash"), F.col("n").alias("s_n"),
                        "address", "value")
    joined = inputs.join(spent, (inputs["tx_hash"] == spent["s_hash"])
                         & (inputs["vout"] == spent["s_n"]), "inner")
    return joined.drop("s_hash", "s_n")


def weighted_resolved_inputs(vout: DataFrame, vin: DataFrame, target: str,
                             dedupe: bool = False) -> DataFrame:
    return resolve_inputs(stored(weighted_funding_inputs(vout, vin, target, dedupe), "funding-inputs"), vout)


def donor_totals(vout: DataFrame, vin: DataFrame, target: str,
                 dedupe: bool = False) -> DataFrame:
    """(address, total_btc, funding_inputs) over every donor of ``target``."""
    resolved = weighted_resolved_inputs(vout, vin, target, dedupe)
    amount = F.col("value") * F.col("weight").cast("decimal(10,0)")
    return (resolved.where(F.col("address").isNotNull())
            .groupBy("address")
            .agg(F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_TYPE).alias("total_btc"),
                 F.sum("weight").alias("funding_inputs")))


def top_k(df: DataFrame, by: str, k: int, tie: str = "address") -> DataFrame:
    """The ``k`` largest rows by ``by``, ties broken by ``tie`` ascending.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own k best rows, so no full sort or single-task collect happens.
    """
    return df.orderBy(F.col(by).desc(), F.col(tie).asc()).limit(k)


def top_k_per_group(df: DataFrame, group: str, by: str, k: int,
                    tie: str = "address") -> DataFrame:
    """Per group, the ``k`` largest rows with a 1-based ``rank``.

    Input is already aggregated to one row per (group, member), so the window
    partitions hold one row per member, not raw ledger rows.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(group).orderBy(F.col(by).desc(), F.col(tie).asc())
    return (df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))
