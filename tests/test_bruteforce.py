"""Weighted joins equal the pair-by-pair definitions on random small ledgers.

The ledgers are made up for the test: few hashes and addresses so that
copies, repeated keys, null fields, multi-signature fields and dangling
inputs all occur.
"""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainscope.operators import activity as act
from chainscope.operators import flows as fl

HASHES = ["h0", "h1", "h2", "h3"]
ADDRESSES = ["{T}", "{A}", "{B}", "{TT}", "{A,T}", None]
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

vout_rows = st.lists(st.tuples(
    st.sampled_from(HASHES),
    st.one_of(st.none(), st.integers(0, 500).map(lambda c: Decimal(c) / 100)),
    st.integers(0, 2),
    st.sampled_from(ADDRESSES)), max_size=14)
vin_rows = st.lists(st.tuples(
    st.sampled_from(HASHES), st.sampled_from(HASHES + ["h9"]),
    st.one_of(st.none(), st.integers(0, 2))), max_size=12)
tx_rows = st.lists(st.tuples(
    st.sampled_from(HASHES), st.one_of(st.none(), st.integers(1230768000, 1230768000 + 3 * 86400))),
    max_size=8)


def brute_donors(vout, vin, target, dedupe):
    totals = defaultdict(lambda: Decimal(0))
    seen = set()
    paying = [t for t in vout if t[3] is not None and "{" + target + "}" in t[3]]
    for t in paying:
        for k, i in enumerate(vin):
            if i[0] != t[0]:
                continue
            if dedupe:
                if k in seen:
                    continue
                seen.add(k)
            for s in vout:
                if s[0] == i[1] and i[2] is not None and s[2] == i[2] and s[3] is not None:
                    totals[s[3]] += s[1] if s[1] is not None else 0
    return dict(totals)


@SETTINGS
@given(vout_rows, vin_rows, st.booleans())
def test_donor_totals_equal_pair_definition(spark, vout, vin, dedupe):
    vdf = spark.createDataFrame(vout, "hash string, value decimal(20,8), n int, address string")
    idf = spark.createDataFrame(vin, "txid string, tx_hash string, vout int")
    got = {r["address"]: r["total_btc"] for r in fl.donor_totals(vdf, idf, "T", dedupe).collect()}
    assert got == brute_donors(vout, vin, "T", dedupe)


@SETTINGS
@given(vout_rows, tx_rows)
def test_daily_volume_equals_pair_definition(spark, vout, txs):
    vdf = spark.createDataFrame(vout, "hash string, value decimal(20,8), n int, address string")
    tdf = spark.createDataFrame(txs, "tx_hash string, time bigint")
    got = {r["date"]: (r["volume_transacted_btc"], r["n_outputs"])
           for r in act.daily_volume(vdf, tdf).collect()}
    want = {}
    for tx_hash, time in txs:
        if time is None:
            continue
        day = dt.date(1970, 1, 1) + dt.timedelta(days=time // 86400)
        for h, value, _, _ in vout:
            if h == tx_hash:
                total, count = want.get(day, (None, 0))
                if value is not None:
                    total = (total or Decimal(0)) + value
                want[day] = (total, count + 1)
    assert got == want


def _write(spark, tmp, vout, vin):
    import os

    from chainscope.sources.tables import table_path

    root = str(tmp)
    spark.createDataFrame(vout, "hash string, value decimal(20,8), n int, address string") \
        .write.mode("overwrite").parquet(table_path(root, "vout"))
    spark.createDataFrame(vin, "txid string, tx_hash string, vout int") \
        .write.mode("overwrite").parquet(table_path(root, "vin"))
    assert os.path.isdir(table_path(root, "vout"))
    return root


def brute_hops(vout, vin, target, max_hops):
    seen = {"{" + target + "}"}
    frontier = set(seen)
    out = {}
    for hop in range(1, max_hops + 1):
        paying = {h for h, _, _, a in vout if a in frontier}
        spent = {(th, v) for tx, th, v in vin if tx in paying and v is not None}
        found = {a for h, _, n, a in vout if (h, n) in spent and a is not None} - seen
        if not found:
            break
        for a in found:
            out[a] = hop
        seen |= found
        frontier = found
    return out


def brute_balances(vout, vin):
    outputs = {}
    for h, value, n, a in vout:
        outputs[(h, n)] = (value, a)
    spent = {(th, v) for _, th, v in vin if v is not None}
    result = {}
    for key, (value, a) in outputs.items():
        if a is None:
            continue
        rec, sp, unspent = result.get(a, (Decimal(0), Decimal(0), 0))
        v = value if value is not None else Decimal(0)
        if key in spent:
            sp += v
        else:
            unspent += 1
        result[a] = (rec + v, sp, unspent)
    return {a: (r, s, r - s, u) for a, (r, s, u) in result.items()}


# Rows sharing hash and n are exact copies; half of the rows appear twice.
consistent_vout = vout_rows.map(
    lambda rows: list({(h, n): (h, v, n, a) for h, v, n, a in rows}.values())).map(
    lambda rows: rows + rows[: len(rows) // 2])


@SETTINGS
@given(consistent_vout, vin_rows)
def test_hops_and_balances_equal_definitions(spark, tmp_path_factory, vout, vin):
    from chainscope.plans import flows

    root = _write(spark, tmp_path_factory.mktemp("ledger"), vout, vin)
    hops = {r["address"]: r["hop"] for r in flows.funding_trace_hops(spark, root, target="T").collect()}
    assert hops == brute_hops(vout, vin, "T", 3)
    balances = {r["address"]: (r["received_btc"], r["spent_btc"], r["balance_btc"], r["n_unspent"])
                for r in flows.address_balances(spark, root).collect()}
    assert balances == brute_balances(vout, vin)
