"""Wallets against a plain union of address sets, on made-up ledgers."""

import random
from decimal import Decimal

import pytest

from chainscope.operators.components import connected_components
from chainscope.plans import wallets

VOUT = "hash string, value decimal(20,8), n int, address string"
VIN = "txid string, tx_hash string, vout int"


def union(groups):
    """node -> set of all nodes that a chain of groups links it with."""
    found = {}
    for group in groups:
        whole = set(group).union(*(found.get(x, ()) for x in group))
        for x in whole:
            found[x] = whole
    return found


@pytest.mark.parametrize("seed", range(4))
def test_components_of_random_links(spark, seed):
    r = random.Random(seed)
    links = [(r.randrange(80 * (seed + 1)), r.randrange(80 * (seed + 1))) for _ in range(100)]
    links += [(1000 + i, 1001 + i) for i in range(70)] + [(5000, 5001 + i) for i in range(200)]  # a chain and a star
    r.shuffle(links)
    found = {x.node: x.root for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: min(whole) for x, whole in union(p for p in links if p[0] != p[1]).items()}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).collect() == []


@pytest.mark.parametrize("seed", range(3))
def test_wallets_equal_the_definition(spark, seed):
    r = random.Random(seed)
    addresses = [f"{{{c}{i}}}" for i in range(30) for c in "aB"] + ["{x,y}", "é", "~", "", None]
    vout = [(f"t{i // 3}", Decimal(1), i % 3, r.choice(addresses)) for i in range(240)]
    vin = [(f"s{r.randrange(90)}", f"t{r.randrange(85)}", r.choice([0, 1, 2, 2, None])) for _ in range(130)]
    vin += [("hub", f"t{i}", 0) for i in range(70, 80)] * 2
    owner = {(h, n): a for h, _, n, a in vout}
    spenders = {}
    for tx, h, n in vin:
        if owner.get((h, n)) is not None:
            spenders.setdefault(tx, set()).add(owner[h, n])
    whole = union(spenders.values())
    every = {a for a in owner.values() if a is not None}
    expected = {(a, min(g := whole.get(a, {a})), len(g)) for a in every}
    rows = wallets.cluster_addresses(spark.createDataFrame(vout + vout[:50], VOUT), spark.createDataFrame(vin, VIN)).collect()
    assert len(rows) == len(every) and {tuple(x) for x in rows} == expected


def test_transactions_are_stored_by_short_keys(spark, monkeypatch):
    types, store = [], wallets.stored
    monkeypatch.setattr(wallets, "stored", lambda df, name: types.extend(df.dtypes) or store(df, name))
    vout = spark.createDataFrame([("t" * 64, Decimal(1), n, a) for n, a in enumerate("abc")], VOUT)
    vin = spark.createDataFrame([("s" * 64, "t" * 64, n) for n in (0, 2)], VIN)
    assert {tuple(x) for x in wallets.cluster_addresses(vout, vin).collect()} == {("a", "a", 2), ("c", "a", 2), ("b", "b", 1)}
    assert ("txid", "binary") in types and {column for column, kind in types if kind == "string"} == {"address"}
