"""Approximate reports stay within their stated bounds of the exact answers."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from chainscope.operators.sketches import _local_candidates
from chainscope.plans import sketches
from chainscope.plans.activity import sql_month
from chainscope.sqlcheck import duckdb_rows


def test_active_addresses_within_five_percent(spark, sf01):
    est = {r["month"]: r["active_addresses"] for r in
           sketches.approx_monthly_active_addresses(spark, sf01).collect()}
    _, rows = duckdb_rows(sf01, f"""
        SELECT {sql_month('t.time')} AS m, count(DISTINCT v.address) FROM vout v JOIN transactions t
        ON t.tx_hash = v.hash WHERE t.time >= 1230768000 AND t.time < 1420070400
        AND v.address IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_rank_error(spark, sf01):
    est = {r["month"]: r for r in sketches.approx_monthly_value_quantiles(spark, sf01).collect()}
    _, rows = duckdb_rows(sf01, f"""
        SELECT {sql_month('t.time')} AS m, list(v.value ORDER BY v.value) FROM vout v JOIN transactions t
        ON t.tx_hash = v.hash WHERE t.time >= 1230768000 AND t.time < 1420070400
        AND v.value IS NOT NULL GROUP BY 1""")
    for month, values in rows:
        n = len(values)
        assert est[month]["n_values"] == n
        for q, col in ((0.5, "median_btc"), (0.9, "p90_btc")):
            slack = 0.01 * n + 1
            ok = [v for i, v in enumerate(values, 1) if abs(i - q * n) <= slack]
            assert est[month][col] in ok


def test_hot_addresses_exact_counts(spark, sf01):
    got = {r["address"]: r["n_outputs"] for r in sketches.approx_hot_addresses(spark, sf01).collect()}
    _, rows = duckdb_rows(sf01, """
        WITH c AS (SELECT address, count(*) AS k FROM vout WHERE address IS NOT NULL GROUP BY 1)
        SELECT address, k FROM c WHERE k > 0.01 * (SELECT sum(k) FROM c)""")
    assert got == dict(rows)
    assert len(got) >= 1


def test_candidates_need_memory_for_few_values():
    def batches():
        for k in range(60):
            rare = [f"rare {k} {i}" for i in range(4_000)]
            yield pa.RecordBatch.from_pydict({"value": rare + ["early"] * (900 if k < 30 else 0) + ["late"] * (900 if k >= 30 else 0) + ["even"] * 450})

    tracemalloc.start()
    found = [v for batch in _local_candidates(0.05)(batches()) for v in batch.column(0).to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {"early", "late", "even"} <= set(found) and len(found) <= 20
    assert peak < 5_000_000
