"""Streaming jobs over small made-up arrivals, stopped and resumed."""

import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chainscope.sources import attempts
from chainscope.streaming import jobs
from chainscope.streaming.store import BatchStore


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_monthly_counts_survive_restart_and_late_rows(spark, tmp_path):
    src, root = str(tmp_path / "in"), str(tmp_path / "out")
    schema = jobs.TRANSACTIONS_SCHEMA
    _land(spark, [("a", "b", 1230768000, 1, 1), ("b", "b", 1233446400, 1, 1)], schema, src)
    first = {r["month"]: r["number_transactions"] for r in
             jobs.run_monthly_transactions_stream(spark, src, root).collect()}
    assert first == {"2009-01": 1, "2009-02": 1}
    # A late row for January, a null time and an out-of-range time arrive later.
    _land(spark, [("c", "b", 1230800000, 1, 1), ("d", "b", None, 1, 1), ("e", "b", 0, 1, 1)], schema, src)
    again = {r["month"]: r["number_transactions"] for r in
             jobs.run_monthly_transactions_stream(spark, src, root).collect()}
    assert again == {"2009-01": 2, "2009-02": 1}


def test_donations_any_arrival_order(spark, tmp_path):
    vout_src, vin_src = str(tmp_path / "vout"), str(tmp_path / "vin")
    root = str(tmp_path / "out")
    d = Decimal
    # The spent output arrives first, then the input, then the paying outputs.
    _land(spark, [("t1", d(50), 0, "{A}")], jobs.VOUT_SCHEMA, vout_src)
    _land(spark, [("t2", "t1", 0)], jobs.VIN_SCHEMA, vin_src)
    jobs.run_donations_stream(spark, vout_src, vin_src, "T", root)
    _land(spark, [("t2", d(1), 0, "{T}"), ("t2", d(2), 1, "{T}")], jobs.VOUT_SCHEMA, vout_src)
    got = {r["address"]: r["total_btc"] for r in
           jobs.run_donations_stream(spark, vout_src, vin_src, "T", root).collect()}
    assert got == {"{A}": d("100.00000000")}


@pytest.fixture()
def settings(spark):
    """Sets Spark settings for one test."""
    before = {}

    def change(**values):
        for name, value in values.items():
            key = f"spark.sql.{name.replace('__', '.')}"
            before[key] = spark.conf.get(key)
            spark.conf.set(key, value)
    yield change
    for key, value in before.items():
        spark.conf.set(key, value)


def test_donations_leave_the_ledger_unshuffled(spark, settings, tmp_path):
    settings(autoBroadcastJoinThreshold="20000")
    ids = spark.range(50_000).withColumn("hash", F.sha2(F.col("id").cast("string"), 256))
    ids.select("hash", F.lit(1).cast("decimal(20,8)").alias("value"), F.lit(0).alias("n"),
               F.when(F.col("id") < 5, "{T}").otherwise("{A}").alias("address")).write.parquet(str(tmp_path / "vout"))
    outputs = spark.read.parquet(str(tmp_path / "vout"))
    inputs = outputs.select(F.col("hash").alias("txid"), F.col("hash").alias("tx_hash"), F.col("n").alias("vout"))
    payments = jobs._kept(jobs._payments(outputs.where("address = '{T}'").select("hash")))
    totals = jobs._contributions(jobs._kept(jobs._funding(inputs, payments)), outputs)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [tuple(r) for r in totals.collect()] == [("{T}", Decimal(5), 5)]


def test_a_large_bucket_is_written_by_many_tasks(spark, settings, tmp_path):
    settings(adaptive__advisoryPartitionSizeInBytes="20k")
    store = BatchStore(spark, str(tmp_path / "rows"), ["key"], 1)
    store.append(spark.range(0, 160_000, 1, 16).select(F.lit("k").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("text")), 0)
    sizes = [r["count"] for r in store.rows().groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 160_000 and max(sizes) <= 20_000


def test_raw_lines_header_arriving_late(spark, tmp_path):
    src, root = str(tmp_path / "in"), str(tmp_path / "out")
    schema = jobs.LINES_SCHEMA
    _land(spark, [("vin.csv", 5, "a,b,1"), ("vin.csv", 6, "txid,tx_hash,vout")], schema, src)
    jobs.run_raw_lines_ingest(spark, src, root)
    # The file's first line arrives last and turns line 6 into a repeated header.
    _land(spark, [("vin.csv", 0, "txid,tx_hash,vout")], schema, src)
    got = {r["line_no"]: r["status"] for r in jobs.run_raw_lines_ingest(spark, src, root).collect()}
    assert got == {0: "header", 5: "accepted", 6: "header"}
    assert os.path.isdir(os.path.join(root, "typed", "vin"))
    typed = [tuple(r) for r in jobs.ingested_lines(spark, root, "vin.csv").select(
        "line_no", "txid", "tx_hash", "vout").collect()]
    assert typed == [(5, "a", "b", 1)]
    rejected = sorted((r["line_no"], r["status"]) for r in jobs.quarantined_lines(spark, root).collect())
    assert rejected == [(0, "header"), (6, "header")]


def test_daily_features_outputs_before_transactions(spark, tmp_path):
    tx_src, vout_src, blk_src = (str(tmp_path / n) for n in ("tx", "vout", "blocks"))
    root = str(tmp_path / "out")
    d = Decimal
    # Made-up rows: the outputs and the block arrive before their transaction.
    _land(spark, [("t1", d(5), 0, "{A}"), ("t1", d(2), 1, "{B}")], jobs.VOUT_SCHEMA, vout_src)
    _land(spark, [(0, "h0", 1230768000, 2.5)], jobs.BLOCKS_SCHEMA, blk_src)
    _land(spark, [("t0", "b", 1230768100, 1, 1)], jobs.TRANSACTIONS_SCHEMA, tx_src)
    first = jobs.run_daily_features_stream(spark, tx_src, vout_src, blk_src, root, buckets=4).collect()
    assert first == []  # the only transaction so far has no outputs
    _land(spark, [("t1", "b", 1230768200, 1, 2), ("t1", "b", 1230768200, 1, 2)],
          jobs.TRANSACTIONS_SCHEMA, tx_src)
    _land(spark, [("t0", d(1), 0, "{C}")], jobs.VOUT_SCHEMA, vout_src)
    rows = jobs.run_daily_features_stream(spark, tx_src, vout_src, blk_src, root, buckets=4).collect()
    assert len(rows) == 1
    row = rows[0]
    # Three transaction rows; t1's two outputs pair with both of its copies.
    assert row["number_transactions"] == 3
    assert row["volume_transacted_btc"] == d("15.00000000")
    assert row["number_blocks"] == 1 and row["combined_block_difficulty_per_day"] == 2.5


def _interrupt(monkeypatch, at):
    """Stops the job within its write number ``at``: one of its files and the marker are missing then."""
    write, calls = attempts.write_attempt, []

    def broken(df, folder, partition_by=()):
        write(df, folder, partition_by)
        calls.append(folder)
        if len(calls) == at:
            for path in [*Path(folder).rglob("_SUCCESS"), *list(Path(folder).rglob("*.parquet"))[:1]]:
                path.unlink()
            raise OSError("stopped by the test")

    monkeypatch.setattr(attempts, "write_attempt", broken)


@pytest.mark.parametrize("job, at", [("monthly", 1), ("features", 2), ("features", 3), ("features", 4),
                                     ("donations", 1), ("donations", 5), ("donations", 6), ("lines", 1), ("lines", 4)])
def test_a_batch_that_was_interrupted_is_completed(spark, tmp_path, monkeypatch, job, at):
    tx, vout, vin, blocks, lines, root = (str(tmp_path / n) for n in ("tx", "vout", "vin", "blocks", "lines", "out"))
    d = Decimal
    # Made-up rows.
    _land(spark, [("t1", "b", 1230768000, 1, 1), ("t2", "b", 1230854400, 1, 1)], jobs.TRANSACTIONS_SCHEMA, tx)
    _land(spark, [("t1", d(3), 0, "{A}"), ("t1", d(7), 1, "{B}"), ("t2", d(1), 0, "{T}")], jobs.VOUT_SCHEMA, vout)
    _land(spark, [("t2", "t1", 0), ("t2", "t1", 1)], jobs.VIN_SCHEMA, vin)
    _land(spark, [(0, "h0", 1230768000, 2.5), (1, "h1", 1230854400, 2.5)], jobs.BLOCKS_SCHEMA, blocks)
    _land(spark, [("vin.csv", 0, "txid,tx_hash,vout"), ("vin.csv", 1, "a,b,1"), ("vin.csv", 2, "a,b")], jobs.LINES_SCHEMA, lines)
    run, columns, expected = {
        "monthly": (lambda: jobs.run_monthly_transactions_stream(spark, tx, root), ["month", "number_transactions"], [("2009-01", 2)]),
        "features": (lambda: jobs.run_daily_features_stream(spark, tx, vout, blocks, root, buckets=4),
                     ["number_transactions", "volume_transacted_btc"], [(1, d(1)), (1, d(10))]),
        "donations": (lambda: jobs.run_donations_stream(spark, vout, vin, "T", root, buckets=4), ["address", "total_btc"], [("{A}", d(3)), ("{B}", d(7))]),
        "lines": (lambda: jobs.run_raw_lines_ingest(spark, lines, root), ["line_no", "status"], [(0, "header"), (1, "accepted"), (2, "wrong_field_count")]),
    }[job]
    with monkeypatch.context() as patched:
        _interrupt(patched, at)
        with pytest.raises(Exception, match="stopped by the test"):
            run()
    assert sorted(map(tuple, run().select(columns).collect())) == expected
    if job == "lines":
        assert jobs.ingested_lines(spark, root, "vin.csv").count() == 1
        assert jobs.quarantined_lines(spark, root).count() == 2
