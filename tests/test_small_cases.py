"""Hand-sized ledgers with the awkward rows each job must handle."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainscope.operators import activity as act
from chainscope.operators import features as feat
from chainscope.operators import flows as fl
from chainscope.operators import models as mdl
from chainscope.sources import lines as ln
from chainscope.sources.text_io import parse_tuple_fields

TX_SCHEMA = "tx_hash string, block_hash string, time bigint, tx_in_count int, tx_out_count int"
VOUT_SCHEMA = "hash string, value decimal(20,8), n int, address string"
VIN_SCHEMA = "txid string, tx_hash string, vout int"
BLOCK_SCHEMA = "height bigint, hash string, time bigint, difficulty double"


@pytest.fixture()
def tx(spark):
    rows = [("t0", "b", 1230767999, 1, 1), ("t1", "b", 1230768000, 1, 2),
            ("t2", "b", 1230854399, 1, 2), ("t3", "b", 1230854400, 1, 3),
            ("t4", "b", 1420070399, 1, 1), ("t5", "b", 1420070400, 1, 1),
            ("t6", "b", None, 1, 1), ("t1", "b", 1230768000, 1, 2)]
    return spark.createDataFrame(rows, TX_SCHEMA)


@pytest.fixture()
def vout(spark):
    d = Decimal
    rows = [("t1", d(50), 0, "{A}"), ("t1", d(20), 1, "{B}"), ("t2", d(1), 0, "{T}"),
            ("t2", d(49), 1, "{A}"), ("t3", d(2), 0, "{T}"), ("t3", d(3), 1, "{T}"),
            ("t3", d(15), 2, "{B}"), ("t4", d(5), 0, "{C,T}"), ("t5", d(7), 0, "{TT}"),
            ("t5", None, 1, None)]
    return spark.createDataFrame(rows, VOUT_SCHEMA)


@pytest.fixture()
def vin(spark):
    rows = [("t2", "t1", 0), ("t3", "t1", 1), ("t3", "t9", 0), ("t5", "t3", 2), ("t5", "t2", None)]
    return spark.createDataFrame(rows, VIN_SCHEMA)


def test_monthly_bounds_and_copies(tx):
    got = {r["month"]: r["number_transactions"] for r in act.count_by_month(tx).collect()}
    # t0 is a second before 2009; t5 is the first second of 2015; t6 has no time.
    assert got == {"2009-01": 4, "2014-12": 1}


def test_monthly_independent_of_session_time_zone(spark, tx):
    before = sorted(act.count_by_month(tx).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(act.count_by_month(tx).collect()) == before
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_top_donors_pair_semantics(vout, vin):
    totals = fl.donor_totals(vout, vin, "T")
    got = {r["address"]: r["total_btc"] for r in totals.collect()}
    # t3 pays T twice, so its input from t1:1 ({B}, 20) counts twice; t9 dangles;
    # {TT} and the multi-signature {C,T} are not T.
    assert got == {"{A}": Decimal("50.00000000"), "{B}": Decimal("40.00000000")}


def test_top_donors_dedup(vout, vin):
    totals = fl.donor_totals(vout, vin, "T", dedupe=True)
    got = {r["address"]: r["total_btc"] for r in totals.collect()}
    assert got == {"{A}": Decimal("50.00000000"), "{B}": Decimal("20.00000000")}


def test_funding_inputs_repeat_per_paying_output(vout, vin):
    rows = sorted(tuple(r) for r in fl.funding_inputs(vout, vin, "T").collect())
    assert rows == [("t2", "t1", 0), ("t3", "t1", 1), ("t3", "t1", 1), ("t3", "t9", 0), ("t3", "t9", 0)]


def test_top_k_breaks_ties_by_address(spark):
    df = spark.createDataFrame([("{b}", 5), ("{a}", 5), ("{c}", 9)], "address string, total_btc int")
    assert [r["address"] for r in fl.top_k(df, "total_btc", 2).collect()] == ["{c}", "{a}"]


def test_daily_features_keep_days_in_every_series(spark, tx, vout):
    blocks = spark.createDataFrame(
        [(0, "h0", 1230768000, 1.0), (1, "h1", 1230800000, 2.0), (2, "h2", 1230854400, 4.0),
         (3, "h3", 1233446400, 16.0), (4, "h4", 1420070400, 8.0)], BLOCK_SCHEMA)
    rows = {r["date"]: r for r in feat.build_daily_features(tx, vout, blocks).collect()}
    day = rows[dt.date(2009, 1, 1)]
    # t1 appears twice, so its outputs pair twice: 2 * 70 plus t2's 50.
    assert day["number_transactions"] == 3
    assert day["volume_transacted_btc"] == Decimal("190.00000000")
    assert day["number_blocks"] == 2 and day["blocks_average_difficulty_per_day"] == 1.5
    assert dt.date(2009, 2, 1) not in rows  # a block with no transaction that day
    assert rows[dt.date(2015, 1, 1)]["volume_transacted_btc"] == Decimal("7.00000000")


def test_line_classification(spark):
    # Made-up export lines with the kinds of damage real exports carry.
    lines = spark.createDataFrame([
        ("transactions.csv", 0, "tx_hash,blockhash,time,tx_in_count,tx_out_count"),
        ("transactions.csv", 1, "a,b,1293840000.5,1,1"),
        ("transactions.csv", 2, "a,b, 1.3e9,1,1\r"),
        ("transactions.csv", 3, "tx_hash,blockhash,time,tx_in_count,tx_out_count"),
        ("transactions.csv", 4, "tx_hash,blockhash,time,tx_in_count,tx_out_count "),
        ("transactions.csv", 5, "a,b,soon,1,1"),
        ("transactions.csv", 6, "a,b,1.2.3,1,1"),
        ("transactions.csv", 7, "a,b,NaN,1,1"),
        ("transactions.csv", 8, "a,b,12,1"),
        ("vout.csv", 0, "hash,value,n,publicKey"),
        ("vout.csv", 1, "h,5e-05,0,{X}"),
        ("vout.csv", 2, "h,1,1,{X,Y}"),
        ("vout.csv", 3, "h,1,x,{X}"),
        ("vin.csv", 5, "txid,tx_hash,vout"),
        ("vin.csv", 6, "a,b,-"),
        ("vin.csv", 7, "a,b, 3"),
        ("prices.csv", 0, "Date,Open,High,Low,Close,Adj Close,Volume"),
        ("prices.csv", 1, "2010-07-17,1,1,1,1,null,1"),
        ("prices.csv", 2, "2010-07-18,1,1,1,1,0.06,1"),
        ("prices.csv", 3, "2010-02-30,1,1,1,1,0.06,1"),
    ], "file string, line_no bigint, line string")
    got = {(r["file"], r["line_no"]): r["status"] for r in ln.classify(lines).collect()}
    assert got[("transactions.csv", 0)] == "header"
    assert got[("transactions.csv", 3)] == "header"
    assert got[("transactions.csv", 4)] == "wrong_field_count" or got[("transactions.csv", 4)] == "bad_value"
    assert [got[("transactions.csv", i)] for i in (1, 2, 5, 6, 7, 8)] == [
        "accepted", "accepted", "bad_value", "bad_value", "bad_value", "wrong_field_count"]
    assert [got[("vout.csv", i)] for i in (1, 2, 3)] == ["accepted", "wrong_field_count", "bad_value"]
    assert [got[("vin.csv", i)] for i in (5, 6, 7)] == ["header", "bad_value", "accepted"]
    assert [got[("prices.csv", i)] for i in (1, 2, 3)] == ["bad_value", "accepted", "bad_value"]
    times = sorted(r["time"] for r in ln.parsed(lines, "transactions.csv").collect())
    assert times == [1293840000, 1300000000]
    values = [r["value"] for r in ln.parsed(lines, "vout.csv").collect()]
    assert values == [Decimal("0.00005000")]


def test_tuple_text_parse(spark):
    lines = spark.createDataFrame([("('2009-01-01', 2, 120.0, 1.5, 2, 3.0)",)], "line string")
    row = parse_tuple_fields(lines, feat.FEATURE_COLUMNS, feat.FEATURE_TYPES).first()
    assert tuple(row) == (dt.date(2009, 1, 1), 2, Decimal("120.00000000"), 1.5, 2, 3.0)


def test_metrics_match_definition(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    row = mdl.regression_summary(scored).first()
    assert row["n_rows"] == 3 and row["mse"] == pytest.approx(4 / 3) and row["r2"] == pytest.approx(-1.0)


def test_split_is_repeatable_and_complete(spark):
    days = spark.range(0, 400).select(F.date_from_unix_date(F.col("id").cast("int") + 14000).alias("date"))
    a = mdl.with_split(days).collect()
    b = mdl.with_split(days.repartition(7)).collect()
    assert sorted(a) == sorted(b) and len(a) == 400
    share = sum(r["split"] == "train" for r in a) / len(a)
    assert 0.7 < share < 0.9


def test_time_beyond_the_calendar_has_no_day(spark):
    """A time in microseconds is too far off to be a date, so it gives no row."""
    far = 1230768000 * 1_000_000
    tx = spark.createDataFrame([("t1", "b", 1230768000, 1, 1), ("t2", "b", far, 1, 1)], TX_SCHEMA)
    vout = spark.createDataFrame([("t1", Decimal(5), 0, "{A}"), ("t2", Decimal(7), 0, "{A}")], VOUT_SCHEMA)
    blocks = spark.createDataFrame([(1, "b", 1230768000, 2.0), (2, "c", far, 3.0)], BLOCK_SCHEMA)
    day = [dt.date(2009, 1, 1)]
    for table in (act.daily_transaction_count(tx), act.daily_block_stats(blocks), act.daily_volume(vout, tx), act.dated_outputs(vout, tx)):
        assert [r["date"] for r in table.collect()] == day


def test_many_copies_of_one_row(spark):
    heavy = spark.createDataFrame([("a", 2500), ("b", 1), ("c", 1000)], "x string, weight long")
    assert {r.x: r["count"] for r in fl.expand(heavy).groupBy("x").count().collect()} == {"a": 2500, "b": 1, "c": 1000}
