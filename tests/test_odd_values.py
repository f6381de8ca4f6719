"""Single odd values give null or survive, and never end a job."""

import datetime

from pyspark.sql import functions as F

from chainscope.functions.hashing import md5_bucket
from chainscope.functions.time import utc_day
from chainscope.operators import flows
from chainscope.operators.models import regression_summary
from chainscope.plans.markets import volatility_series
from chainscope.sources.text_io import parse_tuple_fields, read_lines, tuple_line, write_lines


def test_time_in_microseconds_has_no_day(spark):
    df = spark.createDataFrame([(1_400_000_000_000_000_000,), (86_400,)], "t long")
    assert [r[0] for r in df.select(utc_day("t")).collect()] == [None, datetime.date(1970, 1, 2)]


def test_metrics_of_equal_labels(spark):
    row = regression_summary(spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")).first()
    assert row.mse == 1.0 and row.r2 is None


def test_price_of_zero(spark):
    day = datetime.date
    rows = [(day(2014, 1, k + 1), p) for k, p in enumerate([1.0, 0.0, 2.0, 4.0])]
    prices = spark.createDataFrame([(d, p, p, p, p, p, 1.0) for d, p in rows],
                                   "date date, open double, high double, low double, close double, adj_close double, volume double")
    assert volatility_series(prices).count() == 4


def test_bucket_ignores_the_session_time_zone(spark):
    df = spark.sql("SELECT date'2011-12-30' AS d")
    before, zone = df.select(md5_bucket("d")).first()[0], spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
        assert df.select(md5_bucket("d")).first()[0] == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_any_address_survives_tuple_text(spark, out_dir):
    addresses = ["{A}\r", "{O'B}", "{A,B}", "(x)", "a\\nb\\", "line\nbreak", "", "'", "None"]
    df = spark.createDataFrame([(a, k) for k, a in enumerate(addresses)], "address string, n int")
    write_lines(df.select(tuple_line(df, quoted=("address",)).alias("line")), out_dir)
    back = parse_tuple_fields(read_lines(spark, out_dir), ["address", "n"], ["string", "int"])
    assert [r.address for r in back.orderBy("n").collect()] == addresses


def test_donor_joins_do_not_shuffle_the_ledger(spark, tmp_path):
    """With tables above the broadcast threshold, only the stored small sides are moved."""
    pad = F.repeat(F.sha2(F.col("id").cast("string"), 256), F.lit(2))
    spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("hash"), F.lit(1).cast("decimal(20,8)").alias("value"), F.lit(0).alias("n"),
                               F.when(F.col("id") % 5000 == 0, "{T}").otherwise(pad).alias("address")).write.parquet(str(tmp_path / "vout"))
    spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("txid"), F.sha2((F.col("id") + 1).cast("string"), 256).alias("tx_hash"),
                               F.lit(0).alias("vout")).write.parquet(str(tmp_path / "vin"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
        totals = flows.donor_totals(spark.read.parquet(str(tmp_path / "vout")), spark.read.parquet(str(tmp_path / "vin")), "T")
        plan = totals._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and totals.count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_headers_of_very_many_export_files(spark):
    from chainscope.sources.lines import without_headers

    # Made-up export: 20,000 files of a header, a row and the header again.
    lines = spark.range(60_000).selectExpr("concat('part-', id % 20000, '.csv') as file", "id div 20000 as line_no",
                                           "if(id div 20000 = 1, 'a,b', concat('x,', id % 20000)) as line")
    rest = without_headers(lines)
    assert rest.count() == 20_000 and rest.where("line != 'a,b'").isEmpty()


def test_only_nulls_make_a_row_incomplete_but_fits_leave_out_nan_too(spark):
    from chainscope.operators.models import complete_rows, without_nulls

    rows = spark.createDataFrame([(1, 2.0), (2, float("nan")), (3, None)], "id int, x double")
    assert sorted(r["id"] for r in without_nulls(rows).collect()) == [1, 2]
    assert [r["id"] for r in complete_rows(rows).collect()] == [1]
