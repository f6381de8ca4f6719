"""Property checks of the line and time expressions against plain Python."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainscope.functions import field_count, is_finite_number, is_integer, trim_space, utc_day, utc_month

FIELD_TEXT = st.text(alphabet=st.sampled_from(list("0123456789,.-+eE aNx\t\r")), max_size=24)
SETTINGS = settings(max_examples=40, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_number(s: str) -> bool:
    s = s.strip(" \t\r\n\x0b\x0c")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", s):
        return False
    try:
        return math.isfinite(float(s))
    except ValueError:
        return False


def python_int(s: str) -> bool:
    s = s.strip(" \t\r\n\x0b\x0c")
    return bool(re.fullmatch(r"[+-]?[0-9]+", s)) and -2**31 <= int(s) < 2**31


@SETTINGS
@given(st.lists(FIELD_TEXT, min_size=1, max_size=30))
def test_field_checks_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    t = trim_space("s")
    rows = df.select("s", field_count("s").alias("n"), is_finite_number(t).alias("num"),
                     is_integer(t).alias("int")).collect()
    for r in rows:
        assert r["n"] == r["s"].count(",") + 1
        assert r["num"] == python_number(r["s"]), r["s"]
        assert r["int"] == python_int(r["s"]), r["s"]


@SETTINGS
@given(st.lists(st.integers(min_value=-4_000_000_000, max_value=8_000_000_000), min_size=1, max_size=40))
def test_utc_day_and_month_match_python(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "time bigint")
    rows = df.select("time", utc_day("time").alias("d"), utc_month("time").alias("m")).collect()
    for r in rows:
        want = dt.date(1970, 1, 1) + dt.timedelta(days=r["time"] // 86400)
        assert r["d"] == want
        assert r["m"] == f"{want.year:04d}-{want.month:02d}"


def test_dates_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(0,), (-1,), (1230767999,), (1230768000,)], "time bigint")
    before = df.select(utc_day("time"), utc_month("time"), F.col("time")).collect()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert df.select(utc_day("time"), utc_month("time"), F.col("time")).collect() == before
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
