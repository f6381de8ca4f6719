"""Jobs over the raw CSV export lines: validation, parsing, and the monthly
count, top-donor and price-model questions answered straight from the text
files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.functions.text import INTEGER_PATTERN, ISO_DATE_PATTERN, NUMBER_PATTERN, field_count
from chainscope.operators import activity as act
from chainscope.operators import features as feat
from chainscope.operators import flows as fl
from chainscope.operators import models as mdl
from chainscope.plans.activity import monthly_count_lines
from chainscope.plans.flows import TARGET_CTE
from chainscope.plans.modelling import (
    _test,
    _train,
    compare_models,
    export_linear_predictions,
    forest_prediction_lines,
)
from chainscope.session import new_output_dir
from chainscope.sources import lines as ln
from chainscope.sources.tables import Ledger
from chainscope.sources.text_io import parse_tuple_fields, read_lines, tuple_line, write_lines


def _sql_trim(i: int) -> str:
    return f"regexp_replace(parts[{i + 1}], '^\\s+|\\s+$', '', 'g')"


def _sql_num(i: int) -> str:
    x = _sql_trim(i)
    return (f"(regexp_full_match({x}, '{NUMBER_PATTERN[1:-1]}') "
            f"AND coalesce(isfinite(TRY_CAST({x} AS DOUBLE)), false))")


def _sql_int(i: int, t: str = "INTEGER") -> str:
    x = _sql_trim(i)
    return f"(regexp_full_match({x}, '{INTEGER_PATTERN[1:-1]}') AND TRY_CAST({x} AS {t}) IS NOT NULL)"


def _sql_date(i: int) -> str:
    x = _sql_trim(i)
    return f"(regexp_full_match({x}, '{ISO_DATE_PATTERN[1:-1]}') AND TRY_CAST({x} AS DATE) IS NOT NULL)"


_REQUIRED = " ".join(f"WHEN '{k}' THEN {v}" for k, v in ln.REQUIRED_FIELDS.items())

CLASSIFIED_LINES_SQL = f"""
WITH h AS (SELECT file, arg_min(line, line_no) AS header FROM ledger_lines GROUP BY file),
x AS (SELECT l.file, l.line_no, l.line, l.line = h.header AS is_header,
             CAST(length(l.line) - length(replace(l.line, ',', '')) + 1 AS INTEGER) AS n_fields,
             string_split(l.line, ',') AS parts,
             CASE l.file {_REQUIRED} END AS required
      FROM ledger_lines l JOIN h ON h.file = l.file)
SELECT file, line_no, line, n_fields, parts, CASE
  WHEN is_header THEN 'header'
  WHEN required IS NULL OR n_fields <> required THEN 'wrong_field_count'
  WHEN NOT (CASE file
      WHEN 'transactions.csv' THEN {_sql_num(2)}
      WHEN 'vout.csv' THEN {_sql_num(1)} AND {_sql_int(2)}
      WHEN 'vin.csv' THEN {_sql_int(2)}
      WHEN 'blocks.csv' THEN {_sql_int(0, 'BIGINT')} AND {_sql_int(2, 'BIGINT')} AND {_sql_num(3)}
      WHEN 'prices.csv' THEN {_sql_date(0)} AND {_sql_num(5)}
      ELSE false END) THEN 'bad_value'
  ELSE 'accepted' END AS status
FROM x
"""

LEDGER_LINE_VALIDATION_SQL = f"SELECT file, line_no, status FROM ({CLASSIFIED_LINES_SQL})"


def validate_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Classify every line; write accepted lines as typed tables (one folder per
    file) and rejected lines with their status to ``quarantine``.

    The classified lines are written once (partitioned by file) and re-read,
    so the typed tables and the quarantine come from stored data rather than
    a second parse, and each typed table reads one file's partition.
    """
    classified = ln.classify(lines)
    stored = f"{output_dir}/classified"
    # Partitioned by file, so each typed table reads only its own file's lines.
    (classified.select("file", "line_no", "line", "status").write.mode("errorifexists")
     .partitionBy("file").parquet(stored))
    spark = lines.sparkSession
    table = spark.read.schema("line_no bigint, line string, status string, file string").parquet(stored)
    ok = table.where(F.col("status") == "accepted")
    for name, parser in ln.PARSERS.items():
        parser(ok.where(F.col("file") == name)).write.mode("errorifexists").parquet(
            f"{output_dir}/typed/{name.removesuffix('.csv')}")
    table.where(F.col("status") != "accepted").write.mode("errorifexists").parquet(
        f"{output_dir}/quarantine")
    return table.select("file", "line_no", "status")


def ledger_line_validation(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Every export line as header, wrong_field_count, bad_value or accepted."""
    lines = Ledger(spark, tables_dir).ledger_lines
    return validate_lines(lines, output_dir or new_output_dir(spark, "ledger_line_validation"))


DROP_HEADER_LINES_SQL = """
WITH h AS (SELECT file, arg_min(line, line_no) AS header FROM ledger_lines GROUP BY file)
SELECT l.file, l.line_no, l.line FROM ledger_lines l JOIN h ON h.file = l.file
WHERE l.line <> h.header
"""


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line except its file's header text, wherever that text recurs."""
    lines = Ledger(spark, tables_dir).ledger_lines
    return ln.without_headers(lines).select("file", "line_no", "line")


FIELD_COUNT_CHECK_SQL = f"""
SELECT file, line_no, n_fields,
       coalesce(n_fields = CASE file {_REQUIRED} END, false) AS ok
FROM ({CLASSIFIED_LINES_SQL}) WHERE status <> 'header'
"""


def field_count_check(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Field count of every non-header line and whether its file allows it;
    failing lines go to a quarantine table."""
    lines = Ledger(spark, tables_dir).ledger_lines
    checked = (ln.without_headers(lines)
               .withColumn("n_fields", field_count("line"))
               .withColumn("ok", F.coalesce(F.col("n_fields") == ln.required_fields(), F.lit(False))))
    path = output_dir or new_output_dir(spark, "field_count_quarantine")
    checked.where(~F.col("ok")).select("file", "line_no", "line", "n_fields").write.mode(
        "errorifexists").parquet(path)
    return checked.select("file", "line_no", "n_fields", "ok")


def _parsed_sql(file: str, select: str) -> str:
    return f"SELECT {select} FROM ({CLASSIFIED_LINES_SQL}) WHERE file = '{file}' AND status = 'accepted'"


def _sql_field(i: int) -> str:
    return f"parts[{i + 1}]"


PARSE_TRANSACTION_LINES_SQL = _parsed_sql(
    "transactions.csv",
    f"line_no, {_sql_field(0)} AS tx_hash, {_sql_field(1)} AS block_hash, "
    f"CAST(trunc(CAST({_sql_trim(2)} AS DOUBLE)) AS BIGINT) AS time")
PARSE_VOUT_LINES_SQL = _parsed_sql(
    "vout.csv",
    f"line_no, {_sql_field(0)} AS hash, CAST({_sql_trim(1)} AS DECIMAL(20,8)) AS value, "
    f"CAST({_sql_trim(2)} AS INTEGER) AS n, {_sql_field(3)} AS address")
PARSE_VIN_LINES_SQL = _parsed_sql(
    "vin.csv",
    f"line_no, {_sql_field(0)} AS txid, {_sql_field(1)} AS tx_hash, CAST({_sql_trim(2)} AS INTEGER) AS vout")
PARSE_BLOCK_LINES_SQL = _parsed_sql(
    "blocks.csv",
    f"line_no, CAST({_sql_trim(0)} AS BIGINT) AS height, {_sql_field(1)} AS hash, "
    f"CAST({_sql_trim(2)} AS BIGINT) AS time, CAST({_sql_trim(3)} AS DOUBLE) AS difficulty")
PARSE_PRICE_LINES_SQL = _parsed_sql(
    "prices.csv",
    f"line_no, CAST({_sql_trim(0)} AS DATE) AS date, CAST({_sql_trim(5)} AS DOUBLE) AS value_usd")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Ledger(spark, tables_dir).ledger_lines


def parse_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (line_no, tx_hash, block_hash, time) of accepted transaction lines."""
    return ln.parsed(_lines(spark, tables_dir), "transactions.csv")


def parse_vout_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (line_no, hash, value, n, address) of accepted output lines."""
    return ln.parsed(_lines(spark, tables_dir), "vout.csv")


def parse_vin_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (line_no, txid, tx_hash, vout) of accepted input lines."""
    return ln.parsed(_lines(spark, tables_dir), "vin.csv")


def parse_block_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (line_no, height, hash, time, difficulty) of accepted block lines."""
    return ln.parsed(_lines(spark, tables_dir), "blocks.csv")


def parse_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (line_no, date, value_usd) of accepted price lines."""
    return ln.parsed(_lines(spark, tables_dir), "prices.csv")


_TX = f"({PARSE_TRANSACTION_LINES_SQL})"
_VOUT = f"({PARSE_VOUT_LINES_SQL})"
_VIN = f"({PARSE_VIN_LINES_SQL})"
_BLOCKS = f"({PARSE_BLOCK_LINES_SQL})"
_PRICES = f"({PARSE_PRICE_LINES_SQL})"
_DAY = "DATE '1970-01-01' + CAST(floor({t} / 86400) AS INTEGER)"

MONTHLY_TRANSACTIONS_FROM_LINES_SQL = f"""
SELECT strftime({_DAY.format(t='time')}, '%Y-%m') AS month, count(*) AS number_transactions
FROM {_TX} WHERE time >= 1230768000 AND time < 1420070400 GROUP BY 1
"""


def monthly_transactions_from_lines(spark: SparkSession, tables_dir: str,
                                    output_dir: str | None = None) -> DataFrame:
    """Monthly counts from the raw transactions export, saved as sorted tuple text."""
    tx = parse_transaction_lines(spark, tables_dir)
    monthly = act.count_by_month(tx)
    path = output_dir or new_output_dir(spark, "monthly_transactions_text")
    write_lines(monthly_count_lines(monthly), path)
    return parse_tuple_fields(read_lines(spark, path), ["month", "number_transactions"],
                              ["string", "bigint"])


TOP_DONORS_FROM_LINES_SQL = f"""
WITH {TARGET_CTE},
v AS {_VOUT}, i AS {_VIN},
t AS (SELECT v.hash FROM v, tgt WHERE contains(v.address, '{{' || tgt.target || '}}')),
f AS (SELECT i.* FROM t JOIN i ON i.txid = t.hash),
r AS (SELECT s.address, s.value FROM f JOIN v s ON s.hash = f.tx_hash AND s.n = f.vout
      WHERE s.address IS NOT NULL AND s.address <> '')
SELECT address, CAST(coalesce(sum(value), 0) AS DECIMAL(30,8)) AS total_btc
FROM r GROUP BY address ORDER BY total_btc DESC, address ASC LIMIT 10
"""


def top_donors_from_lines(spark: SparkSession, tables_dir: str, target: str | None = None,
                          k: int = 10, output_dir: str | None = None) -> DataFrame:
    """Top donors of ``target`` from the raw output and input exports, saved as tuple text."""
    ledger = Ledger(spark, tables_dir)
    target = target if target is not None else ledger.address_of_owner()
    lines = ledger.ledger_lines
    headers = ln.file_headers(lines)
    vout_all = ln.parsed(lines, "vout.csv", headers)
    vout = vout_all.where(F.col("address") != "")
    vin = ln.parsed(lines, "vin.csv", headers)
    weighted = fl.weighted_funding_inputs(vout_all, vin, target)
    totals = (fl.resolve_inputs(weighted, vout).where(F.col("address").isNotNull())
              .groupBy("address")
              .agg(F.coalesce(F.sum(F.col("value") * F.col("weight").cast("decimal(10,0)")), F.lit(0))
                   .cast(fl.SUM_TYPE).alias("total_btc")))
    top = fl.top_k(totals, "total_btc", k)
    path = output_dir or new_output_dir(spark, "top_donors_text")
    write_lines(top.select(tuple_line(top, quoted=("address",)).alias("line")), path)
    return parse_tuple_fields(read_lines(spark, path), ["address", "total_btc"],
                              ["string", "decimal(30,8)"])


def features_from_lines(lines: DataFrame) -> DataFrame:
    headers = ln.file_headers(lines)
    tx = ln.parsed(lines, "transactions.csv", headers)
    vout = ln.parsed(lines, "vout.csv", headers)
    blocks = ln.parsed(lines, "blocks.csv", headers)
    return feat.build_daily_features(tx, vout, blocks)


DAILY_FEATURES_FROM_LINES_SQL = f"""
WITH tx AS {_TX}, v AS {_VOUT}, b AS {_BLOCKS},
c AS (SELECT {_DAY.format(t='time')} AS date, count(*) AS number_transactions FROM tx GROUP BY 1),
vol AS (SELECT {_DAY.format(t='tx.time')} AS date, CAST(sum(v.value) AS DECIMAL(30,8)) AS volume_transacted_btc
        FROM v JOIN tx ON v.hash = tx.tx_hash GROUP BY 1),
bs AS (SELECT {_DAY.format(t='time')} AS date, count(*) AS number_blocks,
              CAST(sum(CAST(CAST(difficulty AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE) AS combined_block_difficulty_per_day FROM b GROUP BY 1)
SELECT c.date, c.number_transactions, vol.volume_transacted_btc,
       bs.combined_block_difficulty_per_day / bs.number_blocks AS blocks_average_difficulty_per_day,
       bs.number_blocks, bs.combined_block_difficulty_per_day
FROM c JOIN vol ON vol.date = c.date JOIN bs ON bs.date = c.date
"""


def daily_features_from_lines(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """The daily feature table built from the raw exports, written sorted by date."""
    table = features_from_lines(_lines(spark, tables_dir))
    path = output_dir or new_output_dir(spark, "daily_features_from_lines")
    table.orderBy("date").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


DATED_OUTPUTS_FROM_LINES_SQL = f"""
WITH tx AS {_TX}, v AS {_VOUT}
SELECT {_DAY.format(t='tx.time')} AS date, v.value FROM v JOIN tx ON v.hash = tx.tx_hash
"""


def dated_outputs_from_lines(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """(date, value) per output line and matching transaction line, saved as tuple text."""
    lines = _lines(spark, tables_dir)
    headers = ln.file_headers(lines)
    tx = ln.parsed(lines, "transactions.csv", headers).where(F.col("time").isNotNull())
    vout = ln.parsed(lines, "vout.csv", headers)
    pairs = act.dated_outputs(vout, tx).select("date", "value")
    text = pairs.select(F.format_string("('%s', %s)", F.col("date").cast("string"),
                                        F.coalesce(F.col("value").cast("string"), F.lit("None")))
                        .alias("line"))
    path = output_dir or new_output_dir(spark, "dated_outputs_text")
    write_lines(text, path)
    return parse_tuple_fields(read_lines(spark, path), ["date", "value"], ["date", "decimal(20,8)"])


def price_models_from_lines(spark: SparkSession, tables_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Both price models trained from the raw exports and the raw price file.

    Reports test rows, MSE and R² for the linear model (R² left null for the
    forest), and saves both models' predictions, the linear CSV export and
    the linear terms.
    """
    lines = _lines(spark, tables_dir)
    features = features_from_lines(lines)
    prices = ln.parsed(lines, "prices.csv").select("date", "value_usd")
    data = mdl.with_split(mdl.complete_rows(features.join(prices, "date"))).cache()
    root = output_dir or new_output_dir(spark, "price_models_from_lines")
    linear_model = mdl.fit_linear(_train(data))
    forest_model = mdl.fit_forest(_train(data))
    linear = mdl.predict_linear(linear_model, _test(data)).cache()
    forest = mdl.predict_forest(forest_model, _test(data)).cache()
    linear.select("date", "value_usd", "prediction").write.mode("errorifexists").parquet(
        f"{root}/linear_predictions")
    forest.select("date", "value_usd", "prediction").write.mode("errorifexists").parquet(
        f"{root}/forest_predictions")
    export_linear_predictions(linear, f"{root}/linear_predictions_csv")
    write_lines(forest_prediction_lines(forest), f"{root}/forest_predictions_text")
    mdl.linear_terms(linear_model, spark).write.mode("errorifexists").parquet(f"{root}/linear_terms")
    result = compare_models({"linear": linear, "forest": forest}).withColumn(
        "r2", F.when(F.col("model") == "linear", F.col("r2")))
    return result
