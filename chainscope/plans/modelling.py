"""Price models: can daily ledger activity explain (or forecast) the price?

Every job here starts from the training table (daily features with the same
day's price).  It has one row per priced day, so it is written once, cached
and shared by both models; the model fits themselves are ``pyspark.ml``
estimators that aggregate over partitions.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.operators import features as feat
from chainscope.operators import models as mdl
from chainscope.operators.prices import daily_price
from chainscope.plans.features import TRAINING_TABLE_SQL, training_rows, write_table
from chainscope.plans.markets import volatility_series
from chainscope.session import new_output_dir, shared_root
from chainscope.sources.tables import Ledger
from chainscope.sources.text_io import write_lines

_BUCKET = "CAST('0x' || substr(md5(strftime(date, '%Y-%m-%d')), 1, 8) AS BIGINT)"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT date, value_usd, CASE WHEN {_BUCKET} % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM ({TRAINING_TABLE_SQL})
"""


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-table rows marked 'train' or 'test' by a hash of the date."""
    return mdl.with_split(training_rows(Ledger(spark, tables_dir))).select(
        "date", "value_usd", "split")


MODEL_FEATURES_SQL = f"""
SELECT date, value_usd AS label,
       [CAST(number_transactions AS DOUBLE), CAST(volume_transacted_btc AS DOUBLE),
        blocks_average_difficulty_per_day, combined_block_difficulty_per_day,
        CAST(number_blocks AS DOUBLE)] AS linear_features,
       [CAST(number_transactions AS DOUBLE), CAST(volume_transacted_btc AS DOUBLE),
        blocks_average_difficulty_per_day, CAST(number_blocks AS DOUBLE)] AS forest_features
FROM ({TRAINING_TABLE_SQL})
WHERE COLUMNS(*) IS NOT NULL
"""


def model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear (five) and forest (four) feature arrays with the label."""
    rows = mdl.without_nulls(training_rows(Ledger(spark, tables_dir)))
    return mdl.feature_arrays(rows)


def prepared_training(spark: SparkSession, tables_dir: str, persist_dir: str | None = None) -> DataFrame:
    """Complete training rows with their split, cached for repeated fits.

    The rows are first stored in the shared folder (in ``persist_dir`` when
    given, else as a checkpoint), so the fits - and any recomputation after
    a lost executor - read stored rows instead of re-running the ledger
    aggregations.
    """
    rows = training_rows(Ledger(spark, tables_dir))
    if persist_dir is not None:
        rows = write_table(rows, persist_dir)
    else:
        shared_root(spark)
        rows = rows.checkpoint()
    return mdl.with_split(mdl.complete_rows(rows)).cache()


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def _test(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "test")


def export_linear_predictions(scored: DataFrame, path: str) -> None:
    """CSV with header: prediction, value_usd, features as JSON array text, date."""
    (scored.select("prediction", "value_usd", mdl.vector_text("features").alias("features"),
                   F.col("date").cast("string").alias("date"))
     .write.mode("errorifexists").option("header", True).csv(path))


def linear_price_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Elastic-net model (penalty 0.3, L1 share 0.8, 10 iterations) scored on test days.

    Test predictions are also exported as CSV with a header.
    """
    data = prepared_training(spark, tables_dir)
    model = mdl.fit_linear(_train(data))
    scored = mdl.predict_linear(model, _test(data))
    export_linear_predictions(scored, output_dir or new_output_dir(spark, "linear_predictions"))
    return scored.select("date", "value_usd", "prediction")


def linear_model_terms(spark: SparkSession, tables_dir: str, max_iter: int = 10) -> DataFrame:
    """Fitted coefficient of each linear feature, in vector order, then the intercept."""
    data = prepared_training(spark, tables_dir)
    return mdl.linear_terms(mdl.fit_linear(_train(data), max_iter=max_iter), spark)


def linear_model_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same elastic-net objective solved to convergence (iteration cap lifted)."""
    data = prepared_training(spark, tables_dir)
    model = mdl.fit_linear(_train(data), max_iter=100000, tol=0.0)
    return mdl.linear_terms(model, spark)


SINGLE_FEATURE_ELASTIC_NET_SQL = f"""
WITH t AS (SELECT CAST(number_transactions AS DOUBLE) AS x, value_usd AS y
           FROM ({TRAINING_TABLE_SQL}) WHERE {_BUCKET} % 100 < 80
             AND number_transactions IS NOT NULL AND value_usd IS NOT NULL),
s AS (SELECT corr(x, y) AS r, stddev_pop(x) AS sx, stddev_pop(y) AS sy, avg(x) AS mx, avg(y) AS my,
             count(*) AS n FROM t),
k AS (SELECT sign(r) * greatest(abs(r) - 0.3 * 0.8 / sy, 0) / (1 + 0.3 * (1 - 0.8) / sy) * sy / sx AS slope,
             my, mx, n FROM s)
SELECT slope, my - slope * mx AS intercept, n AS n_rows FROM k
"""


def single_feature_elastic_net(spark: SparkSession, tables_dir: str, reg: float = 0.3,
                               l1_ratio: float = 0.8) -> DataFrame:
    """Closed-form elastic net of price on daily transaction count alone,
    over every training row of the split (other features may be null)."""
    rows = mdl.with_split(training_rows(Ledger(spark, tables_dir)))
    train = (_train(rows).select(F.col("number_transactions").cast("double").alias("x"),
                                 F.col("value_usd").alias("y"))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    s = train.agg(F.corr("x", "y").alias("r"), F.stddev_pop("x").alias("sx"),
                  F.stddev_pop("y").alias("sy"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                  F.count(F.lit(1)).alias("n_rows"))
    r, sx, sy = F.col("r"), F.col("sx"), F.col("sy")
    slope = (F.signum(r) * F.greatest(F.abs(r) - F.lit(reg * l1_ratio) / sy, F.lit(0.0))
             / (F.lit(1.0) + F.lit(reg * (1 - l1_ratio)) / sy) * sy / sx)
    return s.select(slope.alias("slope"), "mx", "my", "n_rows").select(
        "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "n_rows")


def forest_prediction_lines(scored: DataFrame) -> DataFrame:
    """"((label, prediction), 'yyyy-MM-dd')" text per test row."""
    return scored.select(F.format_string("((%s, %s), '%s')", F.col("value_usd").cast("string"),
                                         F.col("prediction").cast("string"),
                                         F.col("date").cast("string")).alias("line"))


def forest_price_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Regression forest (100 trees, depth 4, 32 bins) scored on test days.

    Test rows are also saved as ((label, prediction), date) text tuples.
    """
    data = prepared_training(spark, tables_dir)
    model = mdl.fit_forest(_train(data))
    scored = mdl.predict_forest(model, _test(data))
    write_lines(forest_prediction_lines(scored), output_dir or new_output_dir(spark, "forest_predictions"))
    return scored.select("date", "value_usd", "prediction")


def compare_models(scored_by_model: dict[str, DataFrame]) -> DataFrame:
    """(model, test_rows, mse, r2) for each model's scored test rows."""
    parts = []
    for name, scored in scored_by_model.items():
        summary = mdl.regression_summary(scored, "value_usd", "prediction")
        parts.append(summary.select(F.lit(name).alias("model"),
                                    F.col("n_rows").alias("test_rows"), "mse", "r2"))
    return reduce(DataFrame.unionByName, parts)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear and forest test errors side by side on one shared split."""
    data = prepared_training(spark, tables_dir)
    linear = mdl.predict_linear(mdl.fit_linear(_train(data)), _test(data))
    forest = mdl.predict_forest(mdl.fit_forest(_train(data)), _test(data))
    return compare_models({"linear": linear, "forest": forest})


def price_models(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The modelling job end to end: write the training table, fit both models
    once on the cached copy, write both models' test predictions and the linear
    terms, and return the test errors."""
    root = output_dir or new_output_dir(spark, "price_models")
    data = prepared_training(spark, tables_dir, persist_dir=f"{root}/training")
    linear_model = mdl.fit_linear(_train(data))
    forest_model = mdl.fit_forest(_train(data))
    linear = mdl.predict_linear(linear_model, _test(data)).cache()
    forest = mdl.predict_forest(forest_model, _test(data)).cache()
    export_linear_predictions(linear, f"{root}/linear_predictions")
    write_lines(forest_prediction_lines(forest), f"{root}/forest_predictions")
    mdl.linear_terms(linear_model, spark).write.mode("errorifexists").parquet(f"{root}/linear_terms")
    result = compare_models({"linear": linear, "forest": forest})
    result.write.mode("errorifexists").parquet(f"{root}/comparison")
    return spark.read.parquet(f"{root}/comparison")


def forecast_horizon_errors(spark: SparkSession, tables_dir: str, cutoff: str = "2013-09-30",
                            horizons: tuple[int, ...] = (1, 7, 30, 90)) -> DataFrame:
    """Test error of predicting the price ``h`` days ahead from today's features.

    Examples pair a feature day with the mean price on day + h.  The model
    trains on examples whose label day is at or before the cutoff and is
    tested on feature days after it.
    """
    ledger = Ledger(spark, tables_dir)
    shared_root(spark)
    features = mdl.complete_rows(feat.build_daily_features(
        ledger.transactions, ledger.vout, ledger.blocks)).checkpoint().cache()
    price = daily_price(ledger.prices)
    cut = F.lit(_dt.date.fromisoformat(cutoff))
    rows = []
    for h in horizons:
        labelled = price.select(F.date_sub("date", h).alias("date"), F.col("price").alias("value_usd"))
        examples = features.join(labelled, "date")
        train = examples.where(F.date_add("date", h) <= cut).cache()
        test = examples.where(F.col("date") > cut)
        n_train = train.count()
        if n_train:
            scored = mdl.predict_linear(mdl.fit_linear(train), test)
            summary = mdl.regression_summary(scored, "value_usd", "prediction")
            part = summary.select(F.lit(h).alias("horizon_days"), F.lit(n_train).alias("train_rows"),
                                  F.col("n_rows").alias("test_rows"), "mse")
        else:
            part = test.agg(F.lit(h).alias("horizon_days"), F.lit(0).cast("bigint").alias("train_rows"),
                            F.count(F.lit(1)).alias("test_rows"), F.lit(None).cast("double").alias("mse"))
        rows.append(part)
    return reduce(DataFrame.unionByName, rows).select(
        F.col("horizon_days").cast("int"), F.col("train_rows").cast("bigint"),
        "test_rows", "mse")


def error_by_volatility(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Linear-model test error per quartile of trailing price volatility.

    Quartiles use ``ntile`` over the scored test days, a calendar-bounded set.
    """
    data = prepared_training(spark, tables_dir)
    scored = mdl.predict_linear(mdl.fit_linear(_train(data)), _test(data)).select(
        "date", "value_usd", "prediction")
    vol = volatility_series(Ledger(spark, tables_dir).prices, days).select("date", "volatility")
    joined = scored.join(vol, "date").where(F.col("volatility").isNotNull())
    w = Window.orderBy("volatility", "date", "value_usd")
    grouped = joined.withColumn("quartile", F.ntile(4).over(w))
    err = F.col("value_usd") - F.col("prediction")
    return (grouped.groupBy("quartile")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("volatility").alias("min_volatility"),
                 F.max("volatility").alias("max_volatility"), F.avg(err * err).alias("mse"))
            .select(F.col("quartile").cast("int"), "n_rows", "min_volatility", "max_volatility", "mse"))
