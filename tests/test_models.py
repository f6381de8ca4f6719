"""Model jobs: objective checks, determinism and sanity bounds."""

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from chainscope.operators import models as mdl
from chainscope.plans import modelling


@pytest.fixture(scope="module")
def prepared(spark, sf01):
    return modelling.prepared_training(spark, sf01)


def test_closed_form_matches_converged_spark_fit(spark, sf01, prepared):
    """One feature: Spark's elastic net converges to the closed form."""
    from chainscope.plans.features import training_rows
    from chainscope.sources.tables import Ledger

    closed = modelling.single_feature_elastic_net(spark, sf01).first()
    train = mdl.with_split(training_rows(Ledger(spark, sf01))).where(F.col("split") == "train").select(
        F.col("number_transactions").cast("double").alias("x"), "value_usd")
    vec = VectorAssembler(inputCols=["x"], outputCol="features").transform(train)
    fit = LinearRegression(featuresCol="features", labelCol="value_usd", maxIter=1000, tol=0.0,
                           regParam=0.3, elasticNetParam=0.8).fit(vec)
    assert closed["n_rows"] == train.count()
    assert fit.coefficients[0] == pytest.approx(closed["slope"], rel=1e-6)
    assert fit.intercept == pytest.approx(closed["intercept"], rel=1e-6)


def test_converged_terms_satisfy_optimality(spark, sf01, prepared):
    """Five features: the converged terms meet the optimality conditions of
    (1/2n)|r|^2 + (0.3/sy)(0.8|b|_1 + 0.1|b|^2) in standardized units."""
    import numpy as np

    terms = {r["term"]: r["coefficient"] for r in modelling.linear_model_converged(spark, sf01).collect()}
    assert list(terms) == mdl.LINEAR_FEATURES + ["intercept"]
    rows = (prepared.where(F.col("split") == "train")
            .select(*[F.col(c).cast("double") for c in mdl.LINEAR_FEATURES], "value_usd").collect())
    data = np.array([list(r) for r in rows], dtype=float)
    x, y = data[:, :-1], data[:, -1]
    sx, sy = x.std(axis=0), y.std()
    xs, ys = (x - x.mean(axis=0)) / sx, (y - y.mean()) / sy
    b = np.array([terms[c] for c in mdl.LINEAR_FEATURES]) * sx / sy
    lam = 0.3 / sy
    smooth = -(xs.T @ (ys - xs @ b)) / len(ys) + lam * 0.2 * b
    bound = lam * 0.8
    for j in range(len(b)):
        if abs(b[j]) > 1e-9:
            assert abs(smooth[j] + bound * np.sign(b[j])) < 1e-4 * max(1.0, bound)
        else:
            assert abs(smooth[j]) <= bound * (1 + 1e-4)
    intercept = y.mean() - (np.array([terms[c] for c in mdl.LINEAR_FEATURES]) * x.mean(axis=0)).sum()
    assert terms["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)
    short = {r["term"]: r["coefficient"] for r in modelling.linear_model_terms(spark, sf01).collect()}
    assert list(short) == list(terms)


def test_linear_beats_mean_predictor(spark, sf01, prepared):
    scored = modelling.linear_price_model(spark, sf01).cache()
    mean_train = prepared.where(F.col("split") == "train").agg(F.avg("value_usd")).first()[0]
    test = prepared.where(F.col("split") == "test")
    baseline = test.agg(F.avg((F.col("value_usd") - F.lit(mean_train)) ** 2)).first()[0]
    mse = scored.agg(F.avg((F.col("value_usd") - F.col("prediction")) ** 2)).first()[0]
    assert scored.count() == test.count()
    assert mse < baseline


def test_forest_in_label_range_and_partition_free(spark, sf01, prepared):
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    lo, hi = train.agg(F.min("value_usd"), F.max("value_usd")).first()
    a = mdl.predict_forest(mdl.fit_forest(train), test).select("date", "prediction")
    b = mdl.predict_forest(mdl.fit_forest(train.repartition(5)), test).select("date", "prediction")
    pa, pb = sorted(a.collect()), sorted(b.collect())
    assert [r["prediction"] for r in pa] == pytest.approx([r["prediction"] for r in pb])
    assert all(lo - 1e-9 <= r["prediction"] <= hi + 1e-9 for r in pa)


def test_comparison_matches_evaluator(spark, sf01, prepared):
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    scored = mdl.predict_linear(mdl.fit_linear(train), test).cache()
    row = modelling.compare_models({"linear": scored}).first()
    ev = RegressionEvaluator(labelCol="value_usd", predictionCol="prediction")
    assert row["mse"] == pytest.approx(ev.evaluate(scored, {ev.metricName: "mse"}))
    assert row["r2"] == pytest.approx(ev.evaluate(scored, {ev.metricName: "r2"}))


def test_forecast_and_volatility_shapes(spark, sf01):
    horizons = modelling.forecast_horizon_errors(spark, sf01).collect()
    assert [r["horizon_days"] for r in sorted(horizons)] == [1, 7, 30, 90]
    quartiles = sorted(modelling.error_by_volatility(spark, sf01).collect())
    sizes = [r["n_rows"] for r in quartiles]
    assert [r["quartile"] for r in quartiles] == [1, 2, 3, 4]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    bounds = [(r["min_volatility"], r["max_volatility"]) for r in quartiles]
    assert all(bounds[i][1] <= bounds[i + 1][0] for i in range(3))


def test_price_models_job(spark, sf01, out_dir):
    rows = {r["model"]: r for r in modelling.price_models(spark, sf01, out_dir).collect()}
    assert set(rows) == {"linear", "forest"}
    assert rows["linear"]["test_rows"] == rows["forest"]["test_rows"] > 0
    assert spark.read.parquet(f"{out_dir}/training").count() > 0
    assert spark.read.option("header", True).csv(f"{out_dir}/linear_predictions").columns == [
        "prediction", "value_usd", "features", "date"]


def test_planted_coefficients_are_recovered(spark):
    """Made-up exact linear data: an unpenalized fit returns the planted terms in order."""
    import random

    rng = random.Random(7)
    planted = [2.0, -0.5, 0.25, 0.001, 3.0]
    rows = []
    for i in range(300):
        x = [rng.uniform(0, 100), rng.uniform(0, 50), rng.uniform(1, 10), rng.uniform(0, 1000),
             rng.uniform(1, 20)]
        y = 7.0 + sum(b * v for b, v in zip(planted, x))
        rows.append(tuple(x) + (y,))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in mdl.LINEAR_FEATURES) + ", value_usd double")
    model = mdl.fit_linear(df, max_iter=500, reg=0.0, tol=1e-12)
    terms = {r["term"]: r["coefficient"] for r in mdl.linear_terms(model, spark).collect()}
    for name, b in zip(mdl.LINEAR_FEATURES, planted):
        assert terms[name] == pytest.approx(b, rel=1e-6, abs=1e-9)
    assert terms["intercept"] == pytest.approx(7.0, rel=1e-6)


def test_forest_configuration_and_error(spark, prepared):
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    model = mdl.fit_forest(train)
    assert model.getNumTrees == 100
    assert max(t.depth for t in model.trees) <= 4
    assert model.numFeatures == len(mdl.FOREST_FEATURES)
    mean_train = train.agg(F.avg("value_usd")).first()[0]
    scored = mdl.predict_forest(model, test)
    mse = scored.agg(F.avg((F.col("value_usd") - F.col("prediction")) ** 2)).first()[0]
    baseline = test.agg(F.avg((F.col("value_usd") - F.lit(mean_train)) ** 2)).first()[0]
    assert mse < baseline
