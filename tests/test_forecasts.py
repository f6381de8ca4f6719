"""Forecast jobs against plain-Python versions, on a made-up year of features and prices."""

import ast
import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from chainscope.operators import features as feat
from chainscope.operators import models as mdl
from chainscope.plans import modelling
from chainscope.sources.text_io import read_lines

PRICES = "date date, adj_close double"
START = dt.date(2013, 1, 1)


def made_up(days=420, seed=1):
    """Feature rows and prices; a few days lack a price, a feature or both."""
    r = random.Random(seed)
    features, prices, level = [], [], 100.0
    for i in range(days):
        day = START + dt.timedelta(i)
        level *= math.exp(r.gauss(0, 0.03))
        n = int(1000 + 5 * level + r.gauss(0, 20))
        difficulty = None if i % 97 == 5 else 3.0 + i // 14
        if i % 41 != 7:
            features.append((day, n, None if i % 83 == 3 else float(r.randrange(500, 900)), difficulty, 144, (difficulty or 1.0) * 144))
        if i % 29 != 11:
            prices += [(day, level), (day, None), (day, level)]
    return features, prices


def frames(spark, features, prices):
    table = spark.createDataFrame(features, "date date, n long, v double, d double, b long, t double").toDF(*feat.FEATURE_COLUMNS)
    return table.withColumn("volume_transacted_btc", table["volume_transacted_btc"].cast("decimal(30,8)")), spark.createDataFrame(prices, PRICES)


def node_gains(node, total):
    """Adds each split's variance reduction, times the rows it divides, to its feature."""
    if node.numDescendants():
        total[node.split().featureIndex()] += node.gain() * node.impurityStats().count()
        node_gains(node.leftChild(), total)
        node_gains(node.rightChild(), total)


def test_horizon_errors_equal_a_plain_fit(spark, sf01):
    """Row counts and errors of one horizon, from examples paired in pandas."""
    from chainscope.plans.features import daily_features
    from chainscope.sources.tables import Ledger

    found = {r.horizon_days: r for r in modelling.forecast_horizon_errors(spark, sf01, horizons=(7,)).collect()}[7]
    features = daily_features(spark, sf01).toPandas().dropna()
    price = Ledger(spark, sf01).prices.toPandas().dropna(subset=["adj_close"]).groupby("date").adj_close.mean()
    features["value_usd"] = [price.get(d + dt.timedelta(7)) for d in features.date]
    examples, cut = features.dropna(), dt.date(2013, 9, 30)
    train = examples[[d + dt.timedelta(7) <= cut for d in examples.date]]
    test = examples[[d > cut for d in examples.date]]
    assert (found.train_rows, found.test_rows) == (len(train), len(test))
    scored = mdl.predict_linear(mdl.fit_linear(spark.createDataFrame(train)), spark.createDataFrame(test)).toPandas()
    assert found.mse == pytest.approx(((scored.value_usd - scored.prediction) ** 2).mean(), rel=1e-6)


def test_errors_by_volatility_cover_the_scored_days(spark, sf01):
    rows = sorted(modelling.error_by_volatility(spark, sf01).collect())
    scored = modelling.linear_price_model(spark, sf01).toPandas()
    from chainscope.plans.markets import volatility_series
    from chainscope.sources.tables import Ledger

    known = volatility_series(Ledger(spark, sf01).prices, 30).toPandas().dropna(subset=["volatility"])
    joined = scored.merge(known[["date", "volatility"]], on="date").sort_values(["volatility", "date", "value_usd"])
    for r, part in zip(rows, np.array_split(np.arange(len(joined)), 4)):
        own = joined.iloc[part]
        assert (r.n_rows, r.min_volatility, r.max_volatility) == (len(own), own.volatility.min(), own.volatility.max())
        assert r.mse == pytest.approx(((own.value_usd - own.prediction) ** 2).mean(), rel=1e-6)


def test_forest_predictions_read_back(spark, sf01, tmp_path):
    """The text tuples hold each label, prediction and date once."""
    scored = modelling.forest_price_model(spark, sf01, str(tmp_path / "text")).collect()
    written = [r.line for r in read_lines(spark, str(tmp_path / "text")).collect()]
    found = []
    for line in written:
        (label, prediction), day = ast.literal_eval(line)
        found.append((dt.date.fromisoformat(day), label, prediction))
    assert sorted(found) == sorted((r.date, r.value_usd, r.prediction) for r in scored)
