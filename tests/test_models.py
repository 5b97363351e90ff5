"""Model laws on planted signal built in the tests."""

import math
import pickle
import random

import numpy as np
from pyspark.sql import functions as F
from rarecast.operators.logistic import _Fit, _Point, fit_grid, grid_search_logistic
from rarecast.operators.svm import cached_blocks, fold_precision


def _rings(spark, n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % 2
        r = 1.0 if label == 0 else 3.0
        t = rng.uniform(0, 2 * math.pi)
        rows.append((i, label, [r * math.cos(t) + rng.gauss(0, 0.1), r * math.sin(t) + rng.gauss(0, 0.1)]))
    return spark.createDataFrame(rows, "id long, label int, features array<double>")


def _accuracy(model, df):
    out = model.transform(df)
    return out.where(F.col("prediction") == F.col("label")).count() / df.count()


def _planted(spark, n=600, width=12):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(n, width))
    y = (2 * x[:, 0] - x[:, 1] + rng.normal(size=n) > 1.5).astype(int)
    rows = [(int(label), i % 3, row.tolist()) for i, (label, row) in enumerate(zip(y, x))]
    return x, y, spark.createDataFrame(rows, "label int, fold int, features array<double>").repartition(3)


def test_logistic_fit_takes_as_many_steps_as_it_needs():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 1)) + rng.normal(size=(200, 25)) * np.geomspace(0.01, 3, 25)  # columns that are nearly alike
    sign = np.where(x @ rng.normal(size=25) + 3 * rng.normal(size=200) > 0, 1, -1)
    x = np.column_stack([x, np.ones(200)])
    fit, steps = _Fit(-1, 100.0, (1.0, 1.0), 26, [1e-6]), 0
    while fit.open:
        margins = sign * (x @ fit.tried)
        fit.advance(float(np.logaddexp(0, -margins).sum()), x.T @ (-sign * np.exp(-np.logaddexp(0, margins))))
        steps += 1
    weights, = fit.solved.values()

    def loss(w):
        return np.abs(w[:-1]).sum() + 100 * np.logaddexp(0, -sign * (x @ w)).sum()

    assert steps > 100
    for move in np.vstack([np.eye(26), -np.eye(26)]):  # no weight can be moved to lower the loss
        assert all(loss(weights + size * move) > loss(weights) * (1 - 1e-8) for size in (1e-4, 1e-2, 1))


def test_logistic_point_needs_few_passes_over_the_rows():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 25)) * np.geomspace(0.1, 30, 25)  # columns of very different spread
    sign = np.where(x @ (rng.normal(size=25) / np.geomspace(0.1, 30, 25)) + 3 * rng.normal(size=400) > 0, 1, -1)
    x = np.column_stack([x, np.ones(400)])
    point, passes = _Point(-1, 100.0, (1.0, 1.0), 26, [1e-6]), 0
    while point.open:
        error = np.exp(-np.logaddexp(0, sign * (x @ point.tried)))
        point.judge(float(np.logaddexp(0, -sign * (x @ point.tried)).sum()), x.T @ (-sign * error))
        passes += 1
        if point.open and point.free is not None:
            part = x[:, point.free]
            point.move((part.T * (error * (1 - error))) @ part)
            passes += 1
    weights, = point.solved.values()

    def loss(w):
        return np.abs(w[:-1]).sum() + 100 * np.logaddexp(0, -sign * (x @ w)).sum()

    assert passes < 50
    for move in np.vstack([np.eye(26), -np.eye(26)]):  # no weight can be moved to lower the loss
        assert all(loss(weights + size * move) > loss(weights) * (1 - 1e-8) for size in (1e-4, 1e-2, 1))


def test_logistic_fit_sends_no_curvature_to_the_driver(spark, monkeypatch):
    width, arrived, collect = 150, [], type(spark.sparkContext.emptyRDD()).collect
    data = _planted(spark, width=width)[2]

    def measured(rdd):
        arrived.append(len(pickle.dumps(out := collect(rdd))))
        return out

    blocks, counts = cached_blocks(data)
    monkeypatch.setattr("pyspark.core.rdd.RDD.collect", measured)
    (_, _, weights), = fit_grid(blocks, counts, [-1], width, cs=(10.0,), tols=(1e-4,))
    assert np.argmax(np.abs(weights[:-1])) == 0  # the planted column
    assert 2 < len(arrived) < 100 and max(arrived) < 4 * width ** 2 / 10


def test_logistic_grid_search_finds_planted_signal(spark):
    _, y, data = _planted(spark)
    results, best = grid_search_logistic(data, 12)
    assert len(results) == 35 and best["mean_precision"] > 2 * y.mean()
    # the strongest penalty leaves no weight, so that nothing is told apart
    assert next(r for r in results if (r["c"], r["tol"]) == (0.0001, 0.0001))["mean_precision"] < best["mean_precision"]


def test_precision_is_zero_without_predicted_positives(spark):
    data = spark.createDataFrame([(1, 0, [1.0]), (0, 1, [2.0])], "label int, fold int, features array<double>")
    assert fold_precision(cached_blocks(data)[0], [("a", 0, np.array([-1.0, 0.0])), ("b", 0, np.array([1.0, 0.0]))]) \
        == {("a", 0): 0.0, ("b", 0): 1.0}
