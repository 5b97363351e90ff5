"""Class-balanced support vector machines, many grid points in one pass.

Minimises ``|w|^2 / 2 + C * sum(weight * max(0, 1 - y * margin)^2)`` by Newton's
method.  Each step is one Spark job for all folds and penalties together:
every partition adds up its part of the loss, gradient and curvature of each
point, and only those sums, whose size doesn't depend on the rows, reach the
driver.  A fit runs until the tightest tolerance is met; looser tolerances take
the weights of the step that first met them.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SVM_CS = (1.0, 100.0, 1000.0, 10000.0, 100000.0)
SVM_GAMMAS = (1.0, 0.1, 0.01, 0.001, 0.0001)
SVM_TOLS = (0.01, 0.001, 0.0001, 0.00001)


def margin(features: Column, weights: np.ndarray) -> Column:
    """Dot product of a feature array with the weights, the last of which is the intercept."""
    products = F.zip_with(features, F.array(*(F.lit(float(w)) for w in weights[:-1])), lambda x, w: x * w)
    return F.aggregate(products, F.lit(float(weights[-1])), lambda total, x: total + x)


#: Rows that are turned into one array.
BLOCK_ROWS = 4096


def _blocks(rows):
    """The rows of a partition as arrays: features with a constant 1, labels of -1 and 1, folds."""
    while part := list(islice(rows, BLOCK_ROWS)):
        x = np.array([r[0] for r in part], float)
        yield (np.hstack([x, np.ones((len(x), 1))]), np.where(np.array([r[1] for r in part]) == 1, 1.0, -1.0),
               np.array([r[2] for r in part]))


def add_sums(a: list, b: list) -> list:
    """Add up the sums of two blocks, point by point."""
    return [tuple(x + y for x, y in zip(p, q)) for p, q in zip(a, b)]


class _Fit:
    """State of one grid point: held-out fold, penalty, weights and the step being tried."""

    def __init__(self, fold, c: float, class_weights: tuple[float, float], width: int, tols: Sequence[float]):
        self.fold, self.c, self.class_weights = fold, c, class_weights
        self.tried, self.step, self.scale = np.zeros(width), np.zeros(width), 1.0
        self.start, self.loss, self.first = self.tried, np.inf, None
        self.open, self.solved = sorted(tols, reverse=True), {}

    def advance(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Take in the sums at the tried weights and choose the next ones."""
        ridge = np.ones(len(self.tried))
        ridge[-1] = 1e-8  # the intercept isn't penalised
        loss = float(ridge @ self.tried ** 2) / 2 + self.c * loss
        if loss > self.loss and self.scale > 1e-6:
            self.scale /= 2
            self.tried = self.start + self.scale * self.step
            return
        stuck = loss >= self.loss * (1 - 1e-12)
        gradient = ridge * self.tried + self.c * gradient
        size = float(np.linalg.norm(gradient))
        self.first = self.first or size or 1.0
        while self.open and (stuck or size <= self.open[0] * self.first):
            self.solved[self.open.pop(0)] = self.tried
        self.start, self.loss, self.scale = self.tried, loss, 1.0
        self.step = -np.linalg.solve(np.diag(ridge) + self.c * curvature, gradient)
        self.tried = self.start + self.step


def _solve(blocks, fits: list[_Fit]) -> None:
    while active := [fit for fit in fits if fit.open]:
        points = [(fit.fold, fit.class_weights, fit.tried) for fit in active]

        def sums(block, points=points):
            x, y, folds = block
            out = []
            for fold, (negative, positive), w in points:
                slack = 1 - y * (x @ w)
                near = (slack > 0) & (folds != fold)
                weight = np.where(y[near] > 0, positive, negative)
                part, gap = x[near], slack[near]
                out.append((float(weight @ gap ** 2), -2 * (weight * gap * y[near]) @ part, 2 * (part.T * weight) @ part))
            return out

        for fit, found in zip(active, blocks.map(sums).treeReduce(add_sums)):
            fit.advance(*found)


def class_weights(counts: dict, fold) -> tuple[float, float]:
    """Weights that give both classes of the training part equal totals."""
    n = [sum(k for (f, label), k in counts.items() if f != fold and label == value) for value in (0, 1)]
    return tuple(sum(n) / (2 * max(k, 1)) for k in n)


def cached_blocks(mapped: DataFrame):
    """The cached arrays of ``features``, ``label`` and ``fold``, and the rows of each fold and label."""
    blocks = mapped.select("features", "label", "fold").rdd.mapPartitions(_blocks).cache()
    counts = {(r["fold"], r["label"]): r["count"] for r in mapped.groupBy("fold", "label").count().collect()}
    return blocks, counts


def fold_precision(blocks, models: list[tuple[Hashable, int, np.ndarray]]) -> dict:
    """Class-1 precision of each (point, fold, weights) on its held-out fold, by point and fold; 0 if it predicts no 1."""
    if not models:
        return {}
    weights = np.column_stack([w for _, _, w in models])
    held_out = np.array([fold for _, fold, _ in models])

    def hits(block):
        x, y, folds = block
        said = (x @ weights > 0) & (folds[:, None] == held_out)
        return [(said[y > 0].sum(0), said.sum(0))]

    right, said = blocks.map(hits).treeReduce(add_sums)[0]
    return {(point, fold): r / s if s else 0.0 for (point, fold, _), r, s in zip(models, right.tolist(), said.tolist())}


def grid_search_svm(arrays: DataFrame, width: int, cs: Sequence[float] = SVM_CS, gammas: Sequence[float] = SVM_GAMMAS,
                    tols: Sequence[float] = SVM_TOLS, n_components: int = 128, seed: int = 7):
    """Grid search of the balanced SVM on random Fourier features by class-1 precision over the folds.

    ``arrays`` holds prepared ``features`` arrays, ``label`` and ``fold``.
    Returns the results of all points, the best one (ties: larger C, gamma,
    tolerance), and its weights by held-out fold.
    """
    from rarecast.operators.models import rff_column, rff_params

    results, weights = [], {}
    for gamma in gammas:
        mapped = arrays.withColumn("features", rff_column(F.col("features"), *rff_params(width, gamma, n_components, seed)))
        blocks, counts = cached_blocks(mapped)
        folds = sorted({fold for fold, _ in counts})
        fits = [_Fit(fold, c, class_weights(counts, fold), n_components + 1, tols) for fold in folds for c in cs]
        _solve(blocks, fits)
        models = [(fit.fold, fit.c, tol, w) for fit in fits for tol, w in fit.solved.items()]
        precision = fold_precision(blocks, [((c, tol), fold, w) for fold, c, tol, w in models])
        blocks.unpersist()
        for c in cs:
            for tol in tols:
                results.append({"c": c, "gamma": gamma, "tol": tol,
                                "mean_precision": float(np.mean([precision[(c, tol), fold] for fold in folds]))})
        weights |= {(c, gamma, tol, fold): w for fold, c, tol, w in models}
    best = max(results, key=lambda r: (r["mean_precision"], r["c"], r["gamma"], r["tol"]))
    point = (best["c"], best["gamma"], best["tol"])
    return results, best, {key[3]: w for key, w in weights.items() if key[:3] == point}


def fit_best(mapped: DataFrame, best: dict) -> np.ndarray:
    """Weights of one grid point fitted on all rows of ``mapped``."""
    blocks, counts = cached_blocks(mapped)
    fit = _Fit(-1, best["c"], class_weights(counts, -1), len(mapped.first()["features"]) + 1, [best["tol"]])
    _solve(blocks, [fit])
    blocks.unpersist()
    return fit.solved[best["tol"]]
