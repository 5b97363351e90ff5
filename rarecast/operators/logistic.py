"""Class-balanced logistic regressions with an L1 penalty, a whole grid in one pass.

Minimises ``|w|_1 + C * sum(weight * log loss)`` by Newton's method.  Each step
is two Spark jobs for all folds and penalties together: one adds up losses and
gradients, one the curvature between the weights that may move.  The task that
gets a point's curvature also minimises the quadratic that it describes, by the
orthant-wise quasi-Newton method (Andrew and Gao, 2007), so the points share the
cluster and only gradients and steps reach the driver.  A fit runs until the tightest
tolerance is met or the loss stops falling; looser tolerances take the weights of
the step that first met them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from rarecast.operators.svm import add_sums, cached_blocks, class_weights, fold_precision
from rarecast.operators.totals import total

L1_TOLS = (1.0, 0.1, 0.01, 0.001, 0.0001)
L1_CS = (10.0, 5.0, 1.0, 0.1, 0.01, 0.001, 0.0001)
#: Steps whose changes of the gradient shape the next direction.
HISTORY = 10
#: The quadratic of a step is minimised until its slope has fallen to this share, or for so many steps.
MODEL_TOL, MODEL_STEPS = 0.01, 1000


def _steepest(weights: np.ndarray, gradient: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """The steepest slope of the penalised loss; 0 where a weight is best left at 0."""
    at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - penalty, 0.0)
    return np.where(weights != 0, gradient + penalty * np.sign(weights), at_zero)


class _Fit:
    """A minimum searched from losses and gradients alone: penalty, weights and the step being tried."""

    def __init__(self, fold, c: float, balance: tuple[float, float], width: int, tols: Sequence[float]):
        self.fold, self.c, self.balance = fold, c, balance
        self.penalty = np.append(np.ones(width - 1), 0.0)  # the intercept isn't penalised
        self.tried = self.weights = np.zeros(width)
        self.loss, self.gradient, self.first = np.inf, None, None
        self.slope = self.direction = self.orthant = np.zeros(width)
        self.scale, self.history = 1.0, deque(maxlen=HISTORY)
        self.open, self.solved = sorted(tols, reverse=True), {}

    def advance(self, loss: float, gradient: np.ndarray) -> None:
        """Take in the sums at the tried weights and choose the next ones."""
        loss, gradient = self.c * loss + float(self.penalty @ np.abs(self.tried)), self.c * gradient
        moved = self.tried - self.weights
        if self.gradient is not None:
            if loss > self.loss + 1e-4 * float(self.slope @ moved) and self.scale > 1e-10:
                self.scale /= 2
                self._try()
                return
            change = gradient - self.gradient
            if moved @ change > 1e-12:
                self.history.append((moved, change))
        stuck = loss >= self.loss * (1 - 1e-12)
        self.weights, self.loss, self.gradient = self.tried, loss, gradient
        self.slope = _steepest(self.weights, self.gradient, self.penalty)
        size = float(np.linalg.norm(self.slope))
        self.first = self.first or size or 1.0
        while self.open and (stuck or size <= self.open[0] * self.first):
            self.solved[self.open.pop(0)] = self.weights
        self.direction = -self._newton(self.slope)
        self.direction[self.direction * self.slope >= 0] = 0.0
        self.orthant = np.where(self.weights != 0, np.sign(self.weights), -np.sign(self.slope))
        self.scale = 1.0 if self.history else 1.0 / max(size, 1.0)
        self._try()

    def _newton(self, slope: np.ndarray) -> np.ndarray:
        """The slope times the inverse curvature that the latest steps suggest."""
        out, shares = slope.copy(), []
        for moved, change in reversed(self.history):
            shares.append(moved @ out / (moved @ change))
            out -= shares[-1] * change
        if self.history:
            moved, change = self.history[-1]
            out *= moved @ change / (change @ change)
        for (moved, change), share in zip(self.history, reversed(shares)):
            out += moved * (share - change @ out / (moved @ change))
        return out

    def _try(self) -> None:
        """Go along the direction; a penalised weight that would change its sign stops at 0."""
        self.tried = self.weights + self.scale * self.direction
        self.tried[(self.penalty > 0) & (self.tried * self.orthant < 0)] = 0.0


class _Point:
    """State of one grid point: held-out fold, penalty, weights and the step being tried."""

    def __init__(self, fold, c: float, balance: tuple[float, float], width: int, tols: Sequence[float]):
        self.fold, self.c, self.balance = fold, c, balance
        self.penalty = np.append(np.ones(width - 1), 0.0)  # the intercept isn't penalised
        self.tried = self.weights = self.step = np.zeros(width)
        self.loss, self.gradient, self.first, self.scale = np.inf, None, None, 1.0
        self.open, self.solved = sorted(tols, reverse=True), {}
        self.free = None  # columns whose curvature the next step needs, if one is due

    def judge(self, loss: float, gradient: np.ndarray) -> None:
        """Take the tried weights if they lower the loss, else try half the step."""
        penalised = self.c * loss + float(self.penalty @ np.abs(self.tried))
        self.free = None
        if penalised > self.loss and self.scale > 1e-10:
            self.scale /= 2
            self.tried = self.weights + self.scale * self.step
            return
        stuck = penalised >= self.loss * (1 - 1e-12)
        self.weights, self.loss, self.gradient = self.tried, penalised, gradient
        slope = _steepest(self.weights, self.c * gradient, self.penalty)
        size = float(np.linalg.norm(slope))
        self.first = self.first or size or 1.0
        while self.open and (stuck or size <= self.open[0] * self.first):
            self.solved[self.open.pop(0)] = self.weights
        free = (self.weights != 0) | (slope != 0)
        free[-1] = True
        self.free = np.flatnonzero(free)

    def move(self, curvature: np.ndarray) -> None:
        """Try the weights that minimise the quadratic around the present ones."""
        start, gradient = self.weights[self.free], self.gradient[self.free]
        model = _Fit(self.fold, self.c, self.balance, len(start), [MODEL_TOL])
        model.tried = model.weights = start
        for _ in range(MODEL_STEPS):
            pull = curvature @ (model.tried - start)
            model.advance(float((gradient + pull / 2) @ (model.tried - start)), gradient + pull)
            if not model.open:
                break
        step = np.zeros(len(self.weights))
        step[self.free] = model.weights - start
        self.take(step)

    def take(self, step: np.ndarray) -> None:
        self.step, self.scale, self.tried = step, 1.0, self.weights + step


def _solve(blocks, points: list[_Point]) -> None:
    while active := [point for point in points if point.open]:
        weights = np.column_stack([point.tried for point in active])
        held_out = np.array([point.fold for point in active])
        balance = np.array([point.balance for point in active])

        def sums(block, weights=weights, held_out=held_out, balance=balance):
            x, y, folds = block
            margins = y[:, None] * (x @ weights)
            share = np.where(y[:, None] > 0, balance[:, 1], balance[:, 0]) * (folds[:, None] != held_out)
            pull = -y[:, None] * share * np.exp(-np.logaddexp(0.0, margins))
            return [((share * np.logaddexp(0.0, -margins)).sum(0), x.T @ pull)]

        losses, gradients = total(blocks.map(sums), add_sums)[0]
        for i, point in enumerate(active):
            point.judge(float(losses[i]), gradients[:, i])

        moving = [point for point in active if point.open and point.free is not None]
        if not moving:
            continue

        def curvatures(block, moving=moving):
            x, y, folds = block
            narrow = x.astype(np.float32)  # steps needn't be exact, gradients are
            for i, point in enumerate(moving):
                margins = x @ point.weights
                share = np.where(y > 0, point.balance[1], point.balance[0]) * (folds != point.fold)
                bend = share * np.exp(-np.logaddexp(0.0, margins) - np.logaddexp(0.0, -margins))
                part = narrow[:, point.free] * np.sqrt(bend, dtype=np.float32, casting="same_kind")[:, None]
                yield i, part.T @ part

        def step(keyed, moving=moving):
            i, curvature = keyed
            moving[i].move(curvature.astype(float))
            return i, moving[i].step

        tasks = min(len(moving), blocks.context.defaultParallelism)
        for i, found in blocks.flatMap(curvatures).reduceByKey(np.add, tasks).map(step).collect():  # a few weights for each point
            moving[i].take(found)


def fit_grid(blocks, counts: dict, folds: Sequence[int], width: int, cs: Sequence[float] = L1_CS,
             tols: Sequence[float] = L1_TOLS) -> list[tuple[tuple[float, float], int, np.ndarray]]:
    """``((C, tolerance), fold, weights)`` of every grid point fitted without each fold; the last weight is the intercept."""
    points = [_Point(fold, c, class_weights(counts, fold), width + 1, tols) for fold in folds for c in cs]
    _solve(blocks, points)
    return [((point.c, tol), point.fold, weights) for point in points for tol, weights in point.solved.items()]


def grid_search_logistic(arrays: DataFrame, width: int, cs: Sequence[float] = L1_CS,
                         tols: Sequence[float] = L1_TOLS) -> tuple[list[dict], dict]:
    """Grid search of the balanced L1 logistic model by class-1 precision over the folds.

    ``arrays`` holds prepared ``features`` arrays of ``width`` numbers,
    ``label`` and ``fold``.  Each fold's class weights come from its own
    training part.  Returns the results of all points and the best one (ties:
    larger C, then larger tolerance).
    """
    blocks, counts = cached_blocks(arrays)
    folds = sorted({fold for fold, _ in counts})
    precision = fold_precision(blocks, fit_grid(blocks, counts, folds, width, cs, tols))
    blocks.unpersist()
    results = [{"c": c, "tol": tol, "mean_precision": float(np.mean([precision[(c, tol), fold] for fold in folds])) if folds else 0.0}
               for c in cs for tol in tols]
    return results, max(results, key=lambda r: (r["mean_precision"], r["c"], r["tol"]))
