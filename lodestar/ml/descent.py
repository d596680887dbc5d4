"""Gradient-descent schedules applied to least-squares sufficient statistics.

Full batch.  The objective is half the mean squared error; its gradient at
theta is ``(S_xx theta - S_xy) / n``.  ``num_iterations`` = N performs N - 1
updates; update i (from 1) uses ``step_size / 2^floor((i - 1) / 100)``.

Mini-batch.  Step s uses its own batch of B drawn rows (repeats count) and
the mean-squared-error gradient ``(2 / B) (S_xx,s theta - S_xy,s)`` scaled by a
constant rate.  The bias is the last coordinate (x = 1 there).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import numpy as np

from lodestar.ml.gram import GramStats

HALVING_PERIOD = 100


def step_schedule(step_size: float, num_iterations: int) -> Iterable[float]:
    for i in range(1, num_iterations):
        yield step_size / (2.0 ** ((i - 1) // HALVING_PERIOD))


def full_batch_gradient(stats: GramStats, theta: np.ndarray) -> np.ndarray:
    return (stats.xx @ theta - stats.xy) / stats.n


def full_batch_descent(stats: GramStats, theta0: np.ndarray, step_size: float,
                       num_iterations: int) -> np.ndarray:
    """Run the halving schedule from ``theta0``; raises on non-finite coefficients."""
    if stats.n == 0:
        raise ValueError("no valid training rows")
    theta = np.array(theta0, dtype=float)
    with np.errstate(over="ignore", invalid="ignore"):
        for rate in step_schedule(step_size, num_iterations):
            theta = theta - rate * full_batch_gradient(stats, theta)
    check_finite(theta)
    return theta


def minibatch_update(stats: GramStats, theta: np.ndarray, rate: float, batch_size: int) -> np.ndarray:
    """The rate-scaled gradient of one batch: ``rate * (2/B) * (S_xx theta - S_xy)``."""
    return rate * (2.0 / batch_size) * (stats.xx @ theta - stats.xy)


def minibatch_descent(batches: Mapping[int, GramStats], steps: int, theta0: np.ndarray,
                      rate: float, batch_size: int, record: Iterable[int] = ()) -> tuple:
    """Apply steps 0..steps-1; returns the final theta and ``{s: theta after s}`` for ``record``."""
    theta = np.array(theta0, dtype=float)
    wanted = set(record)
    snapshots = {}
    d = theta.shape[0]
    empty = GramStats(0, np.zeros((d, d)), np.zeros(d), 0.0)
    with np.errstate(over="ignore", invalid="ignore"):
        for s in range(steps):
            theta = theta - minibatch_update(batches.get(s, empty), theta, rate, batch_size)
            if s in wanted:
                snapshots[s] = theta.copy()
    check_finite(theta)
    return theta, snapshots


def mean_squared_error(stats: GramStats, theta: np.ndarray) -> float:
    """``mean (theta . x - y)^2`` over the rows summarized by ``stats``."""
    total = theta @ stats.xx @ theta - 2.0 * theta @ stats.xy + stats.yy
    return float(total / stats.n)


def check_finite(theta: np.ndarray) -> None:
    if not all(math.isfinite(v) for v in theta):
        raise ArithmeticError("gradient descent diverged: a coefficient is not finite")
