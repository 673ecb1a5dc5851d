"""Augmented Dickey-Fuller regression of one series and its tabulated p-value.

A per-key helper: Spark groups each series into one bounded array (a series
is at most a calendar long) and this runs on the executors.
"""

from __future__ import annotations

import math

import numpy as np

# Critical values of the Dickey-Fuller t statistic with a constant and a
# linear trend (Fuller 1976, table 8.5.2), by sample size (rows) and lower-tail
# probability (columns).
ADF_SIZES = (25, 50, 100, 250, 500, 100000)
ADF_PROBABILITIES = (0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99)
ADF_CRITICAL = (
    (-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15),
    (-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24),
    (-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28),
    (-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31),
    (-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32),
    (-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33),
)

RANK_TOLERANCE = 1e-10


def adf_lag_order(n: int) -> int:
    """Default augmentation order trunc((n - 1)^(1/3)), as a floating-point cube root."""
    return int(math.trunc(math.pow(n - 1, 1.0 / 3.0)))


def adf_p_value(statistic: float, size: float) -> float:
    """Interpolate the table at ``size``, then the probability at ``statistic``; clamped."""
    table = np.asarray(ADF_CRITICAL)
    at_size = [float(np.interp(size, ADF_SIZES, table[:, j])) for j in range(table.shape[1])]
    return float(np.interp(statistic, at_size, ADF_PROBABILITIES))


def adf_statistic(y: np.ndarray, k: int) -> float | None:
    """t-ratio of y[t-1] in the regression of dy[t] on 1, t, y[t-1], dy[t-1..t-k].

    Rows are t = k+2..n (1-based). Returns None when the design is singular
    (smallest singular value below 1e-10 of the largest) or too short.
    """
    n = len(y)
    dy = np.diff(y)  # dy[i] = y[i+1] - y[i], i.e. dy at time i+2 (1-based)
    rows = np.arange(k + 2, n + 1)  # 1-based times
    if len(rows) <= k + 3:
        return None
    resp = dy[rows - 2]
    cols = [np.ones(len(rows)), rows.astype(float), y[rows - 2]]
    cols += [dy[rows - 2 - j] for j in range(1, k + 1)]
    x = np.column_stack(cols)
    s = np.linalg.svd(x, compute_uv=False)
    if s[0] == 0 or s[-1] < RANK_TOLERANCE * s[0]:
        return None
    q, r = np.linalg.qr(x)
    beta = np.linalg.solve(r, q.T @ resp)
    resid = resp - x @ beta
    dof = len(rows) - x.shape[1]
    s2 = float(resid @ resid) / dof
    rinv = np.linalg.inv(r)
    var = s2 * float(rinv[2] @ rinv[2])
    if var <= 0:
        return None
    return float(beta[2] / math.sqrt(var))
