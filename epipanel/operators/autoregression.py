"""Least-squares autoregressions of whole series, in NumPy, and the Spark step that spreads them.

A series is one key's rows in date order, a calendar long at most, so a key is
one row of a few thousand numbers and Spark deals keys to tasks like any other
rows. All functions here take one series or, with leading axes, many at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.session import ship_package

# A design is deficient if its smallest singular value is below this share of the largest.
RANK_TOLERANCE = 1e-10
# An equation fits exactly if its residual sum of squares is at most this share of its variable's.
EXACT_FIT = 1e-12


class Fit(NamedTuple):
    coef: np.ndarray  # regressors x variables
    sigma: np.ndarray  # residual covariance, divisor rows - regressors
    gram_inv: np.ndarray  # inverse cross-products of the regressors
    residuals: np.ndarray  # rows x variables, 0 in equations that fit exactly
    whole: np.ndarray  # whether the design has full rank; the rest is meaningless without it


def fit_lags(y: np.ndarray, p: int, fixed: np.ndarray | None = None, first: int | None = None) -> Fit | None:
    """Regress every variable on lags 1..p of all, and on the columns of ``fixed``.

    ``y`` is (..., days, variables). Rows start at day ``first``, ``p`` by
    default. Without more rows than regressors, or with a value that is not
    finite, there is no fit.
    """
    first, days = first or p, y.shape[-2]
    parts = [y[..., first - lag : days - lag, :] for lag in range(1, p + 1)]
    if fixed is not None:
        parts.append(np.broadcast_to(fixed[first:], (*y.shape[:-2], days - first, fixed.shape[1])))
    rows, width = days - first, sum(part.shape[-1] for part in parts)
    if rows <= width or not np.isfinite(y).all():
        return None
    z, now = np.concatenate(parts, axis=-1), y[..., first:, :]
    left, sizes, right = np.linalg.svd(z, full_matrices=False)
    whole = (sizes[..., 0] > 0) & (sizes[..., -1] >= RANK_TOLERANCE * sizes[..., 0])
    back = np.swapaxes(right, -1, -2) / np.where(whole[..., None], sizes, 1.0)[..., None, :]
    coef = back @ (np.swapaxes(left, -1, -2) @ now)
    residuals = now - z @ coef
    exact = (residuals**2).sum(axis=-2) <= EXACT_FIT * (y**2).sum(axis=-2)
    residuals = np.where(exact[..., None, :], 0.0, residuals)
    sigma = np.swapaxes(residuals, -1, -2) @ residuals / (rows - width)
    return Fit(coef, sigma, back @ np.swapaxes(back, -1, -2), residuals, whole)


def weekly_terms(days: int, season: int) -> np.ndarray:
    """A constant and ``season - 1`` centred indicators of the day's place in the season."""
    place = np.arange(days)[:, None] % season == np.arange(season - 1)
    return np.hstack([np.ones((days, 1)), place - 1.0 / season])


def fit_best_order(y: np.ndarray, max_order: int, season: int) -> tuple[int, Fit] | None:
    """The fit with constant and seasonal terms at the order with the least Akaike criterion.

    Orders are compared on the same rows and the best is then fitted to all
    that it has lags for. If an order has a deficient design or an equation
    that fits exactly, the criterion does not exist and there is no fit.
    """
    days, k = y.shape
    fixed = weekly_terms(days, season)
    scores = []
    for p in range(1, max_order + 1):
        fit = fit_lags(y, p, fixed, first=max_order)
        if fit is None or not fit.whole or (np.diag(fit.sigma) == 0).any():
            return None
        rows = days - max_order
        sign, size = np.linalg.slogdet(fit.residuals.T @ fit.residuals / rows)
        if sign <= 0:
            return None
        scores.append(size + 2.0 * k * (p * k + fixed.shape[1]) / rows)
    best = int(np.argmin(scores)) + 1
    return best, fit_lags(y, best, fixed)


def per_series(
    df: DataFrame,
    keys: Sequence[str],
    variables: Sequence[str],
    work: Callable[[np.ndarray, int], Iterable[dict]],
    result: str,
    date_col: str = "date",
) -> DataFrame:
    """Run ``work(series, seed)`` on each key's series; returns the keys with the columns of ``result``.

    The series is an array of days by variables, with NaN for nulls. The seed
    comes from the key's values alone, so draws neither depend on the other
    keys nor on how rows are dealt to tasks. A null key is a key like others.
    """
    ship_package()
    day = F.struct(F.col(date_col).alias("day"), F.array(*(F.col(v).cast("double") for v in variables)).alias("values"))
    gathered = df.groupBy(*keys).agg(F.sort_array(F.collect_list(day)).alias("days"))
    rows = gathered.select(*keys, F.flatten("days.values").alias("series"), F.xxhash64(*keys).alias("seed"))
    schema = T.StructType([*(rows.schema[key] for key in keys), *T.StructType.fromDDL(result)])
    names, width = schema.names, len(variables)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.to_dict("records"):
                series = np.array(row["series"], dtype=float).reshape(-1, width)
                key = {name: row[name] for name in keys}
                found += [{**key, **line} for line in work(series, row["seed"] % 2**63)]
            yield pd.DataFrame(found, columns=names)

    return rows.mapInPandas(run, schema)
