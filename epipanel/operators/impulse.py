"""Orthogonalised impulse responses of fitted VARs, and their residual bootstrap.

Responses are a per-key finish over the one-row-per-key model table: with
A(j) the lag-j coefficient matrices, Phi(0) = I and
Phi(h) = sum_{j <= min(h, p)} Phi(h - j) A(j); the orthogonal response is
Phi(h) P with P the lower Cholesky factor of Sigma, summed over horizons
when cumulative.

The bootstrap simulates, refits and traces all runs of a key as one array and
takes the percentiles in the same task, so that only the bands leave it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.operators.autoregression import Fit, fit_lags, per_series
from epipanel.operators.var import _key_fields, _matrix
from epipanel.session import ship_package

# Responses and contributions below these sizes are rounding and given as 0.
SMALLEST_RESPONSE = 1e-12
SMALLEST_PART = 1e-8


def cholesky_factor(sigma: np.ndarray) -> np.ndarray:
    """Lower Cholesky factor; a variable without variance of its own gets a zero column."""
    factor = np.zeros_like(sigma)
    for j in range(sigma.shape[-1]):
        left = sigma[..., j:, j] - (factor[..., j:, :j] @ factor[..., j, :j, None])[..., 0]
        own = left[..., :1]
        some = own > 1e-14 * sigma[..., j, j, None]
        factor[..., j:, j] = np.where(some, left / np.sqrt(np.where(some, own, 1.0)), 0.0)
    return factor


def orthogonal_responses(coef: np.ndarray, sigma: np.ndarray, k: int, p: int, horizon: int,
                         cumulative: bool = True) -> np.ndarray:
    """Array [..., h, response, impulse] of (cumulative) orthogonalised responses, h = 0..horizon."""
    return responses_to(cholesky_factor(sigma), coef, k, p, horizon, cumulative)


def responses_to(shocks: np.ndarray, coef: np.ndarray, k: int, p: int, horizon: int, cumulative: bool) -> np.ndarray:
    """The same for any matrix whose columns hold each shock's same-day effects."""
    a = [np.swapaxes(coef[..., j * k : (j + 1) * k, :], -1, -2) for j in range(p)]
    phi = [np.eye(k)]
    for h in range(1, horizon + 1):
        phi.append(sum(phi[h - j] @ a[j - 1] for j in range(1, min(h, p) + 1)))
    theta = np.stack([ph @ shocks for ph in phi], axis=-3)
    return np.cumsum(theta, axis=-3) if cumulative else theta


def _irf_batches(batches, keys, k, p, horizon, cumulative):
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            variables = list(row["variables"])
            resp = orthogonal_responses(_matrix(row["coef"]), _matrix(row["sigma"]), k, p, horizon, cumulative)
            base = {key: row[key] for key in keys}
            for s, impulse in enumerate(variables):
                for r, response in enumerate(variables):
                    for h in range(horizon + 1):
                        out.append({**base, "impulse": impulse, "response": response, "period": h, "irf": float(resp[h, r, s])})
        yield pd.DataFrame(out, columns=[*keys, "impulse", "response", "period", "irf"])


def _irf_schema(df: DataFrame, keys: Sequence[str], extra: Sequence[T.StructField] = ()) -> T.StructType:
    return T.StructType(
        [
            *_key_fields(df, keys),
            *extra,
            T.StructField("impulse", T.StringType()),
            T.StructField("response", T.StringType()),
            T.StructField("period", T.IntegerType()),
            T.StructField("irf", T.DoubleType()),
        ]
    )


def impulse_responses(model: DataFrame, keys: Sequence[str], k: int, p: int, horizon: int = 14,
                      cumulative: bool = True) -> DataFrame:
    """(keys..., impulse, response, period, irf) for every ordered pair of variables."""
    ship_package()
    ok = model.where(F.col("status") == "ok")
    fn = partial(_irf_batches, keys=list(keys), k=k, p=p, horizon=horizon, cumulative=cumulative)
    return ok.mapInPandas(fn, _irf_schema(ok, keys))


def variance_shares(model: DataFrame, keys: Sequence[str], k: int, p: int, outcome: str, horizon: int = 14) -> DataFrame:
    """(keys..., impulse, horizon, share): whose shocks the forecast errors of ``outcome`` come from.

    The forecast error h days ahead adds up the squared responses of days
    0..h-1 to the shocks of each variable. Shares are null where no variable
    has shocks; failed keys give no rows.
    """
    ship_package()
    ok = model.where(F.col("status") == "ok")
    schema = T.StructType([*_key_fields(ok, keys), *T.StructType.fromDDL("impulse string, horizon int, share double")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.to_dict("records"):
                variables = list(row["variables"])
                responses = orthogonal_responses(_matrix(row["coef"]), _matrix(row["sigma"]), k, p, horizon - 1, False)
                parts = np.cumsum(responses[:, variables.index(outcome)] ** 2, axis=0)
                whole = parts.sum(axis=1)
                for h in range(horizon):
                    for s, impulse in enumerate(variables):
                        share = parts[h, s] / whole[h] if whole[h] > 0 else None
                        found.append([*(row[key] for key in keys), impulse, h + 1, share])
            yield pd.DataFrame(found, columns=schema.names)

    return ok.mapInPandas(run, schema)


def simulate(coef: np.ndarray, start: np.ndarray, shocks: np.ndarray) -> np.ndarray:
    """Series (runs, days, variables) that begin with ``start`` and follow the model with these shocks."""
    p, k = start.shape
    runs, days, _ = shocks.shape
    y = np.empty((runs, p + days, k))
    y[:, :p] = start
    for t in range(days):
        # Newest day first, as the coefficients are ordered.
        y[:, p + t] = y[:, t : p + t][:, ::-1].reshape(runs, -1) @ coef + shocks[:, t]
    return y


def bootstrap_responses(y: np.ndarray, fit: Fit, p: int, runs: int, horizon: int, seed: int) -> np.ndarray:
    """Cumulative responses [run, h, response, impulse] of models refitted to resampled series.

    Each run draws whole rows of the centred residuals with replacement and
    rebuilds the series from its first ``p`` days. All runs of a series are
    one array. A run whose series has a deficient design is left out.
    """
    centred = fit.residuals - fit.residuals.mean(axis=0)
    draws = np.random.default_rng(seed).integers(len(centred), size=(runs, len(centred)))
    again = fit_lags(simulate(fit.coef, y[:p], centred[draws]), p)
    if again is None:
        return np.empty((0, horizon + 1, *fit.sigma.shape))
    return orthogonal_responses(again.coef[again.whole], again.sigma[again.whole], y.shape[1], p, horizon)


def responses_with_bands(
    stationary: DataFrame,
    keys: Sequence[str],
    variables: Sequence[str],
    p: int,
    *,
    runs: int,
    seed: int,
    horizon: int = 14,
    ci: float = 0.95,
    impulses: Sequence[str] | None = None,
    responses: Sequence[str] | None = None,
    date_col: str = "date",
) -> DataFrame:
    """Cumulative orthogonal responses with residual-bootstrap percentile bands, per key.

    Returns (keys..., impulse, response, period, irf, lower, upper, runs,
    status) for the pairs asked for, by default all. A key that cannot be
    fitted keeps its rows, with status ``failed`` and null numbers. Model,
    runs and percentiles of a key are worked out in one task, and its draws
    depend on ``seed`` and the key alone.
    """
    pairs = [(s, r) for s in impulses or variables for r in responses or variables]
    at = {v: i for i, v in enumerate(variables)}
    tail = 50 * (1 - ci)

    def work(series: np.ndarray, key_seed: int) -> Iterator[dict]:
        fit = fit_lags(series, p)
        ok = fit is not None and bool(fit.whole)
        if ok:
            point = orthogonal_responses(fit.coef, fit.sigma, len(variables), p, horizon)
            drawn = bootstrap_responses(series, fit, p, runs, horizon, [seed, key_seed])
            bands = np.percentile(drawn, [tail, 100 - tail], axis=0) if len(drawn) else None
        for s, r in pairs:
            for h in range(horizon + 1):
                row = {"impulse": s, "response": r, "period": h, "runs": 0, "status": "ok" if ok else "failed"}
                if ok:
                    spot = (h, at[r], at[s])
                    lower, upper = (None, None) if bands is None else (float(band[spot]) for band in bands)
                    row |= {"irf": float(point[spot]), "lower": lower, "upper": upper, "runs": len(drawn)}
                yield row

    result = "impulse string, response string, period int, irf double, lower double, upper double, runs bigint, status string"
    return per_series(stationary, keys, variables, work, result, date_col)


def order_range(stationary: DataFrame, keys: Sequence[str], variables: Sequence[str], p: int, response: str,
                horizon: int = 14, date_col: str = "date") -> DataFrame:
    """(keys..., impulse, period, irf, lowest, highest): how far responses depend on the variables' order.

    ``irf`` is the cumulative response with the variables as given, the others
    its least and greatest value over all their orders. Keys that cannot be
    fitted give no rows.
    """
    k, to = len(variables), variables.index(response)
    orders = np.array(list(permutations(range(k))))

    def work(series: np.ndarray, seed: int) -> Iterator[dict]:
        fit = fit_lags(series, p)
        if fit is None or not fit.whole:
            return
        back = np.argsort(orders, axis=1)
        factors = cholesky_factor(fit.sigma[orders[:, :, None], orders[:, None, :]])
        factors = factors[np.arange(len(orders))[:, None, None], back[:, :, None], back[:, None, :]]
        found = responses_to(factors, fit.coef, k, p, horizon, True)[:, :, to]
        found = np.where(np.abs(found) < SMALLEST_RESPONSE, 0.0, found)
        low, high = found.min(axis=0), found.max(axis=0)
        for s, impulse in enumerate(variables):
            if s != to:
                for h in range(horizon + 1):
                    # The first order is the one given.
                    values = {"irf": found[0, h, s], "lowest": low[h, s], "highest": high[h, s]}
                    yield {"impulse": impulse, "period": h, **values}

    return per_series(
        stationary, keys, variables, work, "impulse string, period int, irf double, lowest double, highest double", date_col
    )


def shock_history(stationary: DataFrame, keys: Sequence[str], variables: Sequence[str], p: int, outcome: str,
                  date_col: str = "date") -> DataFrame:
    """(keys..., t, source, contribution, to_date): what each variable's shocks gave ``outcome`` each day.

    ``t`` is the day's place in the series, from p + 1. ``start`` is what the
    first ``p`` days gave. All sources of a day add up to the outcome's value,
    and ``to_date`` sums a source up to the day. Keys that cannot be fitted
    give no rows.
    """
    k, of = len(variables), variables.index(outcome)
    sources = [*variables, "start"]

    def work(series: np.ndarray, seed: int) -> Iterator[dict]:
        fit = fit_lags(series, p)
        if fit is None or not fit.whole:
            return
        factor = cholesky_factor(fit.sigma)
        shocks = np.zeros_like(fit.residuals)
        for j in np.flatnonzero(np.diag(factor)):
            shocks[:, j] = (fit.residuals[:, j] - shocks[:, :j] @ factor[j, :j]) / factor[j, j]
        # Each shock's effects follow the model from then on, apart from those of the others.
        effects = simulate(fit.coef, np.zeros((p, k)), shocks.T[:, :, None] * factor.T[:, None, :])[:, p:, of].T
        parts = np.hstack([effects, series[p:, of, None] - effects.sum(axis=1, keepdims=True)])
        sums = np.cumsum(parts, axis=0)
        parts, sums = (np.where(np.abs(x) < SMALLEST_PART, 0.0, x) for x in (parts, sums))
        for t in range(len(parts)):
            for s, source in enumerate(sources):
                yield {"t": p + t + 1, "source": source, "contribution": parts[t, s], "to_date": sums[t, s]}

    return per_series(
        stationary, keys, variables, work, "t int, source string, contribution double, to_date double", date_col
    )
