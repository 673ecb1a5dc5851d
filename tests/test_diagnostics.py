import math

import numpy as np
import pytest

from epipanel.functions.distributions import chi2_sf, f_sf
from epipanel.functions.unit_root import adf_lag_order, adf_p_value
from epipanel.operators.diagnostics import acf_rows, adf_rows, pacf_rows, periodogram_rows

HAND = [2.0, 4.0, 3.0, 7.0, 5.0, 9.0, 6.0, 12.0]


def _arrays(spark, series):
    return spark.createDataFrame([(i, list(map(float, s))) for i, s in enumerate(series)], "k int, x array<double>")


def test_hand_series(spark):
    df = _arrays(spark, [HAND])
    acf = [r.acf for r in acf_rows(df, ["k"], 3).orderBy("lag").collect()]
    pacf = [r.pacf for r in pacf_rows(df, ["k"], 3).orderBy("lag").collect()]
    spec = [r.spec for r in periodogram_rows(df, ["k"], pad=False).orderBy("k").collect()]
    assert np.allclose(acf, [0.092105, 0.447368, -0.223684], atol=1e-6)
    assert np.allclose(pacf, [0.092105, 0.442640, -0.360515], atol=1e-6)
    assert np.allclose(spec, [27.606602, 10, 6.393398, 32], atol=1e-6)
    assert math.isclose(sum(spec), sum((x - np.mean(HAND)) ** 2 for x in HAND))


def _acf_numpy(x, L):
    c = np.asarray(x) - np.mean(x)
    return np.array([np.sum(c[h:] * c[: len(c) - h]) for h in range(1, L + 1)]) / np.sum(c * c)


def test_pacf_equals_toeplitz_solves(spark):
    rng = np.random.default_rng(7)
    series = [np.cumsum(rng.normal(size=60)) * 0.1 + rng.normal(size=60) for _ in range(3)]
    got = {}
    for r in pacf_rows(_arrays(spark, series), ["k"], 12).collect():
        got[(r.k, r.lag)] = r.pacf
    for i, x in enumerate(series):
        r = _acf_numpy(x, 12)
        for h in range(1, 13):
            toeplitz = np.array([[1.0 if a == b else r[abs(a - b) - 1] for b in range(h)] for a in range(h)])
            phi = np.linalg.solve(toeplitz, r[:h])
            assert abs(phi[-1] - got[(i, h)]) < 1e-9


def test_constant_series_gives_null_acf(spark):
    df = _arrays(spark, [[3.0] * 20])
    assert all(r.acf is None for r in acf_rows(df, ["k"], 5).collect())
    assert all(r.pacf is None for r in pacf_rows(df, ["k"], 5).collect())


def test_periodogram_equals_fft(spark):
    rng = np.random.default_rng(3)
    for n in (242, 249, 364):
        y = rng.normal(size=n)
        rows = periodogram_rows(_arrays(spark, [y]), ["k"]).orderBy("k").collect()
        big_n = {242: 243, 249: 250, 364: 375}[n]
        assert len(rows) == big_n // 2
        f = np.fft.fft(np.concatenate([y - y.mean(), np.zeros(big_n - n)]))
        spec = 2 / n * np.abs(f[1 : big_n // 2 + 1]) ** 2
        if big_n % 2 == 0:
            spec[-1] /= 2
        assert np.allclose([r.spec for r in rows], spec, atol=1e-9)


def _adf_lstsq(y, k):
    n = len(y)
    dy = np.diff(y)
    rows = list(range(k + 2, n + 1))
    x = np.array([[1.0, t, y[t - 2]] + [dy[t - 2 - j] for j in range(1, k + 1)] for t in rows])
    resp = np.array([dy[t - 2] for t in rows])
    beta, *_ = np.linalg.lstsq(x, resp, rcond=None)
    resid = resp - x @ beta
    s2 = resid @ resid / (len(rows) - x.shape[1])
    cov = s2 * np.linalg.inv(x.T @ x)
    return beta[2] / math.sqrt(cov[2, 2])


def test_adf_matches_least_squares(spark):
    rng = np.random.default_rng(11)
    walk = np.cumsum(rng.normal(size=250))
    stationary = rng.normal(size=250)
    rows = {r.k: r for r in adf_rows(_arrays(spark, [walk, stationary, [0.0] * 250]), ["k"]).collect()}
    for i, y in enumerate([walk, stationary]):
        assert rows[i].n == 250 and rows[i].lag_order == 6
        assert abs(rows[i].statistic - _adf_lstsq(y, 6)) < 1e-8
        assert 0.01 <= rows[i].p_value <= 0.99
    assert rows[1].p_value == 0.01
    assert rows[2].statistic is None and rows[2].p_value is None


def test_adf_table_and_lag_order():
    assert adf_lag_order(250) == 6
    assert adf_lag_order(65) == 3
    assert adf_p_value(-10.0, 249) == 0.01
    assert adf_p_value(5.0, 249) == 0.99
    assert abs(adf_p_value(-3.43, 250) - 0.05) < 1e-12


def test_tail_probabilities_against_closed_forms():
    for df in (2, 4, 10):
        for x in (0.5, 3.0, 12.0):
            h = x / 2
            exact = math.exp(-h) * sum(h**i / math.factorial(i) for i in range(df // 2))
            assert abs(chi2_sf(x, df) - exact) < 1e-12
    for d2 in (10, 1150):
        for x in (0.3, 1.5, 5.0):
            assert abs(f_sf(x, 2, d2) - (1 + 2 * x / d2) ** (-d2 / 2)) < 1e-10
