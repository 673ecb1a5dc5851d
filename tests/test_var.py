import datetime as dt
import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.functions.distributions import chi2_sf, f_sf
from epipanel.operators import impulse, var

VARS = ["a", "b", "c"]
P = 2
START = dt.date(2021, 5, 5)


def _simulate(rng, n, coefs, scale=1.0):
    k = coefs[0].shape[0]
    y = np.zeros((n + 50, k))
    for t in range(len(coefs), n + 50):
        y[t] = sum(a @ y[t - j - 1] for j, a in enumerate(coefs)) + rng.normal(scale=scale, size=k)
    return y[50:]


def _frame(spark, series: dict, variables=VARS):
    rows = []
    for key, y in series.items():
        for t, values in enumerate(y):
            rows.append((key, START + dt.timedelta(days=t), *map(float, values)))
    cols = ", ".join(f"{v} double" for v in variables)
    return spark.createDataFrame(rows, f"k int, date date, {cols}")


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(2024)
    a1 = np.array([[0.3, 0.1, 0.0], [0.0, 0.4, 0.2], [0.1, 0.0, -0.3]])
    a2 = np.array([[0.1, 0.0, 0.05], [0.0, -0.2, 0.0], [0.0, 0.1, 0.1]])
    # Made-up series for the test: two healthy keys and one constant key.
    return {
        1: _simulate(rng, 242, [a1, a2]),
        2: _simulate(rng, 242, [a1, a2], scale=2.0),
        3: np.ones((242, 3)),
    }


def _lstsq(y, p):
    n, k = y.shape
    z = np.hstack([y[p - j : n - j] for j in range(1, p + 1)])
    resp = y[p:]
    b, *_ = np.linalg.lstsq(z, resp, rcond=None)
    u = resp - z @ b
    return z, resp, b, u


def test_fit_matches_lstsq_and_fails_only_bad_key(spark, series):
    df = _frame(spark, series)
    model = {r.k: r for r in var.fit_var(df, ["k"], VARS, P).collect()}
    assert model[3].status == "failed" and model[3].coef is None
    for key in (1, 2):
        z, resp, b, u = _lstsq(series[key], P)
        m = z.shape[1]
        row = model[key]
        assert row.status == "ok" and row.n_obs == 240
        assert np.allclose(np.array(row.coef), b, atol=1e-10)
        assert np.allclose(np.array(row.sigma), u.T @ u / (240 - m), atol=1e-10)
        assert np.allclose(np.array(row.gram_inv), np.linalg.inv(z.T @ z), atol=1e-10)
    coefs = var.coefficient_rows(var.fit_var(df, ["k"], VARS, P), ["k"]).collect()
    assert len(coefs) == 3 * 3 * 6
    bad = [r for r in coefs if r.k == 3]
    assert all(r.estimate is None and r.status == "failed" for r in bad)
    z, resp, b, u = _lstsq(series[1], P)
    se = np.sqrt(np.outer(np.diag(np.linalg.inv(z.T @ z)), np.diag(u.T @ u / (240 - 6))))
    for r in coefs:
        if r.k == 1:
            i = var.term_names(VARS, P).index(r.term)
            j = VARS.index(r.equation)
            assert abs(r.std_error - se[i, j]) < 1e-10
            assert abs(r.t_value - b[i, j] / se[i, j]) < 1e-8


def test_residuals_and_cusum(spark, series):
    df = _frame(spark, series)
    model = var.fit_var(df, ["k"], VARS, P)
    wide = var.residual_rows(df, model, ["k"], VARS, P)
    long = var.residual_long(wide, ["k"], VARS)
    rows = long.collect()
    assert {r.k for r in rows} == {1, 2}
    z, resp, b, u = _lstsq(series[1], P)
    got = sorted((r.t, VARS.index(r.variable), r.residual) for r in rows if r.k == 1)
    assert np.allclose([g[2] for g in got], u.reshape(-1), atol=1e-10)
    cusum = {(r.equation, r.j): r for r in var.cusum_rows(long, model, ["k"]).collect() if r.k == 1}
    for j, name in enumerate(VARS):
        sigma = math.sqrt(np.sum(u[:, j] ** 2) / (240 - 6))
        path = np.concatenate([[0.0], np.cumsum(u[:, j])]) / (sigma * math.sqrt(240))
        assert np.allclose([cusum[(name, i)].cusum for i in range(241)], path, atol=1e-10)
        crossed = bool(np.max(np.abs(path)) > 1.358)
        assert all(cusum[(name, i)].crossed == crossed for i in range(241))


def test_portmanteau_and_normality(spark, series):
    df = _frame(spark, series)
    model = var.fit_var(df, ["k"], VARS, P)
    wide = var.residual_rows(df, model, ["k"], VARS, P)
    z, resp, b, u = _lstsq(series[2], P)
    n = len(u)
    c = [sum(np.outer(u[t], u[t - i]) for t in range(i, n)) / n for i in range(17)]
    c0 = np.linalg.inv(c[0])
    q = n * sum(np.trace(ci.T @ c0 @ ci @ c0) for ci in c[1:])
    port = {r.k: r for r in var.portmanteau(wide, model, ["k"], 3, P).collect()}
    assert abs(port[2].statistic - q) < 1e-8 and port[2].df == 9 * 14
    assert abs(port[2].p_value - chi2_sf(q, 126)) < 1e-12
    uc = u - u.mean(axis=0)
    w = np.linalg.solve(np.linalg.cholesky(uc.T @ uc / n), uc.T).T
    skew = n * np.sum(np.mean(w**3, axis=0) ** 2) / 6
    kurt = n * np.sum((np.mean(w**4, axis=0) - 3) ** 2) / 24
    norm = {(r.k, r.test): r for r in var.normality(wide, ["k"], 3).collect()}
    assert abs(norm[(2, "skewness")].statistic - skew) < 1e-8 and norm[(2, "skewness")].df == 3
    assert abs(norm[(2, "kurtosis")].statistic - kurt) < 1e-8
    assert abs(norm[(2, "jb")].statistic - (skew + kurt)) < 1e-8 and norm[(2, "jb")].df == 6


def test_causality_matches_kronecker_wald(spark, series):
    df = _frame(spark, series)
    got = {(r.k, r.cause): r for r in var.causality(var.fit_var(df, ["k"], VARS, P), ["k"], 3, P).collect()}
    assert {k for k, _ in got} == {1, 2}
    z, resp, b, u = _lstsq(series[1], P)
    n, m, k = len(u), z.shape[1], 3
    sigma = u.T @ u / (n - m)
    beta = b.T.reshape(-1)  # equation-wise stacking: coefficients of equation j together
    cov = np.kron(sigma, np.linalg.inv(z.T @ z))
    for c, cause in enumerate(VARS):
        picks = [j * m + (c + k * lag) for j in range(k) if j != c for lag in range(P)]
        r = np.zeros((len(picks), len(beta)))
        r[np.arange(len(picks)), picks] = 1
        rb = r @ beta
        f = rb @ np.linalg.solve(r @ cov @ r.T, rb) / len(picks)
        row = got[(1, cause)]
        assert abs(row.f_statistic - f) < 1e-8
        assert row.df1 == 4 and row.df2 == k * (n - m)
        assert abs(row.f_p_value - f_sf(f, 4, k * (n - m))) < 1e-12
        # Instantaneous causality: covariance of the off-diagonal entries of Sigma.
        others = [j for j in range(k) if j != c]
        s = sigma[c, others]
        v = np.array([[sigma[c, c] * sigma[a, bb] + sigma[c, bb] * sigma[a, c] for bb in others] for a in others])
        assert abs(row.wald_statistic - n * s @ np.linalg.solve(v, s)) < 1e-8


def test_responses_match_companion_powers(spark, series):
    df = _frame(spark, series)
    model = var.fit_var(df, ["k"], VARS, P)
    rows = impulse.impulse_responses(model, ["k"], 3, P, 14).collect()
    z, resp, b, u = _lstsq(series[1], P)
    k = 3
    sigma = u.T @ u / (len(u) - 6)
    companion = np.zeros((k * P, k * P))
    companion[:k, :] = b.T
    companion[k:, :-k] = np.eye(k * (P - 1))
    chol = np.linalg.cholesky(sigma)
    total = np.zeros((k, k))
    want = {}
    for h in range(15):
        total = total + np.linalg.matrix_power(companion, h)[:k, :k] @ chol
        for r in range(k):
            for s in range(k):
                want[(VARS[s], VARS[r], h)] = total[r, s]
    got = {(x.impulse, x.response, x.period): x.irf for x in rows if x.k == 1}
    assert len(got) == 9 * 15
    for key, value in want.items():
        assert abs(got[key] - value) < 1e-10
    assert got[("b", "a", 0)] == 0.0 and got[("c", "a", 0)] == 0.0


def test_known_var_is_recovered(spark):
    rng = np.random.default_rng(5)
    y = _simulate(rng, 20000, [np.array([[0.5, 0.3], [0.0, 0.4]])])
    df = _frame(spark, {1: y}, ["x1", "x2"])
    model = var.fit_var(df, ["k"], ["x1", "x2"], 1)
    coef = np.array(model.first().coef)
    assert np.allclose(coef.T, [[0.5, 0.3], [0.0, 0.4]], atol=0.03)
    tests = {r.cause: r for r in var.causality(model, ["k"], 2, 1).collect()}
    assert tests["x2"].f_p_value < 1e-6
    assert tests["x1"].f_p_value > 1e-3
    irf = {(r.impulse, r.response, r.period): r.irf for r in impulse.impulse_responses(model, ["k"], 2, 1, 5).collect()}
    assert irf[("x2", "x1", 0)] == 0.0 and irf[("x2", "x1", 1)] > 0


def test_order_selection_matches_direct_fits(spark, series):
    df = _frame(spark, {1: series[1]})
    got = {r.p: r for r in var.order_selection(df, ["k"], VARS, 4, season=7).collect()}
    y = series[1]
    n, k = y.shape
    rows = np.arange(5, n + 1)  # 1-based t with full history at order 4
    s = len(rows)
    dummies = np.array([[(6 / 7 if (t - 1) % 7 == j - 1 else -1 / 7) for j in range(1, 7)] for t in rows])
    det = np.hstack([np.ones((s, 1)), dummies])
    crit = {}
    for p in range(1, 5):
        lags = np.hstack([y[rows - 1 - j] for j in range(1, p + 1)])
        x = np.hstack([lags, det])
        b, *_ = np.linalg.lstsq(x, y[rows - 1], rcond=None)
        u = y[rows - 1] - x @ b
        d_t = np.linalg.det(u.T @ u / s)
        q = p * k * k + k * 7
        m = p * k + 7
        crit[p] = (math.log(d_t) + 2 * q / s, math.log(d_t) + 2 * q * math.log(math.log(s)) / s,
                   math.log(d_t) + q * math.log(s) / s, ((s + m) / (s - m)) ** k * d_t)
        assert np.allclose([got[p].aic, got[p].hq, got[p].sc, got[p].fpe], crit[p], rtol=1e-9)
    for i, name in enumerate(("aic", "hq", "sc", "fpe")):
        best = min(crit, key=lambda p: (crit[p][i], p))
        assert [p for p in got if getattr(got[p], f"best_{name}")] == [best]


def test_bands_equal_a_plain_loop_over_runs(spark, series):
    df = _frame(spark, series)
    call = lambda rows: impulse.responses_with_bands(rows, ["k"], VARS, P, runs=20, seed=7, horizon=5)
    found = call(df).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, call(df.repartition(5)).collect()), key=str)
    assert len(found) == 3 * 9 * 6
    assert {(r.status, r.irf, r.lower, r.runs) for r in found if r.k == 3} == {("failed", None, None, 0)}

    y = series[1]
    _, _, b, u = _lstsq(y, P)
    key_seed = spark.range(1).select(F.xxhash64(F.lit(1))).first()[0] % 2**63
    draws = np.random.default_rng([7, key_seed]).integers(240, size=(20, 240))
    centred = u - u.mean(axis=0)
    runs = []
    for draw in draws:
        again = list(y[:P])
        for i in draw:
            again.append(np.concatenate([again[-1], again[-2]]) @ b + centred[i])
        _, _, rb, ru = _lstsq(np.array(again), P)
        chol = np.linalg.cholesky(ru.T @ ru / (240 - 6))
        companion = np.vstack([rb.T, np.eye(3, 6)])
        powers = [np.linalg.matrix_power(companion, h)[:3, :3] @ chol for h in range(6)]
        runs.append(np.cumsum(powers, axis=0))
    low, high = np.percentile(runs, [2.5, 97.5], axis=0)
    for r in found:
        if r.k == 1:
            spot = (r.period, VARS.index(r.response), VARS.index(r.impulse))
            assert np.allclose([r.lower, r.upper, r.runs], [low[spot], high[spot], 20], atol=1e-9)


def test_a_null_or_a_short_series_fails_alone(spark, series):
    df = _frame(spark, {**series, 4: series[1][:8]})
    hole = F.when((F.col("k") != 2) | (F.col("date") != "2021-08-01"), F.col("b"))
    rows = var.fit_var(df.withColumn("b", hole), ["k"], VARS, P).collect()
    assert {r.k: (r.status, r.coef is None) for r in rows} == {
        1: ("ok", False), 2: ("failed", True), 3: ("failed", True), 4: ("failed", True)
    }


def test_nearly_dependent_series_are_still_fitted(spark):
    draw = np.random.default_rng(3)
    y = draw.normal(size=(242, 3))
    y[:, 1] = y[:, 0] + 3e-9 * draw.normal(size=242)
    z, _, b, _ = _lstsq(y, P)
    sizes = np.linalg.svd(z, compute_uv=False)
    assert 1e-10 < sizes[-1] / sizes[0] < 1e-8
    row = var.fit_var(_frame(spark, {1: y}), ["k"], VARS, P).first()
    assert row.status == "ok" and np.allclose(z @ np.array(row.coef), z @ b, atol=1e-6)


def test_seasonal_fit_equals_lstsq_at_each_keys_own_order(spark):
    draw = np.random.default_rng(11)
    week = np.tile([3.0, 0, 0, 1, 0, -2, 0], 35)[:242, None]
    slow = np.zeros((3, 3)), np.zeros((3, 3)), np.diag([0.8, -0.7, 0.8])
    series = {1: _simulate(draw, 242, [np.eye(3) * 0.5]) + week, 2: _simulate(draw, 242, slow) + week, 3: np.ones((242, 3))}
    rows = var.coefficient_rows(var.fit_seasonal_var(_frame(spark, series), ["k"], VARS, 5, 7), ["k", "p"]).collect()
    orders = {k: {r.p for r in rows if r.k == k} for k in series}
    assert orders == {1: {1}, 2: {3}, 3: {None}}
    assert [(r.equation, r.term, r.estimate, r.status) for r in rows if r.k == 3] == [(None, None, None, "failed")]
    for k, p in ((1, 1), (2, 3)):
        y = series[k]
        t = np.arange(p + 1, 243)
        dummies = [[6 / 7 if (day - 1) % 7 == j else -1 / 7 for j in range(6)] for day in t]
        x = np.hstack([*(y[t - 1 - lag] for lag in range(1, p + 1)), np.ones((len(t), 1)), dummies])
        b, *_ = np.linalg.lstsq(x, y[t - 1], rcond=None)
        u = y[t - 1] - x @ b
        errors = np.sqrt(np.outer(np.diag(np.linalg.inv(x.T @ x)), (u**2).sum(axis=0) / (len(t) - x.shape[1])))
        terms = [*var.term_names(VARS, p), "const", *(f"d{j}" for j in range(1, 7))]
        mine = {(r.term, r.equation): r for r in rows if r.k == k}
        assert len(mine) == len(terms) * 3
        for i, term in enumerate(terms):
            for j, name in enumerate(VARS):
                r = mine[term, name]
                assert np.allclose([r.estimate, r.std_error, r.t_value], [b[i, j], errors[i, j], b[i, j] / errors[i, j]])


def test_variance_shares_equal_numpy_and_add_up(spark, series):
    # The first variable of the second key follows its own past exactly, so it has no shocks.
    exact = series[2].copy()
    exact[:, 0] = 0.99 ** np.arange(242) + (-0.98) ** np.arange(242)
    df = _frame(spark, {1: series[1], 2: exact, 3: series[3]})
    rows = impulse.variance_shares(var.fit_var(df, ["k"], VARS, P), ["k"], 3, P, "a", 14).collect()
    assert {r.k for r in rows} == {1, 2} and len(rows) == 2 * 3 * 14
    assert {r.share for r in rows if r.k == 2 and r.horizon == 1} == {None}
    _, _, b, u = _lstsq(series[1], P)
    companion = np.vstack([b.T, np.eye(3, 6)])
    chol = np.linalg.cholesky(u.T @ u / (240 - 6))
    squares = np.cumsum([(np.linalg.matrix_power(companion, h)[:3, :3] @ chol)[0] ** 2 for h in range(14)], axis=0)
    shares = squares / squares.sum(axis=1, keepdims=True)
    for r in rows:
        if r.k == 1:
            assert abs(r.share - shares[r.horizon - 1, VARS.index(r.impulse)]) < 1e-10


def test_shock_history_adds_up_and_follows_the_responses(spark, series):
    df = _frame(spark, series)
    rows = impulse.shock_history(df, ["k"], VARS, P, "a").collect()
    assert {r.k for r in rows} == {1, 2} and len(rows) == 2 * 240 * 4
    y = series[1]
    _, _, b, u = _lstsq(y, P)
    chol = np.linalg.cholesky(u.T @ u / (240 - 6))
    shocks = np.linalg.solve(chol, u.T).T
    companion = np.vstack([b.T, np.eye(3, 6)])
    effects = [(np.linalg.matrix_power(companion, i)[:3, :3] @ chol)[0] for i in range(240)]
    found = {(r.t, r.source): r for r in rows if r.k == 1}
    for t in (3, 10, 242):
        parts = sum(effects[i] * shocks[t - 3 - i] for i in range(t - 2))
        assert np.allclose([found[t, v].contribution for v in VARS], parts, atol=1e-7)
        assert abs(sum(found[t, s].contribution for s in [*VARS, "start"]) - y[t - 1, 0]) < 1e-7
    assert abs(sum(found[242, s].to_date for s in [*VARS, "start"]) - y[P:, 0].sum()) < 1e-6


def test_order_range_equals_fits_in_every_order(spark, series):
    df = _frame(spark, series)
    rows = impulse.order_range(df, ["k"], VARS, P, "b", 5).collect()
    assert {r.k for r in rows} == {1, 2} and {r.impulse for r in rows} == {"a", "c"}
    every = []
    for order in permutations(VARS):
        model = var.fit_var(df.where("k = 1"), ["k"], order, P)
        every.append(
            {(r.impulse, r.period): r.irf for r in impulse.impulse_responses(model, ["k"], 3, P, 5).collect() if r.response == "b"}
        )
    for r in rows:
        if r.k == 1:
            values = [found[r.impulse, r.period] for found in every]
            assert np.allclose([r.irf, r.lowest, r.highest], [values[0], min(values), max(values)], atol=1e-10)
