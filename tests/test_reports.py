import numpy as np
import pytest

from epipanel.plans import panel, reports


def _diff(x, lag):
    return x[lag:] - x[:-lag]


def _stages(x, lags):
    logged = np.log(x + panel.LOG_OFFSET)
    model = logged
    for lag in lags:
        model = _diff(model, lag)
    return {"raw": x, "diff1": _diff(x, 1), "diff7": _diff(x, 7), "log": logged, "model": model}


def _acf(x, h):
    c = x - x.mean()
    return np.sum(c[h:] * c[:-h]) / np.sum(c * c)


def _pacf(r, h):
    lagged = np.array([1.0, *r])[np.abs(np.subtract.outer(np.arange(h), np.arange(h)))]
    return np.linalg.solve(lagged, r[:h])[-1]


def _periodogram(x, padded):
    spec = 2 / len(x) * np.abs(np.fft.rfft(x - x.mean(), padded)[1:]) ** 2
    spec[-1] *= 0.5 if padded % 2 == 0 else 1
    return spec


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_equals_numpy_per_stage(spark, request, which):
    data_dir = request.getfixturevalue(which)
    window = panel.analysis_window(spark, data_dir).toPandas()
    got = {
        (r[panel.KEY], r.variable, r.stage): r
        for r in reports.stationarity_report(spark, data_dir).collect()
    }
    want = 0
    for key, rows in window.groupby(panel.KEY):
        rows = rows.sort_values("date")
        for variable, lags in panel.RECIPES.items():
            for stage, x in _stages(rows[variable].to_numpy(dtype=float), lags).items():
                r = got[(key, variable, stage)]
                want += 1
                assert r.n == len(x)
                q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
                expected = [x.min(), q1, med, x.mean(), q3, x.max()]
                assert np.allclose([r.min, r.q1, r.median, r.mean, r.q3, r.max], expected, atol=1e-9)
                if np.var(x) > 0:
                    assert np.isclose(r.acf_1, _acf(x, 1), atol=1e-9)
                    assert np.isclose(r.acf_7, _acf(x, 7), atol=1e-9)
                    assert np.isclose(r.pacf_1, r.acf_1, atol=1e-12)
                    lags_kept = range(1, min(reports.REPORT_LAGS, len(x) - 1) + 1)
                    assert np.allclose(r.acf, [_acf(x, h) for h in lags_kept], atol=1e-9)
                    assert np.allclose(r.pacf, [_pacf(r.acf, h) for h in lags_kept], atol=1e-6)
                    padded = round(1 / r.periodogram[0].freq)
                    spec = _periodogram(x, padded)
                    assert padded >= len(x) and np.allclose([p.spec for p in r.periodogram], spec, atol=1e-6)
    assert want == len(got) > 0
