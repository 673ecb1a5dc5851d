"""Vector autoregressions fitted per key: design, cross-products, fit,
residuals and residual tests.

How the work is split:

* A key is one series, a few hundred rows, so Spark gathers each series into
  one row and NumPy fits it on the executors. Nothing is fitted on the driver.
* The order search sums the cross-products of the design in an ordinary
  aggregate and finishes each key from its one row of sums.
* Residuals, CUSUM paths and residual moments are again Spark expressions
  over the rows, joined with the one-row-per-key model table.

A key whose design is rank-deficient gets status ``failed`` and null
numbers; it never fails the job. An equation that fits exactly has residuals
and a variance of 0; statistics that would divide by it are null for that key
alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.distributions import chi2_sf, f_sf
from epipanel.operators.autoregression import RANK_TOLERANCE, Fit, fit_best_order, fit_lags, per_series
from epipanel.session import ship_package

# Singular values of the design are the square roots of the Gram matrix's
# eigenvalues; an eigenvalue below this fraction of the largest is zero to
# the precision of the Gram matrix, so the design is treated as singular.
GRAM_PRECISION = 1e-14

MATRIX = T.ArrayType(T.ArrayType(T.DoubleType()))


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def term_names(variables: Sequence[str], p: int) -> list[str]:
    """Regressor names in design order: every variable at lag 1, then lag 2, ..."""
    return [f"{v}.l{i}" for i in range(1, p + 1) for v in variables]


def design(df: DataFrame, keys: Sequence[str], variables: Sequence[str], p: int,
           date_col: str = "date", extra: dict | None = None) -> DataFrame:
    """Model rows ``(keys..., date, t, y, z)`` for t = p+1..n.

    ``y`` holds the variables at t, ``z`` the lags 1..p of all variables
    (lag-1 block first). ``t`` is the 1-based row position in the key's
    series. ``extra`` maps names to columns computed from ``t`` that are
    appended to ``z`` (deterministic terms).
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    lags = [F.lag(F.col(v), i).over(w) for i in range(1, p + 1) for v in variables]
    rows = df.select(
        *keys,
        date_col,
        F.row_number().over(w).alias("t"),
        F.array(*[F.col(v).cast("double") for v in variables]).alias("y"),
        F.array(*[c.cast("double") for c in lags]).alias("z"),
    )
    rows = rows.where(F.col("t") > p)
    if extra:
        t = F.col("t")
        rows = rows.withColumn("z", F.concat("z", F.array(*[f(t).cast("double") for f in extra.values()])))
    return rows


def gram(rows: DataFrame, keys: Sequence[str], vec: str, size: int) -> DataFrame:
    """Cross-product matrix ``sum_t w[t] w[t]'`` per key, and the row count.

    The vector is exploded by position and ``size`` sums are kept per
    (key, position), so the aggregate has ``size`` expressions however wide
    the design is, and combines map-side before the shuffle.
    """
    exploded = rows.select(*keys, F.posexplode(vec).alias("i", "wi"), F.col(vec).alias("_w"))
    sums = exploded.groupBy(*keys, "i").agg(
        F.array(*[F.sum(F.col("wi") * F.col("_w")[j]) for j in range(size)]).alias("row"),
        F.count(F.lit(1)).alias("n"),
    )
    per_key = sums.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("i", "row"))).alias("rows"),
        F.max("n").cast("int").alias("n_obs"),
    )
    return per_key.select(*keys, F.transform("rows", lambda r: r["row"]).alias("gram"), "n_obs")


def _matrix(value) -> np.ndarray:
    return np.array([np.asarray(r, dtype=float) for r in value], dtype=float)


def _inverse(a: np.ndarray) -> np.ndarray | None:
    """The inverse, or none for a singular matrix."""
    try:
        return np.linalg.inv(a)
    except np.linalg.LinAlgError:
        return None


def _full_rank(gzz: np.ndarray) -> bool:
    lam = np.linalg.eigvalsh(gzz)
    top = lam[-1]
    if not np.isfinite(top) or top <= 0:
        return False
    low = max(lam[0], 0.0)
    return low > GRAM_PRECISION * top and np.sqrt(low / top) >= RANK_TOLERANCE


MODEL = """variables array<string>, terms array<string>, p int, n_obs int, coef array<array<double>>,
    sigma array<array<double>>, gram_inv array<array<double>>, status string"""


def _model_row(fit: Fit | None, variables: Sequence[str], terms: Sequence[str], p: int | None, n_obs: int) -> dict:
    ok = fit is not None and bool(fit.whole)
    parts = {name: getattr(fit, name).tolist() if ok else None for name in ("coef", "sigma", "gram_inv")}
    row = {"variables": list(variables), "terms": list(terms), "p": p, "n_obs": max(n_obs, 0)}
    return {**row, **parts, "status": "ok" if ok else "failed"}


def fit_var(stationary: DataFrame, keys: Sequence[str], variables: Sequence[str], p: int,
            date_col: str = "date") -> DataFrame:
    """Least-squares VAR(p) without deterministic terms, one model row per key.

    Columns: keys, ``variables``, ``terms``, ``p``, ``n_obs`` (T), ``coef``
    (m x K, rows regressors, columns equations), ``sigma`` (U'U / (T - m)),
    ``gram_inv`` ((Z'Z)^-1) and ``status``. A key whose series holds a null,
    has no more rows than regressors or gives a deficient design is
    ``failed``, with null matrices.
    """
    terms = term_names(variables, p)

    def work(series: np.ndarray, seed: int) -> list[dict]:
        return [_model_row(fit_lags(series, p), variables, terms, p, len(series) - p)]

    return per_series(stationary, keys, variables, work, MODEL, date_col)


def fit_seasonal_var(stationary: DataFrame, keys: Sequence[str], variables: Sequence[str], max_order: int,
                     season: int, date_col: str = "date") -> DataFrame:
    """Least-squares VAR with a constant and seasonal terms, each key at its own best order up to ``max_order``.

    Columns as in ``fit_var``; ``p`` and the length of ``terms`` differ by
    key. Terms after the lags are ``const`` and ``d1``, ``d2``, ... Keys
    without a best order are ``failed``, with null ``p`` and one variable and
    one term, both null.
    """
    fixed = ["const", *(f"d{j}" for j in range(1, season))]

    def work(series: np.ndarray, seed: int) -> list[dict]:
        found = fit_best_order(series, max_order, season)
        if found is None:
            return [_model_row(None, [None], [None], None, 0)]
        p, fit = found
        return [_model_row(fit, variables, [*term_names(variables, p), *fixed], p, len(series) - p)]

    return per_series(stationary, keys, variables, work, MODEL, date_col)


def coefficient_rows(model: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., equation, term, estimate, std_error, t_value, status) per model entry."""
    ij = model.select(
        *keys,
        "variables",
        "terms",
        "coef",
        "sigma",
        "gram_inv",
        "status",
        F.explode(F.sequence(F.lit(0), F.size("variables") - 1)).alias("j"),
    ).select("*", F.explode(F.sequence(F.lit(0), F.size("terms") - 1)).alias("i"))
    est = F.col("coef")[F.col("i")][F.col("j")]
    se = F.sqrt(F.col("gram_inv")[F.col("i")][F.col("i")] * F.col("sigma")[F.col("j")][F.col("j")])
    return ij.select(
        *keys,
        F.col("variables")[F.col("j")].alias("equation"),
        F.col("terms")[F.col("i")].alias("term"),
        est.alias("estimate"),
        se.alias("std_error"),
        F.try_divide(est, se).alias("t_value"),
        "status",
    )


def residual_rows(stationary: DataFrame, model: DataFrame, keys: Sequence[str], variables: Sequence[str],
                  p: int, date_col: str = "date") -> DataFrame:
    """Wide residual rows ``(keys..., date, t, y, fitted, u)`` of the keys fitted ``ok``.

    The model is joined on the keys (one row per key; adaptive execution
    broadcasts it when its measured size is small).
    """
    k, m = len(variables), len(variables) * p
    rows = design(stationary, keys, variables, p, date_col)
    ok = model.where(F.col("status") == "ok").select(*keys, "coef", "sigma")
    joined = rows.join(ok, list(keys), "inner")
    fitted = F.expr(
        f"transform(sequence(0, {k - 1}), j -> aggregate(sequence(0, {m - 1}), 0D, (a, i) -> a + z[i] * coef[i][j]))"
    )
    with_fit = joined.select(*keys, date_col, "t", "y", fitted.alias("fitted"), "sigma")
    residual = F.zip_with("y", "fitted", lambda a, b: a - b)
    left = F.transform(residual, lambda u, j: F.when(F.get(F.get("sigma", j), j) == 0, 0.0).otherwise(u))
    return with_fit.withColumn("u", left).drop("sigma")


def residual_long(wide: DataFrame, keys: Sequence[str], variables: Sequence[str], date_col: str = "date") -> DataFrame:
    """(keys..., date, t, variable, actual, fitted, residual)."""
    names = F.array(*[F.lit(v) for v in variables])
    zipped = F.arrays_zip(names.alias("variable"), F.col("y").alias("actual"), F.col("fitted").alias("fitted"), F.col("u").alias("residual"))
    return wide.select(*keys, date_col, "t", F.explode(zipped).alias("r")).select(*keys, date_col, "t", "r.*")


def cusum_rows(long: DataFrame, model: DataFrame, keys: Sequence[str], band: float = 1.358,
               date_col: str = "date") -> DataFrame:
    """OLS-CUSUM path W(0..T) of each equation, and whether it leaves the flat band.

    sigma^2 = sum u^2 / (T - m), with m the regressors per equation.
    """
    m = model.select(*keys, "n_obs", F.size("terms").alias("m"))
    eq = [*keys, "variable"]
    w_run = Window.partitionBy(*eq).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*eq)
    rows = long.join(m, list(keys), "inner").select(
        *eq,
        F.row_number().over(Window.partitionBy(*eq).orderBy(date_col)).alias("j"),
        F.sum("residual").over(w_run).alias("run"),
        (F.sum(F.col("residual") * F.col("residual")).over(w_all) / (F.col("n_obs") - F.col("m"))).alias("s2"),
        "n_obs",
    )
    path = rows.select(*eq, "j", F.try_divide("run", F.sqrt("s2") * F.sqrt(F.col("n_obs").cast("double"))).alias("cusum"))
    starts = path.select(*eq).distinct().select(*eq, F.lit(0).alias("j"), F.lit(0.0).alias("cusum"))
    full = path.unionByName(starts)
    crossed = F.coalesce(F.max(F.abs("cusum")).over(w_all) > F.lit(band), F.lit(False))
    return full.select(*keys, F.col("variable").alias("equation"), F.col("j").cast("int").alias("j"), "cusum", crossed.alias("crossed"))


def lagged_products(wide: DataFrame, keys: Sequence[str], k: int, max_lag: int, date_col: str = "date") -> DataFrame:
    """C(i) = sum_t u[t] u[t-i]' per key and lag i = 0..max_lag (not yet divided by T)."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    lags = F.array(F.col("u"), *[F.lag("u", i).over(w) for i in range(1, max_lag + 1)])
    rows = wide.select(*keys, "u", lags.alias("lags"))
    exploded = rows.select(*keys, "u", F.posexplode("lags").alias("i", "ul")).where(F.col("ul").isNotNull())
    sums = exploded.groupBy(*keys, "i").agg(
        F.array(*[F.sum(F.col("u")[a] * F.col("ul")[b]) for a in range(k) for b in range(k)]).alias("c")
    )
    per_key = sums.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("i", "c"))).alias("cs"))
    return per_key.select(*keys, F.transform("cs", lambda s: s["c"]).alias("lagged"))


def _portmanteau_batches(batches, keys, k, max_lag, p):
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            n = int(row["n_obs"])
            cs = [np.asarray(c, dtype=float).reshape(k, k) / n for c in row["lagged"]]
            stat = None
            if len(cs) == max_lag + 1:
                c0inv = _inverse(cs[0])
                if c0inv is not None:
                    stat = float(n * sum(np.trace(c.T @ c0inv @ c @ c0inv) for c in cs[1:]))
            df = k * k * (max_lag - p)
            out.append({**{key: row[key] for key in keys}, "statistic": stat, "df": df, "p_value": chi2_sf(stat, df)})
        yield pd.DataFrame(out, columns=[*keys, "statistic", "df", "p_value"])


def portmanteau(wide: DataFrame, model: DataFrame, keys: Sequence[str], k: int, p: int, max_lag: int = 16,
                date_col: str = "date") -> DataFrame:
    """Asymptotic portmanteau test of residual autocorrelation up to ``max_lag``."""
    ship_package()
    prods = lagged_products(wide, keys, k, max_lag, date_col).join(model.select(*keys, "n_obs"), list(keys))
    schema = T.StructType(
        [*_key_fields(prods, keys), T.StructField("statistic", T.DoubleType()), T.StructField("df", T.IntegerType()),
         T.StructField("p_value", T.DoubleType())]
    )
    return prods.mapInPandas(partial(_portmanteau_batches, keys=list(keys), k=k, max_lag=max_lag, p=p), schema)


def _whitening_batches(batches, keys, k):
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            n = float(row["n"])
            mean = np.asarray(row["s"], dtype=float) / n
            ss = np.asarray(row["ss"], dtype=float).reshape(k, k) / n
            cov = ss - np.outer(mean, mean)
            try:
                pinv = np.linalg.inv(np.linalg.cholesky(cov)).tolist()
            except np.linalg.LinAlgError:
                pinv = None
            out.append({**{key: row[key] for key in keys}, "mean": mean.tolist(), "pinv": pinv})
        yield pd.DataFrame(out, columns=[*keys, "mean", "pinv"])


def _normality_batches(batches, keys, k):
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            n = float(row["n"])
            base = {key: row[key] for key in keys}
            if row["m3"] is None:
                stats = {"skewness": None, "kurtosis": None}
            else:
                b1 = np.asarray(row["m3"], dtype=float)
                b2 = np.asarray(row["m4"], dtype=float)
                stats = {"skewness": float(n * np.sum(b1**2) / 6.0), "kurtosis": float(n * np.sum((b2 - 3.0) ** 2) / 24.0)}
            jb = None if stats["skewness"] is None else stats["skewness"] + stats["kurtosis"]
            for test, value, df in (("jb", jb, 2 * k), ("skewness", stats["skewness"], k), ("kurtosis", stats["kurtosis"], k)):
                out.append({**base, "test": test, "statistic": value, "df": df, "p_value": chi2_sf(value, df)})
        yield pd.DataFrame(out, columns=[*keys, "test", "statistic", "df", "p_value"])


def normality(wide: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Multivariate Jarque-Bera test of the residuals, with its skewness and kurtosis parts.

    Two passes over the residual rows: the first sums means and
    cross-products per key (whitening matrix finished per key), the second
    averages third and fourth powers of the whitened residuals.
    """
    ship_package()
    moments = wide.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("u")[a]) for a in range(k)]).alias("s"),
        F.array(*[F.sum(F.col("u")[a] * F.col("u")[b]) for a in range(k) for b in range(k)]).alias("ss"),
    )
    wschema = T.StructType(
        [*_key_fields(moments, keys), T.StructField("mean", T.ArrayType(T.DoubleType())), T.StructField("pinv", MATRIX)]
    )
    whiten = moments.mapInPandas(partial(_whitening_batches, keys=list(keys), k=k), wschema)
    joined = wide.select(*keys, "u").join(whiten, list(keys))
    w = F.expr(
        f"transform(sequence(0, {k - 1}), a -> aggregate(sequence(0, {k - 1}), 0D, (s, b) -> s + pinv[a][b] * (u[b] - mean[b])))"
    )
    whitened = joined.select(*keys, w.alias("w"))
    powers = whitened.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(F.pow(F.col("w")[a], 3)) for a in range(k)]).alias("m3"),
        F.array(*[F.avg(F.pow(F.col("w")[a], 4)) for a in range(k)]).alias("m4"),
    )
    schema = T.StructType(
        [*_key_fields(powers, keys), T.StructField("test", T.StringType()), T.StructField("statistic", T.DoubleType()),
         T.StructField("df", T.IntegerType()), T.StructField("p_value", T.DoubleType())]
    )
    return powers.mapInPandas(partial(_normality_batches, keys=list(keys), k=k), schema)


def _causality_batches(batches, keys, k, p):
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            base = {key: row[key] for key in keys}
            variables = list(row["variables"])
            b = _matrix(row["coef"])
            g = _matrix(row["gram_inv"])
            sigma = _matrix(row["sigma"])
            n = int(row["n_obs"])
            m = b.shape[0]
            for c, cause in enumerate(variables):
                others = [j for j in range(k) if j != c]
                lag_rows = [c + k * lag for lag in range(p)]
                bc = b[np.ix_(lag_rows, others)]
                gc = g[np.ix_(lag_rows, lag_rows)]
                so = sigma[np.ix_(others, others)]
                df1 = p * len(others)
                df2 = k * (n - m)
                so_inv = _inverse(so)
                f_stat = None if so_inv is None else float(np.trace(so_inv @ bc.T @ np.linalg.solve(gc, bc)) / df1)
                s = sigma[c, others]
                v = np.array([[sigma[c, c] * sigma[oa, ob] + sigma[c, ob] * sigma[oa, c] for ob in others] for oa in others])
                v_inv = _inverse(v)
                w_stat = None if v_inv is None else float(n * s @ v_inv @ s)
                out.append(
                    {**base, "cause": cause, "f_statistic": f_stat, "df1": df1, "df2": df2, "f_p_value": f_sf(f_stat, df1, df2),
                     "wald_statistic": w_stat, "wald_df": len(others), "wald_p_value": chi2_sf(w_stat, len(others))}
                )
        yield pd.DataFrame(
            out,
            columns=[*keys, "cause", "f_statistic", "df1", "df2", "f_p_value", "wald_statistic", "wald_df", "wald_p_value"],
        )


def causality(model: DataFrame, keys: Sequence[str], k: int, p: int) -> DataFrame:
    """Granger F-test and instantaneous-causality Wald test for each cause, per key.

    Both come from the fitted coefficients, (Z'Z)^-1 and Sigma alone, so
    they are one per-key finish over the model table.
    """
    ship_package()
    ok = model.where(F.col("status") == "ok")
    schema = T.StructType(
        [
            *_key_fields(ok, keys),
            T.StructField("cause", T.StringType()),
            T.StructField("f_statistic", T.DoubleType()),
            T.StructField("df1", T.IntegerType()),
            T.StructField("df2", T.IntegerType()),
            T.StructField("f_p_value", T.DoubleType()),
            T.StructField("wald_statistic", T.DoubleType()),
            T.StructField("wald_df", T.IntegerType()),
            T.StructField("wald_p_value", T.DoubleType()),
        ]
    )
    return ok.mapInPandas(partial(_causality_batches, keys=list(keys), k=k, p=p), schema)


def _selection_batches(batches, keys, k, max_p, d):
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            base = {key: row[key] for key in keys}
            g = _matrix(row["gram"])
            s = int(row["n_obs"])
            lag_width = k * max_p
            det = list(range(lag_width, lag_width + d))
            ys = list(range(lag_width + d, lag_width + d + k))
            gyy = g[np.ix_(ys, ys)]
            for p in range(1, max_p + 1):
                idx = list(range(k * p)) + det
                gzz, gzy = g[np.ix_(idx, idx)], g[np.ix_(idx, ys)]
                m = k * p + d
                q = p * k * k + k * d
                crit = {"aic": None, "hq": None, "sc": None, "fpe": None}
                if _full_rank(gzz):
                    uu = gyy - gzy.T @ np.linalg.solve(gzz, gzy)
                    sign, logdet = np.linalg.slogdet(uu / s)
                    if sign > 0:
                        crit = {
                            "aic": logdet + 2.0 * q / s,
                            "hq": logdet + 2.0 * q * np.log(np.log(s)) / s,
                            "sc": logdet + q * np.log(s) / s,
                            "fpe": ((s + m) / (s - m)) ** k * float(np.exp(logdet)),
                        }
                out.append({**base, "p": p, **crit})
        yield pd.DataFrame(out, columns=[*keys, "p", "aic", "hq", "sc", "fpe"])


def order_selection(stationary: DataFrame, keys: Sequence[str], variables: Sequence[str], max_p: int,
                    season: int | None = None, date_col: str = "date") -> DataFrame:
    """AIC, HQ, SC and FPE of orders 1..max_p with a constant (and seasonal indicators).

    All orders use the same rows t = max_p+1..n. One Gram matrix of
    [lags 1..max_p, deterministic terms, responses] per key serves every
    order: order p uses its leading lag block.
    """
    from epipanel.operators.series import seasonal_indicators

    ship_package()
    k = len(variables)
    extra = {"const": lambda t: F.lit(1.0)}
    if season:
        for name, expr in seasonal_indicators(F.col("t"), season).items():
            extra[name] = (lambda e: (lambda t: e))(expr)
    d = len(extra)
    rows = design(stationary, keys, variables, max_p, date_col, extra=extra)
    sums = gram(rows.select(*keys, F.concat("z", "y").alias("w")), keys, "w", k * max_p + d + k)
    schema = T.StructType(
        [*_key_fields(sums, keys), T.StructField("p", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in ("aic", "hq", "sc", "fpe")]
    )
    scores = sums.mapInPandas(partial(_selection_batches, keys=list(keys), k=k, max_p=max_p, d=d), schema)
    w = Window.partitionBy(*keys)
    best = {}
    for c in ("aic", "hq", "sc", "fpe"):
        pick = F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(c), F.col("p")))).over(w)
        best[f"best_{c}"] = F.coalesce(pick["p"] == F.col("p"), F.lit(False))
    return scores.withColumns(best)
