"""Model jobs: the order-2 VAR of each area's five model series, its residual
checks, causality tests, impulse responses and bootstrap bands.

The model input is the output of ``stationarize`` (one gap-free series per
area); the variable order below is the Cholesky order of the responses.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.distributions import f_sf
from epipanel.operators.impulse import (
    impulse_responses as trace_responses,
    order_range,
    responses_with_bands,
    shock_history,
    variance_shares,
)
from epipanel.operators.series import with_fault
from epipanel.operators.var import (
    causality,
    coefficient_rows,
    cusum_rows,
    fit_seasonal_var,
    fit_var,
    normality,
    order_selection,
    portmanteau,
    residual_long,
    residual_rows,
    term_names,
)
from epipanel.plans.panel import (
    DOSE_VARIABLES,
    KEY,
    MODEL_START,
    NATIONAL_OFFSETS,
    RECIPES,
    SEASON,
    VARIABLES,
    national_panel,
    state_panel,
    stationarize,
    stationary_of,
    window_of,
)
from epipanel.session import saved

ORDER = 2
MAX_ORDER = 7
HORIZON = 14
PORTMANTEAU_LAGS = 16
BOOTSTRAP_RUNS = 100
BOOTSTRAP_SEED = 20220201
OUTCOME = "deaths"
K = len(VARIABLES)
# Moduli below this are rounding and given as 0.
SMALLEST_ROOT = 1e-6


def model_of(stationary: DataFrame) -> DataFrame:
    return fit_var(stationary, [KEY], VARIABLES, ORDER)


def var_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, standard errors and t values of each area's VAR(2)."""
    return coefficient_rows(model_of(stationarize(spark, data_dir)), [KEY])


def _residuals(spark: SparkSession, data_dir: str):
    stationary = stationarize(spark, data_dir)
    model = model_of(stationary)
    return stationary, model, residual_rows(stationary, model, [KEY], VARIABLES, ORDER)


def var_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, fitted and residual value of each model row and variable."""
    _, _, wide = _residuals(spark, data_dir)
    long = residual_long(wide, [KEY], VARIABLES)
    return long.select(KEY, "date", "variable", "actual", "fitted", "residual")


def var_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS-CUSUM path of each equation with its flat 95% band."""
    _, model, wide = _residuals(spark, data_dir)
    return cusum_rows(residual_long(wide, [KEY], VARIABLES), model, [KEY])


def var_portmanteau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asymptotic portmanteau test of the residuals up to lag 16."""
    _, model, wide = _residuals(spark, data_dir)
    return portmanteau(wide, model, [KEY], K, ORDER, PORTMANTEAU_LAGS)


def var_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multivariate Jarque-Bera test of the residuals and its two parts."""
    _, _, wide = _residuals(spark, data_dir)
    return normality(wide, [KEY], K)


def _causality(spark: SparkSession, data_dir: str) -> DataFrame:
    return causality(model_of(stationarize(spark, data_dir)), [KEY], K, ORDER)


def granger_causality(spark: SparkSession, data_dir: str) -> DataFrame:
    """F-test that each variable's lags help predict the other four jointly."""
    c = _causality(spark, data_dir)
    return c.select(
        KEY, "cause", F.col("f_statistic").alias("statistic"), "df1", "df2", F.col("f_p_value").alias("p_value")
    )


def instant_causality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wald test of same-day correlation between each variable's shocks and the others'."""
    c = _causality(spark, data_dir)
    return c.select(
        KEY, "cause", F.col("wald_statistic").alias("statistic"), F.col("wald_df").alias("df"),
        F.col("wald_p_value").alias("p_value"),
    )


def var_order_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information criteria of orders 1..7 with a constant and weekly indicators."""
    scores = order_selection(stationarize(spark, data_dir), [KEY], VARIABLES, MAX_ORDER, season=SEASON)
    return scores.select(KEY, "p", "aic", "hq", "sc", "fpe", "best_aic", "best_hq", "best_sc", "best_fpe")


def impulse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative orthogonalised responses of all 25 pairs over periods 0..14."""
    return trace_responses(model_of(stationarize(spark, data_dir)), [KEY], K, ORDER, HORIZON)


def deaths_variance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose shocks the forecast errors of each area's deaths come from, 1 to 14 days ahead."""
    return variance_shares(model_of(stationarize(spark, data_dir)), [KEY], K, ORDER, OUTCOME, HORIZON)


def shock_order_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each area's deaths responses depend on the order in which the model takes its variables."""
    return order_range(stationarize(spark, data_dir), [KEY], VARIABLES, ORDER, OUTCOME, HORIZON)


def deaths_shock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's course of deaths, split into what the shocks of each series contributed."""
    parts = shock_history(stationarize(spark, data_dir), [KEY], VARIABLES, ORDER, OUTCOME)
    day = F.date_add(F.lit(MODEL_START).cast("date"), F.col("t") - 1)
    return parts.select(KEY, day.alias("date"), "source", "contribution", "to_date")


def bands_of(stationary: DataFrame, *key: str, **pairs: Sequence[str]) -> DataFrame:
    """Responses with their bootstrap bands, for the pairs of variables asked for."""
    return responses_with_bands(
        stationary, key or [KEY], VARIABLES, ORDER, runs=BOOTSTRAP_RUNS, seed=BOOTSTRAP_SEED, horizon=HORIZON, **pairs
    )


def outcome_bands(stationary: DataFrame, *key: str) -> DataFrame:
    """Responses of deaths to each dose series, with bands."""
    return bands_of(stationary, *key, impulses=DOSE_VARIABLES, responses=[OUTCOME])


def impulse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual-bootstrap 95% bands (100 runs) of every cumulative response."""
    return bands_of(stationarize(spark, data_dir)).where("status = 'ok'").drop("status")


def impulse_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths responses to each dose shock, with bands, one row per area and period."""
    bands = outcome_bands(stationarize(spark, data_dir)).where("status = 'ok'")
    cols = []
    for s in DOSE_VARIABLES:
        for part in ("irf", "lower", "upper"):
            cols.append(F.max(F.when(F.col("impulse") == s, F.col(part))).alias(f"{part}_{s}_{OUTCOME}".lower()))
    return bands.groupBy(KEY, "period").agg(*cols)


def driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose series ranked per area by the two-week cumulative deaths response to their shock."""
    irf = impulse_responses(spark, data_dir).where(
        (F.col("response") == OUTCOME) & F.col("impulse").isin(*DOSE_VARIABLES) & (F.col("period") == HORIZON)
    )
    w = Window.partitionBy(KEY).orderBy(F.col("irf").asc(), F.col("impulse").asc())
    return irf.select(KEY, "impulse", F.col("irf").alias("response_14"), F.row_number().over(w).cast("int").alias("rank"))


def impact_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's cumulative deaths response to each dose series, with bootstrap bands.

    ``excludes_zero`` marks periods where the 95% band lies wholly on one
    side of zero.
    """
    bands = outcome_bands(stationarize(spark, data_dir)).where("status = 'ok'")
    excludes = (F.col("lower") > 0) | (F.col("upper") < 0)
    return bands.select(
        KEY, "impulse", "period", F.col("irf").alias("deaths_response"), "lower", "upper", "runs",
        F.coalesce(excludes, F.lit(False)).alias("excludes_zero"),
    )


def state_impact_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's cumulative deaths response to each dose series, with bootstrap bands.

    A state that cannot be fitted keeps its rows, with status ``failed`` and
    null numbers.
    """
    stationary = stationary_of(window_of(state_panel(spark, data_dir), "state"), "state")
    return outcome_bands(stationary, "state").select("state", "impulse", "period", "irf", "lower", "upper", "status")


def national_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nation's model series, with the study's own offsets before the logs.

    A day without doses in a series without an offset leaves nulls, with
    which no model is fitted.
    """
    return stationary_of(window_of(national_panel(spark, data_dir), "nation"), "nation", offsets=NATIONAL_OFFSETS)


def national_impact_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nation's cumulative deaths response to each dose series, with bootstrap bands.

    If the model cannot be fitted, every row has status ``failed`` and null
    numbers.
    """
    bands = outcome_bands(national_stationary(spark, data_dir), "nation")
    return bands.select("impulse", "period", "irf", "lower", "upper", "status")


def national_model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag order, residual, stability and causality tests of the national model, one row per test and variable.

    ``statistic`` of an order test is the order that the criterion picks, and
    of a stability test the largest distance of the path from 0. The records
    are read once: all tests start from the saved model series. If the model
    cannot be fitted, every row remains with null numbers.
    """
    key = ["nation"]
    series = saved(national_stationary(spark, data_dir), "national_series")
    model = fit_var(series, key, VARIABLES, ORDER)
    fitted = series.join(model.where("status = 'ok'"), key, "left_semi")
    wide = residual_rows(fitted, model, key, VARIABLES, ORDER)
    scores = order_selection(fitted, key, VARIABLES, MAX_ORDER, season=SEASON)
    found = [
        scores.where(f"best_{c}").select(F.lit(f"order_{c}").alias("test"), F.col("p").alias("statistic"))
        for c in ("aic", "hq", "sc", "fpe")
    ]
    found.append(
        portmanteau(wide, model, key, K, ORDER, PORTMANTEAU_LAGS).select(
            F.lit("portmanteau").alias("test"), "statistic", F.col("df").alias("df1"), "p_value"
        )
    )
    found.append(normality(wide, key, K).select("test", "statistic", F.col("df").alias("df1"), "p_value"))
    paths = cusum_rows(residual_long(wide, key, VARIABLES), model, key)
    found.append(
        paths.groupBy(F.col("equation").alias("variable")).agg(F.max(F.abs("cusum")).alias("statistic"))
        .select(F.lit("cusum").alias("test"), "*")
    )
    causes = F.array(
        F.struct(F.lit("granger").alias("test"), F.col("f_statistic").alias("statistic"), "df1", "df2", F.col("f_p_value").alias("p_value")),
        F.struct(F.lit("instant").alias("test"), F.col("wald_statistic").alias("statistic"), F.col("wald_df").alias("df1"),
                 F.lit(None).cast("int").alias("df2"), F.col("wald_p_value").alias("p_value")),
    )
    found.append(causality(model, key, K, ORDER).select(F.col("cause").alias("variable"), F.inline(causes)))

    # Every expected row stands beside the tests' own, so that it remains where a test has none.
    single = ("order_aic", "order_hq", "order_sc", "order_fpe", "portmanteau", "jb", "skewness", "kurtosis")
    expected = [(test, None) for test in single] + [(t, v) for t in ("cusum", "granger", "instant") for v in VARIABLES]
    rows = spark.createDataFrame(expected, "test string, variable string")
    for part in found:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("test", "variable").agg(
        F.max(F.col("statistic").cast("double")).alias("statistic"),
        F.max("df1").alias("df1"),
        F.max("df2").alias("df2"),
        F.max("p_value").alias("p_value"),
    )


def seasonal_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's model with a constant and weekly terms, at the lag order that its own AIC picks.

    An area without such an order has one row, with status ``failed`` and
    nulls.
    """
    model = fit_seasonal_var(stationarize(spark, data_dir), [KEY], VARIABLES, MAX_ORDER, SEASON)
    return coefficient_rows(model, [KEY, "p"]).select(
        KEY, "equation", "term", "p", "estimate", "std_error", "t_value", "status"
    )


def fit_delivered(panel: DataFrame, *key: str) -> DataFrame:
    """Coefficients of the order-2 model of every panel delivered, told apart by ``key``.

    ``panel`` holds the key, ``date`` and the five series from the start of
    the analysis window. A panel that is gapped, repeats a day, holds a null
    or is too short to leave more model rows than regressors is not fitted:
    its rows have null numbers and that fault as their status.
    """
    least_days = max(map(sum, RECIPES.values())) + ORDER + K * ORDER + 1
    checked = with_fault(panel, key, VARIABLES, least_days)
    model = fit_var(stationary_of(checked.where("fault IS NULL"), *key), key, VARIABLES, ORDER)
    names = lambda values: F.explode(F.array(*map(F.lit, values)))
    faulty = checked.where("fault IS NOT NULL").select(*key, F.col("fault").alias("status")).distinct()
    left_out = faulty.select("*", names(VARIABLES).alias("equation")).select("*", names(term_names(VARIABLES, ORDER)).alias("term"))
    return coefficient_rows(model, key).unionByName(left_out, allowMissingColumns=True)


def var_coefficients_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of each area's model, with two-sided p values of Student's t."""
    model = model_of(stationarize(spark, data_dir))
    freedom = model.select(KEY, (F.col("n_obs") - F.size("terms")).alias("df"))
    rows = coefficient_rows(model, [KEY]).join(freedom, KEY)

    @F.pandas_udf("double")
    def two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
        # The square of a t value has an F distribution with 1 and df degrees of freedom.
        return pd.Series([None if pd.isna(x) else f_sf(x * x, 1, n) for x, n in zip(t, df)], dtype="float64")

    return rows.select(
        KEY, "equation", "term", "estimate", "std_error", "t_value", two_sided("t_value", "df").alias("p_value")
    )


def var_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moduli of the companion matrix's eigenvalues of each area's model, largest first."""
    model = model_of(stationarize(spark, data_dir)).where(F.col("status") == "ok")

    @F.pandas_udf("array<double>")
    def moduli(coefs: pd.Series) -> pd.Series:
        found = []
        for coef in coefs:
            top = np.array([list(row) for row in coef]).T
            companion = np.vstack([top, np.eye(K * (ORDER - 1), K * ORDER)])
            sizes = np.sort(np.abs(np.linalg.eigvals(companion)))[::-1]
            found.append(np.where(sizes < SMALLEST_ROOT, 0.0, sizes).tolist())
        return pd.Series(found)

    roots = model.select(KEY, moduli("coef").alias("moduli"))
    return roots.select(KEY, "moduli", F.posexplode("moduli").alias("at", "modulus")).select(
        KEY, (F.col("at") + 1).alias("root"), "modulus", (F.col("moduli")[0] < 1).alias("stable")
    )
