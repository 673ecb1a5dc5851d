"""Diagnostics of the model series: autocorrelations, periodograms and unit-root tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.diagnostics import acf_rows, adf_rows, pacf_rows, periodogram_rows, series_arrays
from epipanel.operators.series import shifted_log, to_long
from epipanel.plans.panel import KEY, LOG_OFFSET, VARIABLES, analysis_window, stationarize

MAX_LAG = 50
SERIES_KEYS = [KEY, "variable"]


def model_series_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_arrays(to_long(stationarize(spark, data_dir), [KEY], VARIABLES), SERIES_KEYS)


def acf(spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Autocorrelation of every model series at lags 1..50, with the 95% band."""
    return acf_rows(model_series_arrays(spark, data_dir), SERIES_KEYS, max_lag)


def pacf(spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Partial autocorrelation of every model series at lags 1..50, with the 95% band."""
    return pacf_rows(model_series_arrays(spark, data_dir), SERIES_KEYS, max_lag)


def periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodogram of every model series at the Fourier frequencies of its padded length."""
    return periodogram_rows(model_series_arrays(spark, data_dir), SERIES_KEYS)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-root test of every logged series in the analysis window."""
    window = analysis_window(spark, data_dir)
    logged = window.select(KEY, "date", *[shifted_log(v, LOG_OFFSET).alias(v) for v in VARIABLES])
    arrays = series_arrays(to_long(logged, [KEY], VARIABLES), SERIES_KEYS)
    return adf_rows(arrays, SERIES_KEYS)
