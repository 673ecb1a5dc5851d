"""Univariate diagnostics of keyed series: autocorrelation, partial
autocorrelation, periodogram and the augmented Dickey-Fuller test.

Each series is gathered once into an ordered array (one array per key and
variable; a series is at most a calendar long, so the array is bounded
whatever the number of keys). The autocorrelations, the Durbin-Levinson
recursion and the Fourier sums are then Spark higher-order functions over
that array, evaluated in the JVM; only the unit-root regression, which needs
a least-squares solve with a rank check, runs as a vectorised pandas UDF.
Work is spread over keys: Spark partitions the arrays like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.unit_root import adf_lag_order, adf_p_value, adf_statistic
from epipanel.session import ship_package

Z95 = 1.959964


def series_arrays(long_df: DataFrame, keys: Sequence[str], order: str = "date", value: str = "value",
                  out: str = "x") -> DataFrame:
    """One row per key with the series values ordered by ``order``."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return long_df.groupBy(*keys).agg(F.transform(pairs, lambda e: e["v"]).alias(out))


def _centred(x: str) -> str:
    return f"transform({x}, v -> v - aggregate({x}, 0D, (a, w) -> a + w) / size({x}))"


def _upto(lo: str, hi: str) -> str:
    """Inclusive integer range lo..hi, empty when hi < lo."""
    return f"filter(sequence({lo}, greatest({lo}, {hi})), i -> i <= {hi})"


def autocorrelations(x: str, max_lag: int) -> Column:
    """Array of r(1..L), L = min(max_lag, n - 1), with one overall mean and denominator.

    Null entries when the series has zero variance.
    """
    c = _centred(x)
    lags = _upto("1", f"least({max_lag}, size({x}) - 1)")
    expr = f"""
    aggregate(array({c}), cast(null as array<double>), (acc, c) ->
      transform({lags}, h ->
        IF(array_min(c) = array_max(c), cast(null as double),
           aggregate(sequence(h, size(c) - 1), 0D, (a, t) -> a + c[t] * c[t - h])
             / aggregate(c, 0D, (a, v) -> a + v * v))))
    """
    return F.expr(expr)


def partial_autocorrelations(r_col: str) -> Column:
    """Durbin-Levinson recursion over an array of autocorrelations r(1..L).

    The input array is bound once to the lambda variable ``r``, so it is
    evaluated once per row even when the optimizer inlines the expression that
    produced it.
    """
    r = "r_"
    steps = _upto("1", f"size({r})")
    prev = _upto("1", "h - 1")
    expr = f"""
    aggregate(array({r_col}), cast(null as array<double>), (acc_, {r}) -> aggregate({steps},
      named_struct('phi', cast(array() as array<double>), 'out', cast(array() as array<double>)),
      (s, h) -> aggregate(
        array(({r}[h - 1] - aggregate({prev}, 0D, (a, j) -> a + s.phi[j - 1] * {r}[h - j - 1]))
              / (1D - aggregate({prev}, 0D, (a, j) -> a + s.phi[j - 1] * {r}[j - 1]))),
        s,
        (s2, k) -> named_struct(
          'phi', concat(transform({prev}, j -> s.phi[j - 1] - k * s.phi[h - j - 1]), array(k)),
          'out', concat(s.out, array(k)))),
      s -> s.out))
    """
    return F.expr(expr)


def smooth_length(n: str) -> str:
    """SQL for the smallest integer >= n whose only prime factors are 2, 3 and 5."""
    reduce = "aggregate(array(2, 3, 5), v, (q, p) -> aggregate(sequence(1, 64), q, (z, i) -> IF(z % p = 0, cast(z div p as int), z)))"
    return f"filter(sequence({n}, 2 * {n}), v -> {reduce} = 1)[0]"


def periodogram_values(x: str, pad: bool = True) -> Column:
    """Array of (k, freq, spec) at the Fourier frequencies k/N, k = 1..N div 2.

    The mean is removed; the series is zero-padded to a 2-3-5-smooth length
    when ``pad``. spec = (2/n) |sum x[t] exp(-2 pi i k t / N)|^2, halved at 0.5.
    """
    c = _centred(x)
    length = smooth_length(f"size({x})") if pad else f"size({x})"
    expr = f"""
    aggregate(array(named_struct('c', {c}, 'N', {length})), cast(null as array<struct<k:int,freq:double,spec:double>>),
      (acc, s) -> transform(sequence(1, cast(s.N div 2 as int)), k -> named_struct(
        'k', k,
        'freq', k / s.N,
        'spec', (2D / size(s.c)) * IF(2 * k = s.N, 0.5D, 1D) * (
            pow(aggregate(sequence(0, size(s.c) - 1), 0D, (a, t) -> a + s.c[t] * cos(2D * pi() * k * (t + 1) / s.N)), 2)
          + pow(aggregate(sequence(0, size(s.c) - 1), 0D, (a, t) -> a + s.c[t] * sin(2D * pi() * k * (t + 1) / s.N)), 2)))))
    """
    return F.expr(expr)


def acf_rows(arrays: DataFrame, keys: Sequence[str], max_lag: int, x: str = "x") -> DataFrame:
    """(keys..., lag, acf, band) for lags 1..min(max_lag, n - 1)."""
    r = arrays.select(*keys, autocorrelations(x, max_lag).alias("r"), F.size(x).alias("n"))
    out = r.select(*keys, "n", F.posexplode("r").alias("pos", "acf"))
    return out.select(*keys, (F.col("pos") + 1).alias("lag"), "acf", (F.lit(Z95) / F.sqrt("n")).alias("band"))


def pacf_rows(arrays: DataFrame, keys: Sequence[str], max_lag: int, x: str = "x") -> DataFrame:
    """(keys..., lag, pacf, band) for lags 1..min(max_lag, n - 1)."""
    r = arrays.select(*keys, autocorrelations(x, max_lag).alias("r"), F.size(x).alias("n"))
    p = r.select(*keys, "n", partial_autocorrelations("r").alias("p"))
    out = p.select(*keys, "n", F.posexplode("p").alias("pos", "pacf"))
    return out.select(*keys, (F.col("pos") + 1).alias("lag"), "pacf", (F.lit(Z95) / F.sqrt("n")).alias("band"))


def periodogram_rows(arrays: DataFrame, keys: Sequence[str], x: str = "x", pad: bool = True) -> DataFrame:
    """(keys..., k, freq, spec)."""
    p = arrays.select(*keys, F.explode(periodogram_values(x, pad)).alias("p"))
    return p.select(*keys, "p.k", "p.freq", "p.spec")


# A spectrum value below this is rounding and given as 0.
SMALLEST_SPEC = 1e-15


def next_smooth(n: int) -> int:
    """Smallest integer >= n whose only prime factors are 2, 3 and 5."""
    while True:
        rest = n
        for prime in (2, 3, 5):
            while rest % prime == 0:
                rest //= prime
        if rest == 1:
            return n
        n += 1


def spectrum(x: np.ndarray) -> tuple[int, np.ndarray]:
    """Padded length N and the periodogram at k/N, k = 1..N div 2, by a fast Fourier transform.

    Gives the values of ``periodogram_values`` in n log n steps, for series
    too long for direct sums.
    """
    length = next_smooth(len(x))
    spec = 2 / len(x) * np.abs(np.fft.rfft(x - x.mean(), length)[1:]) ** 2
    if length % 2 == 0:
        spec[-1] /= 2
    return length, np.where(spec < SMALLEST_SPEC, 0.0, spec)


def sparse_periodogram(counts: DataFrame, keys: Sequence[str], slot: str, value: str, n: int) -> DataFrame:
    """(keys..., k, freq, spec) of series with ``n`` slots, 0 to n - 1, given by their nonzero slots only.

    ``counts`` holds one row per key and slot. A key's slots are gathered into
    one row, which ``n`` bounds. A null key is a key like others.
    """
    ship_package()
    pairs = F.collect_list(F.struct(F.col(slot).cast("int").alias("slot"), F.col(value).cast("double").alias("value")))
    gathered = counts.groupBy(*keys).agg(pairs.alias("pairs")).select(*keys, "pairs.slot", "pairs.value")

    @F.pandas_udf("struct<length:int,spec:array<double>>")
    def transform(slots: pd.Series, values: pd.Series) -> pd.DataFrame:
        found = []
        for at, value in zip(slots, values):
            x = np.zeros(n)
            x[np.asarray(at)] = value
            found.append(spectrum(x))
        return pd.DataFrame(found, columns=["length", "spec"])

    spectra = gathered.select(*keys, transform("slot", "value").alias("s"))
    rows = spectra.select(*keys, "s.length", F.posexplode("s.spec").alias("at", "spec"))
    k = F.col("at") + 1
    return rows.select(*keys, k.alias("k"), (k / F.col("length")).alias("freq"), "spec")


ADF_RESULT = T.StructType(
    [
        T.StructField("n", T.IntegerType()),
        T.StructField("lag_order", T.IntegerType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


def _adf_batch(series: pd.Series) -> pd.DataFrame:
    out = {"n": [], "lag_order": [], "statistic": [], "p_value": []}
    for values in series:
        y = np.asarray(values, dtype=float)
        n = len(y)
        k = adf_lag_order(n) if n > 1 else 0
        stat = adf_statistic(y, k) if n > 1 and np.all(np.isfinite(y)) else None
        out["n"].append(n)
        out["lag_order"].append(k)
        out["statistic"].append(stat)
        out["p_value"].append(None if stat is None else adf_p_value(stat, n - 1))
    return pd.DataFrame(out)


def adf_rows(arrays: DataFrame, keys: Sequence[str], x: str = "x") -> DataFrame:
    """(keys..., n, lag_order, statistic, p_value) per series, constant and trend included."""
    ship_package()
    test = F.pandas_udf(_adf_batch, ADF_RESULT)
    return arrays.select(*keys, test(F.col(x)).alias("t")).select(*keys, "t.*")
