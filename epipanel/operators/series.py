"""Keyed daily series: long form, lags, differences, logs and seasonal indicators.

Series follow one contract: one row per key and day with no gaps, so a lag of
``k`` rows is a lag of ``k`` days. ``with_fault`` tells which series keep it. Windows partition by the key only; each
partition holds one series (hundreds of rows), whatever the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_long(df: DataFrame, keys: Sequence[str], variables: Sequence[str], date_col: str = "date",
            name: str = "variable", value: str = "value") -> DataFrame:
    """Unpivot wide series columns into ``(keys..., variable, date, value)``."""
    return df.unpivot([*keys, date_col], list(variables), name, value).select(*keys, name, date_col, value)


def day_index(date_col: str, start: str) -> Column:
    """1-based position of a day in a gap-free series starting on ``start``."""
    return (F.datediff(F.col(date_col), F.lit(start).cast("date")) + 1).cast("int")


def series_window(keys: Sequence[str], date_col: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(date_col)


def with_fault(df: DataFrame, keys: Sequence[str], variables: Sequence[str], least_days: int,
               date_col: str = "date") -> DataFrame:
    """Add ``fault``, the first reason why a key's series must not be lagged; null for a sound one.

    ``gapped``: a day between its first and last is missing, or a row has no
    day. ``repeated``: a day has several rows. ``null``: a variable is null
    on some day. ``short``: fewer than ``least_days`` days. One bad series
    does not touch the others.
    """
    w = Window.partitionBy(*keys)
    day = F.col(date_col)
    days = F.size(F.collect_set(day).over(w))
    span = F.datediff(F.max(day).over(w), F.min(day).over(w)) + 1
    empty = F.lit(False)
    for v in variables:
        empty |= F.col(v).isNull()
    fault = (
        F.when(F.bool_or(day.isNull()).over(w) | (span > days), "gapped")
        .when(F.count(F.lit(1)).over(w) > days, "repeated")
        .when(F.bool_or(empty).over(w), "null")
        .when(days < least_days, "short")
    )
    return df.withColumn("fault", fault)


def lagged(c: str, k: int, w: Window) -> Column:
    return F.lag(F.col(c), k).over(w)


def with_differences(df: DataFrame, keys: Sequence[str], value: str, lags: Sequence[int],
                     date_col: str = "date", prefix: str = "diff") -> DataFrame:
    """Add ``value - value k rows earlier`` for each lag; null where that row is missing."""
    w = series_window(keys, date_col)
    return df.withColumns({f"{prefix}{k}": F.col(value) - lagged(value, k, w) for k in lags})


def shifted_log(c: Column | str, offset: float) -> Column:
    """Natural log after adding ``offset``; a non-positive argument gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.ln(col + F.lit(offset))


def difference_recipe(df: DataFrame, keys: Sequence[str], recipes: dict[str, Sequence[int]],
                      date_col: str = "date") -> DataFrame:
    """Apply successive differences per column, e.g. ``[1, 7]`` = first then weekly.

    A difference at lag ``a`` then at lag ``b`` is
    ``(x[t] - x[t-a]) - (x[t-b] - x[t-a-b])``; every term is a lag over one
    shared window, so all columns need a single sort.
    """
    w = series_window(keys, date_col)

    def term(c: str, shift: int, lags: Sequence[int]) -> Column:
        if not lags:
            return F.col(c) if shift == 0 else lagged(c, shift, w)
        k = lags[-1]
        return term(c, shift, lags[:-1]) - term(c, shift + k, lags[:-1])

    out = {c: term(c, 0, list(lags)) for c, lags in recipes.items()}
    return df.withColumns(out)


def lag_columns(df: DataFrame, keys: Sequence[str], variables: Sequence[str], p: int,
                date_col: str = "date") -> DataFrame:
    """Add ``<v>_l1 .. <v>_l<p>`` for each variable from one shared window."""
    w = series_window(keys, date_col)
    return df.withColumns({f"{v}_l{i}": lagged(v, i, w) for i in range(1, p + 1) for v in variables})


def seasonal_indicators(t: Column, season: int) -> dict[str, Column]:
    """Centred indicators s1..s(season-1): (season-1)/season at its phase, -1/season elsewhere."""
    phase = F.pmod(t - 1, F.lit(season))
    hi, lo = (season - 1) / season, -1.0 / season
    return {f"s{j}": F.when(phase == j - 1, F.lit(hi)).otherwise(F.lit(lo)) for j in range(1, season)}
