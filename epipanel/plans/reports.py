"""Report jobs: stationarity diagnostics at every transformation stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.diagnostics import (
    adf_rows,
    autocorrelations,
    partial_autocorrelations,
    periodogram_values,
    series_arrays,
)
from epipanel.operators.series import difference_recipe, series_window, shifted_log, to_long
from epipanel.plans.panel import (
    DOSE_VARIABLES,
    KEY,
    LOG_OFFSET,
    NATIONAL_OFFSETS,
    RECIPES,
    SEASON,
    VARIABLES,
    WINDOW_START,
    analysis_window,
    national_panel,
    window_of,
)
from epipanel.session import saved

REPORT_LAGS = 50
# Stages of each series in the analysis window, in the order the study
# walks through them: as counted, first-differenced, weekly-differenced,
# logged, and logged then differenced by the series' recipe.
STAGES = ("raw", "diff1", "diff7", "log", "model")


def _quantile(sorted_x: str, q: float) -> Column:
    """Type-7 quantile of a sorted array (linear interpolation between order statistics)."""
    h = f"(size({sorted_x}) - 1) * {q}"
    lo = f"cast(floor({h}) as int)"
    hi = f"least({lo} + 1, size({sorted_x}) - 1)"
    return F.expr(f"{sorted_x}[{lo}] + ({h} - {lo}) * ({sorted_x}[{hi}] - {sorted_x}[{lo}])")


def _stage(name: str, value: Column, keep: Column) -> Column:
    return F.struct(F.lit(name).alias("stage"), value.alias("value"), keep.alias("keep"))


def staged_series(window: DataFrame) -> DataFrame:
    """Long rows (municipality_code, variable, stage, date, value) for every stage.

    Every stage comes from one pass over one window per series: the model
    stage's differences are lags of the logged value, chosen by the series'
    recipe, so the panel is read and shuffled once for all stages.
    Differencing warm-up rows are trimmed by position, so an interior null
    would stay visible.
    """
    long = to_long(window, [KEY], list(RECIPES)).withColumn("value", F.col("value").cast("double"))
    keys = [KEY, "variable"]
    w = series_window(keys)
    t = F.row_number().over(w)
    logged = shifted_log("value", LOG_OFFSET)

    def differenced(shift: int, lags: tuple[int, ...]) -> Column:
        # Differences at lags a, b, ... of the logged value: (1 - B^a)(1 - B^b)... log x.
        if not lags:
            return logged if shift == 0 else F.lag(logged, shift).over(w)
        return differenced(shift, lags[:-1]) - differenced(shift + lags[-1], lags[:-1])

    model_value, model_keep = None, None
    for variable, lags in RECIPES.items():
        is_v = F.col("variable") == variable
        value, keep = differenced(0, tuple(lags)), t > sum(lags)
        model_value = F.when(is_v, value) if model_value is None else model_value.when(is_v, value)
        model_keep = F.when(is_v, keep) if model_keep is None else model_keep.when(is_v, keep)

    base = long.select(
        *keys,
        "date",
        t.alias("t"),
        F.col("value").alias("raw"),
        (F.col("value") - F.lag("value", 1).over(w)).alias("diff1"),
        (F.col("value") - F.lag("value", 7).over(w)).alias("diff7"),
        logged.alias("log"),
        model_value.alias("model"),
        model_keep.otherwise(False).alias("model_keep"),
    )
    stages = base.select(
        *keys,
        "date",
        F.explode(
            F.array(
                _stage("raw", F.col("raw"), F.lit(True)),
                _stage("diff1", F.col("diff1"), F.col("t") > 1),
                _stage("diff7", F.col("diff7"), F.col("t") > 7),
                _stage("log", F.col("log"), F.lit(True)),
                _stage("model", F.col("model"), F.col("model_keep")),
            )
        ).alias("s"),
    ).select(*keys, "date", "s.stage", "s.value", "s.keep")
    return stages.where("keep").drop("keep")


def report_of(window: DataFrame) -> DataFrame:
    keys = [KEY, "variable", "stage"]
    arrays = series_arrays(staged_series(window), keys)
    stats = arrays.select(
        *keys,
        "x",
        F.array_sort("x").alias("sx"),
        autocorrelations("x", REPORT_LAGS).alias("r"),
        periodogram_values("x").alias("spec"),
    ).select(
        *keys,
        "x",
        F.size("x").alias("n"),
        F.array_min("x").alias("min"),
        _quantile("sx", 0.25).alias("q1"),
        _quantile("sx", 0.5).alias("median"),
        F.expr("aggregate(x, 0D, (a, v) -> a + v) / size(x)").alias("mean"),
        _quantile("sx", 0.75).alias("q3"),
        F.array_max("x").alias("max"),
        "r",
        "spec",
        partial_autocorrelations("r").alias("pr"),
        F.expr("array_max(transform(spec, e -> named_struct('spec', e.spec, 'freq', e.freq)))").alias("peak"),
    )
    tests = adf_rows(stats.select(*keys, "x"), keys).select(*keys, F.col("statistic").alias("adf_statistic"), F.col("p_value").alias("adf_p_value"))
    report = stats.select(
        *keys,
        "n",
        "min",
        "q1",
        "median",
        "mean",
        "q3",
        "max",
        F.col("r")[0].alias("acf_1"),
        F.col("r")[6].alias("acf_7"),
        F.col("pr")[0].alias("pacf_1"),
        F.col("pr")[6].alias("pacf_7"),
        F.col("peak.freq").alias("peak_freq"),
        (F.lit(1.0) / F.col("peak.freq")).alias("peak_period"),
        F.col("r").alias("acf"),
        F.col("pr").alias("pacf"),
        F.col("spec").alias("periodogram"),
    ).join(tests, keys)
    return report


def stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per area, variable and stage: summary, autocorrelations at lags 1 and 7,
    the dominant periodogram frequency, and the unit-root test of that stage.

    ``acf`` and ``pacf`` hold every lag from 1 to 50 (or to the series' length
    less one), ``periodogram`` every frequency as (k, freq, spec)."""
    return report_of(analysis_window(spark, data_dir))


def national_series_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelations, periodograms and unit-root tests of the national series from raw to model-ready.

    One row per variable, stage, measure and ``k``: the lag of ``acf`` and
    ``pacf``, the frequency number of ``spec`` and the lag order of ``adf``
    (statistic) and ``adf_p`` (p value), which only the first and last stage
    have. A stage keeps all values that its differences leave. A constant
    series, or one with the log of 0, has null values.
    """
    keys = ["variable", "stage"]
    panel = saved(window_of(national_panel(spark, data_dir), "nation"), "national_window")
    logged = panel.select("date", *(shifted_log(v, NATIONAL_OFFSETS[v]).alias(v) for v in VARIABLES))
    counts = panel.select("date", *(F.col(v).cast("double").alias(v) for v in VARIABLES))

    def stage(name: str, rows: DataFrame, lags: dict[str, tuple[int, ...]]) -> DataFrame:
        # The nation is one series of 250 days, so its window has no key.
        changed = difference_recipe(rows.withColumn("nation", F.lit(1)), ["nation"], lags)
        warm_up = F.create_map(*(F.lit(x) for v, steps in lags.items() for x in (v, sum(steps))))
        long = to_long(changed, [], list(lags)).withColumn("stage", F.lit(name))
        return long.where(F.datediff("date", F.lit(WINDOW_START).cast("date")) >= warm_up[F.col("variable")])

    stages = [
        stage("raw", counts, {v: () for v in VARIABLES}),
        stage("diff1", counts, {v: (1,) for v in VARIABLES}),
        stage("diff7", counts, {v: (1, SEASON) for v in DOSE_VARIABLES}),
        stage("model", logged, RECIPES),
    ]
    rows = stages[0]
    for other in stages[1:]:
        rows = rows.unionByName(other)
    arrays = series_arrays(rows, keys)
    r = autocorrelations("x", REPORT_LAGS)
    found = arrays.select(*keys, "x", r.alias("r"), periodogram_values("x").alias("p"))
    found = found.select("*", partial_autocorrelations("r").alias("pr"))
    constant = F.array_min("x") == F.array_max("x")
    lists = {"acf": F.col("r"), "pacf": F.col("pr"), "spec": F.col("p.spec")}
    entries = F.concat(
        *(
            F.transform(values, lambda v, i: F.struct(F.lit(m).alias("measure"), (i + 1).alias("k"), F.when(~constant, v).alias("value")))
            for m, values in lists.items()
        )
    )
    curves = found.select(*keys, F.inline(entries))
    both = F.array(
        F.struct(F.lit("adf").alias("measure"), F.col("lag_order").alias("k"), F.col("statistic").alias("value")),
        F.struct(F.lit("adf_p").alias("measure"), F.col("lag_order").alias("k"), F.col("p_value").alias("value")),
    )
    tests = adf_rows(arrays.where(F.col("stage").isin("raw", "model")), keys).select(*keys, F.inline(both))
    return curves.unionByName(tests)
