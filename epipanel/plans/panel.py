"""The five-series daily panel per area, its analysis window and the
transforms that make the series ready for modelling.

Variables, in the order later jobs use (the Cholesky order of the model):
deaths, first_all, later_all, first_group, later_group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.codes import FIRST_DOSE_CLASS, is_death, is_maternal_group
from epipanel.operators.calendar import calendar_panel
from epipanel.operators.outcomes import MEASURES, RATES, outcome_count_columns, with_rates
from epipanel.operators.series import (
    day_index,
    difference_recipe,
    lag_columns,
    seasonal_indicators,
    shifted_log,
    to_long,
    with_differences,
)
from epipanel.plans.cases import cohort_of
from epipanel.plans.doses import CAMPAIGN_START, classified_doses
from epipanel.plans.published import CALENDAR_END, CALENDAR_START, dated_dose_daily, distinct_case_daily
from epipanel.session import saved
from epipanel.sources.tables import read_table

KEY = "municipality_code"
VARIABLES = ("deaths", "first_all", "later_all", "first_group", "later_group")
DOSE_VARIABLES = VARIABLES[1:]

# The study's analysis window and its per-series recipe: offset before the
# log, then the difference lags applied in turn.
WINDOW_START = "2021-04-27"
WINDOW_END = CALENDAR_END
LOG_OFFSET = 1.0
# Added to the nation's series before the log; the whole-population series have no empty days.
NATIONAL_OFFSETS = {"deaths": 3.0, "first_all": 0.0, "later_all": 0.0, "first_group": 4000.0, "later_group": 3500.0}
RECIPES = {
    "deaths": (1,),
    "first_all": (1, 7),
    "later_all": (1, 7),
    "first_group": (1, 7),
    "later_group": (1, 7),
}
# First day on which every recipe has its history: 1 + 7 + 1 days into the window.
MODEL_START = "2021-05-05"
SEASON = 7


def _area_list(*frames: DataFrame) -> DataFrame:
    areas = None
    for f in frames:
        part = f.select(KEY).where(F.col(KEY).isNotNull())
        areas = part if areas is None else areas.unionByName(part)
    return areas.distinct()


def panel_of(case_rows: DataFrame, dose_rows: DataFrame) -> DataFrame:
    """Panel from published outcome rows (``onset``) and dose rows (``date``)."""
    deaths = case_rows.select(KEY, F.col("onset").alias("date"), F.col("n_deaths").alias("deaths"))
    first = F.col("dose_vaccine") == FIRST_DOSE_CLASS
    every, group = F.col("scope") == "all", F.col("scope") == "maternal"
    n = F.col("n_cases")
    doses = dose_rows.select(
        KEY,
        "date",
        F.when(every & first, n).alias("first_all"),
        F.when(every & ~first, n).alias("later_all"),
        F.when(group & first, n).alias("first_group"),
        F.when(group & ~first, n).alias("later_group"),
    )
    facts = deaths.unionByName(doses, allowMissingColumns=True)
    return calendar_panel(facts, _area_list(case_rows, dose_rows), [KEY], VARIABLES, CALENDAR_START, CALENDAR_END)


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's daily deaths and four dose series from the published tables."""
    return panel_of(distinct_case_daily(spark, data_dir), dated_dose_daily(spark, data_dir)).select(KEY, "date", *VARIABLES)


def record_facts(cohort: DataFrame, register: DataFrame, dictionary: DataFrame, key: str = KEY) -> DataFrame:
    """One row per case and dose of the records, with a 1 in each series that it counts in."""
    deaths = cohort.select(key, F.col("onset").alias("date"), F.when(is_death(), 1).alias("deaths"))
    doses = classified_doses(register, dictionary)
    first = F.col("dose_class") == FIRST_DOSE_CLASS
    maternal = is_maternal_group("group_code")
    dose_facts = doses.select(
        key,
        F.col("applied_on").alias("date"),
        F.when(first, 1).alias("first_all"),
        F.when(~first, 1).alias("later_all"),
        F.when(first & maternal, 1).alias("first_group"),
        F.when(~first & maternal, 1).alias("later_group"),
    )
    return deaths.unionByName(dose_facts, allowMissingColumns=True)


def _records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    cohort = cohort_of(read_table(spark, data_dir, "case_notes"))
    register = read_table(spark, data_dir, "dose_records", ["dose_id", KEY, "applied_on", "dose_label", "group_code"])
    return cohort, register, record_facts(cohort, register, read_table(spark, data_dir, "dose_dictionary"))


def panel_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same panel rebuilt from case notifications and the dose register."""
    cohort, register, facts = _records(spark, data_dir)
    areas = _area_list(cohort, register)
    panel = calendar_panel(facts, areas, [KEY], VARIABLES, CALENDAR_START, CALENDAR_END)
    return panel.select(KEY, "date", *VARIABLES)


def national_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel of the whole country, from all records; its one area is ``nation`` 'all'."""
    _, _, facts = _records(spark, data_dir)
    nation = F.lit("all").alias("nation")
    area = spark.range(1).select(nation)
    panel = calendar_panel(
        facts.drop(KEY).select(nation, "*"), area, ["nation"], VARIABLES, CALENDAR_START, CALENDAR_END
    )
    return panel.select("nation", "date", *VARIABLES)


def state_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel of every state as typed, from all records; records without a state form a null state.

    The records are reduced to one row per state and day once. These few rows
    then give both the states and their counts.
    """
    register = read_table(spark, data_dir, "dose_records", ["dose_id", "state", "applied_on", "dose_label", "group_code"])
    cohort = cohort_of(read_table(spark, data_dir, "case_notes"))
    facts = record_facts(cohort, register, read_table(spark, data_dir, "dose_dictionary"), "state")
    daily = saved(facts.groupBy("state", "date").agg(*[F.sum(v).alias(v) for v in VARIABLES]), "state_days")
    states = daily.select("state").distinct()
    panel = calendar_panel(daily, states, ["state"], VARIABLES, CALENDAR_START, CALENDAR_END)
    return panel.select("state", "date", *VARIABLES)


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five series summed by Sunday-to-Saturday week per area; the calendar holds whole weeks."""
    days = F.datediff("date", F.lit(CALENDAR_START).cast("date"))
    weeks = daily_panel(spark, data_dir).withColumn("epi_week", (F.floor(days / 7) + 1).cast("int"))
    sums = weeks.groupBy(KEY, "epi_week").agg(
        F.min("date").alias("week_start"), *[F.sum(v).alias(v) for v in VARIABLES]
    )
    return sums.select(KEY, "week_start", "epi_week", *VARIABLES)


def window_of(panel: DataFrame, *key: str) -> DataFrame:
    """The panel cut to the analysis window; ``key`` names what tells its series apart, by default the municipality."""
    lo, hi = F.lit(WINDOW_START).cast("date"), F.lit(WINDOW_END).cast("date")
    rows = panel.where(F.col("date").between(lo, hi))
    return rows.select(*(key or [KEY]), "date", day_index("date", WINDOW_START).alias("t"), *VARIABLES)


def analysis_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel cut to the analysis window, days numbered from 1."""
    return window_of(daily_panel(spark, data_dir))


def stationary_of(
    window: DataFrame,
    *key: str,
    offsets: Mapping[str, float] | None = None,
    recipes: Mapping[str, Sequence[int]] = RECIPES,
) -> DataFrame:
    """Log each series (after its offset), difference it by its recipe, align all five.

    A series without an entry in ``offsets`` gets ``LOG_OFFSET``.
    """
    key, offsets = key or (KEY,), offsets or {}
    logged = window.select(*key, "date", *[shifted_log(v, offsets.get(v, LOG_OFFSET)).alias(v) for v in VARIABLES])
    diffed = difference_recipe(logged, key, recipes)
    return diffed.where(F.col("date") >= F.lit(MODEL_START).cast("date")).select(*key, "date", *VARIABLES)


def stationarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready series: logged, differenced and aligned (242 days per area)."""
    return stationary_of(analysis_window(spark, data_dir))


def series_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and weekly differences of every panel series."""
    long = to_long(daily_panel(spark, data_dir), [KEY], VARIABLES)
    out = with_differences(long, [KEY, "variable"], "value", [1, 7])
    return out.select(KEY, "variable", "date", "value", "diff1", "diff7")


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-number summary and zero days of each series in the analysis window."""
    long = to_long(analysis_window(spark, data_dir), [KEY], VARIABLES)
    v = F.col("value").cast("double")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    agg = long.groupBy(KEY, "variable").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(v).alias("min"),
        q.alias("q"),
        F.avg(v).alias("mean"),
        F.max(v).alias("max"),
        F.count_if(F.col("value") == 0).alias("zero_days"),
    )
    return agg.select(
        KEY,
        "variable",
        "n",
        "min",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        "mean",
        F.col("q")[2].alias("q3"),
        "max",
        "zero_days",
    )


def embedded_of(stationary: DataFrame, p: int = 2) -> DataFrame:
    """Each model row beside the values of the ``p`` previous rows; the first ``p`` rows go."""
    lagged = lag_columns(stationary, [KEY], VARIABLES, p)
    t = day_index("date", MODEL_START)
    return lagged.where(t > p)


def lag_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The design of the order-2 model: each series with its values 1 and 2 days earlier."""
    cols = [c for v in VARIABLES for c in (v, f"{v}_l1", f"{v}_l2")]
    return embedded_of(stationarize(spark, data_dir)).select(KEY, "date", *cols)


def seasonal_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred day-of-week indicators of the model rows."""
    rows = stationarize(spark, data_dir).select(KEY, "date", day_index("date", MODEL_START).alias("t"))
    return rows.withColumns(seasonal_indicators(F.col("t"), SEASON)).select(KEY, "date", "t", *[f"s{j}" for j in range(1, SEASON)])


def outcomes_by_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How maternal cases ended, by month and by the share of the local maternal first doses given before.

    ``tenth`` is that share in tenths, rounded down; null where the
    municipality gave no such dose. Cases and doses are first counted per
    municipality and day, and a running sum over these days then gives each
    case day the doses before it, without a join.
    """
    cases = cohort_of(read_table(spark, data_dir, "case_notes")).where(F.col("onset").between(CALENDAR_START, CALENDAR_END))
    ended = cases.groupBy(KEY, F.col("onset").alias("date")).agg(*outcome_count_columns())
    register = read_table(spark, data_dir, "dose_records", ["dose_id", KEY, "applied_on", "dose_label", "group_code"])
    wanted = is_maternal_group("group_code") & F.col("applied_on").between(CAMPAIGN_START, CALENDAR_END)
    doses = classified_doses(register.where(wanted & F.col(KEY).isNotNull()), read_table(spark, data_dir, "dose_dictionary"))
    given = doses.where(F.col("dose_class") == FIRST_DOSE_CLASS).groupBy(KEY, F.col("applied_on").alias("date")).agg(
        F.count(F.lit(1)).alias("doses")
    )
    days = ended.unionByName(given, allowMissingColumns=True)
    place = Window.partitionBy(KEY)
    earlier = place.orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    placed = days.withColumns(
        {
            "before": F.coalesce(F.sum("doses").over(earlier), F.lit(0)),
            "total": F.sum("doses").over(place),
        }
    ).where("n_cases IS NOT NULL")
    tenth = F.expr("10 * before div total").cast("int")
    sums = placed.groupBy(F.trunc("date", "month").alias("month"), tenth.alias("tenth")).agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )
    return with_rates(sums).select("month", "tenth", *MEASURES, *RATES)
