"""Areas whose model fits exactly, and the panels of other levels."""

import pytest
from pyspark.sql import functions as F

from epipanel.functions.dates import age_years
from epipanel.operators.impulse import impulse_responses
from epipanel.operators.var import (
    causality,
    coefficient_rows,
    cusum_rows,
    fit_var,
    normality,
    portmanteau,
    residual_long,
    residual_rows,
)
from epipanel.plans import cases, models, panel
from tests.compare import assert_same_rows

KEY = [panel.KEY]
QUIET = 999


@pytest.fixture(scope="module")
def windows(spark, sf001):
    """The analysis window, without and with a made-up area whose last death is on 5 May 2021."""
    healthy = panel.window_of(panel.daily_panel(spark, sf001)).cache()
    one = healthy.where(F.col(panel.KEY) == healthy.agg(F.min(panel.KEY)).first()[0])
    deaths = (F.col("date") == "2021-05-05").cast("bigint")
    quiet = one.withColumn(panel.KEY, F.lit(QUIET).cast("bigint")).withColumn("deaths", deaths)
    return healthy, healthy.unionByName(quiet)


def results(window):
    """Every model result by name."""
    rows = panel.stationary_of(window).cache()
    model = fit_var(rows, KEY, panel.VARIABLES, 2).cache()
    wide = residual_rows(rows, model, KEY, panel.VARIABLES, 2).cache()
    return {
        "coefficients": coefficient_rows(model, KEY),
        "cusum": cusum_rows(residual_long(wide, KEY, panel.VARIABLES), model, KEY),
        "portmanteau": portmanteau(wide, model, KEY, 5, 2),
        "normality": normality(wide, KEY, 5),
        "causality": causality(model, KEY, 5, 2),
        "responses": impulse_responses(model, KEY, 5, 2),
        "bands": models.bands_of(rows),
    }


def test_an_exact_fit_keeps_its_rows_and_leaves_other_areas_alone(windows):
    healthy, both = map(results, windows)
    for name, df in both.items():
        rows = [tuple(r) for r in df.collect()]
        quiet = [r for r in rows if r[0] == QUIET]
        assert quiet, name
        assert_same_rows([r for r in rows if r[0] != QUIET], [tuple(r) for r in healthy[name].collect()], name)
    terms = both["coefficients"].where((F.col(panel.KEY) == QUIET) & (F.col("equation") == "deaths")).collect()
    assert {(r.std_error, r.t_value, r.status) for r in terms} == {(0.0, None, "ok")}


def test_weeks_add_up_to_the_days(spark, sf001):
    sums = [F.sum(v) for v in panel.VARIABLES]
    weekly = panel.weekly_panel(spark, sf001)
    assert weekly.agg(*sums).first() == panel.daily_panel(spark, sf001).agg(*sums).first()
    assert weekly.groupBy(panel.KEY).count().where("count <> 52").count() == 0


def test_the_nation_is_the_sum_of_its_areas(spark, sf001):
    # Records without a municipality count for the nation only.
    national = panel.national_panel(spark, sf001).agg(*[F.sum(v) for v in panel.VARIABLES]).first()
    areas = panel.panel_from_records(spark, sf001).agg(*[F.sum(v) for v in panel.VARIABLES]).first()
    assert national[0] == areas[0]
    assert all(n >= a > 0 for n, a in zip(national[1:], areas[1:]))
    assert panel.national_panel(spark, sf001).count() == 364


def test_moduli_match_the_fitted_coefficients(spark, sf001):
    rows = models.var_roots(spark, sf001).collect()
    assert all(r.stable == (max(x.modulus for x in rows if x[0] == r[0]) < 1) for r in rows)
    assert {r.root for r in rows} == set(range(1, 11))


def test_a_clean_extract_has_no_problems(spark, sf001, tmp_path):
    bad = cases.case_extract_validation(spark, sf001).select("case_id").distinct()
    notes = spark.read.parquet(f"{sf001}/case_notes.parquet").join(bad, "case_id", "left_anti")
    notes.write.parquet(f"{tmp_path}/case_notes.parquet")
    spark.read.parquet(f"{sf001}/state_regions.parquet").write.parquet(f"{tmp_path}/state_regions.parquet")
    assert cases.case_extract_validation(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == notes.count()


def test_ages_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = spark.sql("SELECT DATE'1995-10-15' b, DATE'2021-10-15' d UNION ALL SELECT DATE'2004-02-29', DATE'2021-02-28'")
        assert sorted(r[0] for r in rows.select(age_years("b", "d")).collect()) == [16, 26]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
