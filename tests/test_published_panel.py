import pytest

from epipanel.plans import panel, published
from tests.compare import assert_matches_sql

PUBLISHED = [
    "published_case_load",
    "published_dose_load",
    "known_rates_check",
    "series_contract_check",
    "first_later_split",
    "catalogue_csv_resources",
    "case_daily_reconciliation",
    "dose_daily_reconciliation",
]
PANEL = [
    "daily_panel",
    "analysis_window",
    "stationarize",
    "lag_embed",
    "seasonal_dummies",
    "series_differences",
    "series_summary",
    "outcomes_by_rollout",
]


@pytest.mark.parametrize("job", PUBLISHED)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_published_job_matches_sql(spark, request, job, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(published, job)(spark, data_dir)
    assert assert_matches_sql(df, data_dir, job) > 0


def test_panel_rows_per_area(spark, sf001):
    counts = {r[0]: r[1] for r in panel.daily_panel(spark, sf001).groupBy("municipality_code").count().collect()}
    assert counts and set(counts.values()) == {364}
    counts = {r[0]: r[1] for r in panel.stationarize(spark, sf001).groupBy("municipality_code").count().collect()}
    assert set(counts.values()) == {242}


def test_seasonal_dummies_sum_to_zero_over_a_week(spark, sf001):
    rows = sorted(panel.seasonal_dummies(spark, sf001).collect(), key=lambda r: (r.municipality_code, r.t))
    area = [r for r in rows if r.municipality_code == rows[0].municipality_code]
    for start in range(0, len(area) - 7):
        for j in range(1, 7):
            assert abs(sum(getattr(r, f"s{j}") for r in area[start : start + 7])) < 1e-12


def test_panel_from_records_counts_cohort_deaths(spark, sf001):
    from pyspark.sql import functions as F

    from epipanel.plans.cases import maternal_cohort

    got = panel.panel_from_records(spark, sf001).agg(F.sum("deaths")).first()[0]
    cohort = maternal_cohort(spark, sf001)
    want = cohort.where(
        F.col("outcome").isin(2, 3) & F.col("onset").between("2021-01-03", "2022-01-01") & F.col("municipality_code").isNotNull()
    ).count()
    assert got == want
