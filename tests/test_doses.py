import duckdb
import pytest

from epipanel.plans import doses
from tests.compare import duck

JOBS = [
    "dose_counts_daily",
    "dose_counts_maternal",
    "dose_register_reduce",
    "unmapped_dose_labels",
    "dose_label_patterns",
    "duplicate_dose_records",
    "pre_campaign_doses",
    "dose_reporting_delay",
    "dose_late_arrivals",
    "people_vaccinated",
    "cumulative_doses_by_state",
    "dose_counts_by_region",
]


def test_national_equals_sum_of_states(spark, odd):
    rows = doses.dose_counts_daily(spark, odd).collect()
    national, states = {}, {}
    for r in rows:
        key = (r.applied_on, r.dose_class)
        target = national if r.level == "national" else states
        target[key] = target.get(key, 0) + r.n_doses
    assert national == states


def test_people_approx_within_five_percent(spark, odd):
    exact = {(r.state, r.dose_class): r.people for r in doses.people_vaccinated(spark, odd).collect()}
    approx = {(r.state, r.dose_class): r.people for r in doses.people_vaccinated_approx(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_delay_quantiles_are_within_rank_bounds(spark, odd):
    _, rows = duck(
        odd,
        "SELECT state, (recorded_at::DATE - applied_on)::INTEGER AS d FROM "
        "(SELECT *, row_number() OVER (PARTITION BY dose_id) rn FROM dose_records) WHERE rn = 1 AND applied_on IS NOT NULL",
    )
    by_state = {}
    for state, d in rows:
        by_state.setdefault(state, []).append(d)
    got = doses.reporting_delay_quantiles(spark, odd).collect()
    assert {r.state for r in got} == set(by_state)
    for r in got:
        values = sorted(by_state[r.state])
        n = len(values)
        assert r.n_doses == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.state, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n
