"""Sound and faulty series, long series, delimited text, and jobs that follow people or states."""

import datetime as dt
import statistics

import numpy as np
from pyspark.sql import functions as F

from epipanel.operators.diagnostics import periodogram_values, sparse_periodogram, spectrum
from epipanel.operators.series import with_fault
from epipanel.plans import cases, doses, models, panel, reports
from epipanel.sources.files import read_delimited, write_delimited
from epipanel.sources.schemas import CASE_NOTES, DOSE_DICTIONARY, DOSE_RECORDS
from tests.compare import assert_same_rows

DAY = dt.date(2021, 5, 1)


def test_faults_are_named_per_series(spark):
    days = {
        "sound": [(i, 1) for i in range(9)],
        "gapped": [(i, 1) for i in range(9) if i != 4],
        "repeated": [(i, 1) for i in [*range(9), 4]],
        "null": [(i, None if i == 4 else 1) for i in range(9)],
        "short": [(i, 1) for i in range(4)],
        None: [(i, 1) for i in range(9)],
    }
    rows = [(name, DAY + dt.timedelta(i), v) for name, values in days.items() for i, v in values]
    df = spark.createDataFrame(rows, "name string, date date, v int")
    found = with_fault(df, ["name"], ["v"], 5).select("name", "fault").distinct().collect()
    assert {r.name: r.fault for r in found} == {n: None if n in ("sound", None) else n for n in days}


def test_fast_transform_equals_direct_sums(spark):
    x = np.random.default_rng(8).normal(size=20_000)
    length, spec = spectrum(x)
    t = np.arange(1, len(x) + 1)
    for k in (1, 2, 777, length // 2):
        direct = 2 / len(x) * abs(np.sum((x - x.mean()) * np.exp(-2j * np.pi * k * t / length))) ** 2
        assert abs(spec[k - 1] - (direct / 2 if 2 * k == length else direct)) < 1e-9
    few = [[1.0, 0.0, 4.0, 2.0, 0.0, 0.0, 7.0], [3.0] * 7]
    df = spark.createDataFrame([(None, few[0]), ("flat", few[1])], "key string, x array<double>")
    slots = df.select("key", F.posexplode("x").alias("slot", "v")).where("v <> 0")
    got = sparse_periodogram(slots, ["key"], "slot", "v", 7).collect()
    want = df.select("key", F.explode(periodogram_values("x")).alias("p")).select("key", "p.*").collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want], "periodogram", places=10)


def test_delimited_text_survives_the_round_trip(spark, odd, tmp_path):
    # Texts made up to hold everything that could end a field or a line.
    texts = ["a;b", 'say "hi"', '"', '""', "back\\slash", '\\"', "two\nlines", "cr\r\nlf", "\r", " blank ", "NA", "é é", "\\", ";", "#x", ""]
    notes = spark.read.schema(CASE_NOTES).parquet(f"{odd}/case_notes.parquet")
    first = notes.limit(1)
    made = [first.withColumns({"case_id": F.lit(-i).cast("bigint"), "state": F.lit(t), "sex": F.lit(t[::-1])}) for i, t in enumerate(texts, 1)]
    for part in made:
        notes = notes.unionByName(part)
    path = f"{tmp_path}/extracts"
    write_delimited(notes.withColumn("part", F.col("extract_year")), path, by=["part"])
    loaded = cases.load_case_extracts(spark, f"{path}/part=*", f"{tmp_path}/table")
    assert loaded.schema == notes.schema
    text = [name for name, kind in notes.dtypes if kind == "string"]
    want = notes.withColumns({c: F.nullif(c, F.lit("")) for c in text}).distinct()
    assert loaded.exceptAll(want).count() == 0 and want.exceptAll(loaded).count() == 0


def test_an_empty_extract_loads(spark, tmp_path):
    write_delimited(spark.createDataFrame([], CASE_NOTES), f"{tmp_path}/none")
    assert read_delimited(spark, f"{tmp_path}/none", CASE_NOTES).count() == 0


def test_people_are_followed_to_their_next_dose(spark, odd):
    labels = dict(map(tuple, spark.read.schema(DOSE_DICTIONARY).parquet(f"{odd}/dose_dictionary.parquet").collect()))
    people: dict = {}
    for r in spark.read.schema(DOSE_RECORDS).parquet(f"{odd}/dose_records.parquet").collect():
        if r.dose_label in labels and r.patient_ref is not None and r.applied_on and r.applied_on >= dt.date(2021, 1, 17):
            people.setdefault(r.patient_ref, []).append((r.applied_on, labels[r.dose_label], r.group_code))
    waits: dict = {}
    for given in people.values():
        starts = [day for day, kind, _ in given if kind == "1a dose"]
        if starts:
            start = min(starts)
            later = [day for day, kind, _ in given if kind != "1a dose" and day > start]
            maternal = any(group in ("1801", "1801.0", "1901", "1901.0") for *_, group in given)
            for scope in ("all", "maternal") if maternal else ("all",):
                waits.setdefault((scope, start.replace(day=1)), []).append((min(later) - start).days if later else None)
    want = []
    for (scope, month), found in waits.items():
        back = [w for w in found if w is not None]
        want.append((scope, month, len(found), len(back), statistics.median(back) if back else None))
    got = doses.dose_schedule_completion(spark, odd).collect()
    assert len(want) > 10
    assert_same_rows([tuple(r) for r in got], want, "people")


def test_states_add_up_to_the_nation(spark, odd):
    states = panel.state_panel(spark, odd)
    assert states.groupBy("state").count().where("count <> 364").count() == 0
    assert states.where("state IS NULL").count() == 364
    sums = states.groupBy("date").agg(*[F.sum(v).alias(v) for v in panel.VARIABLES]).collect()
    nation = panel.national_panel(spark, odd).drop("nation").collect()
    assert_same_rows([tuple(r) for r in sums], [tuple(r) for r in nation], "states")


def test_states_are_modelled_one_by_one(spark, sf01):
    rows = models.state_impact_analysis(spark, sf01).collect()
    assert len(rows) == len({r.state for r in rows}) * 4 * 15
    fitted = [r for r in rows if r.status == "ok"]
    assert fitted and all(r.irf == 0 for r in fitted if r.period == 0)
    assert all(r.irf is None and r.lower is None for r in rows if r.status == "failed")


def test_national_checks_equal_their_own_jobs(spark, sf01, monkeypatch):
    found = {(r.test, r.variable): r for r in models.national_model_checks(spark, sf01).collect()}
    assert len(found) == 23 and all(r.statistic is not None for r in found.values())
    # The jobs for municipalities, run with the nation as the only municipality.
    nation = models.national_stationary(spark, sf01).withColumn(panel.KEY, F.lit(1).cast("bigint")).drop("nation").cache()
    monkeypatch.setattr(models, "stationarize", lambda spark, data_dir: nation)
    pairs = lambda job: {r["cause"]: (r["statistic"], r["p_value"]) for r in job(spark, sf01).collect()}
    for test, job in (("granger", models.granger_causality), ("instant", models.instant_causality)):
        for cause, (statistic, p_value) in pairs(job).items():
            assert np.allclose([found[test, cause].statistic, found[test, cause].p_value], [statistic, p_value])
    orders = models.var_order_select(spark, sf01)
    assert found["order_aic", None].statistic == orders.where("best_aic").first().p
    assert np.isclose(found["portmanteau", None].statistic, models.var_portmanteau(spark, sf01).first().statistic)
    for r in models.var_normality(spark, sf01).collect():
        assert np.isclose(found[r.test, None].statistic, r.statistic)


def test_checks_remain_when_the_nation_has_no_model(spark, sf001, monkeypatch):
    offsets = {**panel.NATIONAL_OFFSETS, "deaths": 0.0}
    monkeypatch.setattr(models, "NATIONAL_OFFSETS", offsets)
    monkeypatch.setattr(reports, "NATIONAL_OFFSETS", offsets)
    rows = models.national_model_checks(spark, sf001).collect()
    assert len(rows) == 23 and {(r.statistic, r.df1, r.df2, r.p_value) for r in rows} == {(None,) * 4}
    shown = reports.national_series_diagnostics(spark, sf001).where("variable = 'deaths'").collect()
    spoiled = {r.value for r in shown if r.stage == "model"}
    assert spoiled == {None} and None not in {r.value for r in shown if r.stage == "raw"}
    assert {r.k for r in shown if r.measure == "acf"} == set(range(1, 51))
