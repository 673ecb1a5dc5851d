"""The stored case tables after batches that stopped half-way or ran twice."""

import datetime as dt

from pyspark.sql import functions as F

from epipanel.operators.versions import latest_versions
from epipanel.session import new_output_dir
from epipanel.sources.schemas import CASE_NOTES
from epipanel.sources.tables import read_table
from epipanel.streaming.case_outcomes import CURRENT, DAILY, apply_versions
from epipanel.streaming.case_versions import ORDER, merge_case_batch
from epipanel.streaming.tables import BUCKET, BucketedTable, SnapshotTable


def test_a_batch_that_stopped_half_way_loses_no_case(spark, odd):
    notes = read_table(spark, odd, "case_notes")
    early = F.coalesce(F.pmod(F.xxhash64("case_id", "updated_at"), F.lit(2)) == 0, F.lit(True))
    first, second = notes.where(early), notes.where(~early)
    table = BucketedTable(spark, new_output_dir(spark, "case-table-test"), CASE_NOTES, "case_id", 4)
    merge_case_batch(table, first, 0)
    before = table.current().count()
    assert before == first.select("case_id").distinct().count()

    # The second batch reaches only one of its buckets before it stops.
    table.write_buckets(table.bucket_of(latest_versions(second, "case_id", ORDER)).where(F.col(BUCKET) == 1), 1)
    merge_case_batch(table, second, 1)

    key = ["case_id", *ORDER]
    wanted = latest_versions(notes, "case_id", ORDER).select(*key).collect()
    assert sorted(map(str, table.current().select(*key).collect())) == sorted(map(str, wanted))


def test_a_revised_case_moves_once_however_often_its_batch_runs(spark):
    # Made-up cases.
    case = {"extract_year": 2021, "final_class": 5, "sex": "F", "gestation": 2, "reported_age": 30, "icu": 1, "epi_week": 9}

    def versions(*rows):
        rows = [case | dict(zip(("case_id", "onset_text", "outcome", "updated_at"), row)) for row in rows]
        return spark.createDataFrame([tuple(row.get(c) for c in CASE_NOTES.fieldNames()) for row in rows], CASE_NOTES)

    day = lambda n: dt.datetime(2021, 4, n)
    path = new_output_dir(spark, "case-outcomes-test")
    daily = SnapshotTable(spark, f"{path}/daily", DAILY)
    cases = BucketedTable(spark, f"{path}/cases", CURRENT, "case_id", 2)
    apply_versions(daily, cases, versions((1, "01/03/2021", 1, day(2)), (2, "01/03/2021", 1, day(2))), 0)
    for _ in range(2):
        apply_versions(daily, cases, versions((1, "02/03/2021", 2, day(3)), (2, "03/03/2021", 2, day(1))), 1)
        got = {(r.onset.day, r.n_cases, r.n_icu, r.n_deaths) for r in daily.current().collect()}
        assert got == {(1, 1, 1, 0), (2, 1, 1, 1)}
