"""National daily maternal outcome table kept current while case versions stream in.

Each version row gets its cohort fields (the same rule as the batch cohort). A
stored table holds the current version of every case, in buckets by case. A
micro-batch rewrites the buckets it touches; what their cases counted before is
taken off the daily table and what they count now is added, so a case can move
between days or in and out of the cohort. Both tables are versioned by batch id,
so a batch that is run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.operators.outcomes import MEASURES, RATES, outcome_counts, with_rates
from epipanel.plans.cases import with_cohort_fields
from epipanel.session import shared_root
from epipanel.sources.schemas import CASE_NOTES
from epipanel.streaming.case_versions import merge_case_batch
from epipanel.streaming.tables import BucketedTable, SnapshotTable

KEYS = ["onset", "epi_week"]

# What the daily table needs of a case's current version.
CURRENT = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("extract_year", T.IntegerType()),
        T.StructField("in_cohort", T.BooleanType()),
        T.StructField("onset", T.DateType()),
        T.StructField("epi_week", T.IntegerType()),
        T.StructField("icu", T.IntegerType()),
        T.StructField("outcome", T.IntegerType()),
    ]
)

DAILY = T.StructType(
    [
        T.StructField("onset", T.DateType()),
        T.StructField("epi_week", T.IntegerType()),
        *[T.StructField(m, T.LongType()) for m in MEASURES],
        *[T.StructField(r, T.DoubleType()) for r in RATES],
    ]
)


def _counted(cases: DataFrame, sign: int) -> DataFrame:
    """Signed daily counts of the cohort's cases."""
    counts = outcome_counts(cases.where("in_cohort"), KEYS)
    return counts.select(*KEYS, *[(sign * F.col(m)).alias(m) for m in MEASURES])


def apply_versions(daily: SnapshotTable, cases: BucketedTable, versions: DataFrame, batch_id: int) -> None:
    """Write version ``batch_id`` of both tables: the last versions plus this batch's changes."""
    merge_case_batch(cases, with_cohort_fields(versions), batch_id)
    now = cases.written_by(batch_id)
    changes = _counted(now, 1).unionByName(_counted(cases.rows_in_buckets_of(now, batch_id), -1))
    previous = daily.version_before(batch_id).select(*KEYS, *MEASURES)
    merged = previous.unionByName(changes).groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])
    daily.write(with_rates(merged.where(F.col("n_cases") > 0)), batch_id)


def run_case_outcomes_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 1, buckets: int = 32) -> DataFrame:
    """Process every available case-version file into the daily table; return its current version.

    ``table_dir`` gets the daily table in ``daily`` and the current versions in ``cases``.
    """
    shared_root(spark)
    daily = SnapshotTable(spark, f"{table_dir}/daily", DAILY)
    cases = BucketedTable(spark, f"{table_dir}/cases", CURRENT, "case_id", buckets)
    versions = spark.readStream.schema(CASE_NOTES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        versions.writeStream.foreachBatch(lambda df, batch_id: apply_versions(daily, cases, df, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return daily.current().select(*KEYS, *MEASURES, *RATES)
