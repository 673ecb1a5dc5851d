"""Case jobs: from versioned case notifications to the maternal cohort and its
daily, weekly, state, municipal and regional outcome tables.

Plan shape: one pruned parquet scan, one aggregate by ``case_id`` that keeps
the latest version (map-side combined), row-local parsing and filtering, then
one conditional-count aggregate per output table. No Python runs in these
jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.codes import CONFIRMED_CLASS, case_status
from epipanel.functions.dates import age_years, epi_week, epi_year, parse_day_first, week_start
from epipanel.operators.outcomes import MEASURES, RATES, outcome_counts
from epipanel.operators.versions import earliest_versions, latest_versions
from epipanel.session import new_output_dir
from epipanel.sources.files import read_csv, read_delimited, write_csv
from epipanel.sources.schemas import CASE_NOTES
from epipanel.sources.tables import read_table, small_side

# Columns of case_notes the cohort needs; the scan reads only these.
COHORT_INPUT = (
    "case_id",
    "extract_year",
    "updated_at",
    "onset_text",
    "birth_text",
    "epi_week",
    "state",
    "municipality_code",
    "final_class",
    "sex",
    "gestation",
    "postpartum",
    "reported_age",
    "outcome",
    "icu",
)

COHORT_COLUMNS = (
    "case_id",
    "onset",
    "age",
    "status",
    "state",
    "municipality_code",
    "epi_week",
    "outcome",
    "icu",
)

MIN_AGE, MAX_AGE = 10, 55


def with_cohort_fields(versions: DataFrame) -> DataFrame:
    """Add ``onset``, ``age``, ``status`` and ``in_cohort`` to case version rows.

    Membership depends on the version row alone, so it can be computed for
    every version (as the incremental job does) or for latest versions only.
    """
    birth = parse_day_first("birth_text")
    derived = versions.withColumns({"onset": parse_day_first("onset_text"), "status": case_status()})
    derived = derived.withColumn("age", F.coalesce(age_years(birth, F.col("onset")), F.col("reported_age")))
    member = (
        (F.col("final_class") == CONFIRMED_CLASS)
        & (F.col("sex") == "F")
        & F.col("status").isNotNull()
        & F.col("age").between(MIN_AGE, MAX_AGE)
    )
    return derived.withColumn("in_cohort", F.coalesce(member, F.lit(False)))


def cohort_of(case_notes: DataFrame) -> DataFrame:
    """Confirmed female pregnant or postpartum cases aged 10 to 55 at onset.

    Each case is taken at its latest version (greatest ``updated_at``, then
    ``extract_year``). Filters on classification and sex apply to that
    version, so they cannot move below the version aggregate.
    """
    latest = latest_versions(case_notes.select(*COHORT_INPUT), "case_id", ["updated_at", "extract_year"])
    return with_cohort_fields(latest).where(F.col("in_cohort")).select(*COHORT_COLUMNS)


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_notes")


def maternal_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maternal cohort, one row per case at its latest version."""
    return cohort_of(_cases(spark, data_dir))


def _outcome_schema(keys: list[tuple[str, T.DataType]]) -> T.StructType:
    fields = [T.StructField(k, t) for k, t in keys]
    fields += [T.StructField(m, T.LongType()) for m in MEASURES]
    fields += [T.StructField(r, T.DoubleType()) for r in RATES]
    return T.StructType(fields)


def _write_and_reload(spark: SparkSession, table: DataFrame, keys: list[str], schema: T.StructType, job: str, out_dir: str | None) -> DataFrame:
    out = out_dir or new_output_dir(spark, job)
    write_csv(table.orderBy(*[F.asc_nulls_last(k) for k in keys]), out)
    return read_csv(spark, out, schema)


def national_outcomes_of(cohort: DataFrame) -> DataFrame:
    return outcome_counts(cohort, ["onset", "epi_week"])


def case_outcomes_national(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """National daily maternal outcome table by (onset, epi_week), written as CSV.

    The written table (header row, ``NA`` for nulls) is read back with its
    schema and returned.
    """
    table = national_outcomes_of(cohort_of(_cases(spark, data_dir)))
    schema = _outcome_schema([("onset", T.DateType()), ("epi_week", T.IntegerType())])
    return _write_and_reload(spark, table, ["onset", "epi_week"], schema, "case_outcomes_national", out_dir)


def case_outcomes_by_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily maternal outcomes per state as typed, written as CSV and read back."""
    keys = ["state", "onset", "epi_week"]
    table = outcome_counts(cohort_of(_cases(spark, data_dir)), keys)
    schema = _outcome_schema([("state", T.StringType()), ("onset", T.DateType()), ("epi_week", T.IntegerType())])
    return _write_and_reload(spark, table, keys, schema, "case_outcomes_by_state", out_dir)


def municipal_outcomes_of(cohort: DataFrame) -> DataFrame:
    return outcome_counts(cohort.where(F.col("onset").isNotNull()), ["municipality_code", "onset"])


def case_outcomes_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maternal outcomes per municipality; cases without onset are left out."""
    return municipal_outcomes_of(cohort_of(_cases(spark, data_dir)))


def outcomes_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maternal outcomes per region; states without a region form a null region."""
    cohort = cohort_of(_cases(spark, data_dir))
    regions = small_side(read_table(spark, data_dir, "state_regions", ["state", "region"]))
    placed = cohort.join(regions, "state", "left")
    return outcome_counts(placed, ["region", "onset"])


def weekly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per Sunday-to-Saturday week of onset, numbered from the onset date."""
    cohort = cohort_of(_cases(spark, data_dir)).where(F.col("onset").isNotNull())
    weeks = cohort.withColumn("week_start", week_start("onset")).withColumns(
        {"epi_year": epi_year("week_start"), "epi_week": epi_week("week_start")}
    )
    out = outcome_counts(weeks, ["epi_year", "epi_week", "week_start"])
    return out.select("epi_year", "epi_week", "week_start", *MEASURES, *RATES)


def epi_week_cutoff(spark: SparkSession, data_dir: str, year: int = 2020, week: int = 43) -> DataFrame:
    """Confirmed cases with onset in ``year``, or in the next year up to ``week``."""
    cols = ["case_id", "extract_year", "updated_at", "onset_text", "epi_week", "final_class"]
    latest = latest_versions(_cases(spark, data_dir).select(*cols), "case_id", ["updated_at", "extract_year"])
    dated = latest.withColumn("onset", parse_day_first("onset_text"))
    onset_year = F.year("onset")
    kept = dated.where(
        (F.col("final_class") == CONFIRMED_CLASS)
        & ((onset_year == year) | ((onset_year == year + 1) & (F.col("epi_week") <= week)))
    )
    return kept.select("case_id", "onset", "epi_week")


def case_notification_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from symptom onset to the first notification of each case."""
    cols = ["case_id", "extract_year", "updated_at", "onset_text"]
    first = earliest_versions(_cases(spark, data_dir).select(*cols), "case_id", ["updated_at", "extract_year"])
    delays = first.select(
        F.datediff(F.to_date("updated_at"), parse_day_first("onset_text")).alias("delay_days")
    ).where(F.col("delay_days").isNotNull())
    return delays.groupBy("delay_days").agg(F.count(F.lit(1)).alias("n_cases"))


RISK_FLAG_TEXT = {1: "S", 2: "N"}


def yearly_extract_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the yearly extracts: recode the risk flag and keep each record once."""
    cases = _cases(spark, data_dir).drop("extract_year")
    flag = F.when(F.col("risk_flag") == 1, "S").when(F.col("risk_flag") == 2, "N")
    return cases.withColumn("risk_flag", flag).distinct()


PROBLEMS = ("onset_missing", "onset_invalid", "birth_invalid", "week_mismatch", "state_unknown")


def extract_problems(cases: DataFrame, states: DataFrame) -> DataFrame:
    """Annotate each case row with the array of problems found in it."""
    known = small_side(states.select(F.col("state").alias("_known_state")))
    joined = cases.join(known, cases["state"] == known["_known_state"], "left")
    onset_text = F.col("onset_text")
    onset = parse_day_first(onset_text)
    birth_text = F.col("birth_text")
    missing = onset_text.isNull() | (onset_text == "")
    checks = [
        F.when(missing, F.lit("onset_missing")),
        F.when(~missing & onset.isNull(), F.lit("onset_invalid")),
        F.when(birth_text.isNotNull() & (birth_text != "") & parse_day_first(birth_text).isNull(), F.lit("birth_invalid")),
        F.when(
            onset.isNotNull() & F.col("epi_week").isNotNull() & (F.col("epi_week") != epi_week(onset)),
            F.lit("week_mismatch"),
        ),
        F.when(F.col("_known_state").isNull(), F.lit("state_unknown")),
    ]
    return joined.withColumn("problems", F.array_compact(F.array(*checks))).drop("_known_state")


def case_extract_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check each case row and split the extract into a quarantine and a clean table.

    Both tables are written in one pass as one parquet dataset partitioned by
    ``quarantined``; the problems of the quarantined rows are returned.
    """
    out = out_dir or new_output_dir(spark, "case_extract_validation")
    annotated = extract_problems(_cases(spark, data_dir), read_table(spark, data_dir, "state_regions"))
    flagged = annotated.withColumn("quarantined", F.size("problems") > 0)
    flagged.write.mode("overwrite").partitionBy("quarantined").parquet(out)
    # With its schema declared, the table can be read when it holds no bad row, or no row.
    quarantine = spark.read.schema(flagged.schema).parquet(out).where("quarantined")
    found = quarantine.select("case_id", "extract_year", "updated_at", F.explode("problems").alias("problem"))
    return found.distinct()


def load_case_extracts(spark: SparkSession, paths: str | list[str], out_dir: str | None = None) -> DataFrame:
    """Load yearly case extracts from semicolon-separated text into one typed parquet table.

    Each version of a case in an extract counts once, however often it was
    loaded. The written table is read back and returned.
    """
    rows = read_delimited(spark, paths, CASE_NOTES).dropDuplicates(["case_id", "extract_year", "updated_at"])
    out = out_dir or new_output_dir(spark, "case_extracts")
    rows.write.parquet(out)
    return spark.read.schema(CASE_NOTES).parquet(out)


FIRST_SNAPSHOT, LAST_SNAPSHOT = "2020-03-01", "2022-02-01"


def case_outcomes_snapshots(
    spark: SparkSession, data_dir: str, first: str = FIRST_SNAPSHOT, last: str = LAST_SNAPSHOT, out_dir: str | None = None
) -> DataFrame:
    """The national daily outcome table as it stood at the start of each month from ``first`` to ``last``.

    A version of a case counts in the snapshots between its own time and that
    of the next version, so all snapshots come from one pass over the
    versions. The tables are written as CSV, one folder per snapshot, and read
    back.
    """
    order = ["updated_at", "extract_year"]
    # Copies of a version are dropped first: a case then has few rows, however often it was loaded.
    versions = _cases(spark, data_dir).select(*COHORT_INPUT).dropDuplicates(["case_id", *order])
    following = F.lead("updated_at").over(Window.partitionBy("case_id").orderBy(*order))
    current = with_cohort_fields(versions.withColumn("_until", following)).where("in_cohort")
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    shown = F.filter(
        months,
        lambda day: (F.col("updated_at") < day.cast("timestamp"))
        & F.coalesce(F.col("_until") >= day.cast("timestamp"), F.lit(True)),
    )
    keys = ["snapshot", "onset", "epi_week"]
    table = outcome_counts(current.withColumn("snapshot", F.explode(shown)), keys)
    out = out_dir or new_output_dir(spark, "case_outcomes_snapshots")
    write_csv(table.repartition("snapshot").sortWithinPartitions(*keys), out, by=["snapshot"])
    schema = _outcome_schema([("onset", T.DateType()), ("epi_week", T.IntegerType())]).add("snapshot", T.DateType())
    return read_csv(spark, out, schema).select(*keys, *MEASURES, *RATES)
