"""Jobs over the published daily tables: typed loads, rate and extent checks,
dose pivots, the open-data catalogue, and reconciliation with the registers.

Published tables are small per area but grow with the number of areas; every
job here is a scan, a per-row parse and at most one aggregate or join keyed
by area and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.codes import FIRST_DOSE_CLASS, is_maternal_group, known_rate
from epipanel.operators.outcomes import MEASURES
from epipanel.plans.cases import cohort_of, municipal_outcomes_of
from epipanel.plans.doses import classified_doses
from epipanel.functions.dates import parse_month_first
from epipanel.session import new_output_dir
from epipanel.sources.tables import read_table

CALENDAR_START = "2021-01-03"
CALENDAR_END = "2022-01-01"


def distinct_case_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published outcome rows, repeated lines once, with ``onset`` parsed month first."""
    rows = read_table(spark, data_dir, "case_daily").dropDuplicates(["municipality_code", "dt_sint"])
    return rows.withColumn("onset", parse_month_first(F.nullif(F.col("dt_sint"), F.lit("NA"))))


def dated_dose_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published dose rows with ``date`` parsed month first."""
    rows = read_table(spark, data_dir, "dose_daily")
    text = F.nullif(F.col("vaccine_application_date"), F.lit("NA"))
    return rows.withColumn("date", parse_month_first(text)).withColumns(
        {c: F.nullif(F.col(c), F.lit("NA")) for c in ("scope", "dose_vaccine")}
    )


def _write_typed(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    out = out_dir or new_output_dir(spark, job)
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def published_case_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed daily outcome table (real dates), written as parquet and read back."""
    typed = distinct_case_daily(spark, data_dir).select(
        "municipality_code", "onset", "sem_pri", *MEASURES, "porc_uti", "porc_deaths"
    )
    return _write_typed(spark, typed, "published_case_load", out_dir)


def published_dose_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed daily dose table (real dates), written as parquet and read back."""
    typed = dated_dose_daily(spark, data_dir).select("municipality_code", "scope", "date", "dose_vaccine", "n_cases")
    return _write_typed(spark, typed, "published_dose_load", out_dir)


def known_rates_check(spark: SparkSession, data_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Published percentages that disagree with their own counts."""
    rows = distinct_case_daily(spark, data_dir).withColumns(
        {
            "re_uti": known_rate("n_icu", "n_cases", "n_icu_na"),
            "re_deaths": known_rate("n_deaths", "n_cases", "n_deaths_na"),
        }
    )
    pairs = rows.select(
        "municipality_code",
        "onset",
        F.explode(
            F.array(
                F.struct(F.lit("porc_uti").alias("measure"), F.col("porc_uti").alias("published"), F.col("re_uti").alias("recomputed")),
                F.struct(F.lit("porc_deaths").alias("measure"), F.col("porc_deaths").alias("published"), F.col("re_deaths").alias("recomputed")),
            )
        ).alias("m"),
    ).select("municipality_code", "onset", "m.*")
    a, b = F.col("published"), F.col("recomputed")
    one_null = a.isNull() != b.isNull()
    apart = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return pairs.where(one_null | (a.isNotNull() & b.isNotNull() & apart))


def series_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent, gaps and unreadable dates of each area's published outcome series."""
    rows = distinct_case_daily(spark, data_dir)
    agg = rows.groupBy("municipality_code").agg(
        F.count_distinct("onset").alias("n_days"),
        F.min("onset").alias("first_day"),
        F.max("onset").alias("last_day"),
        F.count_if(F.col("onset").isNull()).alias("unparsed"),
    )
    span = F.datediff(F.col("last_day"), F.col("first_day")) + 1
    missing = F.coalesce(span - F.col("n_days"), F.lit(0)).cast("bigint")
    status = F.when(F.col("unparsed") > 0, "unreadable").when(F.col("missing_days") > 0, "gapped").otherwise("ok")
    return agg.withColumn("missing_days", missing).withColumn("status", status).select(
        "municipality_code", "n_days", "first_day", "last_day", "missing_days", "unparsed", "status"
    )


def first_later_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and later doses per area, scope and published day; null when absent."""
    rows = dated_dose_daily(spark, data_dir)
    first = F.col("dose_vaccine") == FIRST_DOSE_CLASS
    return rows.groupBy("municipality_code", "scope", "date").agg(
        F.sum(F.when(first, F.col("n_cases"))).alias("first_doses"),
        F.sum(F.when(~first, F.col("n_cases"))).alias("later_doses"),
    )


def catalogue_csv_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address of each package's first ``text/csv`` resource, and how many it has."""
    packages = read_table(spark, data_dir, "catalogue_packages", ["package_id", "package_name", "resources"])
    csv = F.filter("resources", lambda r: r["mimetype"] == F.lit("text/csv"))
    return packages.select(
        "package_id",
        "package_name",
        F.try_element_at(csv, F.lit(1))["url"].alias("csv_url"),
        F.coalesce(F.array_size(csv), F.lit(0)).cast("int").alias("n_csv"),
    )


def _areas_of(df: DataFrame) -> DataFrame:
    return df.select("municipality_code").distinct()


def case_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published daily outcome counts that differ from those rebuilt from case records.

    Only rows present on one side can differ, so the comparison is a full
    outer join of the two sides on (area, day, measure), with the rebuilt
    side cut to areas of the published table by a semi join.
    """
    lo, hi = F.lit(CALENDAR_START).cast("date"), F.lit(CALENDAR_END).cast("date")
    published_rows = distinct_case_daily(spark, data_dir)
    published = (
        published_rows.where(F.col("onset").between(lo, hi))
        .groupBy("municipality_code", "onset")
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    )
    rebuilt = municipal_outcomes_of(cohort_of(read_table(spark, data_dir, "case_notes")))
    rebuilt = rebuilt.where(F.col("onset").between(lo, hi)).join(_areas_of(published_rows), "municipality_code", "left_semi")
    keys = ["municipality_code", "onset"]
    pub_long = published.unpivot(keys, list(MEASURES), "measure", "published")
    reb_long = rebuilt.select(*keys, *MEASURES).unpivot(keys, list(MEASURES), "measure", "rebuilt")
    both = pub_long.join(reb_long, [*keys, "measure"], "full")
    both = both.withColumns(
        {"published": F.coalesce("published", F.lit(0)).cast("bigint"), "rebuilt": F.coalesce("rebuilt", F.lit(0)).cast("bigint")}
    )
    return both.where(F.col("published") != F.col("rebuilt")).select(*keys, "measure", "published", "rebuilt")


def dose_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published daily dose counts that differ from those rebuilt from the register."""
    lo, hi = F.lit(CALENDAR_START).cast("date"), F.lit(CALENDAR_END).cast("date")
    published_rows = dated_dose_daily(spark, data_dir)
    keys = ["municipality_code", "date", "scope", "dose_class"]
    published = (
        published_rows.where(F.col("date").between(lo, hi))
        .withColumnRenamed("dose_vaccine", "dose_class")
        .groupBy(*keys)
        .agg(F.sum("n_cases").alias("published"))
    )
    register = read_table(spark, data_dir, "dose_records", ["dose_id", "municipality_code", "applied_on", "dose_label", "group_code"])
    register = register.where(F.col("applied_on").between(lo, hi))
    doses = classified_doses(register, read_table(spark, data_dir, "dose_dictionary"))
    # Counted first, so that the areas are matched on daily counts, not on doses.
    counts = (
        doses.groupBy("municipality_code", F.col("applied_on").alias("date"), "dose_class")
        .agg(F.count(F.lit(1)).alias("all"), F.count_if(is_maternal_group("group_code")).alias("maternal"))
        .join(_areas_of(published_rows), "municipality_code", "left_semi")
    )
    rebuilt = counts.unpivot(["municipality_code", "date", "dose_class"], ["all", "maternal"], "scope", "rebuilt")
    both = published.join(rebuilt.select(*keys, "rebuilt"), keys, "full").withColumns(
        {"published": F.coalesce("published", F.lit(0)).cast("bigint"), "rebuilt": F.coalesce("rebuilt", F.lit(0)).cast("bigint")}
    )
    return both.where(F.col("published") != F.col("rebuilt")).select(*keys, "published", "rebuilt")
