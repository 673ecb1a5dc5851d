"""Vaccination jobs: from the dose register to daily dose counts, people
vaccinated, recording delays and register quality checks.

Plan shape: a scan that reads only the needed register columns (filters on
group codes reach the parquet reader), the fixed-size label dictionary joined
by broadcast after a size check, one map-side-combined aggregate by
``dose_id`` that keeps each reloaded dose once, and one aggregate per output.
State and national levels share one ``GROUPING SETS`` aggregate, so the
register is scanned and shuffled once for both.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.codes import FIRST_DOSE_CLASS, MATERNAL_GROUP_CODES, is_maternal_group, with_dose_class
from epipanel.operators.diagnostics import sparse_periodogram
from epipanel.operators.versions import one_per_id
from epipanel.session import new_output_dir
from epipanel.sources.files import read_csv, write_csv
from epipanel.sources.tables import read_table, small_side

CAMPAIGN_START = "2021-01-17"


def _register(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "dose_records", ["dose_id", *columns])


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dose_dictionary")


def classified_doses(doses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each dose once, with its dictionary class; unmapped labels are dropped."""
    return one_per_id(with_dose_class(doses, dictionary), "dose_id")


DAILY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("applied_on", T.DateType()),
        T.StructField("dose_class", T.StringType()),
        T.StructField("n_doses", T.LongType()),
    ]
)


def daily_counts_by_level(doses: DataFrame) -> DataFrame:
    """Daily counts by class per state and nationally, in one grouping-sets aggregate.

    ``level`` tells a national total (state null) from a null state.
    """
    counts = doses.groupingSets(
        [["state", "applied_on", "dose_class"], ["applied_on", "dose_class"]],
        "state",
        "applied_on",
        "dose_class",
    ).agg(F.count(F.lit(1)).alias("n_doses"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, F.lit("state")).otherwise(F.lit("national"))
    return counts.select(level.alias("level"), "state", "applied_on", "dose_class", "n_doses")


def _write_levels(spark: SparkSession, table: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    """Write the state and national tables in one pass, as two CSV folders."""
    out = out_dir or new_output_dir(spark, job)
    ordered = table.orderBy("level", F.asc_nulls_last("state"), F.asc_nulls_last("applied_on"), "dose_class")
    (
        ordered.write.mode("overwrite")
        .partitionBy("level")
        .option("header", True)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )
    # The folder's root can be read even if no dose was left to write.
    schema = T.StructType([*DAILY_COUNT_SCHEMA.fields, T.StructField("level", T.StringType())])
    return read_csv(spark, out, schema).select("level", *DAILY_COUNT_SCHEMA.fieldNames())


def dose_counts_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily doses by class, per state and nationally, written as CSV and read back."""
    doses = classified_doses(_register(spark, data_dir, "state", "applied_on", "dose_label"), _dictionary(spark, data_dir))
    return _write_levels(spark, daily_counts_by_level(doses), "dose_counts_daily", out_dir)


def dose_counts_maternal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same daily counts for the maternal priority groups only."""
    register = _register(spark, data_dir, "state", "applied_on", "dose_label", "group_code")
    maternal = register.where(is_maternal_group("group_code")).drop("group_code")
    doses = classified_doses(maternal, _dictionary(spark, data_dir))
    return _write_levels(spark, daily_counts_by_level(doses), "dose_counts_maternal", out_dir)


def dose_register_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses by state, day and label as typed, each dose once, before recoding."""
    doses = one_per_id(_register(spark, data_dir, "state", "applied_on", "dose_label"), "dose_id")
    return doses.groupBy("state", "applied_on", "dose_label").agg(F.count(F.lit(1)).alias("n"))


def unmapped_dose_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels the dictionary does not map, with their doses and share of all doses."""
    doses = one_per_id(_register(spark, data_dir, "dose_label"), "dose_id")
    labels = doses.groupBy("dose_label").agg(F.count(F.lit(1)).alias("n_doses"))
    # Each dose is counted once under its label, so the doses of all labels
    # add up to the register's distinct doses: a total of one row.
    total = labels.agg(F.sum("n_doses").alias("_total"))
    labels = labels.join(F.broadcast(total)).withColumn("share", F.col("n_doses") / F.col("_total")).drop("_total")
    known = small_side(_dictionary(spark, data_dir).select("dose_label"))
    unmapped = labels.join(known, labels["dose_label"].eqNullSafe(known["dose_label"]), "left_anti")
    return unmapped.select("dose_label", "n_doses", "share")


# Text rules of the older recoding, in order; the first match wins. Each is
# (kind, text, class): 'contains' is a case-sensitive substring test and
# 'equals' an exact match on the label as stored. The 'DoseÂ' text is the
# label of a single dose as mis-decoded in some extracts.
LABEL_PATTERN_RULES = (
    ("contains", "1ª Dose", "1a dose"),
    ("contains", "2ª", "2a dose"),
    ("contains", "nica", "dose unica"),
    ("contains", "DoseÂ", "dose unica"),
    ("contains", "Adicional", "dose adicional"),
    ("equals", "Dose", "dose unica"),
    ("contains", "3ª", "dose adicional"),
    ("contains", "Reforço", "dose adicional"),
)


def pattern_class(label: str = "dose_label"):
    """Class of a label by the first matching text rule, null when none matches."""
    c = F.col(label)
    expr = None
    for kind, text, cls in LABEL_PATTERN_RULES:
        test = c.contains(text) if kind == "contains" else (c == text)
        expr = F.when(test, cls) if expr is None else expr.when(test, cls)
    return expr


def dose_label_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct label with its text-rule class and number of doses."""
    doses = one_per_id(_register(spark, data_dir, "dose_label"), "dose_id")
    labels = doses.groupBy("dose_label").agg(F.count(F.lit(1)).alias("n_doses"))
    return labels.select("dose_label", pattern_class().alias("pattern_class"), "n_doses")


def duplicate_dose_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose ids held by more than one register row."""
    counts = _register(spark, data_dir).groupBy("dose_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") > 1)


def pre_campaign_doses(spark: SparkSession, data_dir: str, start: str = CAMPAIGN_START, out_dir: str | None = None) -> DataFrame:
    """Quarantine doses without an application day or dated before ``start``.

    The quarantined rows are written to their own parquet table, which is
    read back and returned.
    """
    doses = one_per_id(_register(spark, data_dir, "applied_on", "recorded_at"), "dose_id")
    reason = F.when(F.col("applied_on").isNull(), "missing").when(F.col("applied_on") < F.lit(start).cast("date"), "before_start")
    quarantined = doses.withColumn("reason", reason).where(F.col("reason").isNotNull())
    out = out_dir or new_output_dir(spark, "pre_campaign_doses")
    quarantined.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("dose_id", "applied_on", "recorded_at", "reason")


def _delays(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    doses = one_per_id(_register(spark, data_dir, "state", "applied_on", "recorded_at", *extra), "dose_id")
    delay = F.datediff(F.to_date("recorded_at"), F.col("applied_on"))
    return doses.where(F.col("applied_on").isNotNull()).withColumn("delay_days", delay)


def dose_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses per state and number of days between giving and recording them."""
    return _delays(spark, data_dir).groupBy("state", "delay_days").agg(F.count(F.lit(1)).alias("n_doses"))


def reporting_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the recording delay per state.

    ``percentile_approx`` keeps a mergeable sketch per state, so a state
    holding most of the register costs no more memory than a small one; rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy)
    agg = _delays(spark, data_dir).groupBy("state").agg(F.count(F.lit(1)).alias("n_doses"), q.alias("q"))
    return agg.select(
        "state",
        "n_doses",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def dose_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and day, how many doses were recorded within 1 and 7 days."""
    register = _register(spark, data_dir, "state", "applied_on", "recorded_at", "dose_label")
    doses = classified_doses(register, _dictionary(spark, data_dir)).where(F.col("applied_on").isNotNull())
    lag = F.datediff(F.to_date("recorded_at"), F.col("applied_on"))
    agg = doses.groupBy("state", "applied_on").agg(
        F.count(F.lit(1)).alias("n_doses"),
        F.count_if(lag <= 1).alias("within_1"),
        F.count_if(lag <= 7).alias("within_7"),
    )
    return agg.withColumn("late_share", (F.col("n_doses") - F.col("within_7")) / F.col("n_doses"))


def _people_input(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct people do not depend on reloaded copies, so no dose_id pass is needed.
    register = read_table(spark, data_dir, "dose_records", ["patient_ref", "state", "dose_label"])
    return with_dose_class(register.where(F.col("patient_ref").isNotNull()), _dictionary(spark, data_dir))


def people_vaccinated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people with at least one dose of each class, per state."""
    people = _people_input(spark, data_dir).groupBy("state", "dose_class").agg(F.count_distinct("patient_ref").alias("people"))
    return people


def people_vaccinated_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct people per state and class.

    With ``rsd`` = 1%, a 5% error is five standard errors; the sketch is a
    few kilobytes per group and merges map-side.
    """
    people = _people_input(spark, data_dir).groupBy("state", "dose_class").agg(
        F.approx_count_distinct("patient_ref", rsd).cast("double").alias("people")
    )
    return people


def cumulative_doses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of daily doses per state and class over application days.

    The window runs over the daily counts, so a partition holds one row per
    day of a (state, class), however many doses the state has.
    """
    doses = classified_doses(_register(spark, data_dir, "state", "applied_on", "dose_label"), _dictionary(spark, data_dir))
    daily = doses.where(F.col("applied_on").isNotNull()).groupBy("state", "dose_class", "applied_on").agg(
        F.count(F.lit(1)).alias("n_doses")
    )
    running = Window.partitionBy("state", "dose_class").orderBy("applied_on").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cum_doses", F.sum("n_doses").over(running))


def dose_counts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily doses by class per region, with the maternal share."""
    register = _register(spark, data_dir, "state", "applied_on", "dose_label", "group_code")
    doses = classified_doses(register, _dictionary(spark, data_dir)).where(F.col("applied_on").isNotNull())
    regions = small_side(read_table(spark, data_dir, "state_regions", ["state", "region"]))
    placed = doses.join(regions, "state", "left")
    agg = placed.groupBy("region", "applied_on", "dose_class").agg(
        F.count(F.lit(1)).alias("n_doses"),
        F.count_if(is_maternal_group("group_code")).alias("n_maternal"),
    )
    return agg.withColumn("maternal_share", F.col("n_maternal") / F.col("n_doses"))


__all__ = [
    "FIRST_DOSE_CLASS",
    "MATERNAL_GROUP_CODES",
    "classified_doses",
    "daily_counts_by_level",
]


def dose_schedule_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who comes back after the first dose, and after how many days, by month of the first dose.

    A person's doses are first reduced to one row per day, so that a
    reference that many records share costs no task more rows than there are
    days. Copies of a dose change nothing. ``scope`` is ``all``, or
    ``maternal`` for people with a dose in a maternal group.
    """
    doses = with_dose_class(
        _register(spark, data_dir, "patient_ref", "applied_on", "dose_label", "group_code").drop("dose_id"),
        _dictionary(spark, data_dir),
    )
    counted = F.col("patient_ref").isNotNull() & (F.col("applied_on") >= F.lit(CAMPAIGN_START).cast("date"))
    first = F.col("dose_class") == FIRST_DOSE_CLASS
    days = doses.where(counted).groupBy("patient_ref", "applied_on").agg(
        F.bool_or(first).alias("first"),
        F.bool_or(~first).alias("other"),
        F.bool_or(F.coalesce(is_maternal_group("group_code"), F.lit(False))).alias("maternal"),
    )
    start = F.min(F.when(F.col("first"), F.col("applied_on"))).over(Window.partitionBy("patient_ref"))
    people = days.withColumn("start", start).where(F.col("start").isNotNull()).groupBy("patient_ref", "start").agg(
        F.min(F.when(F.col("other") & (F.col("applied_on") > F.col("start")), F.col("applied_on"))).alias("next"),
        F.bool_or("maternal").alias("maternal"),
    )
    scopes = F.array_compact(F.array(F.lit("all"), F.when(F.col("maternal"), "maternal")))
    wait = F.datediff("next", "start")
    return people.select(
        F.explode(scopes).alias("scope"), F.trunc("start", "month").alias("month"), wait.alias("wait")
    ).groupBy("scope", "month").agg(
        F.count(F.lit(1)).alias("people"), F.count("wait").alias("returned"), F.percentile("wait", 0.5).alias("median_days")
    )


QUARTER_HOUR = 900
REGISTER_START, REGISTER_END = "2021-01-17", "2022-02-01"


def register_load_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which cycles doses reach the register, per state, from a year of quarter-hour counts.

    ``k`` counts cycles in the padded series. A dose recorded outside the
    year is left out; a null state is a state of its own.
    """
    seconds = lambda day: F.unix_seconds(F.lit(day).cast("timestamp"))
    slot = F.floor((F.unix_seconds("recorded_at") - seconds(REGISTER_START)) / QUARTER_HOUR)
    doses = one_per_id(_register(spark, data_dir, "state", "recorded_at"), "dose_id")
    recorded = doses.where(
        (F.col("recorded_at") >= F.lit(REGISTER_START).cast("timestamp"))
        & (F.col("recorded_at") < F.lit(REGISTER_END).cast("timestamp"))
    )
    counts = recorded.groupBy("state", slot.cast("int").alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    days = (date.fromisoformat(REGISTER_END) - date.fromisoformat(REGISTER_START)).days
    per_day = 24 * 3600 // QUARTER_HOUR
    spectrum = sparse_periodogram(counts, ["state"], "slot", "n", days * per_day)
    return spectrum.select("state", "k", (per_day * F.col("freq")).alias("cycles_per_day"), "spec")
