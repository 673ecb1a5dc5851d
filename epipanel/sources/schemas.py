"""Declared schemas of the input tables; tables are never read by inference."""

from pyspark.sql import types as T

DOSE_RECORDS = T.StructType(
    [
        T.StructField("dose_id", T.LongType()),
        T.StructField("patient_ref", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("municipality_code", T.LongType()),
        T.StructField("applied_on", T.DateType()),
        T.StructField("group_code", T.StringType()),
        T.StructField("dose_label", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

CASE_NOTES = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("extract_year", T.IntegerType()),
        T.StructField("onset_text", T.StringType()),
        T.StructField("birth_text", T.StringType()),
        T.StructField("epi_week", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("municipality_code", T.LongType()),
        T.StructField("final_class", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("gestation", T.IntegerType()),
        T.StructField("postpartum", T.IntegerType()),
        T.StructField("reported_age", T.IntegerType()),
        T.StructField("outcome", T.IntegerType()),
        T.StructField("icu", T.IntegerType()),
        T.StructField("risk_flag", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

CASE_DAILY = T.StructType(
    [
        T.StructField("municipality_code", T.LongType()),
        T.StructField("dt_sint", T.StringType()),
        T.StructField("sem_pri", T.IntegerType()),
        T.StructField("n_cases", T.LongType()),
        T.StructField("n_icu", T.LongType()),
        T.StructField("n_icu_na", T.LongType()),
        T.StructField("n_deaths", T.LongType()),
        T.StructField("n_deaths_na", T.LongType()),
        T.StructField("porc_uti", T.DoubleType()),
        T.StructField("porc_deaths", T.DoubleType()),
    ]
)

DOSE_DAILY = T.StructType(
    [
        T.StructField("municipality_code", T.LongType()),
        T.StructField("scope", T.StringType()),
        T.StructField("vaccine_application_date", T.StringType()),
        T.StructField("dose_vaccine", T.StringType()),
        T.StructField("n_cases", T.LongType()),
    ]
)

RESOURCE = T.StructType(
    [
        T.StructField("mimetype", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

CATALOGUE_PACKAGES = T.StructType(
    [
        T.StructField("package_id", T.LongType()),
        T.StructField("package_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("metadata_modified", T.TimestampType()),
        T.StructField("resources", T.ArrayType(RESOURCE)),
    ]
)

DOSE_DICTIONARY = T.StructType(
    [
        T.StructField("dose_label", T.StringType()),
        T.StructField("dose_class", T.StringType()),
    ]
)

STATE_REGIONS = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

TABLES = {
    "dose_records": DOSE_RECORDS,
    "case_notes": CASE_NOTES,
    "case_daily": CASE_DAILY,
    "dose_daily": DOSE_DAILY,
    "catalogue_packages": CATALOGUE_PACKAGES,
    "dose_dictionary": DOSE_DICTIONARY,
    "state_regions": STATE_REGIONS,
}
