"""Outcome counts of a case cohort: cases, ICU stays, deaths and known rates.

All five counts come from one aggregate with conditional counts, so a cohort
is scanned and shuffled once per grouping, whatever the number of measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.codes import is_death, is_unknown, known_rate

MEASURES = ("n_cases", "n_icu", "n_icu_na", "n_deaths", "n_deaths_na")
RATES = ("porc_uti", "porc_deaths")


def outcome_count_columns():
    return [
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(F.col("icu") == 1).alias("n_icu"),
        F.count_if(is_unknown("icu")).alias("n_icu_na"),
        F.count_if(is_death("outcome")).alias("n_deaths"),
        F.count_if(is_unknown("outcome")).alias("n_deaths_na"),
    ]


def with_rates(df: DataFrame) -> DataFrame:
    """Add the ICU and death percentages among cases of known status."""
    return df.withColumns(
        {
            "porc_uti": known_rate("n_icu", "n_cases", "n_icu_na"),
            "porc_deaths": known_rate("n_deaths", "n_cases", "n_deaths_na"),
        }
    )


def outcome_counts(cohort: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Daily (or any keyed) outcome table; null keys form their own groups."""
    counts = cohort.groupBy(*keys).agg(*outcome_count_columns())
    return with_rates(counts).select(*keys, *MEASURES, *RATES)
