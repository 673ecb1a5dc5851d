"""Gap-free daily panels.

A panel has one row per key and calendar day. Calendar rows are generated
per key with ``explode(sequence(...))`` (a generator, not a join), unioned
with the fact rows and summed in the same aggregate that merges the facts,
so a day without facts is present with zeros and no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.dates import calendar_days


def calendar_panel(
    facts: DataFrame,
    keys: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[str],
    start: str,
    end: str,
    date_col: str = "date",
) -> DataFrame:
    """Sum ``measures`` of ``facts`` per key and day on a full calendar.

    ``facts`` holds ``key_cols``, ``date_col`` and ``measures`` (rows outside
    the calendar are ignored); ``keys`` lists the keys that get a calendar,
    one row per key. Missing days and measures are 0.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    in_range = facts.where(F.col(date_col).between(lo, hi)).select(*key_cols, date_col, *measures)
    days = keys.select(*key_cols, F.explode(calendar_days(start, end)).alias(date_col))
    zeros = days.select(*key_cols, date_col, *[F.lit(0).cast("bigint").alias(m) for m in measures])
    merged = in_range.unionByName(zeros)
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    return merged.groupBy(*key_cols, date_col).agg(*sums)
