"""Version handling: latest row per key, and one row per duplicated id.

Both are written as aggregates (``max_by`` / ``first``) rather than windows,
so Spark combines rows map-side before the shuffle and never sorts a whole
key group; a key with many versions costs one partial-aggregate row per
input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``order`` columns must be non-null. Columns keep their names and order.
    """
    payload = [c for c in df.columns if c != key]
    picked = F.max_by(F.struct(*payload), F.struct(*order)).alias("_row")
    return df.groupBy(key).agg(picked).select(key, "_row.*").select(*df.columns)


def earliest_versions(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple."""
    payload = [c for c in df.columns if c != key]
    picked = F.min_by(F.struct(*payload), F.struct(*order)).alias("_row")
    return df.groupBy(key).agg(picked).select(key, "_row.*").select(*df.columns)


def one_per_id(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows sharing a key are copies."""
    return df.dropDuplicates([key])
