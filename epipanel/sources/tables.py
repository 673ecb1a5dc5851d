"""Readers for the input tables (parquet) with their declared schemas.

``data_dir`` is the folder holding one ``<name>.parquet`` per table. Readers
select only the requested columns so that Catalyst prunes the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.sources.schemas import TABLES

# Tables whose size is fixed by their domain (a label dictionary, the list of
# states); broadcasting them is safe once their row count is checked.
SMALL_TABLE_ROWS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def small_side(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast after checking its size.

    A table holding more than ``limit`` rows is returned unmarked, so the
    planner keeps a shuffle join for it. The check costs one scan of a small
    table.
    """
    n = df.count()
    if n > limit:
        return df
    return F.broadcast(df)
