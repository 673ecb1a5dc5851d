"""Words of a text, in Python and as a column, and work on Arrow batches.

A word is a maximal run of characters other than space and the control
characters 9 to 13; only the letters A to Z are lower-cased.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for a null text."""
    return text.lower().split() if text else []


def words_column(text: Column) -> Column:
    """The same words as an array column; empty for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, "[ \\t-\\r]+"), "")


def word_hashes(items: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], dict[str, object]], schema: str, rows: int | None = None
) -> DataFrame:
    """Apply ``work`` to each Arrow batch, or to ``rows`` of its rows at a time; it returns the result's columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows or max(batch.num_rows, 1)):
                yield pa.RecordBatch.from_pydict(work(batch.slice(start, rows)))

    return df.mapInArrow(lambda batches: released(run(batches)), schema)


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass batches on, then return the memory that they took to the system.

    Python workers outlive their tasks. What the allocators keep for later
    would add up over the workers of an executor.
    """
    yield from batches
    _release()


def map_groups(df: DataFrame, key: str, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to the table of each ``key``; what it took is returned to the system before the next one."""

    def run(table: pa.Table) -> pa.Table:
        result = work(table)
        _release()
        return result

    return df.groupBy(key).applyInArrow(run, schema)


def _release() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
