"""Sparse document-term matrix over a whole table, in shards of compressed rows.

Each task numbers the words of its own documents and builds rows of the matrix
from them. Only the distinct words of such a shard are then exchanged, to give
every word one number in all shards, so that the exchange grows with the
vocabulary of the shards and not with the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.text import released
from epipanel.session import saved

# A shard is closed once its texts reach this many bytes, so it exceeds them by one text at most.
SHARD_BYTES = 8_000_000


def _shard(number: int, rows: list[pa.Array], texts: list[bytes]) -> pa.RecordBatch:
    """One shard: its rows, its words, and the compressed rows over the words' places in the shard."""
    places: dict[bytes, int] = defaultdict(count().__next__)
    starts, columns, counts = [0], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for text in texts:
        found = np.fromiter(map(places.__getitem__, text.split()), np.int32)
        here, times = np.unique(found, return_counts=True)
        columns.append(here)
        counts.append(times)
        starts.append(starts[-1] + len(here))
    one = lambda values, kind: pa.ListArray.from_arrays([0, len(values)], pa.array(values, kind))
    carried = pa.concat_arrays(rows)
    return pa.RecordBatch.from_pydict(
        {
            "shard": pa.array([number], pa.int64()),
            "rows": pa.ListArray.from_arrays([0, len(carried)], carried),
            "words": one(list(places), pa.binary()),
            "starts": one(starts, pa.int32()),
            "places": one(np.concatenate(columns), pa.int32()),
            "counts": one(np.concatenate(counts), pa.int32()),
        }
    )


def term_matrix(docs: DataFrame, carried: str, *, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Count every word of every whole text; returns (dictionary, matrix).

    The dictionary holds ``word`` (UTF-8 bytes) and its ``number``. The matrix
    has one row per shard: ``rows`` is an array of the documents' ``carried``
    column, a struct, and document i has ``counts[starts[i]:starts[i + 1]]``
    occurrences of the words ``columns[starts[i]:starts[i + 1]]``. Words are
    runs of characters other than space and the control characters 9 to 13,
    with case kept. A null text has none. Every row that goes in is in exactly
    one shard, repeated ones too.
    """
    rows = docs.select(carried, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    kind = dict(rows.dtypes)[carried]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, texts, size = [], [], 0
        for batch in batches:
            start = 0
            for at, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= SHARD_BYTES:
                    yield _shard(number, [*held, batch.column(0)[start:at]], texts)
                    number, start, held, texts, size = number + 1, at, [], [], 0
            if start < batch.num_rows:
                held.append(batch.column(0)[start:])
        if texts:
            yield _shard(number, held, texts)

    schema = (
        f"shard bigint, rows array<{kind}>, words array<binary>, starts array<int>, places array<int>, counts array<int>"
    )
    shards = saved(rows.mapInArrow(lambda batches: released(build(batches)), schema), "term_shards")
    words = shards.select("shard", F.posexplode("words").alias("place", "word"))
    # Numbers depend on how rows fall into tasks, so they are written before use.
    dictionary = saved(
        words.select("word").distinct().withColumn("number", F.monotonically_increasing_id()), "dictionary"
    )
    numbers = F.sort_array(F.collect_list(F.struct("place", "number")))
    numbered = words.join(dictionary, "word").groupBy("shard").agg(numbers["number"].alias("numbers"))
    # A shard without words has no numbers and needs none.
    matrix = shards.drop("words").join(numbered, "shard", "left")
    columns = F.transform("places", lambda place: F.get("numbers", place))
    return dictionary, matrix.select("shard", "rows", "starts", columns.alias("columns"), "counts")
