"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Groups that must stay together are dealt to buckets of bounded size. In each
bucket the two partial partitions with the largest spread are combined again
and again, the heaviest part of one with the lightest of the other. The
partition that remains of each bucket is one item of the next level, until a
single one is left.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epipanel.session import saved

# Partial partitions that one task combines.
FAN = 4000
# Rows of a shard that one task numbers.
NUMBERED = 100_000


def difference(parts: np.ndarray) -> np.ndarray:
    """Combine partial partitions (n, shards) into one; returns the shard of every part."""
    n, shards = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")
    sums = list(np.take_along_axis(parts, order, axis=1))
    heap = [(int(s[-1] - s[0]), k) for k, s in enumerate(sums)]
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        by_weight = np.argsort(-total, kind="stable")
        sums[a] = sums[b] = None
        merged.append((a, b, by_weight))
        sums.append(total[by_weight])
        heapq.heappush(heap, (int(sums[-1][-1] - sums[-1][0]), len(sums) - 1))
    places = np.empty((len(sums), shards), np.int64)
    places[-1] = np.arange(shards)
    for k in range(len(merged) - 1, -1, -1):
        a, b, by_weight = merged[k]
        places[a, by_weight] = places[n + k]
        places[b, shards - 1 - by_weight] = places[n + k]
    found = np.empty((n, shards), np.int64)
    np.put_along_axis(found, order, places[:n], axis=1)
    return found


def _combined(items: DataFrame, shards: int) -> DataFrame:
    """Per bucket, the shard ``to`` that each part (item, part, bytes) goes to."""

    def combine(table: pa.Table) -> pa.Table:
        names, at = np.unique(table["item"].to_numpy(zero_copy_only=False), return_inverse=True)
        part = table["part"].to_numpy()
        parts = np.zeros((len(names), shards), np.int64)
        parts[at, part] = table["bytes"].to_numpy()
        return table.append_column("to", pa.array(difference(parts)[at, part].astype(np.int32)))

    return items.groupBy("bucket").applyInArrow(
        combine, "item string, part int, bytes bigint, bucket string, to int"
    )


def _group_shards(groups: DataFrame, shards: int) -> DataFrame:
    """The shard of every group (item, bytes)."""
    n = groups.count()
    items, levels = groups.select("item", F.lit(0).alias("part"), "bytes"), []
    while True:
        buckets = max(1, math.ceil(n / FAN))
        bucket = F.pmod(F.xxhash64("item"), F.lit(buckets)).cast("string")
        levels.append(saved(_combined(items.withColumn("bucket", bucket), shards), "sharding"))
        if buckets == 1:
            break
        items = (
            levels[-1].groupBy(F.col("bucket").alias("item"), F.col("to").alias("part")).agg(F.sum("bytes").alias("bytes"))
        )
        n = buckets
    found = levels[0].select("item", "bucket", "to")
    for level in levels[1:]:
        above = level.select(
            F.col("item").alias("bucket"), F.col("part").alias("to"), F.col("bucket").alias("up"), F.col("to").alias("at")
        )
        found = found.join(above, ["bucket", "to"]).select("item", F.col("up").alias("bucket"), F.col("at").alias("to"))
    return found.select("item", F.col("to").alias("shard"))


def balanced_shards(
    docs: DataFrame, shards: int = 40, *, row_bytes: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal all documents to ``shards`` shards of nearly equal bytes.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text
    plus ``row_bytes``), ``text_crc32``, ``shard`` and ``slot`` (its number in
    the shard, gapless from 0, in an order fixed by the ids). Equal texts
    share a shard, so copies compress and load together; a null text counts
    as empty. Shards beyond the number of groups stay empty. Other columns
    are ignored, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + row_bytes).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("item"),
        ),
        "sharding",
    )
    groups = saved(rows.groupBy("item").agg(F.sum("size").alias("bytes")), "sharding")
    placed = rows.join(saved(_group_shards(groups, shards), "sharding"), "item")

    ranges = max(1, math.ceil(rows.count() / (shards * NUMBERED)))
    placed = placed.withColumn("range", F.pmod(F.xxhash64("id"), F.lit(ranges)))
    placed = saved(placed, "sharding")
    counts = placed.groupBy("shard", "range").count()
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    number = F.row_number().over(Window.partitionBy("shard", "range").orderBy("id", "text_crc32"))
    return (
        placed.withColumn("number", number)
        .join(bases, ["shard", "range"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("base") + F.col("number") - 1).alias("slot"))
    )
