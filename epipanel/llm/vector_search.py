"""Exact top-k search by inner product, accumulated term by term.

A vector's components are terms. Blocks of candidates hold a posting list per
term; each query adds its weighted postings into one score per candidate of
the block, keeps the block's best, and the bests of all blocks are merged.
Blocks travel packed in the narrowest whole numbers that hold them, and each
pair of blocks is scored by itself, so memory doesn't depend on the tables.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epipanel.session import ship_package

# Candidates and queries that meet in one pair of blocks.
BLOCK = 8192
QUERY_BLOCK = 2048
# Those of them that are scored at once, so that their scores stay in the processor's cache.
SLICE = 1024
QUERY_SLICE = 128


def block_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores (queries, candidates); both inputs have a row per vector and a column per term."""
    terms = min(queries.shape[1], candidates.shape[1])
    largest = math.prod(int(max(x.max(initial=0), -int(x.min(initial=0)))) for x in (queries, candidates))
    kind = np.int32 if largest * terms < 2**31 else np.int64
    asked, held = (np.ascontiguousarray(x[:, :terms].T, kind) for x in (queries, candidates))
    scores = np.zeros((len(queries), len(candidates)), kind)
    added = np.empty_like(scores)
    for query_weights, weights in zip(asked, held):
        asking, posted = np.flatnonzero(query_weights), np.flatnonzero(weights)
        # A term that nearly every vector has is cheaper to add without a list.
        if 2 * len(asking) * len(posted) > scores.size:
            scores += np.multiply(query_weights[:, None], weights, out=added)
        else:
            scores[asking[:, None], posted] += query_weights[asking, None] * weights[posted]
    return scores


def best_scores(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Columns (query id, id, score) of the ``k`` best candidates of each query, its own id left out."""
    best = np.empty((3, 0), np.int64)
    least = np.full(len(queries), np.iinfo(np.int64).min)
    for start in range(0, len(ids), SLICE):
        named = ids[start : start + SLICE]
        scores = block_scores(queries, candidates[start : start + SLICE])
        others = named != query_ids[:, None]
        if not start and len(named) > k:
            ranked = np.where(others, scores, np.iinfo(scores.dtype).min)
            least = np.partition(ranked, len(named) - k, axis=1)[:, len(named) - k].astype(np.int64)
        row, at = np.nonzero((scores >= least[:, None]) & others)
        best = np.concatenate([best, np.stack([row, named[at], scores[row, at]])], axis=1)
        best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
        place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        last = best[:, place == k - 1]
        least[last[0]] = last[2]
        best = best[:, place < k]
    best[0] = query_ids[best[0]]
    return best


def _pack(rows: pa.Table) -> pa.Table:
    """One row for a block of vectors: their ids, and their weights with zeros for missing tails."""
    weights = rows["weights"].combine_chunks()
    lengths = np.diff(weights.offsets.to_numpy())
    dense = np.zeros((len(rows), int(lengths.max(initial=0))), np.int64)
    dense[np.arange(dense.shape[1]) < lengths[:, None]] = weights.flatten().to_numpy()
    low, high = int(dense.min(initial=0)), int(dense.max(initial=0))
    kind = next(t for t in ("<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    ids = rows["id"].to_numpy().astype(np.int64)
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": pa.array([ids.tobytes()], pa.binary()),
            "weights": pa.array([dense.astype(kind).tobytes()], pa.binary()),
            "kind": [kind],
        }
    )


def _unpack(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"][0].as_buffer(), np.int64)
    weights = np.frombuffer(block["weights"][0].as_buffer(), block["kind"][0].as_py())
    return ids, weights.reshape(len(ids), -1)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables hold ``id`` and ``weights`` (an array of whole numbers, where
    a missing tail counts as 0). Returns ``query_id``, ``rank`` (from 1),
    ``id`` and ``score``; ties go to the smaller id, a row with the query's
    own id is left out, and a query with fewer candidates gets them all. Rows
    whose id or array is null take no part. A repeated query id is asked once;
    repeated candidates are ranked each by itself. An empty side gives no rows.
    """
    queries = queries.select("id", "weights").dropna().dropDuplicates(["id"])
    candidates = candidates.select("id", "weights").dropna()
    n_blocks = max(1, math.ceil(candidates.count() / BLOCK))
    n_query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    ship_package()

    def blocks(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Pack rows into ``n`` blocks, each repeated for every block of the other side."""
        return (
            df.select(F.pmod(F.xxhash64("id"), F.lit(n)).alias("block"), "id", "weights")
            .groupBy("block")
            .applyInArrow(_pack, "block bigint, ids binary, weights binary, kind string")
            .withColumnRenamed("block", own)
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")))
        )

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if len(asked) and len(held):
            (query_ids, terms), (ids, postings) = _unpack(asked), _unpack(held)
            for start in range(0, len(query_ids), QUERY_SLICE):
                own = slice(start, start + QUERY_SLICE)
                found.append(best_scores(query_ids[own], terms[own], ids, postings, k))
        return pa.table(dict(zip(("query_id", "id", "score"), np.concatenate(found, axis=1))))

    asked = blocks(queries, "q", n_query_blocks, "c", n_blocks).groupBy("q", "c")
    held = blocks(candidates, "c", n_blocks, "q", n_query_blocks).groupBy("q", "c")
    best = asked.cogroup(held).applyInArrow(score, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
