"""Whitening of integer vectors, from variances of dimensions and of their pairwise sums.

The covariance of two dimensions is half of what the variance of their sum
exceeds their own variances by. So only squares of centred values are summed,
as whole numbers, and no rounding enters the covariance before its eigenvalues
are taken. What reaches the driver are one number per dimension and per pair
of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.session import saved

LONGEST = 2**63 - 1
# An eigenvalue below this share of the variance is 0 but for rounding.
LEAST_SHARE = 1e-13


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _whole(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` as 64-bit numbers, or as unbounded ones if results up to ``largest`` could overflow."""
    return values.astype(np.int64 if largest <= LONGEST else object)


def _squares(values: np.ndarray) -> np.ndarray:
    """Sums over the rows of every squared dimension and squared sum of two dimensions."""
    size = values.shape[1]
    largest = int(np.abs(values).max(initial=0))
    values = _whole(values, 4 * largest * largest * max(len(values), 1))
    sums = np.zeros((size, size), dtype=values.dtype)
    for i in range(size):
        pairs = values[:, i:] + values[:, i : i + 1]
        pairs[:, 0] = values[:, i]
        sums[i, i:] = (pairs * pairs).sum(axis=0)
    return sums


def covariance(distinct: DataFrame, count: int, totals: list[int]) -> np.ndarray:
    """Covariance matrix, with divisor ``count``, of the long vectors in column ``x``.

    Values are centred on the whole number nearest below their dimension's
    mean; the rest of the mean, known exactly from ``totals``, is taken off
    the finished sums.
    """
    centre = np.array([total // count for total in totals], dtype=np.int64)
    size = len(centre)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size), dtype=object)
        for batch in batches:
            sums += _squares(_matrix(batch.column(0)) - centre)
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_pydict(
            {
                "i": pa.array(i.astype(np.int32)),
                "j": pa.array(j.astype(np.int32)),
                "total": pa.array([str(v) for v in sums[i, j]]),
            }
        )

    parts = distinct.select("x").mapInArrow(work, "i int, j int, total string")
    rows = parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    squares = {(row["i"], row["j"]): int(row["total"]) for row in rows}
    rest = [total - count * int(c) for total, c in zip(totals, centre)]

    # count^2 times each variance, as whole numbers.
    spread = lambda square, total: count * square - total * total
    own = [spread(squares[i, i], rest[i]) for i in range(size)]
    result = np.empty((size, size))
    for (i, j), square in squares.items():
        twice = 2 * own[i] if i == j else spread(square, rest[i] + rest[j]) - own[i] - own[j]
        result[i, j] = result[j, i] = twice / (2 * count * count)
    return result


def whiten(vectors: DataFrame, components: int, *, id_col: str = "id", vector_col: str = "x") -> DataFrame:
    """Project every vector on the strongest components, each scaled to variance 1.

    ``vector_col`` holds arrays of whole numbers (``array<bigint>``) of one
    length, none of them null. Means, covariances and components come from
    each distinct vector once. Returns (id, component, n, deviation, whitened,
    explained, identity_error) for each row that goes in and each component,
    numbered from 1 by falling variance; at most as many as there are
    dimensions:

    * ``n``: number of distinct vectors.
    * ``deviation``: squared distance to the mean times ``n`` squared, exact;
      null if it exceeds a long.
    * ``whitened``: the value on the component. Null for a component without
      variance, such as all those of equal vectors.
    * ``explained``: the component's share of all variance; null without any.
    * ``identity_error``: largest entry by which the covariance of the
      whitened distinct vectors, measured again on them, differs from the
      identity; null if no component has variance.

    Repeated ids stay rows of their own, and so do null ids. No vectors give
    no rows. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
    distinct = saved(rows.select("x").distinct(), "distinct_vectors")
    sums = (
        distinct.select(F.posexplode("x").alias("at", "value"))
        .groupBy("at")
        .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count("value").alias("n"))
        .collect()
    )
    kind = dict(rows.dtypes)["id"]
    schema = (
        f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
        "identity_error double"
    )
    if not sums:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    sums.sort(key=lambda row: row["at"])
    count = sums[0]["n"]
    totals = [int(row["total"]) for row in sums]

    matrix = covariance(distinct, count, totals)
    values, directions = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:components]
    values, directions = values[order], directions[:, order]
    variance = float(np.trace(matrix))
    flat = values <= LEAST_SHARE * variance
    scaled = directions / np.sqrt(np.where(flat, 1.0, values))
    explained = [float(v / variance) if variance > 0 else None for v in np.maximum(values, 0.0)]
    centre = np.array([total // count for total in totals], dtype=np.int64)
    rest = np.array([(total % count) / count for total in totals])
    shift = [total - count * int(c) for total, c in zip(totals, centre)]

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ scaled

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(order), len(order)))
        for batch in batches:
            white = project(_matrix(batch.column(0)))
            total += white.T @ white
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "total": total.ravel()})

    again = distinct.mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    measured = np.array([row["total"] for row in sorted(again.collect())]).reshape(len(order), -1) / count
    kept = ~flat
    error = float(np.abs(measured - np.eye(len(order)))[np.ix_(kept, kept)].max()) if kept.any() else None

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(order)
        for batch in batches:
            x = _matrix(batch.column(1))
            away = x - centre
            largest = count * (int(np.abs(away).max(initial=0)) + 1)
            away = _whole(away, largest * largest * len(centre)) * count - np.array(shift)
            deviation = [int(d) if d <= LONGEST else None for d in (away * away).sum(axis=1)]
            white = project(x)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), width))),
                    "component": np.tile(np.arange(1, width + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(x) * width, count, dtype=np.int64),
                    "deviation": pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), width))),
                    "whitened": pa.array(white.ravel(), mask=np.tile(flat, len(x))),
                    "explained": pa.array(explained * len(x), pa.float64()),
                    "identity_error": pa.array([error] * (len(x) * width), pa.float64()),
                }
            )

    return rows.mapInArrow(work, schema).withColumnRenamed("id", id_col)
