"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.session import saved

# A node's links are spread over this many join keys, so a node that a third
# of all links touch does not land in one task.
SALTS = 16


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add ``low``, the smallest of ``u`` and every ``v`` that it is paired with."""
    lows = (
        pairs.groupBy("u")
        .agg(F.min("v").alias("low"))
        .select("u", F.least("u", "low").alias("low"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    return pairs.withColumn("salt", F.pmod(F.hash("v"), F.lit(SALTS))).join(lows, ["u", "salt"])


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (a, b: bigint).

    ``root`` is the smallest node of the component. Alternates between
    hanging each node's larger neighbours and its smaller neighbours on the
    smallest one, until every component is a star; the number of rounds grows
    with the logarithm of the longest path. Null ends and self-links are
    ignored; a table without links gives no rows.
    """
    edges = saved(
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "components",
    )
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        state = mark
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            _with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        ).distinct()
        small = _with_smallest(large)
        edges = saved(
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
            .filter("u <> v")
            .distinct(),
            "components",
        )
