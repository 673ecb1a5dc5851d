"""Documents that hold passages of a benchmark, found with spaced-seed hashes.

A mask such as ``1101011`` hashes the words under its ones and ignores the
rest, so a changed word does not hide a passage. Seeds of the benchmark are
joined with seeds at every word position of the documents, and each hit is
confirmed by comparing the words around it one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.text import words_column

# Whichever 3 of 13 words are changed, one of these still fits between the changes.
MASKS = ("11111", "1101101", "110010011", "11100101")
# Words of a passage that are compared, and the share of them that must agree.
PASSAGE_WORDS = 13
AGREEMENT = 0.75
# Benchmark texts are cut into pieces of this many words, and at most so many
# words of them are broadcast at a time; a larger benchmark takes more scans.
PIECE_WORDS = 256
BROADCAST_WORDS = 200_000


def _seeds(hashes: Column, at: Column) -> Column:
    """One seed per mask for the words from position ``at``; null where the mask runs over the end."""
    return F.array(
        *(
            F.when(
                at + len(mask) <= F.size(hashes),
                F.xxhash64(F.lit(k), *(F.get(hashes, at + j) for j, bit in enumerate(mask) if bit == "1")),
            )
            for k, mask in enumerate(MASKS)
        )
    )


def _positions(df: DataFrame) -> DataFrame:
    """One row per mask and word position, with the seed there."""
    span = min(map(len, MASKS))
    return (
        df.withColumn(
            "at",
            F.explode(F.when(F.size("hashes") >= span, F.sequence(F.lit(0), F.size("hashes") - span))),
        )
        .withColumn("seed", F.explode(_seeds(F.col("hashes"), F.col("at"))))
        .filter("seed IS NOT NULL")
    )


def _hashed(text: Column) -> Column:
    return F.transform(words_column(text), lambda word: F.xxhash64(word))


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return (id, item, matched_words, compared_words) for each document that holds a passage.

    A passage counts when at least three quarters of ``PASSAGE_WORDS``
    consecutive words of an item (of the whole item, if it is shorter) stand
    in the document at the same distances. ``matched_words`` is the best such
    count. Benchmark texts of fewer words than the shortest mask match
    nothing; null and empty texts on either side give no rows, equal rows
    give one. Other columns are ignored.
    """
    pieces = (
        benchmark.select(F.col(item_col).alias("item"), _hashed(F.col(item_text_col)).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.lit(PIECE_WORDS))))
        .select(
            "item",
            "start",
            F.least(F.size("words"), F.lit(PASSAGE_WORDS)).alias("compared"),
            F.slice("words", F.col("start") + 1, PIECE_WORDS + PASSAGE_WORDS - 1).alias("hashes"),
        )
    )
    n_words = pieces.agg(F.sum(F.size("hashes"))).first()[0] or 0
    blocks = max(1, math.ceil(n_words / BROADCAST_WORDS))

    before = F.least("at", F.lit(PASSAGE_WORDS - 1))
    seeds = _positions(pieces).select(
        "item",
        "compared",
        "seed",
        before.alias("before"),
        F.slice("hashes", F.col("at") - before + 1, before + PASSAGE_WORDS).alias("near"),
        F.pmod(F.xxhash64("item", "start"), F.lit(blocks)).alias("block"),
    )
    places = _positions(docs.select(F.col(id_col).alias("id"), _hashed(F.col(text_col)).alias("hashes")))

    skipped = F.greatest(F.col("before") - F.col("at"), F.lit(0))
    here = F.slice("hashes", F.col("at") - F.col("before") + skipped + 1, F.size("near") - skipped)
    agrees = F.zip_with(
        "near", "here", lambda x, y: F.coalesce((x == y).cast("int"), F.lit(0))
    )
    best = F.array_max(
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("agrees") - PASSAGE_WORDS, F.lit(0))),
            lambda s: F.aggregate(F.slice("agrees", s + 1, PASSAGE_WORDS), F.lit(0), lambda n, x: n + x),
        )
    )
    found = None
    for block in range(blocks):
        hits = (
            places.join(F.broadcast(seeds.filter(F.col("block") == block)), "seed")
            .select(
                "id",
                "item",
                "compared",
                F.slice("near", skipped + 1, F.size("near")).alias("near"),
                here.alias("here"),
            )
            # Only these short windows leave the scan, never a document's whole array.
            .repartition("id", "item")
            .select("id", "item", "compared", agrees.alias("agrees"))
            .select("id", "item", "compared", best.alias("matched"))
        )
        found = hits if found is None else found.unionByName(hits)
    return (
        found.groupBy("id", "item", "compared")
        .agg(F.max("matched").alias("matched_words"))
        .filter(F.col("matched_words") >= F.ceil(F.col("compared") * AGREEMENT))
        .select(
            F.col("id").alias(id_col),
            F.col("item").alias(item_col),
            "matched_words",
            F.col("compared").alias("compared_words"),
        )
    )
