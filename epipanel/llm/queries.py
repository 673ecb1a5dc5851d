"""Each operator applied to its whole table, with the result as plain digest columns.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds one
``<table>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.decontamination import benchmark_overlaps
from epipanel.llm.filter_audit import audit_filters
from epipanel.llm.language import identify_language
from epipanel.llm.language_model import score_texts
from epipanel.llm.near_duplicates import near_duplicates
from epipanel.llm.packing import pack_sequences
from epipanel.llm.personal_data import find_personal_data
from epipanel.llm.quality_rules import apply_rules
from epipanel.llm.secrets import find_secrets
from epipanel.llm.sharding import balanced_shards
from epipanel.llm.url_filter import filter_urls
from epipanel.llm.vector_search import top_k
from epipanel.llm.whitening import whiten
from epipanel.sources.tables import table_path


URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
REJECTED_HOST_TERMS = ("spam", "pills", "casino", "bets", "ads-")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(parts: int) -> Column:
    """A stable part number of each document, for holding documents out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and confidence of every document; a quarter of them is held out of the fit."""
    docs = _read(spark, data_dir, "documents")
    return identify_language(docs, train=_fold(4) != 2).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return benchmark_overlaps(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by its word pairs."""
    return near_duplicates(_read(spark, data_dir, "documents"), shingle_words=2, percent=80)


def _finite() -> Column:
    """Whether a vector is not null and holds neither null nor non-finite components."""
    return F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products among all vectors for every fiftieth vector."""
    vectors = _read(spark, data_dir, "embeddings")
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.filter(_finite()).select(F.col("vec_id").alias("id"), weights.alias("weights"))
    return top_k(vectors.filter("id % 50 = 0"), vectors, 5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return filter_urls(_read(spark, data_dir, "pages"), URL_RULES, REJECTED_HOST_TERMS)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of the model."""
    scores = score_texts(_read(spark, data_dir, "documents"), train=_fold(7) != 2)
    return scores.select(
        "doc_id",
        (_fold(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return balanced_shards(_read(spark, data_dir, "documents"), 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind, a digest of the spans with these kinds, and all spans as text."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return _span_digest(find_secrets(_read(spark, data_dir, "documents")), ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, numbers and revealing words in every document."""
    found = find_personal_data(_read(spark, data_dir, "documents"))
    return _span_digest(found, ("email", "ip", "card", "phone"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack_sequences(_read(spark, data_dir, "documents"), length=2048, end_id=1).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order of applying them."""
    return audit_filters(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 16 strongest components, each scaled to variance 1."""
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = _read(spark, data_dir, "embeddings").filter(_finite())
    return whiten(vectors.select("vec_id", whole.alias("x")), 16, id_col="vec_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol, line and repetition counts of every document, and whether it passes the rules."""
    short_or_repeated = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return apply_rules(_read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        short_or_repeated.alias("base_failed"),
        (F.col("kept") & ~short_or_repeated).alias("kept"),
        F.array_join("failed", ",").alias("failed_rules"),
    )
