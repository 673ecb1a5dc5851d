"""Raw documents to packed training sequences, one operator per stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's ``docs``. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.decontamination import benchmark_overlaps
from epipanel.llm.language import UNDETERMINED, identify_language
from epipanel.llm.near_duplicates import near_duplicates
from epipanel.llm.packing import pack_sequences
from epipanel.llm.personal_data import find_personal_data
from epipanel.session import saved
from epipanel.sources.tables import table_path

# A text whose best language is less likely than this is in none of them.
LEAST_CONFIDENCE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or without a clear language."""
    found = identify_language(docs, train=F.lit(True))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CONFIDENCE)
    return docs.join(found.filter(known).select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    kept = near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = benchmark_overlaps(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and the words that reveal it, by placeholders."""
    clean = find_personal_data(docs).select("doc_id", F.col("clean_text").alias("text"))
    others = docs.drop("text", "n_chars")
    return (
        others.join(clean, "doc_id").withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, cut into sequences of 2048."""
    return pack_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
