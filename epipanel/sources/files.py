"""File sinks and sources: header CSV with ``NA`` for nulls, and parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_TEXT = "NA"


def write_csv(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV with a header row and ``NA`` for nulls, a folder for each value of ``by``.

    Leading and trailing blanks are kept, since codes are compared as typed.
    """
    (
        df.write.mode("overwrite")
        .partitionBy(*by)
        .option("header", True)
        .option("nullValue", NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ","
) -> DataFrame:
    """Read header CSV with a declared schema; the text ``NA`` is null."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _delimited(sep: str) -> dict[str, object]:
    """Options under which every text but the empty one survives being written and read.

    Values are quoted, with inner quotes doubled, so they may hold separators,
    backslashes and line breaks. Times keep microseconds and their offset.
    """
    return {
        "header": True,
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "charToEscapeQuoteEscaping": "\0",
        "nullValue": "",
        "emptyValue": "",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }


def write_delimited(df: DataFrame, path: str, sep: str = ";", by: Sequence[str] = ()) -> None:
    """Write ``df`` as delimited text with a header row, a null being an empty field.

    With ``by``, each value of those columns gets a folder of its own, and the
    columns are not repeated in its files.
    """
    df.write.partitionBy(*by).options(quoteAll=True, **_delimited(sep)).csv(path)


def read_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read delimited text with a header row and a declared schema; an empty field is null.

    As values may hold line breaks, a file is read by one task: large
    extracts should come as many files.
    """
    options = {**_delimited(sep), "multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
    return spark.read.schema(schema).options(**options).csv(paths)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
