"""Tables that streaming jobs update in place, written with plain parquet.

Two layouts, chosen by size:

* ``SnapshotTable`` for small results (daily tables of a country): every
  micro-batch writes the whole table as version ``v = batch id`` from the
  last committed version before it. Re-running batch ``v`` rebuilds the
  same version, and readers take the highest version, so a half-finished
  batch is never read as the result.
* ``BucketedTable`` for large keyed tables (one row per case): rows are
  hash-partitioned into buckets by key, and a micro-batch writes a new
  version of only the buckets it touches. Readers take each bucket's newest
  version; older ones stay until the table's owner removes them.

A table format with transactional MERGE (Delta Lake, Iceberg) would replace
both; none is assumed to be installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

VERSION = "version"
BUCKET = "bucket"


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # forces file listing
        return df
    except AnalysisException:
        return None


class SnapshotTable:
    """A small table rewritten whole per micro-batch, one version per batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.versioned = T.StructType([*schema.fields, T.StructField(VERSION, T.LongType())])

    def _all(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.path, self.versioned)

    def version_before(self, batch_id: int) -> DataFrame:
        """The last version written by a batch before ``batch_id`` (empty if none)."""
        df = self._all()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        prior = df.where(F.col(VERSION) < batch_id)
        last = prior.select(F.max(VERSION)).scalar()
        return prior.where(F.col(VERSION) == last).drop(VERSION)

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.select(*self.schema.fieldNames())
            .withColumn(VERSION, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(self.path)
        )

    def current(self) -> DataFrame:
        """The latest version of the table."""
        df = self._all()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        last = df.select(F.max(VERSION)).scalar()
        return df.where(F.col(VERSION) == last).drop(VERSION)


class BucketedTable:
    """A keyed table hash-partitioned into buckets; each batch adds a new version of the buckets it touches.

    A batch never replaces files that it or an earlier batch reads, so one that
    stops half-way loses nothing and can be run again under the same id.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.buckets = buckets
        self.stored = T.StructType(
            [*schema.fields, T.StructField(BUCKET, T.IntegerType()), T.StructField(VERSION, T.LongType())]
        )

    def bucket_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int"))

    def _newest(self, before: int | None = None) -> DataFrame:
        """The newest version of every bucket, written by a batch before ``before`` if given."""
        stored = _read_or_none(self.spark, self.path, self.stored)
        if stored is None:
            return self.spark.createDataFrame([], self.stored)
        if before is not None:
            stored = stored.where(F.col(VERSION) < before)
        newest = stored.groupBy(BUCKET).agg(F.max(VERSION).alias(VERSION))
        # One row per bucket, so never more than ``buckets`` rows.
        return stored.join(F.broadcast(newest), [BUCKET, VERSION], "left_semi")

    def rows_in_buckets_of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows stored before ``batch_id`` in the buckets that ``batch`` (already bucketed) touches."""
        touched = batch.select(BUCKET).distinct()
        return self._newest(batch_id).join(F.broadcast(touched), BUCKET, "left_semi").drop(VERSION)

    def written_by(self, batch_id: int) -> DataFrame:
        """All rows of the buckets that batch ``batch_id`` wrote."""
        stored = _read_or_none(self.spark, self.path, self.stored)
        if stored is None:
            return self.spark.createDataFrame([], self.stored).drop(VERSION)
        return stored.where(F.col(VERSION) == batch_id).drop(VERSION)

    def write_buckets(self, df: DataFrame, batch_id: int) -> None:
        """Write whole buckets as version ``batch_id``, each by one task, so that a bucket is one file."""
        (
            df.repartition(self.buckets, BUCKET)
            .withColumn(VERSION, F.lit(batch_id).cast("long"))
            .select(*self.stored.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET, VERSION)
            .parquet(self.path)
        )

    def current(self) -> DataFrame:
        return self._newest().select(*self.schema.fieldNames())
