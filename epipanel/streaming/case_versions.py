"""Keep the current version of every case while case versions arrive.

Each micro-batch is reduced to its latest version per case, merged with the
stored rows of the buckets it touches by keeping the greatest
(``updated_at``, ``extract_year``), and written as a new version of those buckets.
Keeping the greatest version is idempotent and order-free, so re-running a
batch, or receiving batches in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators.versions import latest_versions
from epipanel.sources.schemas import CASE_NOTES
from epipanel.streaming.tables import BucketedTable

ORDER = ["updated_at", "extract_year"]


def merge_case_batch(table: BucketedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of case versions into ``table``; running it again gives the same table."""
    incoming = table.bucket_of(latest_versions(batch.select(*table.schema.fieldNames()), "case_id", ORDER))
    rows = incoming.unionByName(table.rows_in_buckets_of(incoming, batch_id))
    table.write_buckets(latest_versions(rows, "case_id", ORDER), batch_id)


def run_case_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                    buckets: int = 64, files_per_batch: int = 1) -> DataFrame:
    """Process every available case-version file of ``source_dir`` into the table; return it."""
    from epipanel.session import shared_root

    shared_root(spark)
    table = BucketedTable(spark, table_dir, CASE_NOTES, "case_id", buckets)
    stream = spark.readStream.schema(CASE_NOTES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: merge_case_batch(table, df, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.current()
