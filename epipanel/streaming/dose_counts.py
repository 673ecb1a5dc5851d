"""Per-state daily dose table kept current as register rows arrive.

Structured Streaming drops reloaded copies by ``dose_id`` (the ids seen so
far are kept in the checkpointed state store, so a copy arriving months
later is still dropped), classifies labels against the dictionary (a
static, size-checked broadcast side), and keeps running counts per
(state, day, class). In update mode each micro-batch emits the groups it
changed with their new totals; ``foreachBatch`` upserts them into the last
committed version of the daily table, keyed null-safely.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.codes import with_dose_class
from epipanel.session import shared_root
from epipanel.sources.schemas import DOSE_RECORDS
from epipanel.streaming.tables import SnapshotTable

KEYS = ["state", "applied_on", "dose_class"]

DAILY = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("applied_on", T.DateType()),
        T.StructField("dose_class", T.StringType()),
        T.StructField("n_doses", T.LongType()),
    ]
)


def running_counts(register: DataFrame, dictionary: DataFrame) -> DataFrame:
    doses = with_dose_class(register.select("dose_id", "state", "applied_on", "dose_label"), dictionary)
    return doses.dropDuplicates(["dose_id"]).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_doses"))


def upsert_counts(table: SnapshotTable, changed: DataFrame, batch_id: int) -> None:
    previous = table.version_before(batch_id)
    same_key = reduce(lambda a, b: a & b, [previous[k].eqNullSafe(changed[k]) for k in KEYS])
    kept = previous.join(changed.select(*KEYS), same_key, "left_anti")
    table.write(kept.unionByName(changed.select(*DAILY.fieldNames())), batch_id)


def run_dose_counts_stream(spark: SparkSession, source_dir: str, dictionary: DataFrame, table_dir: str,
                           checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every available register file into the daily table; return its current version."""
    shared_root(spark)
    table = SnapshotTable(spark, table_dir, DAILY)
    register = spark.readStream.schema(DOSE_RECORDS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        running_counts(register, dictionary)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: upsert_counts(table, df, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.current().where(F.col("n_doses") > 0)
