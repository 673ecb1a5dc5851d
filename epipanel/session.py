"""Session helpers: shared work folders and worker shipping of this package.

Jobs that write tables put them under the folder named by the session's
``spark.checkpoint.dir`` (the cluster's shared storage), in a fresh
sub-folder per call, so concurrent runs never collide and nothing lands on a
machine-local temporary path.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_PACKAGE = "epipanel"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session, from ``spark.checkpoint.dir``.

    A local session without one uses its warehouse folder. On a cluster that
    folder may be on each machine's own disk, so the setting is required there.
    The folder is also registered so that ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{_PACKAGE}/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks. The shuffle files behind ``df`` are
    of no more use once it is written, and are removed then.
    """
    return _written(df, new_output_dir(df.sparkSession, job))


@contextmanager
def temporary(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``saved`` while the block runs; the new folder is removed at its end.

    Whatever is made of the table has to be written within the block.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    cleanup = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, cleanup)
    return spark.read.schema(df.schema).parquet(path)


def ship_package() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions of the package used inside pandas UDFs are pickled by value, so
    executors need only pyspark, numpy and pandas.
    """
    from pyspark import cloudpickle

    module = sys.modules[_PACKAGE]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


def local_session(app: str = "epipanel", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
