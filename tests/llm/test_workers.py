"""Workers that cannot import the package still run every kind of task."""

import os
import subprocess
import sys
from pathlib import Path

import epipanel

JOBS = """
import os, sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from epipanel.llm import queries
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
for job in (queries.document_languages, queries.duplicate_groups, queries.document_shards, queries.packed_documents):
    assert job(spark, sys.argv[2]).count() > 0
print("done")
"""


def test_jobs_run_where_workers_lack_the_package(sf001, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    root = str(Path(epipanel.__file__).parents[1])
    run = subprocess.run([sys.executable, "-c", JOBS, root, sf001], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert run.stdout.endswith("done\n"), run.stderr[-3000:]
