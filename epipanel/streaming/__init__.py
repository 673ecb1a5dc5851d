"""Incremental jobs on Structured Streaming.

Sources are folders of parquet files that arrive over time (one or more
files per micro-batch); state lives in Spark's checkpointed state store, and
results are written from ``foreachBatch`` so that re-running a micro-batch
after a failure rewrites the same output instead of adding to it.
"""
