"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside the job modules reads the input tables as
views under their own names. Tests run them in DuckDB and compare the rows
with the Spark job's rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files("epipanel.plans").joinpath(f"{job}.sql").read_text()


def reference_jobs() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("epipanel.plans").iterdir()
        if p.name.endswith(".sql")
    )
