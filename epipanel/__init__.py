"""epipanel: daily epidemiological panels and vector autoregressions on Spark.

The package turns record-level case notifications and vaccine dose registers
into cohorts, daily counts and rates, aligns them on a gap-free calendar per
area, diagnoses and transforms the series, and fits order-p vector
autoregressions per area with residual checks, causality tests and
bootstrapped impulse responses. Every job takes and returns DataFrames and
handles any number of keyed series in one Spark job.

Subpackages:

* ``sources``   -- declared schemas, table readers, CSV/parquet sinks.
* ``functions`` -- column expressions: date parsing, ages, epidemiological
  weeks, dose classes, rates, and small numeric helpers used per key.
* ``operators`` -- reusable DataFrame operators: latest versions, outcome
  counts, calendars, series transforms, diagnostics, VAR and impulses.
* ``plans``     -- the end-to-end jobs, one function per job taking
  ``(spark, data_dir)``.
* ``streaming`` -- incremental versions of the case and dose jobs.
"""

__version__ = "0.1.0"
