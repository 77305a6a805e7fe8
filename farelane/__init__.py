"""farelane: batch and streaming analytics over taxi trip records on Apache Spark.

The package is a set of functions from DataFrames to lazy DataFrames, grouped as

* ``functions``  - Column builders: strict text parsing, great-circle distance,
  time parts, exact money sums.
* ``sources``    - table schemas, readers for header CSV, Parquet and raw text
  lines, and writers for per-run result folders.
* ``operators``  - reusable relational pieces: size-checked zone lookups,
  best-row-per-group, latest-version merges, quarantine splits, graph
  iterations and model training.
* ``plans``      - the analytics questions themselves, each a function of the
  input tables, plus file-to-file jobs and their SQL forms.
* ``streaming``  - Structured Streaming versions of the questions over an
  arriving trip feed.
* ``catalog``    - every question as a function of ``(spark, tables_dir)``
  reading ``<tables_dir>/<table>.parquet``.

Library code never creates a session, changes session settings or collects a
table to the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
