"""cadence: periodic reporting on Spark.

Derives daily, weekly and monthly reporting windows from an as-of date, runs
windowed reports over Spark tables and JDBC sources, backfills many periods in
one scan, writes each run as partitioned Parquet or CSV, and keeps a run
manifest and a delivery outbox as tables.

Subpackages:

* ``functions`` -- Column expressions: windows, period keys, time zones,
  date overrides and text templates.
* ``sources`` -- table loading, declared schemas and JDBC extraction.
* ``operators`` -- DataFrame-to-DataFrame report, audit and analytic steps.
* ``plans`` -- jobs that read tables from a folder, run the operators and
  write outputs, manifests and outboxes.
* ``streaming`` -- Structured Streaming versions of the payment jobs.
"""

__version__ = "0.1.0"
