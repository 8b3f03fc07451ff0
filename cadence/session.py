"""Session settings and shared storage locations.

Jobs read their storage locations from the session so that the same code runs
on a laptop and on a cluster:

* ``spark.checkpoint.dir`` -- the shared folder for checkpoints and for
  intermediate tables that cut long lineages. It is only set by
  :func:`ensure_checkpoint_dir` when the session has none.
* ``spark.cadence.outputRoot`` -- where report runs, manifests and outboxes are
  written when a job is not given an explicit root. Defaults to a folder under
  ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.cadence.outputRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins from measured
# sizes (a broadcast only happens below the measured threshold) and splits
# skewed shuffle partitions; the UTC session zone keeps timestamp casts exact.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "cadence", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder reports are written under: the argument, the session
    setting, or ``<warehouse>/cadence_reports``."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{warehouse_dir(spark)}/cadence_reports"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The cluster names it in ``spark.checkpoint.dir``. Only when the session has
    none is a folder under the warehouse used, as in local runs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        configured = f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
