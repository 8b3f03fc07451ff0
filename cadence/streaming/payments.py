"""Structured Streaming jobs over processor deliveries.

Deliveries arrive as files of ``premium_payments`` rows in ``received_at``
order, or much later. Every job keeps its progress in a checkpoint folder, so a
stopped query restarts from its last committed batch. No batch loses or repeats
rows, however late they come:

* settled payments and late-row alerts append what the output doesn't hold yet,
  compared by payment and event for the as-of dates of the batch;
* period totals keep the settled rows beside the totals, and compute anew the
  dates of each batch;
* payment status upserts a state table whose merge is idempotent.

A batch that is run again after a stop therefore changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cadence.functions.clock import wall_clock
from cadence.functions.periods import daily_as_of
from cadence.operators import payments as pm
from cadence.operators.reports import EVENT_KEY, deliveries_of_type
from cadence.sources.tables import PREMIUM_PAYMENTS_SCHEMA

STATUS_BUCKETS = 32


def read_deliveries(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of processor deliveries from Parquet files in ``source_dir``,
    read with the declared schema, oldest files first."""
    reader = spark.readStream.schema(PREMIUM_PAYMENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def settled_report_rows(deliveries: DataFrame) -> DataFrame:
    """Daily payment report rows of settled payments, repeated deliveries included,
    tagged with their event and the as-of date whose window holds them."""
    settled = deliveries_of_type(deliveries, "settled")
    paid_at = wall_clock("event_ts")
    return settled.select(daily_as_of(paid_at).alias("as_of_date"), "event_seq", "payment_id",
                          F.col("policyholder_id").alias("customer_id"), paid_at.alias("paid_at"), "amount")


def _stored(spark: SparkSession, table_dir: str, schema: StructType, column: str, values: list) -> DataFrame | None:
    """The partitions of the table at ``table_dir`` for some ``values`` of its partition
    column, or None if it has none of them. Other partitions aren't even listed, so a
    batch takes no longer when the table has a long history."""
    names = ",".join(str(v) for v in values if v is not None)
    try:
        return (spark.read.schema(schema).option("basePath", table_dir)
                .parquet(f"{table_dir.rstrip('/')}/{column}={{{names}}}"))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_new(rows: DataFrame, table_dir: str) -> list:
    """Append each event of ``rows`` that the table doesn't hold yet, once; returns the
    as-of dates of all rows. Only these dates' partitions are read."""
    dates = [r.as_of_date for r in rows.select("as_of_date").distinct().collect()]
    if not dates:
        return dates
    new = rows.dropDuplicates(list(EVENT_KEY))
    stored = _stored(rows.sparkSession, table_dir, rows.schema, "as_of_date", dates)
    if stored is not None:
        new = new.join(stored.select("as_of_date", *EVENT_KEY), ["as_of_date", *EVENT_KEY], "left_anti")
    new.hint("rebalance", "as_of_date").write.mode("append").partitionBy("as_of_date").parquet(table_dir)
    return dates


def _start(deliveries: DataFrame, checkpoint_dir: str, write, trigger_once: bool) -> StreamingQuery:
    """Run ``write(batch)`` for every batch of deliveries."""
    writer = (deliveries.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, _batch_id: write(batch)))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_settled_payments(deliveries: DataFrame, table_dir: str, checkpoint_dir: str,
                           trigger_once: bool = False) -> StreamingQuery:
    """Append newly settled payments to the report table, partitioned by
    as-of date."""
    def write(batch: DataFrame) -> None:
        append_new(settled_report_rows(batch), table_dir)

    return _start(deliveries, checkpoint_dir, write, trigger_once)


def start_late_row_alerts(deliveries: DataFrame, table_dir: str, checkpoint_dir: str,
                          trigger_once: bool = False) -> StreamingQuery:
    """Append an alert for every settled payment received after its daily
    window closed."""
    def write(batch: DataFrame) -> None:
        append_new(pm.late_rows(deliveries_of_type(batch, "settled")), table_dir)

    return _start(deliveries, checkpoint_dir, write, trigger_once)


def start_period_totals(deliveries: DataFrame, table_dir: str, checkpoint_dir: str,
                        trigger_once: bool = False) -> StreamingQuery:
    """Keep a totals table per as-of date current. The settled rows are kept in
    ``<table_dir>_settled``; each batch rewrites the totals of its own dates."""
    settled_dir = f"{table_dir.rstrip('/')}_settled"

    def write(batch: DataFrame) -> None:
        rows = settled_report_rows(batch)
        dates = append_new(rows, settled_dir)
        settled = _stored(batch.sparkSession, settled_dir, rows.schema, "as_of_date", dates) if dates else None
        if settled is None:
            return
        totals = (settled.groupBy("as_of_date")
                  .agg(F.count(F.lit(1)).alias("payments"),
                       F.sum("amount").cast("decimal(22,2)").alias("amount_total"),
                       F.count_distinct("customer_id").alias("payers")))
        (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of_date").parquet(table_dir))

    return _start(deliveries, checkpoint_dir, write, trigger_once)


def status_bucket(buckets: int = STATUS_BUCKETS):
    return F.pmod(F.xxhash64("payment_id"), F.lit(buckets)).cast("int")


def upsert_status(spark: SparkSession, table_dir: str, deliveries: DataFrame,
                  buckets: int = STATUS_BUCKETS) -> None:
    """Merge deliveries into the payment state table at ``table_dir``.

    The table is partitioned by a hash bucket of ``payment_id``; only the
    buckets holding payments of this batch are read and rewritten. The merged
    buckets are checkpointed to the shared checkpoint folder before they
    replace the old ones. The merge is idempotent: the same deliveries applied
    again leave the table unchanged.
    """
    from cadence.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    touched = [r[0] for r in deliveries.select(status_bucket(buckets)).distinct().collect()]
    if not touched:
        return
    merged = pm.status_state(deliveries)
    old = _stored(spark, table_dir, merged.withColumn("bucket", status_bucket(buckets)).schema, "bucket", touched)
    if old is not None:
        merged = pm.merge_states(old.drop("bucket"), merged)
    merged = merged.withColumn("bucket", status_bucket(buckets))
    if old is not None:
        merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table_dir))


def read_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-state view of a stored state table."""
    return pm.status_view(spark.read.parquet(table_dir))


def start_payment_status(deliveries: DataFrame, table_dir: str, checkpoint_dir: str,
                         trigger_once: bool = False) -> StreamingQuery:
    """Upsert every batch of deliveries into the payment state table."""
    def write(batch: DataFrame) -> None:
        upsert_status(batch.sparkSession, table_dir, batch)

    return _start(deliveries, checkpoint_dir, write, trigger_once)
