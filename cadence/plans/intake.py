"""Intake jobs: run requests into runs, processor deliveries into events.

Both write their valid rows and a quarantine table under the output root and
overwrite their previous output, so rerunning on the same input gives the
same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import intake
from cadence.session import output_root as resolve_root
from cadence.sources.tables import read_table

EVENT_COLUMNS = ("payment_id", "event_seq", "policy_id", "policyholder_id", "event_type", "amount",
                 "currency", "method", "event_ts", "received_at", "event_date")


def run_request_intake(spark: SparkSession, tables_root: str, output_root: str | None = None) -> DataFrame:
    """Turn run requests into valid runs; write ``intake/runs`` and
    ``intake/request_quarantine``. Returns the runs as written."""
    root = resolve_root(spark, output_root)
    runs, quarantine = intake.run_request_intake(read_table(spark, tables_root, "run_requests"))
    runs.write.mode("overwrite").parquet(f"{root}/intake/runs")
    quarantine.write.mode("overwrite").parquet(f"{root}/intake/request_quarantine")
    return spark.read.parquet(f"{root}/intake/runs")


def payment_events_ingest(spark: SparkSession, tables_root: str, output_root: str | None = None) -> DataFrame:
    """Load processor deliveries with the declared schema into a clean event
    table partitioned by Central event date, and their rejects into a
    quarantine. Returns the event table as written."""
    root = resolve_root(spark, output_root)
    deliveries = read_table(spark, tables_root, "premium_payments", declared=True)
    events, quarantine = intake.clean_payment_events(deliveries)
    (events.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("event_date").parquet(f"{root}/ingest/payment_events"))
    quarantine.write.mode("overwrite").parquet(f"{root}/ingest/payment_quarantine")
    return spark.read.parquet(f"{root}/ingest/payment_events").select(*EVENT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their
# names); the tests compare it with the jobs above.
# ---------------------------------------------------------------------------

RUN_REQUEST_INTAKE_SQL = r"""
WITH r AS (SELECT request_id, lower(trim(report_type)) AS report_type, lower(trim(schedule_type)) AS schedule_type,
                  timezone('America/Chicago', requested_at) AS wall, odate, trim(odate) AS t FROM run_requests),
p AS (SELECT *, CASE WHEN regexp_full_match(t, '\d+-\d+-\d+')
                      AND TRY_CAST(split_part(t, '-', 1) AS BIGINT) BETWEEN 1 AND 9999
                     THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(split_part(t, '-', 1) AS BIGINT),
                                          TRY_CAST(split_part(t, '-', 2) AS BIGINT),
                                          TRY_CAST(split_part(t, '-', 3) AS BIGINT)) AS DATE) END AS od
      FROM r),
v AS (SELECT request_id, report_type, schedule_type,
             CASE WHEN odate IS NULL THEN CAST(wall AS DATE) ELSE od END AS as_of_date
      FROM p
      WHERE report_type IN ('payment', 'cust_loss') AND schedule_type IN ('daily', 'weekly', 'monthly')
        AND (odate IS NULL OR od IS NOT NULL))
SELECT report_type, schedule_type, as_of_date, min(request_id) AS request_id, count(*) AS requests
FROM v GROUP BY 1, 2, 3
"""

PAYMENT_EVENTS_INGEST_SQL = """
SELECT DISTINCT payment_id, event_seq, policy_id, policyholder_id, lower(trim(event_type)) AS event_type,
       amount, upper(trim(currency)) AS currency, method, event_ts, received_at,
       CAST(timezone('America/Chicago', event_ts) AS DATE) AS event_date
FROM premium_payments
WHERE amount IS NOT NULL AND upper(trim(currency)) = 'USD' AND received_at >= event_ts
  AND lower(trim(event_type)) IN ('authorized', 'settled', 'failed', 'refunded', 'chargeback')
"""
