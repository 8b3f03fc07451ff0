"""Keeping stored runs up to date: runs that people ask for, runs that new payments change,
and runs whose stored counts no longer hold.

Each job works from a table of runs ``(report_type, schedule_type, as_of_date)`` and scans
each report's tables once, however many runs there are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.clock import wall_clock
from cadence.functions.periods import DAILY, daily_as_of, flatten_window, prior_week_window, schedule_window
from cadence.operators import reports as rp
from cadence.plans import intake, jobs, outputs
from cadence.session import output_root as resolve_root
from cadence.sources.tables import read_table

RUN = list(outputs.RUN_COLUMNS)


def report_facts(spark: SparkSession, tables_root: str, report_type: str, runs: DataFrame) -> DataFrame:
    """All rows of a report in the time that the windows of ``runs`` cover, not yet tagged
    with runs."""
    if report_type == rp.PAYMENT:
        first, last, schedules = rp.runs_range(runs)
        payments = read_table(spark, tables_root, "premium_payments")
        if schedules:
            payments = rp.payments_of_runs(payments, first, last, schedules)
        return rp.payment_rows(rp.settled_payments(payments))
    return rp.loss_rows(*(read_table(spark, tables_root, t) for t in ("claims", "policies", "policyholders")))


def requested_report_runs(spark: SparkSession, tables_root: str, *, brand: str = jobs.DEFAULT_BRAND,
                          output_root: str | None = None, now: _dt.datetime | None = None) -> DataFrame:
    """Carry out every run that valid requests ask for, once each.

    Bad requests go to the intake's quarantine. Every run is stored, with a manifest and an
    outbox row, those without rows or without a route included. Returns one row per run with
    its first request, window, number of records and whether a route exists.
    """
    root = resolve_root(spark, output_root)
    requested = intake.run_request_intake(spark, tables_root, root)
    routes = read_table(spark, tables_root, "report_routes")
    _, run_ts = jobs.run_clock(None, now)
    manifests = []
    for report_type in rp.REPORT_TYPES:
        runs = requested.where(F.col("report_type") == report_type).select("schedule_type", "as_of_date")
        windows = runs.select("*", *flatten_window(schedule_window(F.col("schedule_type"), F.col("as_of_date"))))
        facts = report_facts(spark, tables_root, report_type, runs)
        rows = rp.backfill_runs(facts, rp.REPORT_TIME_COLUMN[report_type], runs)
        manifests.append(jobs.store_runs(spark, rows, report_type, windows, root, brand, run_ts, routes=routes))
    routed = routes.select("report_type", "schedule_type", F.lit(True).alias("routed"))
    return (manifests[0].unionByName(manifests[1]).join(requested.select(*RUN, "request_id"), RUN)
            .join(routed, ["report_type", "schedule_type"], "left")
            .select(*RUN, "request_id", "start_time", "end_exclusive", "records",
                    F.coalesce("routed", F.lit(False)).alias("routed")))


#: One row for each load of payments, written when it starts and again when its reports are stored.
LOADS_SCHEMA = T.StructType([T.StructField("finished", T.BooleanType())])


def load_payment_batch(spark: SparkSession, batch: DataFrame, *, brand: str = jobs.DEFAULT_BRAND,
                       output_root: str | None = None, now: _dt.datetime | None = None) -> DataFrame:
    """Add a batch of payment deliveries to the loaded ones, and store anew the daily
    payment reports that it changes.

    The loaded deliveries are a table partitioned by US/Central event date and load. Events
    that are there already are left out, so loading a batch again changes nothing. A load
    that stopped halfway is finished by the next one: its events count as new until their
    reports are stored.

    Returns ``as_of_date``, ``records_before`` (0 if the run is new) and ``records_after``
    for each run that was stored anew.
    """
    root = resolve_root(spark, output_root)
    path, loads = f"{root}/payments/events", f"{root}/payments/loads"
    load = outputs.new_attempt()
    dated = batch.dropDuplicates(list(rp.EVENT_KEY)).withColumn("event_date", F.to_date(wall_clock("event_ts")))
    stored_schema = T.StructType([*batch.schema.fields, T.StructField("event_date", T.DateType()),
                                  T.StructField("load", T.StringType())])

    def loaded() -> DataFrame:
        return outputs.read_if_there(spark, path, stored_schema)

    def mark(name: str, finished: bool) -> None:
        outputs.append_rows(spark.createDataFrame([(finished,)], LOADS_SCHEMA), loads, LOADS_SCHEMA, name)

    # Copies of an event have the same date. One row per date of the batch prunes the others' partitions.
    dates = [r.event_date for r in dated.select("event_date").distinct().collect()]
    known = loaded().where(F.col("event_date").isin(dates)).select("event_date", *rp.EVENT_KEY)
    new = dated.join(known, ["event_date", *rp.EVENT_KEY], "left_anti")
    mark(load, finished=False)
    outputs.write_partitions(new.select(*batch.columns, "event_date", F.lit(load).alias("load")).hint("rebalance", "event_date"),
                             path, ["event_date", "load"])

    open_loads = [r.attempt for r in outputs.all_rows(spark, loads, LOADS_SCHEMA).where("not finished").collect()]
    settled = rp.deliveries_of_type(loaded().where(F.col("load").isin(open_loads)), "settled")
    changed = [r.as_of_date for r in
               settled.select(daily_as_of(wall_clock("event_ts")).alias("as_of_date")).distinct().collect()]
    before = (jobs.read_manifest(spark, root)
              .where((F.col("report_type") == rp.PAYMENT) & (F.col("schedule_type") == DAILY)
                     & F.col("as_of_date").isin(changed))
              .select("as_of_date", F.col("records").alias("records_before")))
    # The manifest is appended to below; these rows are those of now.
    before = spark.createDataFrame(before.collect(), before.schema)
    after = spark.createDataFrame([], jobs.MANIFEST_SCHEMA)
    if changed:
        held = sorted({d - _dt.timedelta(days=k) for d in changed for k in (0, 1)})
        rows = rp.payment_backfill(loaded().where(F.col("event_date").isin(held)), min(changed), max(changed))
        rows = rows.where(F.col("as_of_date").isin(changed))
        runs = spark.createDataFrame([(DAILY, d) for d in changed], "schedule_type string, as_of_date date")
        runs = runs.select("*", *flatten_window(schedule_window(F.col("schedule_type"), F.col("as_of_date"))))
        _, run_ts = jobs.run_clock(None, now)
        after = jobs.store_runs(spark, rows.select(F.lit(DAILY).alias("schedule_type"), *rows.columns), rp.PAYMENT,
                                runs, root, brand, run_ts)
    for done in open_loads:
        mark(done, finished=True)
    return (after.join(before, "as_of_date", "left")
            .select("as_of_date", F.coalesce("records_before", F.lit(0)).cast("long").alias("records_before"),
                    F.col("records").alias("records_after")))


def run_history_audit(spark: SparkSession, tables_root: str) -> DataFrame:
    """Stored runs whose number of records differs from a fresh count of their window.

    ``run_outputs`` lists the files of each attempt at a run; the highest attempt is in
    place. Runs of unknown reports or schedules are left out.
    """
    files = read_table(spark, tables_root, "run_outputs")
    files = files.where(F.col("report_type").isin(*rp.REPORT_TYPES) & F.col("schedule_type").isin(*rp.SCHEDULES))
    in_place = (files.groupBy(*RUN, "attempt").agg(F.sum("records").alias("stored_records"))
                .groupBy(*RUN).agg(F.max(F.struct("attempt", "stored_records")).alias("last")).select(*RUN, "last.*"))
    fresh = []
    for report_type in rp.REPORT_TYPES:
        runs = in_place.where(F.col("report_type") == report_type)
        facts = report_facts(spark, tables_root, report_type, runs)
        counts = rp.counts_by_run(facts, rp.REPORT_TIME_COLUMN[report_type], runs)
        fresh.append(counts.select(F.lit(report_type).alias("report_type"), "schedule_type", "as_of_date",
                                   F.col("records").alias("fresh_records")))
    return (in_place.join(fresh[0].unionByName(fresh[1]), RUN, "left")
            .select(*RUN, "attempt", "stored_records", F.coalesce("fresh_records", F.lit(0)).alias("fresh_records"))
            .where("stored_records != fresh_records"))


PRIOR_WEEK = "prior_week"
PRIOR_WEEK_COLUMNS = ("report_type", "item_id", "customer_id", "customer_name", "occurred_at", "amount")


def prior_week_report(spark: SparkSession, tables_root: str, as_of="2022-05-14", *, brand: str = jobs.DEFAULT_BRAND,
                      output_root: str | None = None, now: _dt.datetime | None = None) -> DataFrame:
    """Payments and customer losses of the last full Thursday-to-Wednesday week before or on
    ``as_of``, stored as one run of each report under the schedule ``prior_week``."""
    as_of_date, run_ts = jobs.run_clock(as_of, now)
    root = resolve_root(spark, output_root)
    window = prior_week_window(F.lit(as_of_date))
    runs = spark.range(1).select(F.lit(PRIOR_WEEK).alias("schedule_type"), F.lit(as_of_date).alias("as_of_date"),
                                 *flatten_window(window))
    payments = rp.payment_report(read_table(spark, tables_root, "premium_payments"), window)
    losses = rp.cust_loss_report(*(read_table(spark, tables_root, t) for t in ("claims", "policies", "policyholders")),
                                 window)
    found = []
    for report_type, rows in ((rp.PAYMENT, payments), (rp.CUST_LOSS, losses)):
        jobs.store_runs(spark, rows.withColumns({"schedule_type": F.lit(PRIOR_WEEK), "as_of_date": F.lit(as_of_date)}),
                        report_type, runs, root, brand, run_ts)
        stored = outputs.read_runs(spark, jobs.runs_dir(root), report_type, jobs.REPORT_SCHEMAS[report_type])
        found.append(stored.where((F.col("schedule_type") == PRIOR_WEEK) & (F.col("as_of_date") == F.lit(as_of_date))))
    payments = found[0].select(F.lit(rp.PAYMENT), "payment_id", "customer_id", F.lit(None).cast("string"), "paid_at", "amount")
    losses = found[1].select(F.lit(rp.CUST_LOSS), "claim_id", "customer_id", "customer_name", "loss_at", "loss_amount")
    return payments.union(losses).toDF(*PRIOR_WEEK_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their
# names); the tests compare it with the jobs above.
# ---------------------------------------------------------------------------

_FACTS = f"""WITH {jobs._SETTLED_ROWS}, {jobs._LOSS_ROWS},
facts AS (SELECT 'payment' AS report_type, paid_at AS t FROM settled
          UNION ALL SELECT 'cust_loss', loss_at FROM losses)"""


def _windows(runs: str) -> str:
    """The windows of the runs in a table with their as-of date as ``d``."""
    return f"""(SELECT *,
       CASE schedule_type WHEN 'daily' THEN {jobs._DAILY_START} WHEN 'weekly' THEN {jobs._WEEKLY_START}
                          ELSE {jobs._MONTHLY_START} END AS s,
       CASE schedule_type WHEN 'daily' THEN {jobs._DAILY_END} WHEN 'weekly' THEN {jobs._WEEKLY_END}
                          ELSE {jobs._MONTHLY_END} END AS e
  FROM {runs})"""


REQUESTED_REPORT_RUNS_SQL = f"""
{_FACTS},
requested AS (SELECT *, as_of_date AS d FROM ({intake.RUN_REQUEST_INTAKE_SQL})),
w AS {_windows("requested")}
SELECT w.report_type, w.schedule_type, w.d AS as_of_date, any_value(w.request_id) AS request_id, any_value(w.s) AS start_time,
       any_value(w.e) AS end_exclusive, count(f.t) AS records,
       EXISTS (SELECT 1 FROM report_routes r WHERE r.report_type = w.report_type AND r.schedule_type = w.schedule_type) AS routed
FROM w LEFT JOIN facts f ON f.report_type = w.report_type AND f.t >= w.s AND f.t < w.e
GROUP BY w.report_type, w.schedule_type, w.d
"""

RUN_HISTORY_AUDIT_SQL = f"""
{_FACTS},
attempts AS (SELECT report_type, schedule_type, as_of_date AS d, attempt, sum(records) AS stored
             FROM run_outputs WHERE report_type IN ('payment', 'cust_loss') AND schedule_type IN ('daily', 'weekly', 'monthly')
             GROUP BY report_type, schedule_type, as_of_date, attempt
             QUALIFY row_number() OVER (PARTITION BY report_type, schedule_type, as_of_date ORDER BY attempt DESC) = 1),
w AS {_windows("attempts")}
SELECT w.report_type, w.schedule_type, w.d AS as_of_date, w.attempt, CAST(w.stored AS BIGINT) AS stored_records,
       count(f.t) AS fresh_records
FROM w LEFT JOIN facts f ON f.report_type = w.report_type AND f.t >= w.s AND f.t < w.e
GROUP BY w.report_type, w.schedule_type, w.d, w.attempt, w.stored HAVING w.stored <> count(f.t)
"""

PRIOR_WEEK_REPORT_SQL = f"""
WITH {jobs._SETTLED_ROWS}, {jobs._LOSS_ROWS}
SELECT 'payment' AS report_type, payment_id AS item_id, customer_id, NULL AS customer_name, paid_at AS occurred_at, amount
FROM settled WHERE paid_at >= TIMESTAMP '2022-05-05' AND paid_at < TIMESTAMP '2022-05-12'
UNION ALL
SELECT 'cust_loss', claim_id, customer_id, customer_name, loss_at, loss_amount
FROM losses WHERE loss_at >= TIMESTAMP '2022-05-05' AND loss_at < TIMESTAMP '2022-05-12'
"""
