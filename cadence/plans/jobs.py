"""Report jobs: read the tables, run the reports, store runs and bookkeeping.

Every job takes the session and the folder holding the tables
(``<tables_root>/<name>.parquet``). Outputs go under the output root (see
:func:`cadence.session.output_root`):

* ``runs/report_type=<r>/schedule_type=<s>/as_of_date=<d>/`` -- report rows;
* ``manifest/`` -- one row per attempt at a run: window, output name, record count;
* ``outbox/`` -- one delivery message per attempt at a run, or an unrouted row.

All three are only appended to, and the last attempt at a run counts (see
:mod:`cadence.plans.outputs`), so jobs that overlap lose nothing.

A job without an as-of date runs for today's US/Central date, as the
scheduler would; an explicit date reruns a past day. Reruns replace only their
own runs.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.clock import REPORT_TZ, today_in, wall_clock, wall_literal
from cadence.functions.periods import DAILY, MONTHLY, SCHEDULES, WEEKLY, period_calendar, window_for
from cadence.operators import bookkeeping
from cadence.operators import reports as rp
from cadence.plans import outputs
from cadence.session import ensure_checkpoint_dir
from cadence.session import output_root as resolve_root
from cadence.sources.tables import read_table

DEFAULT_BRAND = "ACME"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("end_exclusive", T.TimestampNTZType()),
    T.StructField("output_name", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("schedule_type", T.StringType()),
    T.StructField("as_of_date", T.DateType()),
])

REPORT_SCHEMAS = {
    rp.PAYMENT: T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("paid_at", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(12, 2)),
    ]),
    rp.CUST_LOSS: T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("claim_id", T.LongType()),
        T.StructField("loss_at", T.TimestampNTZType()),
        T.StructField("loss_amount", T.DecimalType(12, 2)),
    ]),
}


def _date(d) -> _dt.date:
    return rp.to_date_value(d)


def run_clock(as_of=None, now: _dt.datetime | None = None) -> tuple[_dt.date, _dt.datetime]:
    """As-of date and Central wall-clock run time of a job started now.

    An explicit as-of date moves the run time to that date and keeps its time
    of day.
    """
    now = (now or _dt.datetime.now(ZoneInfo(REPORT_TZ))).astimezone(ZoneInfo(REPORT_TZ))
    wall = now.replace(tzinfo=None, microsecond=0)
    if as_of is None:
        return wall.date(), wall
    d = _date(as_of)
    return d, _dt.datetime.combine(d, wall.time())


def report_rows(spark: SparkSession, tables_root: str, report_type: str, schedule: str, as_of) -> DataFrame:
    """Rows of one report for one schedule and as-of date."""
    rp.check_report_type(report_type)
    window = window_for(schedule, F.lit(_date(as_of)))
    if report_type == rp.PAYMENT:
        return rp.payment_report(read_table(spark, tables_root, "premium_payments"), window)
    return rp.cust_loss_report(read_table(spark, tables_root, "claims"),
                               read_table(spark, tables_root, "policies"),
                               read_table(spark, tables_root, "policyholders"), window)


def tagged_rows(spark: SparkSession, tables_root: str, report_type: str, first, last,
                schedules) -> DataFrame:
    """Rows of one report for every run in a date range, tagged with
    ``schedule_type`` and ``as_of_date``, in one scan."""
    rp.check_report_type(report_type)
    if report_type == rp.PAYMENT:
        payments = read_table(spark, tables_root, "premium_payments")
        if tuple(schedules) == (DAILY,):
            rows = rp.payment_backfill(payments, first, last)
            return rows.select(F.lit(DAILY).alias("schedule_type"), *rows.columns)
        return rp.payment_runs(payments, first, last, schedules)
    return rp.cust_loss_backfill(read_table(spark, tables_root, "claims"),
                                 read_table(spark, tables_root, "policies"),
                                 read_table(spark, tables_root, "policyholders"),
                                 first, last, schedules)


def runs_dir(root: str, fmt: str = "parquet") -> str:
    """Folder of stored runs; each format has its own."""
    return f"{root}/runs" if fmt == "parquet" else f"{root}/runs_{fmt}"


def _calendar(spark: SparkSession, first, last, schedules) -> DataFrame:
    return period_calendar(spark, _date(first), _date(last), schedules)


def store_runs(spark: SparkSession, rows: DataFrame, report_type: str, runs: DataFrame,
               root: str, brand: str, run_ts: _dt.datetime | None, fmt: str = "parquet",
               routes: DataFrame | None = None) -> DataFrame:
    """Write the rows of ``runs`` and their manifest (and outbox) rows.

    Returns the manifest rows of these runs, with the record counts of what
    was written.
    """
    run_keys = [(r.schedule_type, r.as_of_date) for r in
                runs.select("schedule_type", "as_of_date").collect()]
    folder = runs_dir(root, fmt)
    attempt = outputs.new_attempt()
    written = outputs.write_runs(rows, folder, report_type, run_keys, fmt, attempt)
    counts = spark.createDataFrame(
        [(s, _date(d), n) for (s, d), n in written.items()],
        "schedule_type string, as_of_date date, records bigint")
    return record_runs(spark, runs, counts, report_type, root, brand, run_ts, attempt, folder, routes)


def record_runs(spark: SparkSession, runs: DataFrame, counts: DataFrame, report_type: str, root: str, brand: str,
                run_ts: _dt.datetime | None, attempt: str, folder: str, routes: DataFrame | None) -> DataFrame:
    """Append the manifest rows (and, with ``routes``, the outbox rows) of stored runs.
    Returns the manifest rows."""
    stamp = wall_literal(run_ts) if run_ts is not None else F.lit(None).cast("timestamp_ntz")
    manifest = bookkeeping.run_manifest(runs, counts, report_type, brand).withColumn("run_ts", stamp)
    outputs.append_rows(manifest, f"{root}/manifest", MANIFEST_SCHEMA, attempt)
    recorded = outputs.all_rows(spark, f"{root}/manifest", MANIFEST_SCHEMA).where(F.col("attempt") == attempt)
    if routes is not None:
        outbox = bookkeeping.delivery_outbox(recorded, routes, brand, folder).drop("attempt")
        outputs.append_rows(outbox, f"{root}/outbox", outbox.schema, attempt)
    return recorded.drop("attempt")


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest row of each run's last attempt."""
    return outputs.newest_rows(spark, f"{resolve_root(spark, root)}/manifest", MANIFEST_SCHEMA).drop("attempt")


def run_report(spark: SparkSession, tables_root: str, report_type: str, schedule: str, as_of=None, *,
               brand: str = DEFAULT_BRAND, output_root: str | None = None, fmt: str = "parquet",
               now: _dt.datetime | None = None) -> DataFrame:
    """Run one report for one schedule, as the scheduler does.

    Writes the run's rows (replacing that run only, even when empty), one
    manifest row and one outbox row built from the routes. Returns the run's
    rows as stored.
    """
    rp.check_report_type(report_type)
    as_of_date, run_ts = run_clock(as_of, now)
    root = resolve_root(spark, output_root)
    rows = report_rows(spark, tables_root, report_type, schedule, as_of_date)
    tagged = rows.select(F.lit(schedule).alias("schedule_type"),
                         F.lit(as_of_date).alias("as_of_date"), *rows.columns)
    runs = _calendar(spark, as_of_date, as_of_date, (schedule,))
    store_runs(spark, tagged, report_type, runs, root, brand, run_ts, fmt,
               read_table(spark, tables_root, "report_routes"))
    stored = outputs.read_runs(spark, runs_dir(root, fmt), report_type, REPORT_SCHEMAS[report_type], fmt)
    return (stored.where((F.col("schedule_type") == schedule) & (F.col("as_of_date") == F.lit(as_of_date)))
            .select(*rp.REPORT_COLUMNS[report_type]))


def payment_daily_report(spark: SparkSession, tables_root: str, as_of=None, **kwargs) -> DataFrame:
    """Daily premium payment report: settled payments whose Central event
    time lies in the 17:00-to-17:00 window ending on the as-of date."""
    return run_report(spark, tables_root, rp.PAYMENT, DAILY, as_of, **kwargs)


def cust_loss_weekly_report(spark: SparkSession, tables_root: str, as_of=None, **kwargs) -> DataFrame:
    """Weekly customer loss report: claims lost in the Saturday-to-Friday week
    holding the day before the as-of date."""
    return run_report(spark, tables_root, rp.CUST_LOSS, WEEKLY, as_of, **kwargs)


def cust_loss_monthly_report(spark: SparkSession, tables_root: str, as_of=None, **kwargs) -> DataFrame:
    """Monthly customer loss report: claims lost in the month before the
    as-of date."""
    return run_report(spark, tables_root, rp.CUST_LOSS, MONTHLY, as_of, **kwargs)


def named_report(spark: SparkSession, tables_root: str, report_type: str = rp.PAYMENT,
                 schedule: str = DAILY, as_of=None) -> DataFrame:
    """The ``payment`` or ``cust_loss`` report by name for any schedule, from
    its SQL template, without storing it. Other names raise ``ValueError``."""
    from cadence.plans.sql_reports import named_report_sql

    as_of_date, _ = run_clock(as_of)
    return named_report_sql(spark, tables_root, report_type, schedule, as_of_date)


def table_extract(spark: SparkSession, tables_root: str, name: str = "coverage_types") -> DataFrame:
    """Every row and column of a named table, unchanged."""
    from cadence.sources.tables import register_tables, table_extract as extract

    register_tables(spark, tables_root, [name])
    return extract(spark, name)


def sql_report_template(spark: SparkSession, tables_root: str, template: str | None = None,
                        schedule: str = DAILY, as_of="2022-03-15") -> DataFrame:
    """Evaluate a SQL template over the claims with a window bound into its
    markers. By default the shipped claims-in-window template for the daily
    window of 2022-03-15."""
    from cadence.plans.sql_reports import sql_report, template_text
    from cadence.sources.tables import register_tables

    register_tables(spark, tables_root, ["claims"])
    return sql_report(spark, template or template_text("claims_in_window"), schedule, as_of)


def report_output_csv(spark: SparkSession, tables_root: str, as_of="2022-03-01", *,
                      output_root: str | None = None, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Store the monthly customer loss report for ``as_of`` as CSV with a
    header and read it back with the report's schema."""
    return run_report(spark, tables_root, rp.CUST_LOSS, MONTHLY, as_of, brand=brand,
                      output_root=output_root, fmt="csv")


def scheduled_report_batch(spark: SparkSession, tables_root: str, as_of=None, *,
                           brand: str = DEFAULT_BRAND, output_root: str | None = None,
                           fmt: str = "parquet", now: _dt.datetime | None = None) -> DataFrame:
    """Run all report and schedule pairs for one as-of date in one job.

    Each report is read once: its rows are tagged with every schedule whose
    window holds them. Returns one row per pair with window, record count and
    whether a route exists; unrouted pairs are still written.
    """
    as_of_date, run_ts = run_clock(as_of, now)
    root = resolve_root(spark, output_root)
    routes = read_table(spark, tables_root, "report_routes")
    runs = _calendar(spark, as_of_date, as_of_date, SCHEDULES)
    manifests = []
    for report_type in rp.REPORT_TYPES:
        rows = tagged_rows(spark, tables_root, report_type, as_of_date, as_of_date, SCHEDULES)
        manifests.append(store_runs(spark, rows, report_type, runs, root, brand, run_ts, fmt, routes))
    manifest = manifests[0].unionByName(manifests[1])
    routed = routes.select("report_type", "schedule_type", F.lit(True).alias("routed"))
    return (manifest.join(routed, ["report_type", "schedule_type"], "left")
            .select("report_type", "schedule_type", "as_of_date", "start_time", "end_exclusive",
                    "records", F.coalesce("routed", F.lit(False)).alias("routed")))


def data_range(spark: SparkSession, tables_root: str, report_type: str, schedules) -> tuple:
    """First and last as-of dates of the runs that hold any row of the report:
    the default range of a backfill over the whole history."""
    if report_type == rp.PAYMENT:
        src = read_table(spark, tables_root, "premium_payments").select(wall_clock("event_ts").alias("t"))
    else:
        src = read_table(spark, tables_root, "claims").select(F.col("loss_ts").alias("t"))
    src = src.where(F.col("t").isNotNull())
    bounds = []
    for s in schedules:
        dates = rp.as_of_dates_holding(s, F.col("t"))
        bounds += [F.min(F.array_min(dates)), F.max(F.array_max(dates))]
    row = src.agg(*bounds).first()
    lows, highs = [v for v in row[0::2] if v is not None], [v for v in row[1::2] if v is not None]
    if not lows:
        today = today_in()
        return today, today
    return min(lows), max(highs)


def _backfill(spark, tables_root, report_type, schedules, first, last, brand, output_root, fmt, now, outbox=False):
    if first is None or last is None:
        lo, hi = data_range(spark, tables_root, report_type, schedules)
        first, last = first or lo, last or hi
    first, last = _date(first), _date(last)
    root = resolve_root(spark, output_root)
    runs = _calendar(spark, first, last, schedules)
    rows = tagged_rows(spark, tables_root, report_type, first, last, schedules)
    _, run_ts = run_clock(None, now)
    routes = read_table(spark, tables_root, "report_routes") if outbox else None
    manifest = store_runs(spark, rows, report_type, runs, root, brand, run_ts, fmt, routes)
    stored = outputs.read_runs(spark, runs_dir(root, fmt), report_type, REPORT_SCHEMAS[report_type], fmt)
    in_range = (F.col("as_of_date").between(F.lit(first), F.lit(last))
                & F.col("schedule_type").isin(list(schedules)))
    return stored.where(in_range), manifest


def payment_daily_backfill(spark: SparkSession, tables_root: str, first=None, last=None, *,
                           brand: str = DEFAULT_BRAND, output_root: str | None = None,
                           fmt: str = "parquet", now: _dt.datetime | None = None, outbox: bool = False) -> DataFrame:
    """Rebuild the daily payment report for every as-of date in
    ``[first, last]`` (default: the whole history) in one pass.

    Writes every run, empty ones included, and one manifest row per date, and with
    ``outbox`` one delivery message per date.
    Returns the stored rows tagged with ``as_of_date``.
    """
    stored, _ = _backfill(spark, tables_root, rp.PAYMENT, (DAILY,), first, last, brand,
                          output_root, fmt, now, outbox)
    return stored.select("as_of_date", *rp.PAYMENT_COLUMNS)


def cust_loss_backfill(spark: SparkSession, tables_root: str, first=None, last=None, *,
                       schedules=(WEEKLY, MONTHLY), brand: str = DEFAULT_BRAND,
                       output_root: str | None = None, fmt: str = "parquet",
                       now: _dt.datetime | None = None) -> DataFrame:
    """Rebuild the weekly and monthly customer loss reports for every as-of
    date in ``[first, last]`` (default: the whole history) in one pass.

    A claim repeats once per as-of date whose window holds it.
    """
    stored, _ = _backfill(spark, tables_root, rp.CUST_LOSS, tuple(schedules), first, last, brand,
                          output_root, fmt, now)
    return stored.select("schedule_type", "as_of_date", *rp.CUST_LOSS_COLUMNS)


def run_manifest(spark: SparkSession, tables_root: str, first=None, last=None, *,
                 brand: str = DEFAULT_BRAND) -> DataFrame:
    """Manifest of the daily payment runs over ``[first, last]`` (default: the
    whole history): window, output name and record count, 0 for empty runs.
    The rows are only counted; stored runs stay as they are."""
    if first is None or last is None:
        lo, hi = data_range(spark, tables_root, rp.PAYMENT, (DAILY,))
        first, last = first or lo, last or hi
    counts = bookkeeping.run_counts(tagged_rows(spark, tables_root, rp.PAYMENT, first, last, (DAILY,)))
    return bookkeeping.run_manifest(_calendar(spark, first, last, (DAILY,)), counts, rp.PAYMENT, brand) \
        .select(*bookkeeping.MANIFEST_COLUMNS)


def backfill_restart(spark: SparkSession, tables_root: str, first, last, finished: DataFrame, *,
                     brand: str = DEFAULT_BRAND, output_root: str | None = None,
                     now: _dt.datetime | None = None) -> DataFrame:
    """Resume a stopped daily payment backfill.

    ``finished`` is the manifest of the runs the stopped attempt completed
    (at least ``as_of_date``). It may hold runs of other reports and schedules,
    which don't count. Only the missing runs are computed and written;
    finished runs are left untouched. Returns the complete manifest of the
    range, which equals that of one uninterrupted backfill. Running it again
    changes nothing.
    """
    first, last = _date(first), _date(last)
    root = resolve_root(spark, output_root)
    calendar = _calendar(spark, first, last, (DAILY,))
    in_range = F.col("as_of_date").between(F.lit(first), F.lit(last))
    # The finished runs may be read from the manifest this job rewrites, so
    # they are checkpointed before anything is written.
    ensure_checkpoint_dir(spark)
    for column, value in (("report_type", rp.PAYMENT), ("schedule_type", DAILY)):
        if column in finished.columns:
            finished = finished.where(F.col(column) == value)
    finished_rows = (finished.where(in_range)
                     .select("as_of_date", "start_time", "end_exclusive", "records")
                     .dropDuplicates(["as_of_date"])).checkpoint()
    done = finished_rows.select("as_of_date")
    missing = calendar.join(done, "as_of_date", "left_anti").checkpoint()
    bounds = missing.agg(F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi"),
                         F.count(F.lit(1)).alias("n")).first()
    if bounds.n:
        rows = tagged_rows(spark, tables_root, rp.PAYMENT, bounds.lo, bounds.hi, (DAILY,))
        rows = rows.join(missing.select("schedule_type", "as_of_date"), ["schedule_type", "as_of_date"], "left_semi")
        _, run_ts = run_clock(None, now)
        store_runs(spark, rows, rp.PAYMENT, missing, root, brand, run_ts)
    manifest = read_manifest(spark, root).where(
        (F.col("report_type") == rp.PAYMENT) & (F.col("schedule_type") == DAILY)
        & F.col("as_of_date").between(F.lit(first), F.lit(last)))
    recorded = manifest.select("as_of_date", "start_time", "end_exclusive", "records")
    # Runs finished before the stop keep their recorded rows; the rest come
    # from the manifest this attempt wrote.
    return finished_rows.unionByName(recorded.join(done, "as_of_date", "left_anti"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their
# names), stated as range predicates rather than period keys; the tests
# compare it with the jobs above.
# ---------------------------------------------------------------------------

# The as-of date of a run started now; tests pin it to a fixed date.
TODAY_SQL = "(SELECT CAST(timezone('America/Chicago', current_timestamp) AS DATE) AS d)"
_SETTLED_ROWS = """settled AS (
  SELECT payment_id, policyholder_id AS customer_id, timezone('America/Chicago', event_ts) AS paid_at, amount
  FROM (SELECT DISTINCT * FROM premium_payments WHERE lower(trim(event_type)) = 'settled'))"""
_LOSS_ROWS = """losses AS (
  SELECT h.policyholder_id AS customer_id, h.full_name AS customer_name, c.claim_id,
         c.loss_ts AS loss_at, c.loss_estimate AS loss_amount
  FROM claims c JOIN policies p ON p.policy_id = c.policy_id
  JOIN policyholders h ON h.policyholder_id = p.policyholder_id
  WHERE c.loss_ts IS NOT NULL)"""
_DAILY_START = "CAST(d - 1 AS TIMESTAMP) + INTERVAL 17 HOUR"
_DAILY_END = "CAST(d AS TIMESTAMP) + INTERVAL 17 HOUR"
_WEEKLY_START = "CAST((d - 1) - CAST((dayofweek(d - 1) + 1) % 7 AS INTEGER) AS TIMESTAMP)"
_WEEKLY_END = "CAST((d - 1) - CAST((dayofweek(d - 1) + 1) % 7 AS INTEGER) + 7 AS TIMESTAMP)"
_MONTHLY_START = "CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS TIMESTAMP)"
_MONTHLY_END = "CAST(date_trunc('month', d) AS TIMESTAMP)"

PAYMENT_DAILY_REPORT_SQL = f"""
WITH p AS {TODAY_SQL}, {_SETTLED_ROWS}
SELECT payment_id, customer_id, paid_at, amount FROM settled, p
WHERE paid_at >= {_DAILY_START} AND paid_at < {_DAILY_END}
"""

CUST_LOSS_WEEKLY_REPORT_SQL = f"""
WITH p AS {TODAY_SQL}, {_LOSS_ROWS}
SELECT customer_id, customer_name, claim_id, loss_at, loss_amount FROM losses, p
WHERE loss_at >= {_WEEKLY_START} AND loss_at < {_WEEKLY_END}
"""

CUST_LOSS_MONTHLY_REPORT_SQL = f"""
WITH p AS {TODAY_SQL}, {_LOSS_ROWS}
SELECT customer_id, customer_name, claim_id, loss_at, loss_amount FROM losses, p
WHERE loss_at >= {_MONTHLY_START} AND loss_at < {_MONTHLY_END}
"""

REPORT_OUTPUT_CSV_SQL = f"""
WITH p AS (SELECT DATE '2022-03-01' AS d), {_LOSS_ROWS}
SELECT customer_id, customer_name, claim_id, loss_at, loss_amount FROM losses, p
WHERE loss_at >= {_MONTHLY_START} AND loss_at < {_MONTHLY_END}
"""

SCHEDULED_REPORT_BATCH_SQL = f"""
WITH p AS {TODAY_SQL}, {_SETTLED_ROWS}, {_LOSS_ROWS},
w AS (SELECT 'daily' AS schedule_type, {_DAILY_START} AS s, {_DAILY_END} AS e FROM p
      UNION ALL SELECT 'weekly', {_WEEKLY_START}, {_WEEKLY_END} FROM p
      UNION ALL SELECT 'monthly', {_MONTHLY_START}, {_MONTHLY_END} FROM p),
r AS (SELECT 'payment' AS report_type UNION ALL SELECT 'cust_loss')
SELECT r.report_type, w.schedule_type, p.d AS as_of_date, w.s AS start_time, w.e AS end_exclusive,
       CASE r.report_type
         WHEN 'payment' THEN (SELECT count(*) FROM settled WHERE paid_at >= w.s AND paid_at < w.e)
         ELSE (SELECT count(*) FROM losses WHERE loss_at >= w.s AND loss_at < w.e) END AS records,
       EXISTS (SELECT 1 FROM report_routes rt
               WHERE rt.report_type = r.report_type AND rt.schedule_type = w.schedule_type) AS routed
FROM r CROSS JOIN w CROSS JOIN p
"""

PAYMENT_DAILY_BACKFILL_SQL = f"""
WITH {_SETTLED_ROWS}
SELECT CAST(paid_at + INTERVAL 7 HOUR AS DATE) AS as_of_date, payment_id, customer_id, paid_at, amount
FROM settled
"""

CUST_LOSS_BACKFILL_SQL = f"""
WITH {_LOSS_ROWS},
wk AS (SELECT *, CAST(loss_at AS DATE) - CAST((dayofweek(CAST(loss_at AS DATE)) + 1) % 7 AS INTEGER) AS sat
       FROM losses)
SELECT 'weekly' AS schedule_type, CAST(sat + CAST(k AS INTEGER) AS DATE) AS as_of_date,
       customer_id, customer_name, claim_id, loss_at, loss_amount
FROM wk CROSS JOIN range(1, 8) AS t(k)
UNION ALL
SELECT 'monthly', CAST(x.d AS DATE), customer_id, customer_name, claim_id, loss_at, loss_amount
FROM losses CROSS JOIN LATERAL (
  SELECT unnest(generate_series(date_trunc('month', loss_at) + INTERVAL 1 MONTH,
                                date_trunc('month', loss_at) + INTERVAL 2 MONTH - INTERVAL 1 DAY,
                                INTERVAL 1 DAY)) AS d) x
"""

RUN_MANIFEST_SQL = f"""
WITH {_SETTLED_ROWS},
b AS (SELECT min(CAST(timezone('America/Chicago', event_ts) + INTERVAL 7 HOUR AS DATE)) AS lo,
             max(CAST(timezone('America/Chicago', event_ts) + INTERVAL 7 HOUR AS DATE)) AS hi
      FROM premium_payments),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
c AS (SELECT CAST(paid_at + INTERVAL 7 HOUR AS DATE) AS d, count(*) AS n FROM settled GROUP BY 1)
SELECT 'payment' AS report_type, 'daily' AS schedule_type, days.d AS as_of_date,
       {_DAILY_START.replace('d - 1', 'days.d - 1')} AS start_time,
       CAST(days.d AS TIMESTAMP) + INTERVAL 17 HOUR - INTERVAL 1 SECOND AS end_time,
       CAST(days.d AS TIMESTAMP) + INTERVAL 17 HOUR AS end_exclusive,
       'ACME_payment_daily_Report_' || strftime(days.d, '%m%d%Y') AS output_name,
       coalesce(c.n, 0) AS records
FROM days LEFT JOIN c ON c.d = days.d
"""

TABLE_EXTRACT_SQL = "SELECT * FROM coverage_types"

SQL_REPORT_TEMPLATE_SQL = """
SELECT claim_id, loss_ts FROM claims
WHERE loss_ts BETWEEN TIMESTAMP '2022-03-14 17:00:00' AND TIMESTAMP '2022-03-15 16:59:59'
"""

NAMED_REPORT_SQL = PAYMENT_DAILY_REPORT_SQL
