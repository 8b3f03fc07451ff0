"""Calendar jobs: reporting windows of dates and of run requests.

The window jobs read every distinct effective date of the policy terms and
return the window each date would report on; the request jobs resolve each
run request's as-of date, run time and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.clock import with_as_of
from cadence.functions.periods import (daily_window, flatten_window, monthly_window,
                                       prior_week_window, schedule_window, weekly_window)
from cadence.functions.text import normalized
from cadence.sources.tables import read_table


def _policy_dates(spark: SparkSession, tables_root: str) -> DataFrame:
    policies = read_table(spark, tables_root, "policies")
    return (policies.select(F.col("effective_date").alias("d"))
            .where(F.col("d").isNotNull()).distinct())


def _windows(spark, tables_root, builder) -> DataFrame:
    return _policy_dates(spark, tables_root).select("d", *flatten_window(builder(F.col("d"))))


def daily_windows(spark: SparkSession, tables_root: str) -> DataFrame:
    """Daily window (17:00 the day before to 17:00) of every policy date."""
    return _windows(spark, tables_root, daily_window)


def weekly_windows(spark: SparkSession, tables_root: str) -> DataFrame:
    """Saturday-to-Saturday window holding the day before each policy date."""
    return _windows(spark, tables_root, weekly_window)


def monthly_windows(spark: SparkSession, tables_root: str) -> DataFrame:
    """Previous calendar month of every policy date."""
    return _windows(spark, tables_root, monthly_window)


def prior_week_windows(spark: SparkSession, tables_root: str) -> DataFrame:
    """Thursday-to-Wednesday week ending on the latest Wednesday on or before
    each policy date."""
    return _windows(spark, tables_root, prior_week_window)


def request_as_of_dates(spark: SparkSession, tables_root: str) -> DataFrame:
    """As-of date, Central run time and its source (``clock``, ``override``
    or ``invalid``) of every run request."""
    requests = read_table(spark, tables_root, "run_requests").select("request_id", "requested_at", "odate")
    return with_as_of(requests).select("request_id", "as_of_date", "run_ts", "source")


def request_windows(spark: SparkSession, tables_root: str) -> DataFrame:
    """Window of every run request for its own (normalized) schedule; NULL
    for unknown schedules and invalid overrides."""
    requests = read_table(spark, tables_root, "run_requests") \
        .select("request_id", "requested_at", "odate", normalized("schedule_type").alias("schedule"))
    resolved = with_as_of(requests)
    window = schedule_window(F.col("schedule"), F.col("as_of_date"))
    return resolved.select("request_id", "schedule", *flatten_window(window))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their
# names), stated independently of the expressions above; the tests compare.
# ---------------------------------------------------------------------------

def _window_sql(start: str, end_exclusive: str) -> str:
    return f"""
SELECT d, {start} AS start_time, {end_exclusive} - INTERVAL 1 SECOND AS end_time,
       {end_exclusive} AS end_exclusive
FROM (SELECT DISTINCT effective_date AS d FROM policies WHERE effective_date IS NOT NULL)
"""


DAILY_WINDOWS_SQL = _window_sql("CAST(d - 1 AS TIMESTAMP) + INTERVAL 17 HOUR",
                                "CAST(d AS TIMESTAMP) + INTERVAL 17 HOUR")
WEEKLY_WINDOWS_SQL = _window_sql(
    "CAST((d - 1) - CAST((dayofweek(d - 1) + 1) % 7 AS INTEGER) AS TIMESTAMP)",
    "CAST((d - 1) - CAST((dayofweek(d - 1) + 1) % 7 AS INTEGER) + 7 AS TIMESTAMP)")
MONTHLY_WINDOWS_SQL = _window_sql("CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS TIMESTAMP)",
                                  "CAST(date_trunc('month', d) AS TIMESTAMP)")
PRIOR_WEEK_WINDOWS_SQL = _window_sql(
    "CAST(d - CAST((isodow(d) + 4) % 7 AS INTEGER) - 6 AS TIMESTAMP)",
    "CAST(d - CAST((isodow(d) + 4) % 7 AS INTEGER) + 1 AS TIMESTAMP)")

# As-of date of each request: the override when it names a real date, else
# the Central date of the request; NULL for an invalid override.
_RESOLVED_REQUESTS = r"""
r AS (SELECT request_id, schedule_type, report_type, timezone('America/Chicago', requested_at) AS wall,
             odate, trim(odate) AS t FROM run_requests),
p AS (SELECT *, CASE WHEN regexp_full_match(t, '\d+-\d+-\d+')
                      AND TRY_CAST(split_part(t, '-', 1) AS BIGINT) BETWEEN 1 AND 9999
                     THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(split_part(t, '-', 1) AS BIGINT),
                                          TRY_CAST(split_part(t, '-', 2) AS BIGINT),
                                          TRY_CAST(split_part(t, '-', 3) AS BIGINT)) AS DATE) END AS od
      FROM r),
q AS (SELECT *, CASE WHEN odate IS NULL THEN CAST(wall AS DATE) ELSE od END AS as_of_date,
             CASE WHEN odate IS NULL THEN wall
                  WHEN od IS NOT NULL THEN CAST(od AS TIMESTAMP) + (wall - CAST(CAST(wall AS DATE) AS TIMESTAMP))
             END AS run_ts,
             CASE WHEN odate IS NULL THEN 'clock' WHEN od IS NOT NULL THEN 'override' ELSE 'invalid' END AS source
      FROM p)"""

REQUEST_AS_OF_DATES_SQL = f"""
WITH {_RESOLVED_REQUESTS}
SELECT request_id, as_of_date, run_ts, source FROM q
"""

REQUEST_WINDOWS_SQL = f"""
WITH {_RESOLVED_REQUESTS},
s AS (SELECT request_id, lower(trim(schedule_type)) AS schedule, as_of_date AS d FROM q),
w AS (SELECT request_id, schedule,
             CASE schedule WHEN 'daily' THEN CAST(d - 1 AS TIMESTAMP) + INTERVAL 17 HOUR
                           WHEN 'weekly' THEN CAST((d - 1) - CAST((dayofweek(d - 1) + 1) % 7 AS INTEGER) AS TIMESTAMP)
                           WHEN 'monthly' THEN CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS TIMESTAMP) END AS start_time,
             CASE schedule WHEN 'daily' THEN CAST(d AS TIMESTAMP) + INTERVAL 17 HOUR
                           WHEN 'weekly' THEN CAST((d - 1) - CAST((dayofweek(d - 1) + 1) % 7 AS INTEGER) + 7 AS TIMESTAMP)
                           WHEN 'monthly' THEN CAST(date_trunc('month', d) AS TIMESTAMP) END AS end_exclusive
      FROM s)
SELECT request_id, schedule, start_time, end_exclusive - INTERVAL 1 SECOND AS end_time, end_exclusive FROM w
"""
