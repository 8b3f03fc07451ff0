"""Cleaning raw inputs: run requests and processor deliveries.

Both split their input into valid rows and a quarantine that keeps every
rejected row with the reason it was rejected; nothing is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.clock import wall_clock, with_as_of
from cadence.functions.periods import SCHEDULES
from cadence.functions.text import normalized
from cadence.operators.reports import EVENT_KEY, REPORT_TYPES

EVENT_TYPES = ("authorized", "settled", "failed", "refunded", "chargeback")


def _first_reason(checks: list[tuple[F.Column, str]]) -> F.Column:
    """The label of the first failing check, NULL when all pass."""
    reason = None
    for failed, label in checks:
        reason = F.when(failed, F.lit(label)) if reason is None else reason.when(failed, F.lit(label))
    return reason


def classify_requests(requests: DataFrame) -> DataFrame:
    """Requests with normalized names, resolved as-of date and run time, and
    a ``reason`` that is NULL for valid requests."""
    resolved = with_as_of(requests, prefix="_")
    report, schedule = normalized("report_type"), normalized("schedule_type")
    reason = _first_reason([
        (~report.isin(*REPORT_TYPES) | report.isNull(), "unknown_report_type"),
        (~schedule.isin(*SCHEDULES) | schedule.isNull(), "unknown_schedule_type"),
        (F.col("_source") == "invalid", "invalid_odate"),
    ])
    return resolved.select("*", report.alias("_report"), schedule.alias("_schedule"), reason.alias("reason"))


def run_request_intake(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid runs and quarantined requests.

    Runs: one row per distinct (report_type, schedule_type, as_of_date) with
    the smallest request id among its valid requests and how many valid
    requests (retries and duplicates included) named it.
    """
    classified = classify_requests(requests)
    valid = classified.where(F.col("reason").isNull())
    runs = (valid.groupBy(F.col("_report").alias("report_type"), F.col("_schedule").alias("schedule_type"),
                          F.col("_as_of_date").alias("as_of_date"))
            .agg(F.min("request_id").alias("request_id"), F.count(F.lit(1)).alias("requests")))
    quarantine = classified.where(F.col("reason").isNotNull()).select(*requests.columns, "reason")
    return runs, quarantine


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with a ``reason`` that is NULL for valid rows."""
    event_type = normalized("event_type")
    currency = F.upper(F.trim("currency"))
    reason = _first_reason([
        (F.col("amount").isNull(), "amount_missing"),
        (currency.isNull() | (currency != "USD"), "currency_not_usd"),
        (F.col("received_at") < F.col("event_ts"), "received_before_event"),
        (event_type.isNull() | ~event_type.isin(*EVENT_TYPES), "unknown_event_type"),
    ])
    return deliveries.withColumn("reason", reason)


def clean_payment_events(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid events, once per (payment_id, event_seq), and the quarantine.

    Valid rows get a normalized event type, upper-case currency and
    ``event_date``, the US/Central date of the event; other columns are kept
    as delivered.
    """
    classified = classify_deliveries(deliveries)
    valid = (classified.where(F.col("reason").isNull()).drop("reason")
             .dropDuplicates(list(EVENT_KEY))
             .withColumn("event_type", normalized("event_type"))
             .withColumn("currency", F.upper(F.trim("currency")))
             .withColumn("event_date", F.to_date(wall_clock("event_ts"))))
    quarantine = classified.where(F.col("reason").isNotNull())
    return valid, quarantine
