"""Claim and loss analytics.

Claim times (``loss_ts``, ``reported_ts``, ``created_ts``) are US/Central
wall-clock values already, so months and windows are taken from them
directly. Claims with many transactions are aggregated map-side before any
join, so a few busy claims do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.periods import window_for
from cadence.functions.text import normalized

MICROS_PER_DAY = 86400 * 1_000_000


def _month(col: str) -> F.Column:
    return F.trunc(F.to_date(col), "MM")


def _whole_days(start: str, end: str) -> F.Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def loss_report_lag_monthly(claims: DataFrame) -> DataFrame:
    """Per loss month: claims, those reported within 7 days, those reported
    after more than 30 days, and the longest delay in whole days."""
    lagged = (claims.where(F.col("loss_ts").isNotNull())
              .select(_month("loss_ts").alias("month"), _whole_days("loss_ts", "reported_ts").alias("delay")))
    return lagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(F.when(F.col("delay") <= 7, True)).alias("within_7"),
        F.count(F.when(F.col("delay") > 30, True)).alias("over_30"),
        F.max("delay").alias("max_delay_days"))


def loss_totals_by_state_cause(claims: DataFrame) -> DataFrame:
    """Monthly claims and estimated losses per loss state and cause, with a
    subtotal row per month and state (``cause_level = 'all'``). A NULL cause
    is its own detail group."""
    base = (claims.where(F.col("loss_ts").isNotNull())
            .select(_month("loss_ts").alias("month"), F.upper(F.trim("loss_state")).alias("state"),
                    F.col("loss_cause").alias("cause"), "loss_estimate"))
    grouped = base.groupingSets([["month", "state", "cause"], ["month", "state"]], "month", "state", "cause")
    totals = grouped.agg(F.count(F.lit(1)).alias("claims"),
                         F.sum("loss_estimate").cast("decimal(22,2)").alias("estimate_total"),
                         F.count(F.when(F.col("loss_estimate").isNull(), True)).alias("unestimated"),
                         F.grouping("cause").alias("_all_causes"))
    return totals.select("month", "state", "cause",
                         F.when(F.col("_all_causes") == 1, F.lit("all")).otherwise(F.lit("one"))
                         .alias("cause_level"),
                         "claims", "estimate_total", "unestimated")


def issued_payments(transactions: DataFrame) -> DataFrame:
    """Claim transactions that are issued payments."""
    return transactions.where((normalized("txn_type") == "payment") & (normalized("status") == "issued"))


def claim_paid_to_date(claims: DataFrame, transactions: DataFrame, as_of) -> DataFrame:
    """Claims lost in the monthly window of ``as_of``, with the issued claim
    payments created before the window's end (0 when none)."""
    window = window_for("monthly", F.to_date(F.lit(str(as_of))))
    start, end = window["start_time"], window["end_exclusive"]
    in_window = claims.where((F.col("loss_ts") >= start) & (F.col("loss_ts") < end)) \
        .select("claim_id", "loss_ts")
    paid = (issued_payments(transactions)
            .where(F.col("amount").isNotNull() & (F.col("created_ts") < end))
            .join(in_window.select("claim_id"), "claim_id", "left_semi")
            .groupBy("claim_id")
            .agg(F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("_n")))
    return (in_window.join(paid, "claim_id", "left")
            .select("claim_id", "loss_ts",
                    F.coalesce("_paid", F.lit(0)).cast("decimal(22,2)").alias("paid_to_date"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("payments")))


def coverage_payment_summary(transactions: DataFrame, coverage_types: DataFrame) -> DataFrame:
    """Issued claim payments per month and coverage type. Retired types are
    kept; NULL and unknown coverage types form one group with NULL typecode.

    The coverage typelist is a fixed, small reference table, so it is joined
    by broadcast.
    """
    types = coverage_types.select("coverage_type_id", "typecode", "retired")
    payments = issued_payments(transactions).select(
        _month("created_ts").alias("month"), "coverage_type_id", "amount")
    joined = payments.join(F.broadcast(types), "coverage_type_id", "left")
    return joined.groupBy("month", "typecode").agg(
        F.max("retired").alias("retired"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(22,2)").alias("amount_total"),
    ).select("month", "typecode", "retired", "payments", "amount_total")
