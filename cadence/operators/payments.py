"""Premium payment analytics over the processor event feed.

The feed delivers several events per payment (``authorized``, then
``settled`` or ``failed``, then possibly ``refunded`` or ``chargeback``) and
may deliver an event more than once; copies share ``(payment_id,
event_seq)``. Event types arrive in mixed case and with stray spaces, so they
are compared trimmed and lower-cased.

One fleet policy holds a large share of all events, so nothing here groups
raw rows by policy into a single task: per-policy work runs on per-day
summaries, and aggregates are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.clock import wall_clock
from cadence.functions.periods import (daily_as_of, daily_period_start, monthly_period_start,
                                       weekly_period_start)
from cadence.functions.text import normalized
from cadence.operators.reports import EVENT_KEY, deliveries_of_type, events_of_type, settled_payments

SECONDS_PER_DAY = 86400


def distinct_events(payments: DataFrame) -> DataFrame:
    """One row per processor event, repeated deliveries removed."""
    return payments.dropDuplicates(list(EVENT_KEY))


def _month(ts_col) -> F.Column:
    return F.trunc(F.to_date(ts_col), "MM")


def payment_period_keys(payments: DataFrame) -> DataFrame:
    """Start of the daily, weekly and monthly period of every event, from its
    US/Central wall-clock event time."""
    t = wall_clock("event_ts")
    events = distinct_events(payments.select("payment_id", "event_seq", "event_ts"))
    return events.select("payment_id", "event_seq",
                         daily_period_start(t).alias("daily_start"),
                         weekly_period_start(t).alias("weekly_start"),
                         monthly_period_start(t).alias("monthly_start"))


def payment_period_totals(payments: DataFrame) -> DataFrame:
    """Settled totals per daily reporting period, keyed by the as-of date on
    which the period's window ends."""
    settled = settled_payments(payments.select("payment_id", "event_seq", "event_type", "event_ts",
                                               "amount", "policyholder_id"))
    return (settled.select(daily_as_of(wall_clock("event_ts")).alias("as_of_date"),
                           "amount", "policyholder_id")
            .groupBy("as_of_date")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast("decimal(22,2)").alias("amount_total"),
                 F.countDistinct("policyholder_id").alias("payers")))


def payment_totals_rollup(payments: DataFrame) -> DataFrame:
    """Monthly settled premium per payment method, with a subtotal row per
    month and a grand total (``method_level = 'all'``). A NULL method is its
    own detail group, told apart from subtotals by ``method_level``."""
    settled = settled_payments(payments.select("payment_id", "event_seq", "event_type", "event_ts",
                                               "amount", "method"))
    monthly = settled.select(_month(wall_clock("event_ts")).alias("month"), "method", "amount")
    rolled = monthly.rollup("month", "method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(22,2)").alias("amount_total"),
        F.grouping("method").alias("_all_methods"))
    return rolled.select(
        "month", "method",
        F.when(F.col("_all_methods") == 1, F.lit("all")).otherwise(F.lit("one")).alias("method_level"),
        "payments", "amount_total")


def top_payers_monthly(payments: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` policyholders with the most settled premium in each month,
    ties at the boundary kept; ``rank`` is 1 + the number of holders with a
    larger total that month.

    Ranking a whole month in one task would not scale, so holders are first
    ranked within ``spread`` hash buckets per month. Every holder of true rank
    <= k also ranks <= k in its bucket, and so does every holder with a larger
    total, so ranking the bucket survivors gives exact ranks.
    """
    settled = settled_payments(payments.select("payment_id", "event_seq", "event_type", "event_ts",
                                               "amount", "policyholder_id"))
    totals = (settled.where(F.col("policyholder_id").isNotNull() & F.col("amount").isNotNull())
              .select(_month(wall_clock("event_ts")).alias("month"), "policyholder_id", "amount")
              .groupBy("month", "policyholder_id")
              .agg(F.sum("amount").cast("decimal(22,2)").alias("amount_total")))
    bucket = F.pmod(F.xxhash64("policyholder_id"), F.lit(spread))
    local = Window.partitionBy("month", "_bucket").orderBy(F.col("amount_total").desc())
    candidates = (totals.withColumn("_bucket", bucket)
                  .withColumn("_local", F.rank().over(local))
                  .where(F.col("_local") <= k))
    overall = Window.partitionBy("month").orderBy(F.col("amount_total").desc())
    return (candidates.withColumn("rank", F.rank().over(overall).cast("int"))
            .where(F.col("rank") <= k)
            .select("month", "policyholder_id", "amount_total", "rank"))


def _day_number(ts) -> F.Column:
    """Whole days since the epoch of an instant, independent of time zones."""
    return F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("bigint")


def missed_payment_gaps(payments: DataFrame, max_gap_days: int = 35) -> DataFrame:
    """Consecutive settled payments of a policy more than ``max_gap_days``
    apart.

    Two consecutive times on the same day are less than a day apart, so a long
    gap always runs from the last payment of one payment day to the first of
    the next. The per-policy ordering therefore runs over one summary row per
    policy and day, however many payments a policy has.
    """
    settled = deliveries_of_type(payments, "settled")
    days = (settled.select("policy_id", "event_ts", _day_number(F.col("event_ts")).alias("day"))
            .groupBy("policy_id", "day")
            .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")))
    w = Window.partitionBy("policy_id").orderBy("day")
    pairs = days.select("policy_id", F.lag("last_ts").over(w).alias("previous_ts"),
                        F.col("first_ts").alias("next_ts"))
    gap_us = F.unix_micros("next_ts") - F.unix_micros("previous_ts")
    limit_us = max_gap_days * SECONDS_PER_DAY * 1_000_000
    return (pairs.where(F.col("previous_ts").isNotNull() & (gap_us > F.lit(limit_us)))
            .select("policy_id", "previous_ts", "next_ts",
                    F.floor(gap_us / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int").alias("gap_days")))


def failed_payment_summary(payments: DataFrame, within_days: int = 30) -> DataFrame:
    """Failed payments per Central month and failure code, and how many were
    followed by a settled payment on the same policy within ``within_days``.

    A failure at time ``t`` on day ``D`` is recovered when a settled event
    falls in ``(t, t + within_days]``: one later on day ``D``, any on days
    ``D+1 .. D+within_days-1``, or one early enough on day ``D+within_days``.
    Each failure probes those per-day summaries by key, so a policy with many
    payments never produces all failure-settlement pairs.
    """
    cols = ("payment_id", "event_seq", "event_type", "event_ts", "policy_id", "failure_code")
    failed = events_of_type(payments.select(*cols), "failed")
    settled = deliveries_of_type(payments, "settled")
    settled_days = (settled.select("policy_id", _day_number(F.col("event_ts")).alias("day"), "event_ts")
                    .groupBy("policy_id", "day")
                    .agg(F.min("event_ts").alias("s_min"), F.max("event_ts").alias("s_max")))
    probes = failed.select(*EVENT_KEY, "policy_id", "event_ts",
                           F.explode(F.sequence(F.lit(0), F.lit(within_days))).alias("_k"),
                           _day_number(F.col("event_ts")).alias("_day"))
    probes = probes.where(F.col("policy_id").isNotNull()).withColumn("day", F.col("_day") + F.col("_k"))
    horizon = F.col("event_ts") + F.make_dt_interval(F.lit(within_days))
    hit = (F.when(F.col("_k") == 0, F.col("s_max") > F.col("event_ts"))
           .when(F.col("_k") == within_days, F.col("s_min") <= horizon)
           .otherwise(F.lit(True)))
    recovered = (probes.join(settled_days, ["policy_id", "day"])
                 .where(hit).select(*EVENT_KEY).distinct()
                 .withColumn("_recovered", F.lit(1)))
    tagged = failed.join(recovered, list(EVENT_KEY), "left")
    return (tagged.select(_month(wall_clock("event_ts")).alias("month"), "failure_code",
                          F.coalesce("_recovered", F.lit(0)).alias("_recovered"))
            .groupBy("month", "failure_code")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.sum("_recovered").cast("bigint").alias("recovered")))


def late_arrival_restatement(payments: DataFrame) -> DataFrame:
    """Daily payment runs whose count was short when run: settled rows
    received (Central time) at or after their window closed."""
    settled = settled_payments(payments.select("payment_id", "event_seq", "event_type", "event_ts",
                                               "received_at"))
    as_of = daily_as_of(wall_clock("event_ts"))
    end_exclusive = as_of.cast("timestamp_ntz") + F.expr("INTERVAL 17 HOURS")
    on_time = wall_clock("received_at") < end_exclusive
    return (settled.select(as_of.alias("as_of_date"), on_time.cast("int").alias("_on_time"))
            .groupBy("as_of_date")
            .agg(F.sum("_on_time").cast("bigint").alias("on_time"),
                 F.count(F.lit(1)).alias("final"))
            .withColumn("late", F.col("final") - F.col("on_time"))
            .where(F.col("late") > 0))


def late_rows(settled: DataFrame) -> DataFrame:
    """Settled rows received after the daily window holding their event
    closed, with how late they came."""
    as_of = daily_as_of(wall_clock("event_ts"))
    end_exclusive = as_of.cast("timestamp_ntz") + F.expr("INTERVAL 17 HOURS")
    received = wall_clock("received_at")
    delay_us = F.unix_micros(received.cast("timestamp")) - F.unix_micros(end_exclusive.cast("timestamp"))
    return (settled.where(received >= end_exclusive)
            .select("payment_id", "event_seq", as_of.alias("as_of_date"),
                    F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def duplicate_delivery_audit(payments: DataFrame) -> DataFrame:
    """Events delivered more than once: how many times, and whether all
    copies agree in every column (NULLs equal).

    All copies agree exactly when the smallest and largest whole row of the
    group are equal, which one aggregation with map-side partial results can
    tell; a distinct count would shuffle every column twice.
    """
    whole_row = F.struct(*[F.col(c) for c in payments.columns])
    return (payments.groupBy(*EVENT_KEY)
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min(whole_row).alias("_lowest"), F.max(whole_row).alias("_highest"))
            .where(F.col("deliveries") > 1)
            .select(*EVENT_KEY, "deliveries", F.col("_lowest").eqNullSafe(F.col("_highest")).alias("identical")))


# ---------------------------------------------------------------------------
# Approximate dashboards
# ---------------------------------------------------------------------------

def approx_payers_monthly(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying policyholders per Central month
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    settled = deliveries_of_type(payments, "settled")
    return (settled.select(_month(wall_clock("event_ts")).alias("month"), "policyholder_id")
            .groupBy("month")
            .agg(F.approx_count_distinct("policyholder_id", rsd).cast("double").alias("payers_estimate")))


def approx_amount_quantiles_monthly(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of settled amounts per
    Central month; rank error at most ``1/accuracy`` of the month's count."""
    settled = settled_payments(payments.select("payment_id", "event_seq", "event_type", "event_ts",
                                               "amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (settled.where(F.col("amount").isNotNull())
            .select(_month(wall_clock("event_ts")).alias("month"), "amount")
            .groupBy("month").agg(q.alias("_q"))
            .select("month", *[F.col("_q")[i].cast("decimal(12,2)").alias(n)
                               for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_receive_lag_daily(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of delivery delay (seconds) per
    UTC event day, with the exact number of distinct events."""
    events = distinct_events(payments.select("payment_id", "event_seq", "event_ts", "received_at"))
    lag = (F.unix_micros("received_at") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return (events.select(F.to_date(wall_clock("event_ts", "UTC")).alias("day"), lag.alias("lag"))
            .groupBy("day")
            .agg(F.percentile_approx("lag", [0.5, 0.95], accuracy).alias("_q"),
                 F.count(F.lit(1)).alias("rows"))
            .select("day", F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p95"), "rows"))


# ---------------------------------------------------------------------------
# Current payment state
# ---------------------------------------------------------------------------

STATUS_COLUMNS = ("payment_id", "event_seq", "status", "amount", "last_event_ts", "events", "settled_ts")


def status_state(rows: DataFrame) -> DataFrame:
    """Mergeable state per payment: its latest event, the set of event
    sequence numbers seen and the settlement time.

    Every part is idempotent (maximum, set union), so applying the same
    deliveries twice, or in any order, gives the same state.
    """
    latest = F.struct(F.col("event_seq"), normalized("event_type").alias("status"),
                      F.col("amount"), F.col("event_ts").alias("last_event_ts"))
    settled_ts = F.when(normalized("event_type") == "settled", F.col("event_ts"))
    return (rows.groupBy("payment_id")
            .agg(F.max_by(latest, F.col("event_seq")).alias("latest"),
                 F.array_sort(F.collect_set("event_seq")).alias("seqs"),
                 F.max(settled_ts).alias("settled_ts")))


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two state tables by payment (full outer join on the key)."""
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col("o.payment_id") == F.col("n.payment_id"), "full_outer")
    newer = F.col("n.latest").isNotNull() & (
        F.col("o.latest").isNull() | (F.col("n.latest.event_seq") >= F.col("o.latest.event_seq")))
    return joined.select(
        F.coalesce("o.payment_id", "n.payment_id").alias("payment_id"),
        F.when(newer, F.col("n.latest")).otherwise(F.col("o.latest")).alias("latest"),
        F.array_sort(F.array_union(F.coalesce("o.seqs", F.array().cast("array<int>")),
                                   F.coalesce("n.seqs", F.array().cast("array<int>")))).alias("seqs"),
        F.greatest("o.settled_ts", "n.settled_ts").alias("settled_ts"))


def status_view(state: DataFrame) -> DataFrame:
    """The current-state columns of a state table."""
    return state.select("payment_id",
                        F.col("latest.event_seq").alias("event_seq"),
                        F.col("latest.status").alias("status"),
                        F.col("latest.amount").alias("amount"),
                        F.col("latest.last_event_ts").alias("last_event_ts"),
                        F.size("seqs").cast("bigint").alias("events"),
                        "settled_ts")


def payment_status_current(payments: DataFrame) -> DataFrame:
    """Current state of every payment: its highest-sequence event, the number
    of distinct events and the settlement time."""
    return status_view(status_state(payments))
