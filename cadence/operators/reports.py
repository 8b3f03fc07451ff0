"""The windowed reports and their one-pass backfills.

Two reports are defined:

* ``payment`` -- settled premium payments whose US/Central event time falls in
  the window: ``payment_id, customer_id, paid_at, amount``;
* ``cust_loss`` -- claims whose loss time falls in the window, with the policy
  holder: ``customer_id, customer_name, claim_id, loss_at, loss_amount``.

Windows are half-open ``[start_time, end_exclusive)``. Backfills never join the
facts to a list of runs by range: each fact row computes the as-of dates whose
window holds it (one for daily, up to seven for weekly and 31 for monthly) and
is exploded into those runs, which keeps the backfill a narrow, shuffle-free
stage over a single scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.clock import instant_of, wall_clock, wall_literal
from cadence.functions.periods import (DAILY, MONTHLY, SCHEDULES, WEEKLY, daily_as_of,
                                       flatten_window, schedule_window, window_for)
from cadence.functions.text import normalized

PAYMENT = "payment"
CUST_LOSS = "cust_loss"
REPORT_TYPES = (PAYMENT, CUST_LOSS)

PAYMENT_COLUMNS = ("payment_id", "customer_id", "paid_at", "amount")
CUST_LOSS_COLUMNS = ("customer_id", "customer_name", "claim_id", "loss_at", "loss_amount")
REPORT_COLUMNS = {PAYMENT: PAYMENT_COLUMNS, CUST_LOSS: CUST_LOSS_COLUMNS}
REPORT_TIME_COLUMN = {PAYMENT: "paid_at", CUST_LOSS: "loss_at"}

# Copies of a processor event share (payment_id, event_seq): deduplicating on
# that key equals removing exact repeats, with a narrow shuffle key.
EVENT_KEY = ("payment_id", "event_seq")


def check_report_type(report_type: str) -> str:
    if report_type not in REPORT_TYPES:
        raise ValueError(f"unknown report {report_type!r}; expected one of {REPORT_TYPES}")
    return report_type


def deliveries_of_type(payments: DataFrame, event_type: str) -> DataFrame:
    """Deliveries of events of one type (compared trimmed, lower-case), repeats
    included: for results that repeats can't change, such as extremes."""
    return payments.where(normalized("event_type") == event_type)


def events_of_type(payments: DataFrame, event_type: str) -> DataFrame:
    """Distinct processor events of one type."""
    return deliveries_of_type(payments, event_type).dropDuplicates(list(EVENT_KEY))


def settled_payments(payments: DataFrame) -> DataFrame:
    """Distinct settled payment events."""
    return events_of_type(payments, "settled")


def _as_date(d) -> Column:
    if isinstance(d, Column):
        return d
    return F.to_date(F.lit(str(d)))


def _instant_range(ts_col: str, start: Column, end_exclusive: Column) -> Column:
    """Predicate on a UTC instant column for a Central wall-clock window.

    Window bounds fall on 00:00 or 17:00, never inside a clock change, so the
    instant range is exact; as a literal range it reaches the Parquet scan.
    """
    return (F.col(ts_col) >= instant_of(start)) & (F.col(ts_col) < instant_of(end_exclusive))


def payment_rows(settled: DataFrame) -> DataFrame:
    """Report columns of settled events, with the Central event time."""
    return settled.select(
        "payment_id",
        F.col("policyholder_id").alias("customer_id"),
        wall_clock("event_ts").alias("paid_at"),
        "amount",
    )


def payment_report(payments: DataFrame, window: Column, date_col: str | None = None) -> DataFrame:
    """Settled payments whose Central event time lies in ``window``.

    ``date_col`` names a column holding the Central date of ``event_ts``,
    such as ``event_date`` of the ingested event table; a range on it prunes
    that table's date partitions.
    """
    start, end = window["start_time"], window["end_exclusive"]
    in_window = payments.where(_instant_range("event_ts", start, end))
    if date_col is not None:
        in_window = in_window.where(_date_range(date_col, start, end))
    rows = payment_rows(settled_payments(in_window))
    return rows.where((F.col("paid_at") >= start) & (F.col("paid_at") < end))


def loss_rows(claims: DataFrame, policies: DataFrame, holders: DataFrame) -> DataFrame:
    """Claims with their policy holder; claims without a policy or holder,
    and claims without a loss time, are dropped."""
    return (claims.where(F.col("loss_ts").isNotNull())
            .select("claim_id", "policy_id", "loss_ts", "loss_estimate")
            .join(policies.select("policy_id", "policyholder_id"), "policy_id")
            .join(holders.select("policyholder_id", "full_name"), "policyholder_id")
            .select(F.col("policyholder_id").alias("customer_id"),
                    F.col("full_name").alias("customer_name"),
                    "claim_id",
                    F.col("loss_ts").alias("loss_at"),
                    F.col("loss_estimate").alias("loss_amount")))


def cust_loss_report(claims: DataFrame, policies: DataFrame, holders: DataFrame,
                     window: Column) -> DataFrame:
    """Claims whose loss time lies in ``window``, with customer and amount.

    The window filter is applied to the claims before the joins, so only the
    window's claims are joined; adaptive execution broadcasts that side when
    its measured size is small.
    """
    start, end = window["start_time"], window["end_exclusive"]
    in_window = claims.where((F.col("loss_ts") >= start) & (F.col("loss_ts") < end))
    return loss_rows(in_window, policies, holders)


def _date_range(date_col: str, start, end_exclusive) -> Column:
    """Predicate on a date column holding the date of the timestamp: every
    date from the window's first to its last day. On a table partitioned by
    that column it prunes partitions."""
    return F.col(date_col).between(F.to_date(start), F.to_date(end_exclusive - F.expr("INTERVAL 1 MICROSECOND")))


def period_filter(df: DataFrame, ts_col: str, schedule: str, as_of, closed: bool = False,
                  date_col: str | None = None) -> DataFrame:
    """Rows whose ``ts_col`` lies in the schedule's window for ``as_of``.

    Half-open by default. ``closed=True`` keeps ``start_time <= ts <= end_time``
    with ``end_time`` the last whole second, and so drops rows in the final
    fraction of a second. NULL timestamps are dropped either way. ``date_col``
    names a column holding the date of ``ts_col`` (typically the partition
    column); a range on it is added so the scan skips other dates.
    """
    window = window_for(schedule, _as_date(as_of))
    ts = F.col(ts_col)
    if closed:
        kept = df.where(ts.between(window["start_time"], window["end_time"]))
    else:
        kept = df.where((ts >= window["start_time"]) & (ts < window["end_exclusive"]))
    if date_col is not None:
        kept = kept.where(_date_range(date_col, window["start_time"], window["end_exclusive"]))
    return kept


# ---------------------------------------------------------------------------
# Backfills
# ---------------------------------------------------------------------------

def as_of_dates_holding(schedule: str, ts: Column) -> Column:
    """Array of the as-of dates whose ``schedule`` window holds ``ts``."""
    day = F.to_date(ts)
    if schedule == DAILY:
        return F.array(daily_as_of(ts))
    if schedule == WEEKLY:
        # The week starting on Saturday s is reported by as-of dates s+1 .. s+7.
        saturday = F.date_sub(day, F.dayofweek(day) % 7)
        return F.sequence(F.date_add(saturday, 1), F.date_add(saturday, 7))
    if schedule == MONTHLY:
        # Month m is reported by every as-of date of month m+1.
        month = F.trunc(day, "MM")
        return F.sequence(F.add_months(month, 1), F.date_sub(F.add_months(month, 2), 1))
    raise ValueError(f"unknown schedule {schedule!r}; expected one of {SCHEDULES}")


def _moved(d: _dt.date, days: int) -> _dt.date:
    """``d`` moved by ``days``, but not beyond the first or last possible date."""
    return _dt.date.fromordinal(min(max(d.toordinal() + days, 1), _dt.date.max.toordinal()))


def _earliest_start(first: _dt.date, schedules) -> _dt.datetime:
    """Earliest window start over as-of dates from ``first`` on (bound for pruning)."""
    d = first
    starts = []
    if DAILY in schedules:
        starts.append(_dt.datetime.combine(_moved(d, -1), _dt.time(17)))
    if WEEKLY in schedules:
        starts.append(_dt.datetime.combine(_moved(d, -8), _dt.time(0)))
    if MONTHLY in schedules:
        m = _moved(d.replace(day=1), -1).replace(day=1)
        starts.append(_dt.datetime.combine(m, _dt.time(0)))
    return min(starts)


def _latest_end(last: _dt.date, schedules) -> _dt.datetime:
    """Latest exclusive window end over as-of dates up to ``last``."""
    ends = []
    if DAILY in schedules:
        ends.append(_dt.datetime.combine(last, _dt.time(17)))
    if WEEKLY in schedules:
        ends.append(_dt.datetime.combine(_moved(last, 7), _dt.time(0)))
    if MONTHLY in schedules:
        ends.append(_dt.datetime.combine(last.replace(day=1), _dt.time(0)))
    return max(ends)


def to_date_value(d) -> _dt.date:
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d).strip())


def _tag_dates(schedule: str, dates: Column) -> Column:
    """Array of ``(schedule_type, as_of_date)`` structs for an array of dates."""
    def tag(d: Column) -> Column:
        return F.struct(F.lit(schedule).alias("schedule_type"), d.alias("as_of_date"))
    return F.transform(dates, tag)


def backfill(df: DataFrame, ts_col: str, first, last, schedules=SCHEDULES,
             with_window: bool = False, date_col: str | None = None) -> DataFrame:
    """Tag each row with every run (schedule, as-of date in ``[first, last]``)
    whose window holds its wall-clock ``ts_col``.

    Equals the union of :func:`period_filter` over those runs, computed in one
    scan with no join. The scan is first narrowed to the overall time range of
    the runs, and to its dates when ``date_col`` names the date of ``ts_col``.
    """
    first, last = to_date_value(first), to_date_value(last)
    schedules = tuple(schedules)
    lo, hi = _earliest_start(first, schedules), _latest_end(last, schedules)
    ts = F.col(ts_col)
    narrowed = df.where((ts >= wall_literal(lo)) & (ts < wall_literal(hi)))
    if date_col is not None:
        narrowed = narrowed.where(_date_range(date_col, wall_literal(lo), wall_literal(hi)))
    # One (schedule, as-of date) pair per run holding the row, as a flat array.
    pairs = F.flatten(F.array(*[_tag_dates(s, as_of_dates_holding(s, ts)) for s in schedules]))
    in_range = F.filter(pairs, lambda p: p["as_of_date"].between(F.lit(first), F.lit(last)))
    runs = (narrowed.select("*", F.explode(in_range).alias("_run"))
            .select("*", F.col("_run.schedule_type").alias("schedule_type"),
                    F.col("_run.as_of_date").alias("as_of_date"))
            .drop("_run"))
    if with_window:
        window = schedule_window(F.col("schedule_type"), F.col("as_of_date"))
        runs = runs.select("*", *flatten_window(window))
    return runs


def backfill_runs(df: DataFrame, ts_col: str, runs: DataFrame) -> DataFrame:
    """Tag each row with every run of ``runs`` whose window holds it.

    ``runs`` has ``schedule_type`` and ``as_of_date`` (any subset of dates,
    such as the runs a stopped backfill did not finish). The rows are tagged
    over the runs' overall date range in one scan, then kept for the listed
    runs only with an equi join on the run key. The runs are broadcast: there are
    a few for each date, however many rows, and the rows of other runs are
    dropped before anything is shuffled.
    """
    keys = runs.select("schedule_type", "as_of_date").distinct()
    summary = keys.agg(F.min("as_of_date").alias("first"), F.max("as_of_date").alias("last"),
                       F.collect_set("schedule_type").alias("schedules")).first()
    if not summary.schedules:
        return backfill(df, ts_col, _dt.date(1970, 1, 1), _dt.date(1970, 1, 1)).limit(0)
    unknown = set(summary.schedules) - set(SCHEDULES)
    if unknown:
        raise ValueError(f"unknown schedules {sorted(unknown)}")
    tagged = backfill(df, ts_col, summary.first, summary.last,
                      tuple(s for s in SCHEDULES if s in summary.schedules))
    return tagged.join(F.broadcast(keys), ["schedule_type", "as_of_date"], "left_semi")


def runs_range(runs: DataFrame) -> tuple[_dt.date, _dt.date, tuple[str, ...]]:
    """First and last as-of date and the schedules of a table of runs, or today's date and
    no schedule if it is empty."""
    row = runs.agg(F.min("as_of_date"), F.max("as_of_date"), F.collect_set("schedule_type")).first()
    today = _dt.date.today()
    return row[0] or today, row[1] or today, tuple(s for s in SCHEDULES if s in row[2])


def counts_by_run(rows: DataFrame, ts_col: str, runs: DataFrame) -> DataFrame:
    """``schedule_type, as_of_date, records`` for each run of ``runs`` whose window holds any
    of ``rows``.

    Every window begins and ends at midnight or 17:00. So the rows are counted by day and
    part of the day first, and only these totals, two for each day, are multiplied by the
    runs that they belong to.
    """
    ts = F.col(ts_col)
    evening = F.hour(ts) >= 17
    parts = rows.where(ts.isNotNull()).groupBy(F.to_date(ts).alias("day"), evening.alias("evening")).count()
    start = F.col("day").cast("timestamp_ntz") + F.when(F.col("evening"), F.expr("INTERVAL 17 HOURS")).otherwise(
        F.expr("INTERVAL 0 HOURS"))
    tagged = backfill_runs(parts.select("count", start.alias("part_start")), "part_start", runs)
    return tagged.groupBy("schedule_type", "as_of_date").agg(F.sum("count").alias("records"))


def payments_of_runs(payments: DataFrame, first, last, schedules) -> DataFrame:
    """Payments at the instants that the windows of runs with as-of dates in
    ``[first, last]`` can cover: a literal range on ``event_ts`` that reaches the Parquet
    scan, so a few dates read only their row groups."""
    lo, hi = _earliest_start(first, schedules), _latest_end(last, schedules)
    return payments.where(_instant_range("event_ts", wall_literal(lo), wall_literal(hi)))


def payment_runs(payments: DataFrame, first, last, schedules=SCHEDULES) -> DataFrame:
    """Payment report rows of every run (schedule, as-of date in
    ``[first, last]``), tagged with ``schedule_type`` and ``as_of_date``."""
    first, last = to_date_value(first), to_date_value(last)
    schedules = tuple(schedules)
    rows = payment_rows(settled_payments(payments_of_runs(payments, first, last, schedules)))
    tagged = backfill(rows, "paid_at", first, last, schedules)
    return tagged.select("schedule_type", "as_of_date", *PAYMENT_COLUMNS)


def payment_backfill(payments: DataFrame, first, last, date_col: str | None = None) -> DataFrame:
    """Daily payment report rows for every as-of date in ``[first, last]``,
    tagged with ``as_of_date``; one pass over the payments. ``date_col`` as
    in :func:`payment_report`."""
    first, last = to_date_value(first), to_date_value(last)
    lo = _dt.datetime.combine(first - _dt.timedelta(days=1), _dt.time(17))
    hi = _dt.datetime.combine(last, _dt.time(17))
    lo_c, hi_c = wall_literal(lo), wall_literal(hi)
    in_range = payments.where(_instant_range("event_ts", lo_c, hi_c))
    if date_col is not None:
        in_range = in_range.where(_date_range(date_col, lo_c, hi_c))
    rows = payment_rows(settled_payments(in_range))
    rows = rows.where((F.col("paid_at") >= lo_c) & (F.col("paid_at") < hi_c))
    return rows.select(daily_as_of("paid_at").alias("as_of_date"), *PAYMENT_COLUMNS)


def cust_loss_backfill(claims: DataFrame, policies: DataFrame, holders: DataFrame, first, last,
                       schedules=(WEEKLY, MONTHLY)) -> DataFrame:
    """Customer loss report rows for every as-of date in ``[first, last]`` and
    schedule, tagged with ``schedule_type`` and ``as_of_date``.

    A claim appears once per as-of date whose window holds it. Claims are
    joined to their holders before the rows are multiplied by run.
    """
    rows = loss_rows(claims, policies, holders)
    tagged = backfill(rows, "loss_at", first, last, schedules)
    return tagged.select("schedule_type", "as_of_date", *CUST_LOSS_COLUMNS)
