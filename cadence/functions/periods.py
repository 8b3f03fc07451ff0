"""Reporting windows and period keys as Spark Column expressions.

A window is a struct of three wall-clock timestamps without zone:
``start_time`` (inclusive), ``end_exclusive`` and ``end_time``, the last whole
second before ``end_exclusive`` that a closed ``BETWEEN`` would use.

Windows of an as-of date ``d``:

* daily -- 17:00 on ``d - 1`` to 17:00 on ``d``;
* weekly -- the Saturday-to-Saturday week holding ``d - 1``, so a Saturday run
  covers the week just finished and other days the week in progress;
* monthly -- the whole previous calendar month (January gives December);
* prior week -- Thursday to Wednesday, ending on the latest Wednesday on or
  before ``d``.

Period keys invert the windows: they map a timestamp to the start of the
window that holds it, which turns "which runs contain this row" into an equi
join instead of a range join.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]

DAILY = "daily"
WEEKLY = "weekly"
MONTHLY = "monthly"
SCHEDULES = (DAILY, WEEKLY, MONTHLY)

# Daily windows turn over at 17:00 wall-clock time.
DAILY_CUTOFF_HOUR = 17

WINDOW_FIELDS = ("start_time", "end_time", "end_exclusive")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ntz(date_col: Column) -> Column:
    return date_col.cast("timestamp_ntz")


def _hours(n: int) -> Column:
    return F.expr(f"INTERVAL {n} HOURS")


def window_struct(start: Column, end_exclusive: Column) -> Column:
    """Build the window struct from its inclusive start and exclusive end."""
    return F.struct(
        start.alias("start_time"),
        (end_exclusive - F.expr("INTERVAL 1 SECOND")).alias("end_time"),
        end_exclusive.alias("end_exclusive"),
    )


def daily_window(d: ColumnOrName) -> Column:
    d = _col(d)
    return window_struct(
        _ntz(F.date_sub(d, 1)) + _hours(DAILY_CUTOFF_HOUR),
        _ntz(d) + _hours(DAILY_CUTOFF_HOUR),
    )


def _saturday_on_or_before(day: Column) -> Column:
    # dayofweek: Sunday = 1 ... Saturday = 7, so dayofweek % 7 counts the days
    # since the last Saturday.
    return F.date_sub(day, F.dayofweek(day) % 7)


def weekly_window(d: ColumnOrName) -> Column:
    start = _saturday_on_or_before(F.date_sub(_col(d), 1))
    return window_struct(_ntz(start), _ntz(F.date_add(start, 7)))


def monthly_window(d: ColumnOrName) -> Column:
    this_month = F.trunc(_col(d), "MM")
    return window_struct(_ntz(F.add_months(this_month, -1)), _ntz(this_month))


def prior_week_window(d: ColumnOrName) -> Column:
    d = _col(d)
    # weekday: Monday = 0 ... Wednesday = 2 ... Sunday = 6.
    last_wednesday = F.date_sub(d, (F.weekday(d) + 5) % 7)
    return window_struct(_ntz(F.date_sub(last_wednesday, 6)), _ntz(F.date_add(last_wednesday, 1)))


def schedule_window(schedule: ColumnOrName, d: ColumnOrName) -> Column:
    """The window of ``d`` for each row's schedule; NULL for unknown
    schedules and NULL dates."""
    schedule, d = _col(schedule), _col(d)
    known = d.isNotNull()
    return (F.when(known & (schedule == DAILY), daily_window(d))
            .when(known & (schedule == WEEKLY), weekly_window(d))
            .when(known & (schedule == MONTHLY), monthly_window(d)))


def window_for(schedule: str, d: ColumnOrName) -> Column:
    """The window of a schedule known when the plan is built."""
    builders = {DAILY: daily_window, WEEKLY: weekly_window, MONTHLY: monthly_window}
    if schedule not in builders:
        raise ValueError(f"unknown schedule {schedule!r}; expected one of {SCHEDULES}")
    return builders[schedule](d)


def flatten_window(window: Column, prefix: str = "") -> list[Column]:
    """The three window fields as top-level columns."""
    return [window[f].alias(prefix + f) for f in WINDOW_FIELDS]


# ---------------------------------------------------------------------------
# Period keys: the start of the window holding a wall-clock timestamp.
# ---------------------------------------------------------------------------

def daily_as_of(ts: ColumnOrName) -> Column:
    """The as-of date whose daily window holds ``ts``: 17:00 starts the next
    day's window, so shift by the 7 hours to midnight and take the date."""
    return F.to_date(_col(ts) + _hours(24 - DAILY_CUTOFF_HOUR))


def daily_period_start(ts: ColumnOrName) -> Column:
    return _ntz(F.date_sub(daily_as_of(ts), 1)) + _hours(DAILY_CUTOFF_HOUR)


def weekly_period_start(ts: ColumnOrName) -> Column:
    return _ntz(_saturday_on_or_before(F.to_date(_col(ts))))


def monthly_period_start(ts: ColumnOrName) -> Column:
    return _ntz(F.trunc(F.to_date(_col(ts)), "MM"))


def period_start(schedule: ColumnOrName, ts: ColumnOrName) -> Column:
    schedule, ts = _col(schedule), _col(ts)
    return (F.when(schedule == DAILY, daily_period_start(ts))
            .when(schedule == WEEKLY, weekly_period_start(ts))
            .when(schedule == MONTHLY, monthly_period_start(ts)))


def period_calendar(spark, first, last, schedules=SCHEDULES):
    """One row per as-of date in ``[first, last]`` and schedule, with its window.

    The calendar is generated on the executors from the two bounds; its size
    is the number of days times the number of schedules.
    """
    unknown = [s for s in schedules if s not in SCHEDULES]
    if unknown:
        raise ValueError(f"unknown schedules {unknown}")
    bounds = spark.range(1).select(
        F.to_date(F.lit(str(first))).alias("first"), F.to_date(F.lit(str(last))).alias("last"))
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("as_of_date"))
    runs = days.select("as_of_date", F.explode(F.array(*[F.lit(s) for s in schedules])).alias("schedule_type"))
    window = schedule_window(F.col("schedule_type"), F.col("as_of_date"))
    return runs.select("as_of_date", "schedule_type", *flatten_window(window))
