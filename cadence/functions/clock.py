"""Time zones, as-of dates and date overrides.

The reporting calendar runs on US/Central wall-clock time. Payment processor
and scheduler timestamps are UTC instants (``timestamp``); claim and policy
systems already store Central wall-clock time (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.periods import ColumnOrName, _col

REPORT_TZ = "America/Chicago"

# A date override is year-month-day with integer parts; zero padding is optional.
OVERRIDE_PATTERN = r"^(\d+)-(\d+)-(\d+)$"


def wall_clock(instant: ColumnOrName, tz: str = REPORT_TZ) -> Column:
    """Wall-clock time (``timestamp_ntz``) of a UTC instant in ``tz``.

    The UTC wall-clock time is built from the microseconds since 1970. A cast would
    go through the session zone, where an hour can occur twice.
    """
    seconds = F.unix_micros(_col(instant)).cast("decimal(20,0)") / F.lit(1_000_000)
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def wall_literal(value) -> Column:
    """A wall-clock ``timestamp_ntz`` literal from a naive ``datetime``.

    Built from text, so neither the Python process's zone nor the session
    zone can shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def instant_of(wall: ColumnOrName, tz: str = REPORT_TZ) -> Column:
    """The UTC instant (``timestamp``) of a wall-clock time in ``tz``."""
    return F.convert_timezone(F.lit(tz), F.current_timezone(), _col(wall)).cast("timestamp")


def parse_override(text: ColumnOrName) -> Column:
    """The date named by an override, or NULL when it is not a real date.

    Accepts ``2022-05-04`` and ``2022-5-4`` after trimming; rejects other forms
    such as ``05/04/2022`` and impossible dates such as ``2022-02-30``.
    """
    t = F.trim(_col(text))
    parts = [F.regexp_extract(t, OVERRIDE_PATTERN, i) for i in (1, 2, 3)]
    year, month, day = [F.when(p != "", p).try_cast("bigint") for p in parts]
    in_range = (year >= 1) & (year <= 9999) & month.between(1, 12) & day.between(1, 31)
    canonical = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(t.rlike(OVERRIDE_PATTERN) & in_range, F.try_to_date(canonical, "yyyy-MM-dd"))


def as_of_date(now_utc: ColumnOrName, override: ColumnOrName | None = None, tz: str = REPORT_TZ) -> Column:
    """The as-of date of a run: the ``tz`` calendar date of the instant
    ``now_utc``, or the date an override names. An override that is not a
    real date gives NULL."""
    clock = F.to_date(wall_clock(now_utc, tz))
    if override is None:
        return clock
    override = _col(override)
    return F.when(override.isNull(), clock).otherwise(parse_override(override))


def with_as_of(df, requested_at: str = "requested_at", odate: str = "odate",
               tz: str = REPORT_TZ, prefix: str = ""):
    """Add ``as_of_date``, ``run_ts`` and ``source`` for a request instant
    and an optional override.

    ``run_ts`` is the Central wall-clock time of the request; an override moves
    it to the override's date and keeps its time of day. ``source`` is
    ``clock``, ``override`` or ``invalid`` (an override that is not a real
    date, leaving ``as_of_date`` and ``run_ts`` NULL). The override is parsed
    once, in its own projection.
    """
    staged = df.select("*", wall_clock(requested_at, tz).alias("_wall"),
                       parse_override(odate).alias("_override"))
    od, wall, override = F.col(odate), F.col("_wall"), F.col("_override")
    time_of_day = wall - F.to_date(wall).cast("timestamp_ntz")
    return staged.select(
        *[F.col(c) for c in df.columns],
        F.when(od.isNull(), F.to_date(wall)).otherwise(override).alias(prefix + "as_of_date"),
        F.when(od.isNull(), wall).when(override.isNotNull(), override.cast("timestamp_ntz") + time_of_day)
        .alias(prefix + "run_ts"),
        F.when(od.isNull(), F.lit("clock")).when(override.isNotNull(), F.lit("override"))
        .otherwise(F.lit("invalid")).alias(prefix + "source"))


def today_in(tz: str = REPORT_TZ):
    """Today's date in ``tz`` on the driver's clock, as a ``datetime.date``."""
    import datetime
    from zoneinfo import ZoneInfo
    return datetime.datetime.now(ZoneInfo(tz)).date()
