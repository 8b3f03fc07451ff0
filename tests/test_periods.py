"""Reporting windows, period keys and as-of resolution."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.functions import (daily_window, flatten_window, monthly_window, parse_override,
                               prior_week_window, schedule_window, weekly_window, with_as_of)
from cadence.functions.clock import wall_clock
from cadence.functions.periods import (daily_as_of, daily_period_start, monthly_period_start,
                                       period_calendar, weekly_period_start)
from cadence.operators.reports import as_of_dates_holding, period_filter

D = dt.date
T = dt.datetime

# As-of date -> (daily, weekly, monthly, prior week) first and last days. The
# daily window runs 17:00 to 16:59:59, the others 00:00:00 to 23:59:59.
GOLDEN = {
    D(2022, 5, 13): ((D(2022, 5, 12), D(2022, 5, 13)), (D(2022, 5, 7), D(2022, 5, 13)),
                     (D(2022, 4, 1), D(2022, 4, 30)), (D(2022, 5, 5), D(2022, 5, 11))),
    D(2022, 5, 14): ((D(2022, 5, 13), D(2022, 5, 14)), (D(2022, 5, 7), D(2022, 5, 13)),
                     (D(2022, 4, 1), D(2022, 4, 30)), (D(2022, 5, 5), D(2022, 5, 11))),
    D(2022, 5, 15): ((D(2022, 5, 14), D(2022, 5, 15)), (D(2022, 5, 14), D(2022, 5, 20)),
                     (D(2022, 4, 1), D(2022, 4, 30)), (D(2022, 5, 5), D(2022, 5, 11))),
    D(2022, 5, 18): ((D(2022, 5, 17), D(2022, 5, 18)), (D(2022, 5, 14), D(2022, 5, 20)),
                     (D(2022, 4, 1), D(2022, 4, 30)), (D(2022, 5, 12), D(2022, 5, 18))),
    D(2022, 5, 23): ((D(2022, 5, 22), D(2022, 5, 23)), (D(2022, 5, 21), D(2022, 5, 27)),
                     (D(2022, 4, 1), D(2022, 4, 30)), (D(2022, 5, 12), D(2022, 5, 18))),
    D(2023, 3, 1): ((D(2023, 2, 28), D(2023, 3, 1)), (D(2023, 2, 25), D(2023, 3, 3)),
                    (D(2023, 2, 1), D(2023, 2, 28)), (D(2023, 2, 23), D(2023, 3, 1))),
    D(2024, 1, 1): ((D(2023, 12, 31), D(2024, 1, 1)), (D(2023, 12, 30), D(2024, 1, 5)),
                    (D(2023, 12, 1), D(2023, 12, 31)), (D(2023, 12, 21), D(2023, 12, 27))),
    D(2024, 3, 10): ((D(2024, 3, 9), D(2024, 3, 10)), (D(2024, 3, 9), D(2024, 3, 15)),
                     (D(2024, 2, 1), D(2024, 2, 29)), (D(2024, 2, 29), D(2024, 3, 6))),
    D(2024, 11, 3): ((D(2024, 11, 2), D(2024, 11, 3)), (D(2024, 11, 2), D(2024, 11, 8)),
                     (D(2024, 10, 1), D(2024, 10, 31)), (D(2024, 10, 24), D(2024, 10, 30))),
    D(2024, 12, 31): ((D(2024, 12, 30), D(2024, 12, 31)), (D(2024, 12, 28), D(2025, 1, 3)),
                      (D(2024, 11, 1), D(2024, 11, 30)), (D(2024, 12, 19), D(2024, 12, 25))),
}


def _windows(spark, dates, builder):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    rows = df.select("d", *flatten_window(builder(F.col("d")))).collect()
    return {r.d: (r.start_time, r.end_time, r.end_exclusive) for r in rows}


@pytest.mark.parametrize("index,builder", [(0, daily_window), (1, weekly_window),
                                           (2, monthly_window), (3, prior_week_window)])
def test_golden_windows(spark, index, builder):
    got = _windows(spark, list(GOLDEN), builder)
    for d, expected in GOLDEN.items():
        first, last = expected[index]
        if index == 0:
            start, end = T.combine(first, dt.time(17)), T.combine(last, dt.time(16, 59, 59))
        else:
            start, end = T.combine(first, dt.time(0)), T.combine(last, dt.time(23, 59, 59))
        assert got[d][0] == start, (d, got[d])
        assert got[d][1] == end, (d, got[d])
        assert got[d][2] == end + dt.timedelta(seconds=1)


def test_window_types_are_wall_clock(spark):
    df = spark.range(1).select(*flatten_window(daily_window(F.lit(D(2024, 1, 15)))))
    assert {f.dataType.typeName() for f in df.schema.fields} == {"timestamp_ntz"}


def test_consecutive_windows_tile_time(spark):
    """Daily windows of consecutive dates meet exactly; so do the weekly
    windows of consecutive Saturdays and the monthly windows of consecutive
    first days."""
    days = [D(2023, 12, 1) + dt.timedelta(days=i) for i in range(500)]
    daily = _windows(spark, days, daily_window)
    for a, b in zip(days, days[1:]):
        assert daily[a][2] == daily[b][0]
    saturdays = [d for d in days if d.weekday() == 5]
    weekly = _windows(spark, [s + dt.timedelta(days=1) for s in saturdays], weekly_window)
    starts = sorted(weekly.values())
    for a, b in zip(starts, starts[1:]):
        assert a[2] == b[0]
    firsts = [d for d in days if d.day == 1]
    monthly = sorted(_windows(spark, firsts, monthly_window).values())
    for a, b in zip(monthly, monthly[1:]):
        assert a[2] == b[0]


def test_unknown_schedule_has_no_window(spark):
    row = spark.range(1).select(
        schedule_window(F.lit("hourly"), F.lit(D(2022, 5, 14))).alias("w"),
        schedule_window(F.lit("weekly"), F.lit(None).cast("date")).alias("n")).first()
    assert row.w is None and row.n is None


def test_period_keys_invert_windows(spark):
    """Every timestamp lies in the window of each as-of date its key names."""
    base = T(2023, 12, 25)
    stamps = [base + dt.timedelta(hours=7 * i, microseconds=137 * i) for i in range(400)]
    stamps += [T(2024, 1, 14, 17, 0), T(2024, 1, 14, 16, 59, 59, 999999), T(2024, 3, 1, 0, 0)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    checks = []
    for schedule, builder in (("daily", daily_window), ("weekly", weekly_window), ("monthly", monthly_window)):
        exploded = df.select("ts", F.explode(as_of_dates_holding(schedule, F.col("ts"))).alias("d"))
        w = builder(F.col("d"))
        bad = exploded.where(~((F.col("ts") >= w["start_time"]) & (F.col("ts") < w["end_exclusive"])))
        checks.append(bad.count())
    assert checks == [0, 0, 0]
    row_counts = df.select(F.size(as_of_dates_holding("weekly", F.col("ts"))).alias("n")).distinct().collect()
    assert [r.n for r in row_counts] == [7]
    keys = df.select("ts", daily_period_start("ts").alias("ds"), weekly_period_start("ts").alias("ws"),
                     monthly_period_start("ts").alias("ms"), daily_as_of("ts").alias("d")).collect()
    for r in keys:
        assert r.ds <= r.ts < r.ds + dt.timedelta(days=1)
        assert r.ws <= r.ts < r.ws + dt.timedelta(days=7) and r.ws.weekday() == 5
        assert r.ms <= r.ts and r.ms.day == 1 and (r.ms.month == r.ts.month)
        assert r.ds == T.combine(r.d - dt.timedelta(days=1), dt.time(17))


def test_calendar_covers_every_date_and_schedule(spark):
    cal = period_calendar(spark, D(2024, 1, 30), D(2024, 3, 2), ("daily", "weekly", "monthly"))
    assert cal.count() == 33 * 3
    feb = cal.where((F.col("as_of_date") == D(2024, 3, 1)) & (F.col("schedule_type") == "monthly")).first()
    assert feb.start_time == T(2024, 2, 1) and feb.end_exclusive == T(2024, 3, 1)


def test_override_parsing(spark):
    # Made-up overrides, as people type them.
    cases = {"2022-5-4": D(2022, 5, 4), " 2022-05-04 ": D(2022, 5, 4), "2022-02-30": None,
             "05/04/2022": None, "2022-13-01": None, "": None, "0-01-01": None, "2024-02-29": D(2024, 2, 29),
             "2023-02-29": None, "2022-5-4x": None}
    df = spark.createDataFrame([(k,) for k in cases], "o string")
    got = {r.o: r.d for r in df.select("o", parse_override("o").alias("d")).collect()}
    assert got == cases


def test_as_of_resolution(spark):
    rows = [(1, T(2024, 1, 15, 5, 59, 59), None), (2, T(2024, 1, 15, 6, 0, 0), None),
            (3, T(2024, 7, 15, 4, 59, 59), None), (4, T(2024, 7, 15, 5, 0, 0), None),
            (5, T(2024, 7, 15, 5, 0, 0), "2022-5-4"), (6, T(2024, 7, 15, 5, 0, 0), "2022-02-30")]
    df = spark.createDataFrame(rows, "id int, now_utc timestamp_ntz, odate string") \
        .withColumn("requested_at", F.col("now_utc").cast("timestamp"))
    got = {r.id: (r.as_of_date, r.run_ts, r.source) for r in with_as_of(df).collect()}
    assert got[1] == (D(2024, 1, 14), T(2024, 1, 14, 23, 59, 59), "clock")
    assert got[2] == (D(2024, 1, 15), T(2024, 1, 15, 0, 0), "clock")
    assert got[3][0] == D(2024, 7, 14) and got[4][0] == D(2024, 7, 15)
    assert got[5] == (D(2022, 5, 4), T(2022, 5, 4, 0, 0), "override")
    assert got[6] == (None, None, "invalid")


def test_boundary_rows(spark):
    rows = [(1, T(2024, 1, 14, 16, 59, 59, 999999)), (2, T(2024, 1, 14, 17)),
            (3, T(2024, 1, 15, 16, 59, 59)), (4, T(2024, 1, 15, 16, 59, 59, 500000)),
            (5, T(2024, 1, 15, 17)), (6, None)]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz")
    half_open = {r.id for r in period_filter(df, "ts", "daily", D(2024, 1, 15)).collect()}
    closed = {r.id for r in period_filter(df, "ts", "daily", D(2024, 1, 15), closed=True).collect()}
    assert half_open == {2, 3, 4}
    assert closed == {2, 3}


def test_as_of_date_column(spark):
    from cadence.functions import as_of_date
    rows = [(T(2024, 1, 15, 5, 59, 59), None), (T(2024, 7, 15, 5, 0, 0), "2022-5-4"),
            (T(2024, 7, 15, 5, 0, 0), "2022-02-30")]
    df = spark.createDataFrame(rows, "now_utc timestamp_ntz, override string") \
        .withColumn("now_utc", F.col("now_utc").cast("timestamp"))
    got = [r.d for r in df.select(as_of_date("now_utc", "override").alias("d")).collect()]
    assert got == [D(2024, 1, 14), D(2022, 5, 4), None]
    assert df.select(as_of_date("now_utc").alias("d")).first().d == D(2024, 1, 14)


def test_backfill_over_a_subset_of_runs(spark):
    from cadence.operators.reports import backfill, backfill_runs
    stamps = [T(2024, 1, 1) + dt.timedelta(hours=5 * i) for i in range(300)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "id int, ts timestamp_ntz")
    runs = spark.createDataFrame([("daily", D(2024, 1, 3)), ("daily", D(2024, 1, 20)),
                                  ("weekly", D(2024, 1, 14)), ("monthly", D(2024, 2, 5))],
                                 "schedule_type string, as_of_date date")
    got = {(r.schedule_type, r.as_of_date, r.id) for r in backfill_runs(df, "ts", runs).collect()}
    full = {(r.schedule_type, r.as_of_date, r.id)
            for r in backfill(df, "ts", D(2024, 1, 3), D(2024, 2, 5)).collect()}
    wanted = {(s, d) for s, d in [("daily", D(2024, 1, 3)), ("daily", D(2024, 1, 20)),
                                  ("weekly", D(2024, 1, 14)), ("monthly", D(2024, 2, 5))]}
    assert got == {k for k in full if (k[0], k[1]) in wanted}
    assert {(s, d) for s, d, _ in got} == wanted


def test_rows_of_other_runs_are_not_shuffled(spark):
    from cadence.operators.reports import backfill_runs
    df = spark.createDataFrame([(1, T(2024, 1, 2))], "id int, ts timestamp_ntz")
    runs = spark.createDataFrame([("monthly", D(2024, 2, 5))], "schedule_type string, as_of_date date")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = backfill_runs(df, "ts", runs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_wall_clock_when_the_session_zone_repeats_an_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.range(1).select(*(
            wall_clock(F.timestamp_micros(F.lit(micros))).cast("string")
            for micros in (1667712600000000, 1667716200000001, -1))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(times) == ("2022-11-06 00:30:00", "2022-11-06 01:30:00.000001", "1969-12-31 17:59:59.999999")
