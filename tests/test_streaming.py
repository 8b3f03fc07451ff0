"""Streaming jobs: duplicates, late rows and restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from cadence.operators import payments as pm
from cadence.operators import reports as rp
from cadence.sources.tables import PREMIUM_PAYMENTS_SCHEMA
from cadence.streaming import payments as sp
from comparing import assert_same_rows

UTC = dt.timezone.utc


def _event(pid, seq, kind, event_ts, received_at, amount="10.00", policy=7, holder=70):
    return (pid, seq, policy, holder, kind, decimal.Decimal(amount), "USD", "card", event_ts, received_at,
            f"pr_{pid}_{seq}", None, None)


def _batches():
    """Made-up deliveries in three files: repeats within and across files,
    a settlement received two days late, and a payment whose later event
    arrives before its earlier one."""
    t = dt.datetime(2022, 3, 14, 20, 0, tzinfo=UTC)  # 15:00 in Chicago
    a = [_event(1, 1, "authorized", t, t + dt.timedelta(minutes=1)),
         _event(1, 2, " Settled", t + dt.timedelta(minutes=2), t + dt.timedelta(minutes=3)),
         _event(1, 2, " Settled", t + dt.timedelta(minutes=2), t + dt.timedelta(minutes=3)),
         _event(2, 1, "authorized", t, t + dt.timedelta(minutes=5), holder=71)]
    b = [_event(2, 3, "REFUNDED", t + dt.timedelta(hours=5), t + dt.timedelta(hours=5, minutes=1), holder=71),
         _event(3, 1, "settled", t + dt.timedelta(hours=1), t + dt.timedelta(days=2), amount="5.50", holder=None)]
    c = [_event(2, 2, "settled", t + dt.timedelta(hours=2), t + dt.timedelta(days=2, hours=1), holder=71),
         _event(1, 2, " Settled", t + dt.timedelta(minutes=2), t + dt.timedelta(minutes=3))]
    # Payment 4 was delivered before any of these, but its file comes last.
    d = [_event(4, 1, "settled", t - dt.timedelta(days=9), t - dt.timedelta(days=7)), *c]
    return [a, b, c, d]


def _run(spark, tmp, start):
    source, out, ckpt = (os.path.join(tmp, n) for n in ("source", "out", "ckpt"))
    batches = _batches()
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PREMIUM_PAYMENTS_SCHEMA).coalesce(1).write.parquet(f"{source}/{i:03d}")
        # Stop after every file and restart from the checkpoint.
        query = start(sp.read_deliveries(spark, source + "/*", files_per_batch=1), out, ckpt, True)
        query.awaitTermination()
    everything = spark.createDataFrame([r for rows in batches for r in rows], PREMIUM_PAYMENTS_SCHEMA)
    return out, everything


def test_settled_stream_equals_backfill(spark, tmp_path):
    out, everything = _run(spark, str(tmp_path), sp.start_settled_payments)
    got = spark.read.parquet(out).select("as_of_date", *rp.PAYMENT_COLUMNS).collect()
    expected = rp.payment_backfill(everything, dt.date(2022, 3, 1), dt.date(2022, 3, 31)).collect()
    assert len(got) == 4
    assert_same_rows(got, expected)


def test_status_stream_equals_batch_state(spark, tmp_path):
    out, everything = _run(spark, str(tmp_path), sp.start_payment_status)
    got = sp.read_status(spark, out).collect()
    assert_same_rows(got, pm.payment_status_current(everything).collect())
    by_id = {r.payment_id: r for r in got}
    assert by_id[2].status == "refunded" and by_id[2].events == 3 and by_id[1].events == 2


def test_period_totals_stream_revises_late_periods(spark, tmp_path):
    out, everything = _run(spark, str(tmp_path), sp.start_period_totals)
    got = spark.read.parquet(out).select("as_of_date", "payments", "amount_total", "payers").collect()
    assert_same_rows(got, pm.payment_period_totals(everything).collect())
    by_date = {r.as_of_date: (r.payments, r.amount_total, r.payers) for r in got}
    # Payment 2 settles at 17:00 in Chicago, which opens the next day's window.
    assert by_date == {dt.date(2022, 3, 14): (2, decimal.Decimal("15.50"), 1),
                       dt.date(2022, 3, 15): (1, decimal.Decimal("10.00"), 1),
                       dt.date(2022, 3, 5): (1, decimal.Decimal("10.00"), 1)}


def test_late_row_alerts(spark, tmp_path):
    out, everything = _run(spark, str(tmp_path), sp.start_late_row_alerts)
    got = {(r.payment_id, r.event_seq): r for r in spark.read.parquet(out).collect()}
    assert set(got) == {(2, 2), (3, 1), (4, 1)}
    # Event at 16:00 Chicago on 2022-03-14; its window closes at 17:00 and
    # the row arrives at 15:00 two days later.
    assert got[(3, 1)].as_of_date == dt.date(2022, 3, 14)
    assert got[(3, 1)].delay_seconds == 2 * 86400 - 2 * 3600
    batch = pm.late_rows(rp.settled_payments(everything)).collect()
    assert_same_rows([(r.payment_id, r.event_seq, r.as_of_date, r.delay_seconds) for r in got.values()], batch)


def test_upsert_is_idempotent(spark, tmp_path, sf):
    table = str(tmp_path / "status")
    payments = spark.read.parquet(f"{sf}/premium_payments.parquet")
    cutoff = F.lit(dt.datetime(2022, 7, 1, tzinfo=UTC))
    sp.upsert_status(spark, table, payments.where(F.col("received_at") < cutoff))
    batch = payments.where(F.col("received_at") >= cutoff)
    sp.upsert_status(spark, table, batch)
    once = sp.read_status(spark, table).collect()
    sp.upsert_status(spark, table, batch)
    assert_same_rows(sp.read_status(spark, table).collect(), once)
    assert_same_rows(once, pm.payment_status_current(payments).collect())


def test_batch_opens_only_the_partitions_of_its_dates(spark, tmp_path):
    table = str(tmp_path / "alerts")
    schema = "payment_id bigint, event_seq int, as_of_date date"
    days = [dt.date(2022, 3, d) for d in range(1, 6)]
    first = spark.createDataFrame([(i, 1, d) for i, d in enumerate(days)], schema)
    assert sorted(sp.append_new(first, table)) == days
    # Made-up damage: a file of another day that can't be read, nor can its columns.
    os.makedirs(f"{table}/as_of_date=2022-02-28")
    for name in ("part-00000.parquet", "_metadata"):
        with open(f"{table}/as_of_date=2022-02-28/{name}", "w") as f:
            f.write("damaged")
    again = spark.createDataFrame([(1, 1, days[1]), (1, 1, days[1]), (9, 1, days[1]), (9, 1, days[1])], schema)
    assert sp.append_new(again, table) == [days[1]]
    held = spark.read.schema(schema).option("basePath", table).parquet(f"{table}/as_of_date=2022-03-*")
    assert sorted(r.payment_id for r in held.collect()) == [0, 1, 2, 3, 4, 9]
