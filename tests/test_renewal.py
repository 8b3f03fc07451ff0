"""Requested runs, payment batches, the audit of stored runs and database reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.functions.periods import SCHEDULES, period_calendar
from cadence.operators import reports as rp
from cadence.plans import jobs, outputs, renewal
from cadence.sources.tables import read_table
from comparing import assert_same_rows, duck_over

D = dt.date
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_requested_runs_match_reference_and_repeat(spark, sf, duck, out_root):
    expected = duck.sql(renewal.REQUESTED_REPORT_RUNS_SQL).fetchall()
    for _ in range(2):
        got = renewal.requested_report_runs(spark, sf, output_root=out_root).collect()
        assert_same_rows(got, expected)
    assert any(r.records == 0 for r in got) and any(r.records for r in got)
    # Stored rows are those of single runs.
    run = max((r for r in got if r.report_type == "payment"), key=lambda r: r.records)
    stored = outputs.read_runs(spark, jobs.runs_dir(out_root), "payment", jobs.REPORT_SCHEMAS["payment"])
    stored = stored.where((F.col("schedule_type") == run.schedule_type) & (F.col("as_of_date") == F.lit(run.as_of_date)))
    assert_same_rows(stored.select(*rp.PAYMENT_COLUMNS).collect(),
                     jobs.report_rows(spark, sf, "payment", run.schedule_type, run.as_of_date).collect())
    outbox = spark.read.parquet(f"{out_root}/outbox")
    assert outbox.count() == 2 * len(got)
    assert outbox.where("routed").count() == 2 * sum(r.routed for r in got)


def test_requested_runs_on_odd_tables(spark, odd, out_root):
    got = renewal.requested_report_runs(spark, odd, output_root=out_root).collect()
    assert_same_rows(got, duck_over(odd).sql(renewal.REQUESTED_REPORT_RUNS_SQL).fetchall())


def test_batches_renew_only_what_they_change(spark, sf, out_root):
    payments = read_table(spark, sf, "premium_payments").where("event_ts < '2021-04-01'")
    late = F.pmod(F.xxhash64("payment_id"), F.lit(40)) == 0
    first = renewal.load_payment_batch(spark, payments.where(~late), output_root=out_root).collect()
    assert first and all(r.records_before == 0 for r in first)
    batch = payments.where(late & (F.col("event_ts") < "2021-02-01"))
    changed = renewal.load_payment_batch(spark, batch, output_root=out_root).collect()
    settled = {r.as_of_date for r in rp.payment_backfill(batch, "2021-01-01", "2021-04-02").collect()}
    assert {r.as_of_date for r in changed} == settled
    assert 0 < len(settled) < len(first)
    assert renewal.load_payment_batch(spark, batch, output_root=out_root).count() == 0
    stored = outputs.read_runs(spark, jobs.runs_dir(out_root), "payment", jobs.REPORT_SCHEMAS["payment"])
    loaded = payments.where(~late).unionByName(batch)
    expected = rp.payment_backfill(loaded, "2021-01-01", "2021-04-02")
    assert_same_rows(stored.select("as_of_date", *rp.PAYMENT_COLUMNS).collect(), expected.collect())
    attempts = outputs.all_rows(spark, f"{out_root}/manifest", jobs.MANIFEST_SCHEMA).groupBy("as_of_date").count()
    assert {r.as_of_date for r in attempts.where("count = 2").collect()} == settled & {r.as_of_date for r in first}


def test_stopped_load_is_finished_by_the_next(spark, sf, out_root, monkeypatch):
    payments = read_table(spark, sf, "premium_payments").where("event_ts < '2021-02-01'")

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "store_runs", stopped)
        with pytest.raises(RuntimeError):
            renewal.load_payment_batch(spark, payments, output_root=out_root)
    got = renewal.load_payment_batch(spark, payments.limit(0), output_root=out_root).collect()
    expected = rp.payment_backfill(payments, "2021-01-01", "2021-02-02").groupBy("as_of_date").count().collect()
    assert_same_rows([(r.as_of_date, r.records_after) for r in got], expected)


def test_counts_by_run_equal_the_backfill(spark, sf):
    runs = period_calendar(spark, D(2022, 1, 20), D(2022, 3, 10), SCHEDULES).select("schedule_type", "as_of_date")
    runs = runs.where("day(as_of_date) % 3 = 0")
    facts = rp.payment_rows(rp.settled_payments(read_table(spark, sf, "premium_payments")))
    got = rp.counts_by_run(facts, "paid_at", runs)
    expected = rp.backfill_runs(facts, "paid_at", runs).groupBy("schedule_type", "as_of_date").count()
    assert_same_rows(got.collect(), expected.collect())


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_audit_matches_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = duck_over(folder).sql(renewal.RUN_HISTORY_AUDIT_SQL).fetchall()
    got = renewal.run_history_audit(spark, folder).collect()
    assert_same_rows(got, expected)
    if tables == "sf":
        assert any(r.stored_records > r.fresh_records for r in got)
        assert any(r.stored_records < r.fresh_records for r in got)


def test_prior_week_matches_reference(spark, sf, duck, out_root):
    got = renewal.prior_week_report(spark, sf, output_root=out_root).collect()
    assert_same_rows(got, duck.sql(renewal.PRIOR_WEEK_REPORT_SQL).fetchall())
    assert {r.report_type for r in got} == {"payment", "cust_loss"}
    assert jobs.read_manifest(spark, out_root).count() == 2
