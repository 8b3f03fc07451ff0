"""Windowed reports, SQL templates, backfills and the scheduled batch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.functions.periods import window_for
from cadence.operators import reports as rp
from cadence.plans import jobs, outputs
from cadence.sources.tables import read_table
from comparing import assert_same_rows

D = dt.date


def pinned(sql: str, as_of: dt.date) -> str:
    """Reference SQL of a job run for ``as_of`` instead of today."""
    return sql.replace(jobs.TODAY_SQL, f"(SELECT DATE '{as_of.isoformat()}' AS d)")


@pytest.mark.parametrize("job,sql,as_of", [
    (jobs.payment_daily_report, jobs.PAYMENT_DAILY_REPORT_SQL, D(2022, 3, 15)),
    (jobs.payment_daily_report, jobs.PAYMENT_DAILY_REPORT_SQL, D(2022, 11, 7)),
    (jobs.cust_loss_weekly_report, jobs.CUST_LOSS_WEEKLY_REPORT_SQL, D(2022, 3, 12)),
    (jobs.cust_loss_weekly_report, jobs.CUST_LOSS_WEEKLY_REPORT_SQL, D(2022, 3, 16)),
    (jobs.cust_loss_monthly_report, jobs.CUST_LOSS_MONTHLY_REPORT_SQL, D(2022, 1, 10)),
])
def test_reports_match_reference(spark, sf, duck, out_root, job, sql, as_of):
    got = job(spark, sf, as_of, output_root=out_root).collect()
    expected = duck.sql(pinned(sql, as_of)).fetchall()
    assert len(expected) > 0
    assert_same_rows(got, expected)


def test_report_run_writes_manifest_and_outbox(spark, sf, out_root):
    now = dt.datetime(2022, 5, 14, 22, 5, tzinfo=dt.timezone.utc)  # 17:05 in Chicago
    rows = jobs.payment_daily_report(spark, sf, "2022-05-14", output_root=out_root, now=now).count()
    manifest = jobs.read_manifest(spark, out_root).collect()
    assert len(manifest) == 1 and manifest[0].records == rows
    assert manifest[0].output_name == "ACME_payment_daily_Report_05142022"
    assert manifest[0].run_ts == dt.datetime(2022, 5, 14, 17, 5)
    outbox = spark.read.parquet(f"{out_root}/outbox").collect()
    assert len(outbox) == 1 and outbox[0].routed
    assert outbox[0].subject == "05142022 : ACME Daily Payment Report"
    assert "2022-05-14 @ 17:05 PM" in outbox[0].body
    assert "2022-05-13 17:00:00 to 2022-05-14 16:59:59" in outbox[0].body


def test_empty_rerun_replaces_run(spark, sf, out_root, tmp_path):
    for day in ("2022-03-14", "2022-03-15"):
        assert jobs.payment_daily_report(spark, sf, day, output_root=out_root).count() > 0
    # The same date again, over tables whose payments are gone.
    read_table(spark, sf, "premium_payments").limit(0).write.parquet(str(tmp_path / "premium_payments.parquet"))
    read_table(spark, sf, "report_routes").write.parquet(str(tmp_path / "report_routes.parquet"))
    assert jobs.payment_daily_report(spark, str(tmp_path), "2022-03-15", output_root=out_root).count() == 0
    stored = outputs.read_runs(spark, jobs.runs_dir(out_root), "payment", jobs.REPORT_SCHEMAS["payment"])
    assert {r.as_of_date for r in stored.collect()} == {D(2022, 3, 14)}
    assert {r.as_of_date: r.records > 0 for r in jobs.read_manifest(spark, out_root).collect()} == {
        D(2022, 3, 14): True, D(2022, 3, 15): False}


def test_unknown_report_or_schedule_is_rejected(spark, sf):
    with pytest.raises(ValueError):
        jobs.named_report(spark, sf, "payments", "daily", "2022-03-15")
    with pytest.raises(ValueError):
        jobs.report_rows(spark, sf, "payment", "hourly", "2022-03-15")


def test_payment_backfill_equals_daily_runs(spark, sf):
    first, last = D(2022, 1, 1), D(2022, 1, 12)
    payments = read_table(spark, sf, "premium_payments")
    backfill = rp.payment_backfill(payments, first, last).collect()
    runs = []
    for i in range((last - first).days + 1):
        d = first + dt.timedelta(days=i)
        rows = rp.payment_report(payments, window_for("daily", F.lit(d))).collect()
        runs += [(d, *r) for r in rows]
    assert len(runs) > 0
    assert_same_rows(backfill, runs)


def test_loss_backfill_equals_runs(spark, sf):
    first, last = D(2022, 2, 25), D(2022, 3, 3)
    t = {n: read_table(spark, sf, n) for n in ("claims", "policies", "policyholders")}
    backfill = rp.cust_loss_backfill(t["claims"], t["policies"], t["policyholders"], first, last).collect()
    runs = []
    for schedule in ("weekly", "monthly"):
        for i in range((last - first).days + 1):
            d = first + dt.timedelta(days=i)
            rows = rp.cust_loss_report(t["claims"], t["policies"], t["policyholders"],
                                       window_for(schedule, F.lit(d))).collect()
            runs += [(schedule, d, *r) for r in rows]
    assert len(runs) > 0
    assert_same_rows(backfill, runs)


def test_scheduled_batch(spark, sf, duck, out_root):
    as_of = D(2022, 3, 1)
    got = jobs.scheduled_report_batch(spark, sf, as_of, output_root=out_root).collect()
    assert_same_rows(got, duck.sql(pinned(jobs.SCHEDULED_REPORT_BATCH_SQL, as_of)).fetchall())
    assert sum(r.routed for r in got) == 3 and any(r.records > 0 for r in got)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_stay_in_the_jvm(spark, sf):
    payments = read_table(spark, sf, "premium_payments")
    report = rp.payment_report(payments, window_for("daily", F.lit(D(2022, 3, 15))))
    plan = _plan(report)
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in plan
    backfill = jobs.tagged_rows(spark, sf, "cust_loss", D(2022, 1, 1), D(2022, 3, 31), ("weekly", "monthly"))
    for df in (report, backfill):
        text = _plan(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
        assert "EvalPython" not in text and "ArrowEvalPython" not in text
    scan = _plan(rp.payment_backfill(payments, D(2022, 1, 1), D(2022, 1, 31)))
    assert "ReadSchema: struct<payment_id:bigint,event_seq:int,policyholder_id:bigint," in scan


def test_results_do_not_depend_on_the_session_zone(spark, sf):
    from cadence.operators import payments as pm

    payments = read_table(spark, sf, "premium_payments")

    def run():
        return (jobs.report_rows(spark, sf, "payment", "daily", D(2022, 3, 15)).collect(),
                rp.payment_backfill(payments, D(2022, 3, 1), D(2022, 3, 31)).collect(),
                pm.payment_period_totals(payments).collect())

    in_utc = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(in_utc, elsewhere):
        assert len(a) > 0
        assert_same_rows(b, a)


@pytest.mark.parametrize("report_type,schedule,sql,as_of", [
    ("payment", "daily", jobs.PAYMENT_DAILY_REPORT_SQL, D(2022, 3, 15)),
    ("cust_loss", "weekly", jobs.CUST_LOSS_WEEKLY_REPORT_SQL, D(2022, 3, 16)),
    ("cust_loss", "monthly", jobs.CUST_LOSS_MONTHLY_REPORT_SQL, D(2022, 6, 1)),
])
def test_reports_on_odd_tables(spark, odd, report_type, schedule, sql, as_of):
    from comparing import duck_over

    got = jobs.report_rows(spark, odd, report_type, schedule, as_of).collect()
    assert_same_rows(got, duck_over(odd).sql(pinned(sql, as_of)).fetchall())


def test_backfills_on_odd_tables(spark, odd):
    from comparing import duck_over

    con = duck_over(odd)
    payments = jobs.tagged_rows(spark, odd, "payment", D(2021, 1, 1), D(2023, 3, 1), ("daily",))
    assert_same_rows(payments.drop("schedule_type").collect(), con.sql(jobs.PAYMENT_DAILY_BACKFILL_SQL).fetchall())
    first, last = jobs.data_range(spark, odd, "cust_loss", ("weekly", "monthly"))
    losses = jobs.tagged_rows(spark, odd, "cust_loss", first, last, ("weekly", "monthly"))
    assert_same_rows(losses.collect(), con.sql(jobs.CUST_LOSS_BACKFILL_SQL).fetchall())


def test_single_date_batch_reads_only_its_time_range(spark, sf):
    day = D(2022, 3, 15)
    payments = _plan(jobs.tagged_rows(spark, sf, "payment", day, day, ("daily", "weekly", "monthly")))
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in payments
    losses = _plan(jobs.tagged_rows(spark, sf, "cust_loss", day, day, ("daily", "weekly", "monthly")))
    assert "GreaterThanOrEqual(loss_ts" in losses


def test_date_column_prunes_partitions(spark, tmp_path):
    # Made-up rows spread over 60 days, stored partitioned by their date.
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(hours=11 * i, microseconds=i)) for i in range(130)]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz").withColumn("day", F.to_date("ts"))
    df.write.partitionBy("day").parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    for schedule in ("daily", "weekly", "monthly"):
        plain = rp.period_filter(stored, "ts", schedule, D(2024, 2, 1))
        pruned = rp.period_filter(stored, "ts", schedule, D(2024, 2, 1), date_col="day")
        assert_same_rows(pruned.collect(), plain.collect())
        assert "PartitionFilters: [isnotnull(day" in _plan(pruned)
    tagged = rp.backfill(stored, "ts", D(2024, 1, 10), D(2024, 1, 20), date_col="day")
    assert_same_rows(tagged.collect(), rp.backfill(stored, "ts", D(2024, 1, 10), D(2024, 1, 20)).collect())
    assert "PartitionFilters: [isnotnull(day" in _plan(tagged)


def test_reports_over_ingested_events_prune_dates(spark, sf, out_root):
    from cadence.plans import intake

    events = intake.payment_events_ingest(spark, sf, out_root)
    window = window_for("daily", F.lit(D(2022, 3, 15)))
    plain = rp.payment_report(events, window)
    pruned = rp.payment_report(events, window, date_col="event_date")
    assert "PartitionFilters: [isnotnull(event_date" in _plan(pruned)
    assert len(plain.collect()) > 0
    assert_same_rows(pruned.collect(), plain.collect())
    first, last = D(2022, 1, 1), D(2022, 1, 31)
    assert_same_rows(rp.payment_backfill(events, first, last, date_col="event_date").collect(),
                     rp.payment_backfill(events, first, last).collect())
