"""Storing runs: reruns, empty runs, CSV round trips, manifests, outbox and
restarts."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from cadence.functions.periods import flatten_window, schedule_window
from cadence.operators import bookkeeping
from cadence.plans import jobs, outputs
from cadence.sources.tables import read_table
from comparing import assert_same_rows

D = dt.date
T = dt.datetime
SCHEMA = "schedule_type string, as_of_date date, id int, note string, amount decimal(12,2), ts timestamp_ntz"
VALUES = "id int, note string, amount decimal(12,2), ts timestamp_ntz"

# Made-up report rows with awkward text, NULLs and microseconds.
ODD_ROWS = [
    ("daily", D(2024, 1, 15), 1, None, decimal.Decimal("1.10"), T(2024, 1, 15, 1, 2, 3, 456789)),
    ("daily", D(2024, 1, 15), 2, "", None, None),
    ("daily", D(2024, 1, 15), 3, "comma, inside", decimal.Decimal("-0.05"), T(2024, 1, 14, 17, 0)),
    ("daily", D(2024, 1, 15), 4, 'say "hi"', decimal.Decimal("1234567890.12"), T(2024, 1, 15, 16, 59, 59, 500000)),
    ("daily", D(2024, 1, 16), 5, "two\nlines", decimal.Decimal("0.00"), T(2024, 1, 16, 0, 0, 0, 1)),
    ("daily", D(2024, 1, 16), 6, "  outer spaces  ", decimal.Decimal("7.70"), T(2024, 1, 16, 8, 0)),
    ("daily", D(2024, 1, 16), 7, "\\N", decimal.Decimal("1.00"), T(2024, 1, 16, 9, 0)),
]


def _write_and_read(spark, root, rows, runs, fmt):
    df = spark.createDataFrame(rows, SCHEMA)
    outputs.write_runs(df, root, "demo", runs, fmt)
    back = outputs.read_runs(spark, root, "demo", spark.createDataFrame([], VALUES).schema, fmt)
    return back.select("schedule_type", "as_of_date", "id", "note", "amount", "ts").collect()


def test_parquet_reruns_replace_only_their_run(spark, out_root):
    runs = [("daily", D(2024, 1, 15)), ("daily", D(2024, 1, 16))]
    back = _write_and_read(spark, out_root, ODD_ROWS, runs, "parquet")
    assert_same_rows(back, ODD_ROWS)
    changed = [(s, d, i, "again", a, t) for s, d, i, _, a, t in ODD_ROWS if d == D(2024, 1, 15)]
    back = _write_and_read(spark, out_root, changed, [("daily", D(2024, 1, 15))], "parquet")
    assert_same_rows(back, changed + [r for r in ODD_ROWS if r[1] == D(2024, 1, 16)])
    back = _write_and_read(spark, out_root, [], [("daily", D(2024, 1, 16))], "parquet")
    assert_same_rows(back, changed)


def test_csv_round_trip_is_lossless(spark, out_root):
    runs = [("daily", D(2024, 1, 15)), ("daily", D(2024, 1, 16))]
    back = _write_and_read(spark, out_root, ODD_ROWS, runs, "csv")
    assert_same_rows(back, ODD_ROWS)
    by_id = {r.id: r for r in back}
    assert by_id[1].note is None and by_id[2].note == ""
    assert by_id[5].note == "two\nlines" and by_id[6].note == "  outer spaces  "
    assert by_id[1].ts.microsecond == 456789 and by_id[3].amount == decimal.Decimal("-0.05")
    back = _write_and_read(spark, out_root, [], [("daily", D(2024, 1, 16))], "csv")
    assert {r.id for r in back} == {1, 2, 3, 4}


def test_report_csv_job_matches_reference(spark, sf, duck, out_root):
    got = jobs.report_output_csv(spark, sf, output_root=out_root).collect()
    assert len(got) > 0
    assert_same_rows(got, duck.sql(jobs.REPORT_OUTPUT_CSV_SQL).fetchall())
    files = spark.read.text(f"{jobs.runs_dir(out_root, 'csv')}/report_type=cust_loss").collect()
    assert any(r.value.startswith("customer_id,customer_name,claim_id") for r in files)


def test_manifest_counts_and_empty_runs(spark, sf, duck, out_root):
    manifest = jobs.run_manifest(spark, sf, "2022-12-25", "2023-03-05").collect()
    assert len(manifest) == 71
    expected = duck.sql(jobs.RUN_MANIFEST_SQL).fetchall()
    wanted = [r for r in expected if D(2022, 12, 25) <= r[2] <= D(2023, 3, 5)]
    assert_same_rows(manifest, wanted + [
        ("payment", "daily", d, T.combine(d - dt.timedelta(days=1), dt.time(17)),
         T.combine(d, dt.time(16, 59, 59)), T.combine(d, dt.time(17)),
         f"ACME_payment_daily_Report_{d.strftime('%m%d%Y')}", 0)
        for d in (D(2022, 12, 25) + dt.timedelta(days=i) for i in range(71))
        if d not in {r[2] for r in wanted}])
    assert any(r.records == 0 for r in manifest)


def test_restart_finishes_like_one_run(spark, sf, out_root):
    first, last = D(2022, 4, 1), D(2022, 4, 30)
    jobs.payment_daily_backfill(spark, sf, first, last, output_root=f"{out_root}/whole")
    whole = jobs.run_manifest(spark, sf, first, last).collect()
    # A made-up stopped attempt that finished only odd days.
    partial_root = f"{out_root}/partial"
    for day in range(1, 31, 2):
        jobs.payment_daily_backfill(spark, sf, D(2022, 4, day), D(2022, 4, day), output_root=partial_root)
    finished = jobs.read_manifest(spark, partial_root)
    # Runs of another report on a day whose payment run is missing.
    other = finished.limit(1).withColumns({"report_type": F.lit("cust_loss"), "as_of_date": F.lit(D(2022, 4, 2))})
    finished = finished.unionByName(other)
    resumed = jobs.backfill_restart(spark, sf, first, last, finished, output_root=partial_root).collect()
    key = [(r.as_of_date, r.start_time, r.end_exclusive, r.records) for r in whole]
    assert_same_rows(resumed, key)
    again = jobs.backfill_restart(spark, sf, first, last, jobs.read_manifest(spark, partial_root),
                                  output_root=partial_root).collect()
    assert_same_rows(again, key)
    rows_whole, rows_partial = (
        outputs.read_runs(spark, jobs.runs_dir(root), "payment", jobs.REPORT_SCHEMAS["payment"]).collect()
        for root in (f"{out_root}/whole", partial_root))
    assert len(rows_whole) > 0
    assert_same_rows(rows_partial, rows_whole)


def test_outbox_routes(spark, sf):
    pairs = [(r, s) for r in ("payment", "cust_loss") for s in ("daily", "weekly", "monthly")]
    manifest = spark.createDataFrame(pairs, "report_type string, schedule_type string").select(
        "report_type", "schedule_type", F.lit(D(2022, 5, 14)).alias("as_of_date"),
        F.lit(T(2022, 5, 14, 9, 5)).cast("timestamp_ntz").alias("run_ts"))
    manifest = manifest.select("*", *flatten_window(schedule_window("schedule_type", "as_of_date")))
    routes = read_table(spark, sf, "report_routes")
    out = {(r.report_type, r.schedule_type): r for r in
           bookkeeping.delivery_outbox(manifest, routes, "ACME").collect()}
    assert sum(r.routed for r in out.values()) == 3
    weekly = out[("cust_loss", "weekly")]
    assert weekly.recipients == "loss-desk@example.org,actuarial@example.org"
    assert weekly.subject == "ACME Weekly Customer loss PIT Report - 05142022"
    assert "May 2022" in weekly.body and "2022-05-14 @ 09:05 AM" in weekly.body
    assert "2022-05-07 00:00:00 to 2022-05-13 23:59:59" in weekly.body
    assert out[("cust_loss", "monthly")].recipients == "loss-desk@example.org"
    assert out[("payment", "daily")].routed and out[("payment", "daily")].recipients is None
    unrouted = out[("payment", "weekly")]
    assert not unrouted.routed and unrouted.subject is None and unrouted.body is None
