"""Analytic, audit and intake jobs against their reference SQL, plus
brute-force checks of the skew-safe designs on made-up hot keys."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from cadence.operators import payments as pm
from cadence.plans import analytics, calendar, intake
from comparing import assert_same_rows, duck_over

D = dt.date
UTC = dt.timezone.utc

EXACT = [
    (analytics.payment_period_keys, analytics.PAYMENT_PERIOD_KEYS_SQL),
    (analytics.payment_period_totals, analytics.PAYMENT_PERIOD_TOTALS_SQL),
    (analytics.payment_totals_rollup, analytics.PAYMENT_TOTALS_ROLLUP_SQL),
    (analytics.top_payers_monthly, analytics.TOP_PAYERS_MONTHLY_SQL),
    (analytics.missed_payment_gaps, analytics.MISSED_PAYMENT_GAPS_SQL),
    (analytics.failed_payment_summary, analytics.FAILED_PAYMENT_SUMMARY_SQL),
    (analytics.late_arrival_restatement, analytics.LATE_ARRIVAL_RESTATEMENT_SQL),
    (analytics.duplicate_delivery_audit, analytics.DUPLICATE_DELIVERY_AUDIT_SQL),
    (analytics.payment_status_current, analytics.PAYMENT_STATUS_CURRENT_SQL),
    (analytics.loss_report_lag_monthly, analytics.LOSS_REPORT_LAG_MONTHLY_SQL),
    (analytics.loss_totals_by_state_cause, analytics.LOSS_TOTALS_BY_STATE_CAUSE_SQL),
    (analytics.coverage_payment_summary, analytics.COVERAGE_PAYMENT_SUMMARY_SQL),
    (analytics.policy_renewal_chains, analytics.POLICY_RENEWAL_CHAINS_SQL),
    (analytics.orphan_reference_check, analytics.ORPHAN_REFERENCE_CHECK_SQL),
    (calendar.daily_windows, calendar.DAILY_WINDOWS_SQL),
    (calendar.weekly_windows, calendar.WEEKLY_WINDOWS_SQL),
    (calendar.monthly_windows, calendar.MONTHLY_WINDOWS_SQL),
    (calendar.prior_week_windows, calendar.PRIOR_WEEK_WINDOWS_SQL),
    (calendar.request_as_of_dates, calendar.REQUEST_AS_OF_DATES_SQL),
    (calendar.request_windows, calendar.REQUEST_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_reference(spark, sf, duck, job, sql):
    got = job(spark, sf).collect()
    expected = duck.sql(sql).fetchall()
    assert len(expected) > 0
    assert_same_rows(got, expected)


@pytest.mark.parametrize("job,sql", EXACT[:14], ids=[j.__name__ for j, _ in EXACT[:14]])
def test_matches_reference_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).collect(), duck_over(odd).sql(sql).fetchall())


def pinned(sql, as_of):
    return sql.replace(analytics.TODAY_SQL, f"(SELECT DATE '{as_of.isoformat()}' AS d)")


# As-of dates whose daily window holds some row of the table.
_DATES_WITH_ROWS = {
    "claims": "SELECT DISTINCT CAST(loss_ts + INTERVAL 7 HOUR AS DATE) FROM claims WHERE loss_ts IS NOT NULL",
    "policies": "SELECT DISTINCT CAST(cancel_ts + INTERVAL 7 HOUR AS DATE) FROM policies WHERE cancel_ts IS NOT NULL",
}


@pytest.mark.parametrize("job,sql,source", [
    (analytics.claim_paid_to_date, analytics.CLAIM_PAID_TO_DATE_SQL, "claims"),
    (analytics.policy_cancellations_report, analytics.POLICY_CANCELLATIONS_REPORT_SQL, "policies"),
    (analytics.claims_period_filter, analytics.CLAIMS_PERIOD_FILTER_SQL, "claims"),
    (analytics.claims_period_filter_closed, analytics.CLAIMS_PERIOD_FILTER_CLOSED_SQL, "claims"),
])
def test_dated_jobs_match_reference(spark, sf, duck, job, sql, source):
    dates = sorted(r[0] for r in duck.sql(_DATES_WITH_ROWS[source]).fetchall())
    matched = 0
    for as_of in dates[::max(1, len(dates) // 4)][:4] + [D(2022, 3, 1), D(2022, 7, 1)]:
        got = job(spark, sf, as_of=as_of).collect()
        expected = duck.sql(pinned(sql, as_of)).fetchall()
        assert_same_rows(got, expected)
        matched += len(expected)
    assert matched > 0


def test_intake_matches_reference(spark, sf, duck, out_root):
    assert_same_rows(intake.run_request_intake(spark, sf, out_root).collect(),
                     duck.sql(intake.RUN_REQUEST_INTAKE_SQL).fetchall())
    quarantine = spark.read.parquet(f"{out_root}/intake/request_quarantine")
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"unknown_report_type", "unknown_schedule_type", "invalid_odate"} and reasons
    total = spark.read.parquet(f"{sf}/run_requests.parquet").count()
    valid = spark.read.parquet(f"{out_root}/intake/runs").agg(F.sum("requests")).first()[0]
    assert valid + quarantine.count() == total


def test_ingest_matches_reference_and_reruns_the_same(spark, sf, duck, out_root):
    first = intake.payment_events_ingest(spark, sf, out_root).collect()
    assert_same_rows(first, duck.sql(intake.PAYMENT_EVENTS_INGEST_SQL).fetchall())
    again = intake.payment_events_ingest(spark, sf, out_root).collect()
    assert_same_rows(again, first)
    quarantine = spark.read.parquet(f"{out_root}/ingest/payment_quarantine")
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert quarantine.count() > 0


def test_approximations_within_bounds(spark, sf, duck):
    exact_payers = dict(duck.sql("""
        SELECT CAST(date_trunc('month', timezone('America/Chicago', event_ts)) AS DATE),
               count(DISTINCT policyholder_id)
        FROM premium_payments WHERE lower(trim(event_type)) = 'settled' GROUP BY 1""").fetchall())
    for r in analytics.approx_payers_monthly(spark, sf).collect():
        assert abs(r.payers_estimate - exact_payers[r.month]) <= 0.05 * exact_payers[r.month]
    amounts = {}
    for month, amount in duck.sql("""
        SELECT CAST(date_trunc('month', timezone('America/Chicago', event_ts)) AS DATE), amount
        FROM (SELECT DISTINCT * FROM premium_payments WHERE lower(trim(event_type)) = 'settled')
        WHERE amount IS NOT NULL""").fetchall():
        amounts.setdefault(month, []).append(amount)
    quantiles = analytics.approx_amount_quantiles_monthly(spark, sf).collect()
    assert {r.month for r in quantiles} == set(amounts)
    for r in quantiles:
        values = sorted(amounts[r.month])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    lags = {}
    for day, lag in duck.sql("""
        SELECT CAST(timezone('UTC', event_ts) AS DATE),
               (epoch_us(received_at) - epoch_us(event_ts)) / 1e6
        FROM (SELECT DISTINCT * FROM premium_payments)""").fetchall():
        lags.setdefault(day, []).append(lag)
    for r in analytics.approx_receive_lag_daily(spark, sf).collect():
        values = sorted(lags[r.day])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.lag_p50), (0.95, r.lag_p95)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


PAYMENT_SCHEMA = ("payment_id bigint, event_seq int, policy_id bigint, policyholder_id bigint, "
                  "event_type string, amount decimal(12,2), method string, event_ts timestamp, "
                  "received_at timestamp, failure_code string")


def _made_up_payments(spark, seed=11):
    """Made-up processor events: one hot policy with most of the rows,
    repeated deliveries, failures followed by retries, and ties."""
    rnd = random.Random(seed)
    rows, pid = [], 0
    start = dt.datetime(2022, 1, 1, tzinfo=UTC)
    for i in range(1500):
        pid += 1
        hot = rnd.random() < 0.6
        policy = 1 if hot else rnd.randint(2, 40)
        holder = 100 if hot else rnd.choice([policy + 100, None])
        t = start + dt.timedelta(seconds=rnd.randint(0, 400 * 86400))
        if not hot and rnd.random() < 0.3:
            t = start + dt.timedelta(days=rnd.choice([0, 50, 120, 300]))
        kind = rnd.choice(["settled", "settled", " Settled", "FAILED", "failed"])
        amount = decimal.Decimal(rnd.choice([100, 250, 250, 999])) if rnd.random() > 0.05 else None
        row = (pid, 1, policy, holder, kind, amount, rnd.choice(["card", "ach", None]), t,
               t + dt.timedelta(minutes=5), "insufficient_funds" if "ail" in kind.lower() else None)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
    return spark.createDataFrame(rows, PAYMENT_SCHEMA)


def test_skew_safe_jobs_equal_brute_force(spark):
    payments = _made_up_payments(spark)
    rows = {(r.payment_id, r.event_seq): r for r in payments.collect()}
    settled = [r for r in rows.values() if r.event_type.strip().lower() == "settled"]
    failed = [r for r in rows.values() if r.event_type.strip().lower() == "failed"]

    gaps = {(r.policy_id, r.previous_ts, r.next_ts, r.gap_days) for r in pm.missed_payment_gaps(payments).collect()}
    expected = set()
    for policy in {r.policy_id for r in settled}:
        times = sorted({r.event_ts for r in settled if r.policy_id == policy})
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 35 * 86400:
                expected.add((policy, a, b, int((b - a).total_seconds() // 86400)))
    assert gaps == expected

    summary = pm.failed_payment_summary(payments).collect()
    got = {}
    for r in summary:
        got.setdefault(r.failure_code, [0, 0])
        got[r.failure_code][0] += r.failures
        got[r.failure_code][1] += r.recovered
    brute = {}
    for f in failed:
        ok = any(s.policy_id == f.policy_id and f.event_ts < s.event_ts <= f.event_ts + dt.timedelta(days=30)
                 for s in settled)
        brute.setdefault(f.failure_code, [0, 0])
        brute[f.failure_code][0] += 1
        brute[f.failure_code][1] += int(ok)
    assert got == brute and sum(v[1] for v in got.values()) > 0

    # Ranking inside hash buckets first must give the same ranks as ranking
    # each month in one group.
    spread = pm.top_payers_monthly(payments, k=3, spread=4).collect()
    single = pm.top_payers_monthly(payments, k=3, spread=1).collect()
    assert len(single) > 0
    assert_same_rows(spread, single)


def test_status_merge_is_idempotent(spark, sf):
    payments = spark.read.parquet(f"{sf}/premium_payments.parquet")
    cutoff = dt.datetime(2022, 7, 1, tzinfo=UTC)
    old = pm.status_state(payments.where(F.col("received_at") < F.lit(cutoff)))
    batch = pm.status_state(payments.where(F.col("received_at") >= F.lit(cutoff)))
    once = pm.merge_states(old, batch)
    twice = pm.merge_states(once, batch)
    full = pm.payment_status_current(payments).collect()
    assert_same_rows(pm.status_view(once).collect(), full)
    assert_same_rows(pm.status_view(twice).collect(), full)


def test_renewal_chains_with_cycles(spark):
    # Made-up renewal links: a long chain, a missing prior, a self loop, a
    # two-term cycle and a term leading into it.
    links = [(i, i - 1 if i > 1 else None) for i in range(1, 41)]
    links += [(100, 999), (101, 100), (200, 200), (300, 301), (301, 300), (302, 301)]
    df = spark.createDataFrame(
        [(p, prior, D(2020, 1, 1) + dt.timedelta(days=p)) for p, prior in links],
        "policy_id bigint, prior_policy_id bigint, effective_date date")
    got = {r.policy_id: (r.first_policy_id, r.term_number, r.chain_start)
           for r in analytics.po.policy_renewal_chains(df).collect()}
    assert got[40] == (1, 40, D(2020, 1, 2))
    assert got[1] == (1, 1, D(2020, 1, 2))
    assert got[101] == (100, 2, D(2020, 1, 1) + dt.timedelta(days=100))
    for p in (200, 300, 301, 302):
        assert got[p] == (None, None, None)


def test_duplicate_audit_tells_identical_from_differing_copies(spark):
    t = dt.datetime(2022, 1, 1, tzinfo=UTC)
    # Made-up deliveries: identical copies with NULLs, copies differing only
    # by NULL against a value, copies differing by a value, and a single one.
    rows = [(1, 1, None, "settled", None, t), (1, 1, None, "settled", None, t),
            (2, 1, 7, "settled", None, t), (2, 1, 7, "settled", "memo", t),
            (3, 1, 7, "settled", "a", t), (3, 1, 7, "settled", "b", t), (3, 1, 7, "settled", "a", t),
            (4, 1, 7, "settled", "a", t)]
    df = spark.createDataFrame(rows, "payment_id bigint, event_seq int, policy_id bigint, "
                                     "event_type string, memo string, event_ts timestamp")
    got = {r.payment_id: (r.deliveries, r.identical) for r in pm.duplicate_delivery_audit(df).collect()}
    assert got == {1: (2, True), 2: (2, False), 3: (3, False)}
