"""Analytic and audit jobs over the reporting tables.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame; the work runs when the caller acts on it. Jobs with an as-of
date default to today's US/Central date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.functions.clock import today_in
from cadence.functions.periods import DAILY
from cadence.operators import bookkeeping
from cadence.operators import claims as cl
from cadence.operators import payments as pm
from cadence.operators import policies as po
from cadence.operators import portfolio
from cadence.operators import quality
from cadence.operators import reports as rp
from cadence.sources.tables import read_table


def _payments(spark: SparkSession, tables_root: str) -> DataFrame:
    return read_table(spark, tables_root, "premium_payments")


def _as_of(as_of):
    return as_of if as_of is not None else today_in()


def payment_period_keys(spark: SparkSession, tables_root: str) -> DataFrame:
    return pm.payment_period_keys(_payments(spark, tables_root))


def payment_period_totals(spark: SparkSession, tables_root: str) -> DataFrame:
    return pm.payment_period_totals(_payments(spark, tables_root))


def payment_totals_rollup(spark: SparkSession, tables_root: str) -> DataFrame:
    return pm.payment_totals_rollup(_payments(spark, tables_root))


def top_payers_monthly(spark: SparkSession, tables_root: str, k: int = 10) -> DataFrame:
    return pm.top_payers_monthly(_payments(spark, tables_root), k)


def missed_payment_gaps(spark: SparkSession, tables_root: str, max_gap_days: int = 35) -> DataFrame:
    return pm.missed_payment_gaps(_payments(spark, tables_root), max_gap_days)


def failed_payment_summary(spark: SparkSession, tables_root: str, within_days: int = 30) -> DataFrame:
    return pm.failed_payment_summary(_payments(spark, tables_root), within_days)


def late_arrival_restatement(spark: SparkSession, tables_root: str) -> DataFrame:
    return pm.late_arrival_restatement(_payments(spark, tables_root))


def duplicate_delivery_audit(spark: SparkSession, tables_root: str) -> DataFrame:
    return pm.duplicate_delivery_audit(_payments(spark, tables_root))


def approx_payers_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    return pm.approx_payers_monthly(_payments(spark, tables_root))


def approx_amount_quantiles_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    return pm.approx_amount_quantiles_monthly(_payments(spark, tables_root))


def approx_receive_lag_daily(spark: SparkSession, tables_root: str) -> DataFrame:
    return pm.approx_receive_lag_daily(_payments(spark, tables_root))


def payment_status_current(spark: SparkSession, tables_root: str) -> DataFrame:
    return pm.payment_status_current(_payments(spark, tables_root))


def loss_report_lag_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    return cl.loss_report_lag_monthly(read_table(spark, tables_root, "claims"))


def loss_totals_by_state_cause(spark: SparkSession, tables_root: str) -> DataFrame:
    return cl.loss_totals_by_state_cause(read_table(spark, tables_root, "claims"))


def claim_paid_to_date(spark: SparkSession, tables_root: str, as_of=None) -> DataFrame:
    return cl.claim_paid_to_date(read_table(spark, tables_root, "claims"),
                                 read_table(spark, tables_root, "claim_transactions"), _as_of(as_of))


def coverage_payment_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    return cl.coverage_payment_summary(read_table(spark, tables_root, "claim_transactions"),
                                       read_table(spark, tables_root, "coverage_types"))


def policy_cancellations_report(spark: SparkSession, tables_root: str, schedule: str = DAILY,
                                as_of=None) -> DataFrame:
    return po.policy_cancellations_report(read_table(spark, tables_root, "policies"),
                                          read_table(spark, tables_root, "policyholders"),
                                          schedule, _as_of(as_of))


def policy_renewal_chains(spark: SparkSession, tables_root: str) -> DataFrame:
    return po.policy_renewal_chains(read_table(spark, tables_root, "policies"))


def orphan_reference_check(spark: SparkSession, tables_root: str) -> DataFrame:
    t = {n: read_table(spark, tables_root, n) for n in
         ("claims", "policies", "claim_transactions", "coverage_types", "premium_payments")}
    return quality.orphan_reference_check(t["claims"], t["policies"], t["claim_transactions"],
                                          t["coverage_types"], t["premium_payments"])


def claims_period_filter(spark: SparkSession, tables_root: str, schedule: str = DAILY, as_of=None,
                         closed: bool = False) -> DataFrame:
    """Claims whose loss time lies in the schedule's window for ``as_of``."""
    return rp.period_filter(read_table(spark, tables_root, "claims"), "loss_ts", schedule,
                            _as_of(as_of), closed)


def claims_period_filter_closed(spark: SparkSession, tables_root: str, schedule: str = DAILY,
                                as_of=None) -> DataFrame:
    """The closed form of :func:`claims_period_filter`: both bounds inclusive,
    the end being the window's last whole second."""
    return claims_period_filter(spark, tables_root, schedule, as_of, closed=True) \
        .select("claim_id", "loss_ts")


def loss_ratio_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    return portfolio.loss_ratio_monthly(read_table(spark, tables_root, "policies"), read_table(spark, tables_root, "claims"))


def loss_development_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    return portfolio.loss_development_monthly(read_table(spark, tables_root, "claims"),
                                              read_table(spark, tables_root, "claim_transactions"))


def policy_retention_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    return portfolio.policy_retention_monthly(read_table(spark, tables_root, "policies"))


def customer_account_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    return portfolio.customer_account_summary(
        *(read_table(spark, tables_root, name) for name in ("policyholders", "policies")), _payments(spark, tables_root),
        *(read_table(spark, tables_root, name) for name in ("claims", "claim_transactions")))


def outbox_delivery_status(spark: SparkSession, tables_root: str) -> DataFrame:
    return bookkeeping.outbox_delivery_status(
        *(read_table(spark, tables_root, name) for name in ("run_outputs", "report_routes", "delivery_log")))


def cancellation_risk_model(spark: SparkSession, tables_root: str) -> DataFrame:
    """Cancellation probability of every in-force policy term, learned from
    the payment and claim history of cancelled and expired terms."""
    from cadence.operators import risk

    return risk.cancellation_risk(read_table(spark, tables_root, "policies"), _payments(spark, tables_root),
                                  read_table(spark, tables_root, "claims"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their
# names). Each states independently what the job above it returns; the tests
# compare the two.
# ---------------------------------------------------------------------------

_SETTLED = """settled AS (SELECT DISTINCT * FROM premium_payments
                          WHERE lower(trim(event_type)) = 'settled')"""
# The as-of date of a run started now; tests pin it to a fixed date.
TODAY_SQL = "(SELECT CAST(timezone('America/Chicago', current_timestamp) AS DATE) AS d)"

PAYMENT_PERIOD_KEYS_SQL = """
SELECT DISTINCT payment_id, event_seq,
       CAST(CAST(t + INTERVAL 7 HOUR AS DATE) - 1 AS TIMESTAMP) + INTERVAL 17 HOUR AS daily_start,
       CAST(CAST(t AS DATE) - CAST((dayofweek(CAST(t AS DATE)) + 1) % 7 AS INTEGER) AS TIMESTAMP) AS weekly_start,
       CAST(date_trunc('month', t) AS TIMESTAMP) AS monthly_start
FROM (SELECT payment_id, event_seq, timezone('America/Chicago', event_ts) AS t FROM premium_payments)
"""

PAYMENT_PERIOD_TOTALS_SQL = f"""
WITH {_SETTLED}
SELECT CAST(timezone('America/Chicago', event_ts) + INTERVAL 7 HOUR AS DATE) AS as_of_date,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_total,
       count(DISTINCT policyholder_id) AS payers
FROM settled GROUP BY 1
"""

PAYMENT_TOTALS_ROLLUP_SQL = f"""
WITH {_SETTLED},
m AS (SELECT CAST(date_trunc('month', timezone('America/Chicago', event_ts)) AS DATE) AS month, method, amount
      FROM settled)
SELECT month, method, 'one' AS method_level, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount_total FROM m GROUP BY month, method
UNION ALL
SELECT month, NULL, 'all', count(*), CAST(sum(amount) AS DECIMAL(22,2)) FROM m GROUP BY month
UNION ALL
SELECT NULL, NULL, 'all', count(*), CAST(sum(amount) AS DECIMAL(22,2)) FROM m
"""

TOP_PAYERS_MONTHLY_SQL = f"""
WITH {_SETTLED},
t AS (SELECT CAST(date_trunc('month', timezone('America/Chicago', event_ts)) AS DATE) AS month,
             policyholder_id, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_total
      FROM settled WHERE policyholder_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY amount_total DESC) AS rk FROM t)
SELECT month, policyholder_id, amount_total, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 10
"""

MISSED_PAYMENT_GAPS_SQL = f"""
WITH {_SETTLED},
d AS (SELECT DISTINCT policy_id, event_ts FROM settled),
p AS (SELECT policy_id, lag(event_ts) OVER (PARTITION BY policy_id ORDER BY event_ts) AS previous_ts,
             event_ts AS next_ts FROM d)
SELECT policy_id, previous_ts, next_ts,
       CAST(floor((epoch_us(next_ts) - epoch_us(previous_ts)) / 86400000000) AS INTEGER) AS gap_days
FROM p WHERE previous_ts IS NOT NULL AND epoch_us(next_ts) - epoch_us(previous_ts) > 35 * 86400000000
"""

FAILED_PAYMENT_SUMMARY_SQL = f"""
WITH {_SETTLED},
f AS (SELECT DISTINCT * FROM premium_payments WHERE lower(trim(event_type)) = 'failed'),
r AS (SELECT DISTINCT f.payment_id, f.event_seq FROM f JOIN settled s
        ON s.policy_id = f.policy_id AND s.event_ts > f.event_ts
       AND s.event_ts <= f.event_ts + INTERVAL 30 DAY)
SELECT CAST(date_trunc('month', timezone('America/Chicago', f.event_ts)) AS DATE) AS month, f.failure_code,
       count(*) AS failures, count(r.payment_id) AS recovered
FROM f LEFT JOIN r ON r.payment_id = f.payment_id AND r.event_seq = f.event_seq
GROUP BY 1, 2
"""

LATE_ARRIVAL_RESTATEMENT_SQL = f"""
WITH {_SETTLED},
x AS (SELECT CAST(timezone('America/Chicago', event_ts) + INTERVAL 7 HOUR AS DATE) AS as_of_date,
             timezone('America/Chicago', received_at) AS rc FROM settled),
y AS (SELECT as_of_date, count(*) FILTER (WHERE rc < as_of_date + INTERVAL 17 HOUR) AS on_time,
             count(*) AS final FROM x GROUP BY 1)
SELECT as_of_date, on_time, final, final - on_time AS late FROM y WHERE final > on_time
"""

DUPLICATE_DELIVERY_AUDIT_SQL = """
WITH g AS (SELECT payment_id, event_seq, count(*) AS deliveries FROM premium_payments
           GROUP BY 1, 2 HAVING count(*) > 1),
v AS (SELECT payment_id, event_seq, count(*) AS versions
      FROM (SELECT DISTINCT * FROM premium_payments) GROUP BY 1, 2)
SELECT g.payment_id, g.event_seq, g.deliveries, v.versions = 1 AS identical
FROM g JOIN v ON v.payment_id = g.payment_id AND v.event_seq = g.event_seq
"""

PAYMENT_STATUS_CURRENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM premium_payments),
a AS (SELECT payment_id, count(DISTINCT event_seq) AS events, max(event_seq) AS last_seq,
             max(CASE WHEN lower(trim(event_type)) = 'settled' THEN event_ts END) AS settled_ts
      FROM d GROUP BY 1)
SELECT d.payment_id, d.event_seq, lower(trim(d.event_type)) AS status, d.amount,
       d.event_ts AS last_event_ts, a.events, a.settled_ts
FROM d JOIN a ON d.payment_id = a.payment_id AND d.event_seq = a.last_seq
"""

LOSS_REPORT_LAG_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', loss_ts) AS DATE) AS month, count(*) AS claims,
       count(*) FILTER (WHERE dd <= 7) AS within_7, count(*) FILTER (WHERE dd > 30) AS over_30,
       CAST(max(dd) AS INTEGER) AS max_delay_days
FROM (SELECT loss_ts, floor((epoch_us(reported_ts) - epoch_us(loss_ts)) / 86400000000) AS dd
      FROM claims WHERE loss_ts IS NOT NULL)
GROUP BY 1
"""

LOSS_TOTALS_BY_STATE_CAUSE_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', loss_ts) AS DATE) AS month, upper(trim(loss_state)) AS state,
                  loss_cause AS cause, loss_estimate FROM claims WHERE loss_ts IS NOT NULL)
SELECT month, state, cause, 'one' AS cause_level, count(*) AS claims,
       CAST(sum(loss_estimate) AS DECIMAL(22,2)) AS estimate_total,
       count(*) FILTER (WHERE loss_estimate IS NULL) AS unestimated
FROM c GROUP BY month, state, cause
UNION ALL
SELECT month, state, NULL, 'all', count(*), CAST(sum(loss_estimate) AS DECIMAL(22,2)),
       count(*) FILTER (WHERE loss_estimate IS NULL)
FROM c GROUP BY month, state
"""

CLAIM_PAID_TO_DATE_SQL = f"""
WITH p AS {TODAY_SQL},
w AS (SELECT CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS TIMESTAMP) AS s,
             CAST(date_trunc('month', d) AS TIMESTAMP) AS e FROM p),
t AS (SELECT claim_id, sum(amount) AS paid, count(*) AS n FROM claim_transactions, w
      WHERE lower(trim(txn_type)) = 'payment' AND lower(trim(status)) = 'issued'
        AND amount IS NOT NULL AND created_ts < w.e GROUP BY claim_id)
SELECT c.claim_id, c.loss_ts, CAST(coalesce(t.paid, 0) AS DECIMAL(22,2)) AS paid_to_date,
       coalesce(t.n, 0) AS payments
FROM claims c CROSS JOIN w LEFT JOIN t ON t.claim_id = c.claim_id
WHERE c.loss_ts >= w.s AND c.loss_ts < w.e
"""

COVERAGE_PAYMENT_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', t.created_ts) AS DATE) AS month, ct.typecode,
       bool_or(ct.retired) AS retired, count(*) AS payments,
       CAST(sum(t.amount) AS DECIMAL(22,2)) AS amount_total
FROM claim_transactions t LEFT JOIN coverage_types ct ON ct.coverage_type_id = t.coverage_type_id
WHERE lower(trim(t.txn_type)) = 'payment' AND lower(trim(t.status)) = 'issued'
GROUP BY 1, 2
"""

POLICY_CANCELLATIONS_REPORT_SQL = f"""
WITH p AS {TODAY_SQL}
SELECT po.policyholder_id AS customer_id, h.full_name AS customer_name, po.policy_id, po.policy_number,
       po.cancel_ts AS cancelled_at, po.cancel_reason, po.written_premium
FROM policies po CROSS JOIN p LEFT JOIN policyholders h ON h.policyholder_id = po.policyholder_id
WHERE lower(trim(po.status)) = 'cancelled'
  AND po.cancel_ts >= CAST(p.d - 1 AS TIMESTAMP) + INTERVAL 17 HOUR
  AND po.cancel_ts < CAST(p.d AS TIMESTAMP) + INTERVAL 17 HOUR
"""

POLICY_RENEWAL_CHAINS_SQL = """
WITH RECURSIVE firsts AS (
  SELECT p.policy_id FROM policies p LEFT JOIN policies q ON q.policy_id = p.prior_policy_id
  WHERE p.prior_policy_id IS NULL OR q.policy_id IS NULL),
walk(policy_id, first_policy_id, term_number) AS (
  SELECT policy_id, policy_id, 1 FROM firsts
  UNION ALL
  SELECT c.policy_id, w.first_policy_id, w.term_number + 1
  FROM walk w JOIN policies c ON c.prior_policy_id = w.policy_id)
SELECT p.policy_id, w.first_policy_id, CAST(w.term_number AS INTEGER) AS term_number,
       f.effective_date AS chain_start
FROM policies p LEFT JOIN walk w ON w.policy_id = p.policy_id
LEFT JOIN policies f ON f.policy_id = w.first_policy_id
"""

ORPHAN_REFERENCE_CHECK_SQL = """
SELECT DISTINCT 'claims' AS source, claim_id AS row_id, 'policy_id' AS ref_column, policy_id AS ref_value
FROM claims c WHERE policy_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = c.policy_id)
UNION ALL
SELECT DISTINCT 'claim_transactions', txn_id, 'claim_id', claim_id FROM claim_transactions t
WHERE claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.claim_id = t.claim_id)
UNION ALL
SELECT DISTINCT 'claim_transactions', txn_id, 'coverage_type_id', coverage_type_id FROM claim_transactions t
WHERE coverage_type_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM coverage_types k WHERE k.coverage_type_id = t.coverage_type_id)
UNION ALL
SELECT DISTINCT 'premium_payments', payment_id, 'policy_id', policy_id FROM premium_payments m
WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = m.policy_id)
"""

CLAIMS_PERIOD_FILTER_SQL = f"""
WITH p AS {TODAY_SQL}
SELECT c.* FROM claims c CROSS JOIN p
WHERE c.loss_ts >= CAST(p.d - 1 AS TIMESTAMP) + INTERVAL 17 HOUR
  AND c.loss_ts < CAST(p.d AS TIMESTAMP) + INTERVAL 17 HOUR
"""

CLAIMS_PERIOD_FILTER_CLOSED_SQL = f"""
WITH p AS {TODAY_SQL}
SELECT c.claim_id, c.loss_ts FROM claims c CROSS JOIN p
WHERE c.loss_ts BETWEEN CAST(p.d - 1 AS TIMESTAMP) + INTERVAL 17 HOUR
                    AND CAST(p.d AS TIMESTAMP) + INTERVAL 17 HOUR - INTERVAL 1 SECOND
"""

LATE_ROW_ALERTS_SQL = f"""
WITH {_SETTLED},
x AS (SELECT payment_id, event_seq,
             CAST(timezone('America/Chicago', event_ts) + INTERVAL 7 HOUR AS DATE) AS as_of_date,
             timezone('America/Chicago', received_at) AS rc FROM settled)
SELECT payment_id, event_seq, as_of_date,
       CAST(floor((epoch_us(rc) - epoch_us(as_of_date + INTERVAL 17 HOUR)) / 1000000) AS BIGINT) AS delay_seconds
FROM x WHERE rc >= as_of_date + INTERVAL 17 HOUR
"""

_TERMS = """SELECT policy_id, upper(trim(base_state)) AS state, written_premium, effective_date AS s, expiration_date AS x,
       least(expiration_date, CAST(cancel_ts AS DATE)) AS e
FROM policies WHERE coalesce(lower(trim(status)), '') <> 'pending'"""

LOSS_RATIO_MONTHLY_SQL = f"""
WITH t AS ({_TERMS}),
d AS (SELECT state, CAST(written_premium AS DOUBLE) / (x - s) AS earned,
             CAST(unnest(generate_series(s, e - 1, INTERVAL 1 DAY)) AS DATE) AS day
      FROM t WHERE written_premium IS NOT NULL AND x > s AND e > s),
f AS (SELECT date_trunc('month', day) AS month, state, earned, 0 AS claims, NULL AS loss FROM d
      UNION ALL
      SELECT date_trunc('month', loss_ts), upper(trim(base_state)), 0, 1, loss_estimate
      FROM claims JOIN policies USING (policy_id) WHERE loss_ts IS NOT NULL)
SELECT CAST(month AS DATE) AS month, state, sum(earned) AS earned_premium, CAST(sum(claims) AS BIGINT) AS claims,
       CAST(coalesce(sum(loss), 0) AS DECIMAL(22,2)) AS losses,
       CASE WHEN sum(earned) > 0 THEN CAST(coalesce(sum(loss), 0) AS DOUBLE) / sum(earned) END AS loss_ratio
FROM f GROUP BY ALL
"""

LOSS_DEVELOPMENT_MONTHLY_SQL = """
WITH p AS (SELECT date_trunc('month', loss_ts) AS m, date_trunc('month', created_ts) AS paid, amount,
                  greatest(0, date_diff('month', loss_ts, created_ts)) AS age
           FROM claim_transactions t JOIN claims c USING (claim_id)
           WHERE lower(trim(txn_type)) = 'payment' AND lower(trim(t.status)) = 'issued'
             AND amount IS NOT NULL AND loss_ts IS NOT NULL),
c AS (SELECT date_trunc('month', loss_ts) AS m, count(*) AS claims FROM claims WHERE loss_ts IS NOT NULL GROUP BY 1),
g AS (SELECT m, claims, unnest(range(0, 1 + greatest(0, date_diff('month', m, (SELECT max(paid) FROM p))))) AS age FROM c)
SELECT CAST(g.m AS DATE) AS loss_month, CAST(g.age AS INTEGER) AS age_months, claims,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS paid_to_date
FROM g LEFT JOIN p ON p.m = g.m AND p.age <= g.age GROUP BY ALL
"""

POLICY_RETENTION_MONTHLY_SQL = f"""
WITH t AS (SELECT s, e, policy_id IN (SELECT prior_policy_id FROM policies WHERE prior_policy_id IS NOT NULL) AS renewed
           FROM ({_TERMS}) WHERE s IS NOT NULL AND (e IS NULL OR e > s)),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(s)), date_trunc('month', greatest(max(s), max(e))),
                                         INTERVAL 1 MONTH)) AS DATE) AS month FROM t),
n AS (SELECT month, CAST(month + INTERVAL 1 MONTH AS DATE) AS next FROM m)
SELECT month, count(*) FILTER (s < month AND (e IS NULL OR e >= month)) AS opening,
       count(*) FILTER (s >= month AND s < next) AS started, count(*) FILTER (e >= month AND e < next) AS ended,
       count(*) FILTER (e >= month AND e < next AND renewed) AS renewed,
       count(*) FILTER (e >= month AND e < next AND NOT renewed) AS lost,
       count(*) FILTER (s < next AND (e IS NULL OR e >= next)) AS closing
FROM n CROSS JOIN t GROUP BY month
"""

CUSTOMER_ACCOUNT_SUMMARY_SQL = """
WITH e AS (SELECT p.policyholder_id AS h, CASE lower(trim(event_type)) WHEN 'settled' THEN amount ELSE -amount END AS v
           FROM (SELECT DISTINCT * FROM premium_payments) x JOIN policies p USING (policy_id)
           WHERE lower(trim(event_type)) IN ('settled', 'refunded', 'chargeback')),
c AS (SELECT p.policyholder_id AS h, claim_id FROM claims JOIN policies p USING (policy_id)),
t AS (SELECT h, amount FROM claim_transactions JOIN c USING (claim_id)
      WHERE lower(trim(txn_type)) = 'payment' AND lower(trim(status)) = 'issued')
SELECT policyholder_id, full_name AS customer_name,
       (SELECT count(*) FROM policies p WHERE p.policyholder_id = o.policyholder_id) AS terms,
       CAST(coalesce((SELECT sum(written_premium) FROM policies p WHERE p.policyholder_id = o.policyholder_id), 0)
            AS DECIMAL(22,2)) AS written_premium,
       CAST(coalesce((SELECT sum(v) FROM e WHERE h = o.policyholder_id), 0) AS DECIMAL(22,2)) AS collected,
       (SELECT count(*) FROM c WHERE h = o.policyholder_id) AS claims,
       CAST(coalesce((SELECT sum(amount) FROM t WHERE h = o.policyholder_id), 0) AS DECIMAL(22,2)) AS claims_paid
FROM policyholders o
"""

OUTBOX_DELIVERY_STATUS_SQL = """
WITH m AS (SELECT DISTINCT report_type, schedule_type, as_of_date
           FROM run_outputs SEMI JOIN report_routes USING (report_type, schedule_type)),
l AS (SELECT *, count(*) OVER (PARTITION BY report_type, schedule_type, as_of_date) AS tries FROM delivery_log
      QUALIFY row_number() OVER (PARTITION BY report_type, schedule_type, as_of_date
                                 ORDER BY logged_at DESC NULLS LAST, log_id DESC) = 1)
SELECT report_type, schedule_type, as_of_date, CASE WHEN tries IS NULL THEN 'never_sent' ELSE 'failed' END AS state,
       coalesce(tries, 0) AS tries, logged_at AS last_try, error
FROM m LEFT JOIN l USING (report_type, schedule_type, as_of_date)
WHERE coalesce(lower(trim(status)), '') <> 'sent'
"""
