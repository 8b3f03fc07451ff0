"""Portfolio and delivery reports against their reference SQL, and on a few made-up
rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cadence.operators import portfolio
from cadence.plans import analytics
from comparing import assert_same_rows, duck_over

REPORTS = [
    (analytics.loss_ratio_monthly, analytics.LOSS_RATIO_MONTHLY_SQL),
    (analytics.loss_development_monthly, analytics.LOSS_DEVELOPMENT_MONTHLY_SQL),
    (analytics.policy_retention_monthly, analytics.POLICY_RETENTION_MONTHLY_SQL),
    (analytics.customer_account_summary, analytics.CUSTOMER_ACCOUNT_SUMMARY_SQL),
    (analytics.outbox_delivery_status, analytics.OUTBOX_DELIVERY_STATUS_SQL),
]


@pytest.mark.parametrize("tables", ["sf", "odd"])
@pytest.mark.parametrize(("job", "sql"), REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_matches_reference(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    rows = job(spark, folder).collect()
    assert rows
    assert_same_rows(rows, duck_over(folder).sql(sql).fetchall())


def test_premium_is_earned_until_cancellation(spark):
    day = dt.date
    policies = spark.createDataFrame(
        [(1, " tx", "active", day(2022, 1, 31), day(2022, 3, 2), None, Decimal(30)),
         (2, "TX", "cancelled", day(2022, 2, 1), day(2022, 2, 11), dt.datetime(2022, 2, 3, 9), Decimal(10)),
         (3, "TX", "Pending", day(2022, 2, 1), day(2022, 2, 11), None, Decimal(10))],
        "policy_id bigint, base_state string, status string, effective_date date, expiration_date date, "
        "cancel_ts timestamp_ntz, written_premium decimal(12,2)")
    claims = spark.createDataFrame(
        [(3, dt.datetime(2022, 2, 5), Decimal(15)), (9, dt.datetime(2022, 2, 5), Decimal(99))],
        "policy_id bigint, loss_ts timestamp_ntz, loss_estimate decimal(12,2)")
    got = sorted(tuple(r) for r in portfolio.loss_ratio_monthly(policies, claims).collect())
    assert got == [(day(2022, 1, 1), "TX", 1.0, 0, Decimal("0.00"), 0.0),
                   (day(2022, 2, 1), "TX", 30.0, 1, Decimal("15.00"), 0.5),
                   (day(2022, 3, 1), "TX", 1.0, 0, Decimal("0.00"), 0.0)]
