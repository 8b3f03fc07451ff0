"""The insurer's book over time: earned premium, loss development, terms in
force and customer accounts.

Facts are summed by their own key before they are joined, so no row counts
twice and a busy policy or claim is one row in each join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import normalized
from cadence.operators.claims import issued_payments
from cadence.operators.reports import EVENT_KEY

MONEY = "decimal(22,2)"
#: What an event of each type adds to the money collected.
COLLECTED_SIGNS = {"settled": 1, "refunded": -1, "chargeback": -1}


def _month(date: Column) -> Column:
    return F.trunc(date, "MM")


def _months_to(start: Column, end: Column) -> Column:
    """Calendar months from the month of ``start`` to that of ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def _term_end() -> Column:
    """The first day that a term no longer covers; NULL if it never ends."""
    return F.least(F.col("expiration_date"), F.to_date("cancel_ts"))


def _not_pending(policies: DataFrame) -> DataFrame:
    return policies.where(F.coalesce(normalized("status") != "pending", F.lit(True)))


def loss_ratio_monthly(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Estimated losses against the premium earned, per month and state.

    A term earns its premium evenly over its days and stops at cancellation. It
    becomes one row for each month that it covers, not one for each day.
    """
    start, end, month = F.col("effective_date"), F.col("end"), F.col("month")
    state = F.upper(F.trim("base_state"))
    terms = (_not_pending(policies).where("written_premium is not null and expiration_date > effective_date")
             .select(state.alias("state"), "effective_date", _term_end().alias("end"),
                     (F.col("written_premium").cast("double") / F.date_diff("expiration_date", "effective_date"))
                     .alias("a_day"))
             .where(end > start))
    months = F.sequence(_month(start), _month(F.date_sub(end, 1)), F.expr("INTERVAL 1 MONTH"))
    days = F.date_diff(F.least(end, F.add_months(month, 1)), F.greatest(start, month))
    earned = terms.withColumn("month", F.explode(months)).select(
        "month", "state", (F.col("a_day") * days).alias("earned"), F.lit(0).alias("claims"),
        F.lit(None).cast("decimal(12,2)").alias("loss"))
    lost = (claims.where("loss_ts is not null").select("policy_id", "loss_ts", "loss_estimate")
            .join(policies.select("policy_id", state.alias("state")), "policy_id")
            .select(_month(F.to_date("loss_ts")).alias("month"), "state", F.lit(0.0).alias("earned"),
                    F.lit(1).alias("claims"), F.col("loss_estimate").alias("loss")))
    totals = earned.unionByName(lost).groupBy("month", "state").agg(
        F.sum("earned").alias("earned_premium"), F.sum("claims").alias("claims"),
        F.coalesce(F.sum("loss"), F.lit(0)).cast(MONEY).alias("losses"))
    return totals.withColumn("loss_ratio", F.try_divide(F.col("losses").cast("double"), F.col("earned_premium")))


def loss_development_monthly(claims: DataFrame, transactions: DataFrame) -> DataFrame:
    """Claim payments to date per loss month at each month of age, without gaps up
    to the latest month with a payment."""
    lost = claims.where("loss_ts is not null").select("claim_id", _month(F.to_date("loss_ts")).alias("loss_month"))
    paid = (issued_payments(transactions).where("amount is not null")
            .groupBy("claim_id", _month(F.to_date("created_ts")).alias("paid_month")).agg(F.sum("amount").alias("paid"))
            .join(lost, "claim_id").groupBy("loss_month", "paid_month").agg(F.sum("paid").alias("paid")))
    age = F.greatest(F.lit(0), _months_to(F.col("loss_month"), F.col("paid_month")))
    by_age = paid.groupBy("loss_month", age.alias("age_months")).agg(F.sum("paid").alias("paid"))
    latest = paid.agg(F.max("paid_month")).scalar()
    oldest = F.greatest(F.lit(0), _months_to(F.col("loss_month"), F.col("latest")))
    grid = (lost.groupBy("loss_month").agg(F.count("*").alias("claims")).withColumn("latest", latest)
            .select("loss_month", "claims", F.explode(F.sequence(F.lit(0), oldest)).alias("age_months")))
    # One row for each pair of months: small whatever the number of claims.
    return grid.join(by_age, ["loss_month", "age_months"], "left").selectExpr(
        "loss_month", "age_months", "claims",
        f"CAST(coalesce(sum(paid) OVER (PARTITION BY loss_month ORDER BY age_months), 0) AS {MONEY}) AS paid_to_date")


def policy_retention_monthly(policies: DataFrame) -> DataFrame:
    """Terms started, ended, renewed and lost per month, with opening and closing
    counts of those in force. A term is renewed if another names it as its prior one."""
    start, end = F.col("effective_date"), F.col("end")
    renewals = policies.where("prior_policy_id is not null").select(
        F.col("prior_policy_id").alias("policy_id"), F.lit(1).alias("renewed")).distinct()
    terms = (_not_pending(policies).select("policy_id", "effective_date", _term_end().alias("end"))
             .where(start.isNotNull() & (end.isNull() | (end > start))).join(renewals, "policy_id", "left"))
    moves = terms.select(F.explode(F.array(
        F.struct(_month(start).alias("month"), F.lit(1).alias("started"), F.lit(0).alias("ended"), F.lit(0).alias("renewed")),
        F.struct(_month(end).alias("month"), F.lit(0).alias("started"), F.lit(1).alias("ended"),
                 F.coalesce("renewed", F.lit(0)).alias("renewed")))).alias("move")).select("move.*")
    counts = ("started", "ended", "renewed")
    moved = moves.where("month is not null").groupBy("month").agg(*(F.sum(c).alias(c) for c in counts))
    months = (moved.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
              .select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    filled = months.join(moved, "month", "left").select("month", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
    # The running sum is over one row for each month.
    return (filled.selectExpr("*", "sum(started - ended) OVER (ORDER BY month) AS closing")
            .selectExpr("month", "closing - started + ended AS opening", "started", "ended", "renewed",
                        "ended - renewed AS lost", "closing"))


def customer_account_summary(holders: DataFrame, policies: DataFrame, payments: DataFrame, claims: DataFrame,
                             transactions: DataFrame) -> DataFrame:
    """Premium written and collected, claims made and claim payments issued per
    customer. Everything reaches the customer through the policy."""
    sign = F.lit(None)
    for kind, factor in COLLECTED_SIGNS.items():
        sign = F.when(normalized("event_type") == kind, factor).otherwise(sign)
    collected = (payments.withColumn("_sign", sign).where("_sign is not null").dropDuplicates(list(EVENT_KEY))
                 .groupBy("policy_id").agg(F.sum(F.col("amount") * F.col("_sign")).alias("collected")))
    paid = issued_payments(transactions).groupBy("claim_id").agg(F.sum("amount").alias("paid"))
    claimed = (claims.select("claim_id", "policy_id").join(paid, "claim_id", "left")
               .groupBy("policy_id").agg(F.count("*").alias("claims"), F.sum("paid").alias("paid")))
    accounts = (policies.select("policy_id", "policyholder_id", "written_premium")
                .join(collected, "policy_id", "left").join(claimed, "policy_id", "left")
                .groupBy("policyholder_id").agg(
                    F.count("*").alias("terms"), F.sum("written_premium").alias("written_premium"),
                    F.sum("collected").alias("collected"), F.sum("claims").alias("claims"),
                    F.sum("paid").alias("claims_paid")))

    def total(column: str, kind: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast(kind).alias(column)

    return holders.select("policyholder_id", F.col("full_name").alias("customer_name")).join(
        accounts, "policyholder_id", "left").select(
        "policyholder_id", "customer_name", total("terms", "bigint"), total("written_premium", MONEY),
        total("collected", MONEY), total("claims", "bigint"), total("claims_paid", MONEY))
