"""Cancellation risk of in-force policy terms.

Features of every policy term are aggregated from its payment and claim
history with map-side combined aggregations (so the fleet policy's many
payments do not skew a task). A logistic regression is trained with Spark ML
on terms whose outcome is known -- cancelled (1) or run to expiry (0) -- and
scores the terms still in force. Training and scoring run on the executors;
only the fitted coefficients live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import normalized
from cadence.operators.reports import EVENT_KEY

FEATURES = ("written_premium", "term_days", "is_renewal", "settled", "failed", "reversed",
            "failure_share", "mean_settle_gap_days", "settled_in_term", "failed_in_term",
            "last_settled_days", "days_left_after_last", "claims", "open_claims", "loss_estimate_total")


def payment_features(payments: DataFrame, terms: DataFrame) -> DataFrame:
    """Per-term payment behaviour, partly measured against the term's own
    dates: how much was paid inside the term, and how long after its start
    the last payment came. ``terms`` has one row per policy id with its
    effective and expiration dates."""
    events = payments.select(*EVENT_KEY, "policy_id", "event_type", "event_ts") \
        .dropDuplicates(list(EVENT_KEY))
    dated = events.join(terms.select("policy_id", "effective_date", "expiration_date"), "policy_id", "left")
    kind = normalized("event_type")
    day = F.to_date("event_ts")
    in_term = (day >= F.col("effective_date")) & (
        F.col("expiration_date").isNull() | (day < F.col("expiration_date")))
    settled_day = F.when(kind == "settled", F.floor(F.unix_seconds("event_ts") / 86400))
    per_policy = dated.groupBy("policy_id").agg(
        F.count(F.when(kind == "settled", True)).alias("settled"),
        F.count(F.when(kind == "failed", True)).alias("failed"),
        F.count(F.when(kind.isin("refunded", "chargeback"), True)).alias("reversed"),
        F.count(F.when((kind == "settled") & in_term, True)).alias("settled_in_term"),
        F.count(F.when((kind == "failed") & in_term, True)).alias("failed_in_term"),
        F.max(F.when(kind == "settled", F.datediff(day, F.col("effective_date")))).alias("last_settled_days"),
        F.min(F.when(kind == "settled", F.datediff(F.col("expiration_date"), day))).alias("days_left_after_last"),
        F.min(settled_day).alias("_first_day"), F.max(settled_day).alias("_last_day"))
    attempts = F.col("settled") + F.col("failed")
    return per_policy.select(
        "policy_id", "settled", "failed", "reversed", "settled_in_term", "failed_in_term",
        "last_settled_days", "days_left_after_last",
        F.when(attempts > 0, F.col("failed") / attempts).otherwise(F.lit(0.0)).alias("failure_share"),
        # Mean days between settled payments: long spans with few payments
        # mean missed instalments.
        F.when(F.col("settled") > 1, (F.col("_last_day") - F.col("_first_day")) / (F.col("settled") - 1))
        .otherwise(F.lit(0.0)).alias("mean_settle_gap_days"))


def claim_features(claims: DataFrame) -> DataFrame:
    status = normalized("status")
    return claims.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(F.when(status.isin("open", "reopened"), True)).alias("open_claims"),
        F.sum("loss_estimate").cast("double").alias("loss_estimate_total"))


def term_features(policies: DataFrame, payments: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per policy term: outcome label (NULL while in force) and the
    numeric features."""
    status = normalized("status")
    terms = policies.select(
        "policy_id", "policyholder_id", "policy_number", status.alias("status"),
        F.col("written_premium").cast("double").alias("written_premium"),
        F.datediff("expiration_date", "effective_date").cast("double").alias("term_days"),
        F.col("prior_policy_id").isNotNull().cast("double").alias("is_renewal"),
        F.when(status == "cancelled", F.lit(1.0)).when(status == "expired", F.lit(0.0)).alias("label"))
    dates = policies.select("policy_id", "effective_date", "expiration_date").dropDuplicates(["policy_id"])
    joined = (terms.join(payment_features(payments, dates), "policy_id", "left")
              .join(claim_features(claims), "policy_id", "left"))
    return joined.select("policy_id", "policyholder_id", "policy_number", "status", "label",
                         *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit_risk_model(features: DataFrame) -> PipelineModel:
    """Fit on the terms with a known outcome."""
    return risk_pipeline().fit(features.where(F.col("label").isNotNull()))


def held_out_auc(features: DataFrame, test_fraction: float = 0.3, seed: int = 7) -> float:
    """Area under the ROC curve on terms held out from training."""
    known = features.where(F.col("label").isNotNull())
    train, test = known.randomSplit([1 - test_fraction, test_fraction], seed)
    model = risk_pipeline().fit(train)
    scored = model.transform(test)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


def cancellation_risk(policies: DataFrame, payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Cancellation probability of every in-force term, with the features
    that drive it most."""
    from cadence.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(policies.sparkSession)
    # Training passes over the features many times; materialize them once in
    # the shared checkpoint folder so each pass reads them instead of
    # recomputing the aggregations.
    features = term_features(policies, payments, claims).checkpoint()
    model = fit_risk_model(features)
    in_force = features.where(F.col("status") == "in_force")
    scored = model.transform(in_force)
    return scored.select("policy_id", "policyholder_id", "policy_number",
                         vector_to_array("probability")[1].alias("cancel_probability"),
                         "failure_share", "mean_settle_gap_days", "claims")
