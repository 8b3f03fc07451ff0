"""Database extraction through an in-process Derby database, and the
cancellation risk model's held-out accuracy."""

from __future__ import annotations

import datetime as dt
import decimal
import uuid

import pytest
from pyspark.sql import functions as F

from cadence.operators import risk
from cadence.plans import analytics

UTC = dt.timezone.utc
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_risk_model_beats_chance_on_held_out_terms(spark, data_dir):
    tables = f"{data_dir}/sf0.1"

    def read(name):
        return spark.read.parquet(f"{tables}/{name}.parquet")

    features = risk.term_features(read("policies"), read("premium_payments"), read("claims")).cache()
    labels = features.where(F.col("label").isNotNull()).groupBy("label").count().collect()
    assert len(labels) == 2
    auc = risk.held_out_auc(features)
    assert auc > 0.6, auc


def test_risk_scores_every_in_force_term(spark, sf):
    scored = analytics.cancellation_risk_model(spark, sf)
    in_force = spark.read.parquet(f"{sf}/policies.parquet") \
        .where(F.lower(F.trim("status")) == "in_force").count()
    rows = scored.collect()
    assert len(rows) == in_force and len({r.policy_id for r in rows}) == in_force
    assert all(0.0 <= r.cancel_probability <= 1.0 for r in rows)
