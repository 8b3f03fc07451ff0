"""Data quality checks: dangling references between the reporting tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphans(rows: DataFrame, source: str, row_id: str, ref_column: str,
            targets: DataFrame, target_key: str) -> DataFrame:
    """Rows whose non-NULL ``ref_column`` has no row in ``targets``."""
    keys = targets.select(F.col(target_key).alias(ref_column)).where(F.col(ref_column).isNotNull())
    dangling = (rows.where(F.col(ref_column).isNotNull())
                .select(row_id, ref_column)
                .join(keys, ref_column, "left_anti"))
    return dangling.select(F.lit(source).alias("source"), F.col(row_id).alias("row_id"),
                           F.lit(ref_column).alias("ref_column"),
                           F.col(ref_column).cast("bigint").alias("ref_value"))


def orphan_reference_check(claims: DataFrame, policies: DataFrame, transactions: DataFrame,
                           coverage_types: DataFrame, payments: DataFrame) -> DataFrame:
    """Every reference to a policy, claim or coverage type with no target.

    The anti joins shuffle on the reference; adaptive execution splits a hot
    reference (such as the fleet policy in payments) across tasks.
    """
    checks = [
        orphans(claims, "claims", "claim_id", "policy_id", policies, "policy_id"),
        orphans(transactions, "claim_transactions", "txn_id", "claim_id", claims, "claim_id"),
        orphans(transactions, "claim_transactions", "txn_id", "coverage_type_id",
                F.broadcast(coverage_types), "coverage_type_id"),
        orphans(payments, "premium_payments", "payment_id", "policy_id", policies, "policy_id"),
    ]
    return reduce(DataFrame.unionByName, checks).dropDuplicates(["source", "row_id", "ref_column"])
