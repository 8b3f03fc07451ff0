"""Reading the reporting tables.

Tables live as one Parquet dataset per name under a root folder
(``<root>/<name>.parquet``), or in the session catalog. Every reader returns a
lazy DataFrame, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the payment processor feed. Raw deliveries are read with
# it instead of an inferred one, so a changed feed fails loudly.
PREMIUM_PAYMENTS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("event_seq", T.IntegerType()),
    T.StructField("policy_id", T.LongType()),
    T.StructField("policyholder_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("processor_ref", T.StringType()),
    T.StructField("failure_code", T.StringType()),
    T.StructField("memo", T.StringType()),
])

SCHEMAS = {"premium_payments": PREMIUM_PAYMENTS_SCHEMA}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = False) -> DataFrame:
    """Read table ``name`` under ``root``; with ``declared`` use its declared
    schema instead of the file's."""
    reader = spark.read
    if declared:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names) -> None:
    """Expose tables under ``root`` as temporary views named after them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def table_extract(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table or view, unchanged."""
    return spark.table(name)
