"""Storing report runs.

Each run's rows live under
``<root>/report_type=<r>/schedule_type=<s>/as_of_date=<d>/attempt=<a>/``, in Parquet or in
CSV with a header. Nothing stored is ever changed: a rerun writes a new attempt, and the
last attempt recorded for a run is the one in place. Writing many runs is one Spark job,
rebalanced on the run columns so that each run gets few files.

An attempt is recorded in ``<root>/log`` once all its rows are stored, runs without rows
included. Readers follow the log, so they see whole runs only, and an empty rerun replaces
the old rows. Two jobs may store the same runs at the same time: both attempts are kept, and
the later one counts. Bookkeeping tables (manifest, outbox) are appended to in the same way.
The files of replaced attempts stay until you delete them.

CSV is written so it reads back losslessly: NULL is ``\\N`` (distinct from the
empty string, which is quoted), quotes are escaped by doubling, leading and
trailing spaces are kept, records may span lines, and timestamps keep their
microseconds. Text that begins with a backslash gets another one before it, so
that the text ``\\N`` isn't taken for NULL.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.reports import to_date_value

RUN_COLUMNS = ("report_type", "schedule_type", "as_of_date")
PARTITION_COLUMNS = (*RUN_COLUMNS, "attempt")

LOG_SCHEMA = T.StructType([
    T.StructField("report_type", T.StringType()),
    T.StructField("schedule_type", T.StringType()),
    T.StructField("as_of_date", T.DateType()),
    T.StructField("records", T.LongType()),
])

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

FORMATS = ("parquet", "csv")


def _check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    return fmt


def _with_texts(df: DataFrame, change) -> DataFrame:
    """``df`` with its text columns changed, except those that name the run."""
    return df.withColumns({f.name: change(F.col(f.name)) for f in df.schema
                           if isinstance(f.dataType, T.StringType) and f.name not in PARTITION_COLUMNS})


def _writer(df: DataFrame, fmt: str):
    if fmt == "csv":
        df = _with_texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    writer = df.write.format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    return writer


def new_attempt() -> str:
    """A unique name for one job's output; later ones sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _partitioned(writer, columns):
    """Partitions of the same table can be written by several jobs at once: with dynamic
    overwrite each job has a staging folder of its own."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns)


def write_partitions(rows: DataFrame, path: str, columns) -> None:
    """Write the partitions that ``rows`` has, and leave a table's others alone."""
    _partitioned(rows.write.format("parquet"), columns).save(path)


def read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, without rows if nothing was written there yet."""
    return _load(spark.read.format("parquet").schema(schema), path) or spark.createDataFrame([], schema)


def _load(reader, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_rows(rows: DataFrame, path: str, schema: T.StructType, attempt: str) -> None:
    """Add a job's rows to a bookkeeping table. They are one small file, however many runs
    there are, which appears at once."""
    rows = rows.select(*schema.fieldNames(), F.lit(attempt).alias("attempt")).coalesce(1)
    write_partitions(rows, path, ["attempt"])


def all_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of a bookkeeping table, with its ``attempt``."""
    schema = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])
    return read_if_there(spark, path, schema)


def newest_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The row of each run's last attempt, with its ``attempt``."""
    rows = all_rows(spark, path, schema)
    newest = F.max_by(F.struct(*rows.columns), "attempt").alias("newest")
    return rows.groupBy(*RUN_COLUMNS).agg(newest).select("newest.*")


def write_runs(rows: DataFrame, root: str, report_type: str, runs, fmt: str = "parquet",
               attempt: str | None = None) -> dict:
    """Write the rows of ``runs`` for one report, replacing those runs only.

    ``rows`` has ``schedule_type, as_of_date`` and the report columns.
    ``runs`` lists every ``(schedule_type, as_of_date)`` being (re)written,
    including runs with no rows. The rows are computed and written once; what was
    written is counted per run (one small row per run). Returns
    ``{(schedule_type, as_of_date text): rows}`` for the runs that received rows.
    """
    _check_format(fmt)
    spark = rows.sparkSession
    attempt = attempt or new_attempt()
    # Rebalancing on the run columns gathers each run's rows into few tasks
    # (few files per run) while adaptive execution still splits a large run.
    data = (rows.select(F.lit(report_type).alias("report_type"), F.lit(attempt).alias("attempt"), *rows.columns)
            .hint("rebalance", "schedule_type", "as_of_date"))
    _partitioned(_writer(data, fmt), PARTITION_COLUMNS).save(root)
    written = _load(_reader(spark, root, data.drop(*PARTITION_COLUMNS).schema, fmt),
                    f"{root}/report_type={report_type}/schedule_type=*/as_of_date=*/attempt={attempt}")
    counts = {} if written is None else {
        (r.schedule_type, str(r.as_of_date)): r["count"]
        for r in written.groupBy("schedule_type", "as_of_date").count().collect()}
    log = [(report_type, str(s), to_date_value(d), counts.get((str(s), str(d)), 0)) for s, d in runs]
    append_rows(spark.createDataFrame(log, LOG_SCHEMA), f"{root}/log", LOG_SCHEMA, attempt)
    return counts


def _stored_schema(value_schema: T.StructType) -> T.StructType:
    return T.StructType([
        *value_schema.fields,
        T.StructField("schedule_type", T.StringType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("attempt", T.StringType()),
    ])


def _reader(spark: SparkSession, root: str, value_schema: T.StructType, fmt: str):
    reader = spark.read.format(fmt).schema(_stored_schema(value_schema)).option("basePath", root)
    return reader.options(**CSV_OPTIONS) if fmt == "csv" else reader


def read_runs(spark: SparkSession, root: str, report_type: str, value_schema: T.StructType,
              fmt: str = "parquet") -> DataFrame:
    """All stored runs of one report, with ``schedule_type`` and ``as_of_date``.

    Only the report's folder is listed, and filters on the run columns prune
    partitions.
    """
    _check_format(fmt)
    rows = _load(_reader(spark, root, value_schema, fmt), f"{root.rstrip('/')}/report_type={report_type}")
    columns = [*value_schema.fieldNames(), "schedule_type", "as_of_date"]
    if rows is None:  # nothing written yet for this report
        return spark.createDataFrame([], _stored_schema(value_schema)).select(*columns)
    if fmt == "csv":
        rows = _with_texts(rows, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))
    # One row per run, which grows with the calendar, not with the data. It is read now: Spark takes
    # two reads of the log within a query for the same, even if runs were stored in between.
    log = all_rows(spark, f"{root}/log", LOG_SCHEMA).where(F.col("report_type") == report_type)
    in_place = spark.createDataFrame(
        log.groupBy("schedule_type", "as_of_date").agg(F.max("attempt").alias("attempt")).toArrow())
    return rows.join(F.broadcast(in_place), ["schedule_type", "as_of_date", "attempt"], "left_semi").select(*columns)
