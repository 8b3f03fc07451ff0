"""Run bookkeeping: the manifest of runs and the delivery outbox.

A *run* is one report, schedule and as-of date. The manifest holds one row per
run with its window, output name and record count; the outbox turns manifest
rows into delivery messages from the routes table. Nothing is sent: delivery
is left to whatever reads the outbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import (bound_text, fill_template, mmddyyyy, month_year,
                                    run_time_label)

RUN_KEY = ("report_type", "schedule_type", "as_of_date")

MANIFEST_COLUMNS = ("report_type", "schedule_type", "as_of_date", "start_time", "end_time",
                    "end_exclusive", "output_name", "records")


def output_name(brand: str, report_type, schedule_type, as_of_date):
    """``{brand}_{report}_{schedule}_Report_{MMddyyyy}``, without extension."""
    return F.concat(F.lit(f"{brand}_"), report_type, F.lit("_"), schedule_type,
                    F.lit("_Report_"), mmddyyyy(as_of_date))


def run_counts(rows: DataFrame, keys=("schedule_type", "as_of_date")) -> DataFrame:
    """Rows per run; partial counts are combined before the shuffle."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))


def run_manifest(runs: DataFrame, counts: DataFrame, report_type: str, brand: str) -> DataFrame:
    """One row per run in ``runs`` with its record count, 0 when it has none.

    ``runs`` carries ``schedule_type, as_of_date`` and the window columns;
    ``counts`` carries ``schedule_type, as_of_date, records``. Both are one row
    per run, so the join is small on both sides.
    """
    joined = runs.join(counts, ["schedule_type", "as_of_date"], "left")
    return joined.select(
        F.lit(report_type).alias("report_type"),
        "schedule_type", "as_of_date", "start_time", "end_time", "end_exclusive",
        output_name(brand, F.lit(report_type), F.col("schedule_type"), F.col("as_of_date"))
        .alias("output_name"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def delivery_outbox(manifest: DataFrame, routes: DataFrame, brand: str,
                    output_root: str | None = None) -> DataFrame:
    """One delivery message per manifest row, or an unrouted row.

    ``manifest`` needs ``report_type, schedule_type, as_of_date, run_ts,
    start_time, end_time``. Templates may use ``{brand}``, ``{date_today}``
    (MMddyyyy), ``{month_year}``, ``{date_time}`` (``yyyy-MM-dd @ HH:mm`` and
    AM/PM), ``{start_time}`` and ``{end_time}``. Recipients are joined with
    commas; a NULL list stays NULL. With ``output_root``, each message names the folder of
    its run, and of its ``attempt`` if the manifest has that column.
    """
    route_cols = routes.select("report_type", "schedule_type", "recipients",
                               "subject_template", "body_template", F.lit(True).alias("_routed"))
    joined = manifest.join(route_cols, ["report_type", "schedule_type"], "left")
    values = {
        "brand": F.lit(brand),
        "date_today": mmddyyyy("as_of_date"),
        "month_year": month_year("as_of_date"),
        "date_time": run_time_label("run_ts"),
        "start_time": bound_text("start_time"),
        "end_time": bound_text("end_time"),
    }
    extra = []
    if output_root is not None:
        keys = [c for c in (*RUN_KEY, "attempt") if c in manifest.columns]
        parts = [x for key in keys for x in (F.lit(f"/{key}="), F.col(key).cast("string"))]
        extra.append(F.concat(F.lit(output_root.rstrip("/")), *parts).alias("output_path"))
    manifest_cols = [c for c in manifest.columns if c not in ("report_type", "schedule_type")]
    return joined.select(
        "report_type", "schedule_type", *manifest_cols,
        F.coalesce(F.col("_routed"), F.lit(False)).alias("routed"),
        F.array_join("recipients", ",").alias("recipients"),
        fill_template("subject_template", values).alias("subject"),
        fill_template("body_template", values).alias("body"),
        *extra,
    )


def outbox_delivery_status(run_outputs: DataFrame, routes: DataFrame, log: DataFrame) -> DataFrame:
    """Stored runs with a route whose message was never sent or whose last sending
    failed. ``log`` has a row for each try; the latest decides."""
    run = ["report_type", "schedule_type", "as_of_date"]
    messages = run_outputs.select(*run).distinct().join(routes.select(*run[:2]), run[:2], "left_semi")
    tries = log.groupBy(*run).agg(F.count(F.lit(1)).alias("tries"),
                                  F.max(F.struct("logged_at", "log_id", "status", "error")).alias("last"))
    return (messages.join(tries, run, "left")
            .where(F.coalesce(F.lower(F.trim("last.status")) != "sent", F.lit(True)))
            .select(*run, F.when(F.col("tries").isNull(), "never_sent").otherwise("failed").alias("state"),
                    F.coalesce("tries", F.lit(0)).alias("tries"), F.col("last.logged_at").alias("last_try"),
                    F.col("last.error").alias("error")))
