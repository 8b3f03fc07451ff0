"""Comparing rows, also with those of DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("coverage_types", "report_routes", "policyholders", "policies", "claims",
          "claim_transactions", "premium_payments", "run_requests", "run_outputs", "delivery_log")


def duck_over(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def normalized_rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, expected):
    g, e = normalized_rows(got), normalized_rows(expected)
    only_got = [r for r in g if r not in e][:5]
    only_exp = [r for r in e if r not in g][:5]
    assert g == e, f"{len(g)} vs {len(e)} rows; only ours {only_got}; only expected {only_exp}"
