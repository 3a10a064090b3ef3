"""Metric checks: aggregates compared with thresholds.

Each table's metrics are computed in one pass. When a duplicate count is
needed, the pass groups by the key first (partial counts combine map-side)
and derives the other metrics from the per-key partial results, so the table
is scanned once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.config import FRESHNESS_LIMIT_SECONDS, VALID_STATUSES
from sparkmart.functions.clean import ntz_literal


@dataclass(frozen=True)
class Check:
    """One check: its display name, metric type, column, comparison and threshold."""
    name: str
    metric: str
    column: str | None = None
    op: str = "="
    threshold: int = 0


DIM_CHECKS = (
    Check("row_count > 0", "row_count", None, ">", 0),
    Check("missing_count(customer_id) = 0", "missing_count", "customer_id"),
    Check("duplicate_count(customer_id) = 0", "duplicate_count", "customer_id"),
    Check("missing_count(email) = 0", "missing_count", "email"),
)

FACT_CHECKS = (
    Check("row_count > 0", "row_count", None, ">", 0),
    Check("missing_count(transaction_id) = 0", "missing_count", "transaction_id"),
    Check("duplicate_count(transaction_id) = 0", "duplicate_count", "transaction_id"),
    Check("invalid_count(status) = 0", "invalid_count", "status"),
    Check("freshness(transaction_date) < 1d", "freshness", "transaction_date", "<", FRESHNESS_LIMIT_SECONDS),
)


def freshness_seconds(max_date: F.Column, as_of: dt.datetime) -> F.Column:
    """Seconds from midnight of ``max_date`` to ``as_of``; negative when the
    date lies ahead, NULL without a date."""
    return F.timestamp_diff("SECOND", max_date.cast("timestamp_ntz"), ntz_literal(as_of))


def metric_values(df: DataFrame, checks: Sequence[Check], as_of: dt.datetime,
                  valid: Sequence[str] = VALID_STATUSES) -> DataFrame:
    """One row holding every check's metric as column ``m{i}``, in one pass."""
    dup_cols = {c.column for c in checks if c.metric == "duplicate_count"}
    if len(dup_cols) > 1:
        raise ValueError("one duplicate-count key per pass")
    key = next(iter(dup_cols)) if dup_cols else None

    partial = []
    for i, c in enumerate(checks):
        if c.metric == "row_count":
            partial.append(F.count(F.lit(1)).alias(f"p{i}"))
        elif c.metric == "missing_count":
            partial.append(F.count_if(F.col(c.column).isNull()).alias(f"p{i}"))
        elif c.metric == "invalid_count":
            partial.append(F.count_if(F.col(c.column).isNotNull() & ~F.col(c.column).isin(list(valid)))
                           .alias(f"p{i}"))
        elif c.metric == "freshness":
            partial.append(F.max(c.column).alias(f"p{i}"))
        elif c.metric == "duplicate_count":
            partial.append(F.count(F.lit(1)).alias(f"p{i}"))
        else:
            raise ValueError(f"unknown metric {c.metric!r}")
    if key is None:
        agg = df.agg(*partial)
        finals = [F.col(f"p{i}") for i in range(len(checks))]
    else:
        per_key = df.groupBy(key).agg(*partial)
        finals = []
        for i, c in enumerate(checks):
            p = F.col(f"p{i}")
            if c.metric == "freshness":
                finals.append(F.max(p))
            elif c.metric == "duplicate_count":
                finals.append(F.count_if(F.col(key).isNotNull() & (p > 1)))
            else:
                finals.append(F.coalesce(F.sum(p), F.lit(0)))
        agg = per_key.agg(*[f.alias(f"p{i}") for i, f in enumerate(finals)])
        finals = [F.col(f"p{i}") for i in range(len(checks))]
    outs = []
    for i, c in enumerate(checks):
        v = finals[i]
        if c.metric == "freshness":
            v = freshness_seconds(v, as_of)
        outs.append(v.cast("bigint").alias(f"m{i}"))
    return agg.select(*outs)


def evaluate(value: F.Column, check: Check) -> F.Column:
    """PASSED when ``value op threshold`` holds, else FAILED (NULL fails)."""
    t = F.lit(check.threshold)
    cond = {"=": value == t, ">": value > t, "<": value < t, ">=": value >= t, "<=": value <= t}[check.op]
    return F.when(F.coalesce(cond, F.lit(False)), "PASSED").otherwise("FAILED")


def quality_scan(tables: dict[str, DataFrame], checks: dict[str, Sequence[Check]], as_of: dt.datetime,
                 valid: Sequence[str] = VALID_STATUSES) -> DataFrame:
    """Every check of every table, with its metric and verdict:
    ``table_name, check_name, check_type, metric_value, status``."""
    parts = []
    for table, bound in checks.items():
        values = metric_values(tables[table], bound, as_of, valid)
        rows = F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.lit(c.metric).alias("check_type"),
                                  F.col(f"m{i}").alias("metric_value"),
                                  evaluate(F.col(f"m{i}"), c).alias("status"))
                         for i, c in enumerate(bound)])
        parts.append(values.select(F.lit(table).alias("table_name"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
