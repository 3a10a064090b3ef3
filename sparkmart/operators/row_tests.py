"""Row tests: each returns the offending rows, and passes when there are none."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is NULL; blank text passes."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value found in more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1))


def future_date_failures(df: DataFrame, column: str, as_of: dt.datetime) -> DataFrame:
    """Rows dated after ``as_of``'s calendar date; that date and NULL pass."""
    return df.where(F.col(column) > F.lit(as_of.date()))


def custom_row_test(df: DataFrame, column: str, predicate: Callable[[Column], Column]) -> DataFrame:
    """A user's own test: the rows for which ``predicate(column)`` holds."""
    return df.where(F.coalesce(predicate(F.col(column)), F.lit(False)))


@dataclass(frozen=True)
class RowTest:
    """A bound test: a table, a column and a test name (not_null or unique)."""
    table: str
    column: str
    test: str


def row_test_suite(tables: dict[str, DataFrame], tests: Sequence[RowTest]) -> DataFrame:
    """Failure counts of bound not_null and unique tests, one row per test.

    A table's tests share one pass: rows are grouped by the column of its
    unique test (partial counts combine map-side) and every count is derived
    from those per-value partial rows. A table may have one unique test."""
    from sparkmart.operators.checks import Check, metric_values
    by_table: dict[str, list[RowTest]] = {}
    for t in tests:
        if t.test not in ("not_null", "unique"):
            raise ValueError(f"unknown test {t.test!r}")
        by_table.setdefault(t.table, []).append(t)
    parts = []
    for table, bound in by_table.items():
        checks = [Check(t.test, "missing_count" if t.test == "not_null" else "duplicate_count", t.column)
                  for t in bound]
        values = metric_values(tables[table], checks, None)
        rows = F.array(*[F.struct(F.lit(t.column).alias("column_name"), F.lit(t.test).alias("test_name"),
                                  F.col(f"m{i}").alias("failures")) for i, t in enumerate(bound)])
        parts.append(values.select(F.lit(table).alias("table_name"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") > 0, "FAILED").otherwise("PASSED"))
