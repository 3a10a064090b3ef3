"""A bad landing day taken back from the stored marts.

The raw tables are stored by landing day, so a day's rows are set aside by naming their
folder under another table; no raw row is copied. Only ids that landed on that day can
change in the marts. Their rows are built again from what else landed for them, and only
the parts of the marts that hold them are rewritten. Raw tables, set-aside rows and both
marts change in one commit, so a stop leaves all of them as they were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_AS_OF
from sparkmart.functions.clean import parse_id
from sparkmart.operators.incremental import month_of, null_safe_on
from sparkmart.operators.keyed_parts import bucket_of
from sparkmart.plans import models as M
from sparkmart.plans.daily import DIMENSION
from sparkmart.plans.stored_marts import FACT
from sparkmart.session import checkpointed, fresh_path
from sparkmart.sources import tables as sources
from sparkmart.sources.commits import TableSet

#: The landing day that is withdrawn when the caller names none.
WITHDRAWN_DAY = dt.date(2024, 10, 15)


@dataclass(frozen=True)
class Mart:
    """A stored mart: its raw table, its rows made from raw ones, and the columns whose
    changes are reported."""

    name: str
    raw: str
    schema: str
    key: str
    part: Callable[[], Column]
    build: Callable[[DataFrame, dt.datetime], DataFrame]
    reported: tuple[str, ...]


MARTS = (
    Mart("fact_transactions", "raw_transactions", FACT, "transaction_id", lambda: month_of("transaction_date"),
         lambda raw, as_of: M.fact_transactions(M.stage_transactions(raw, as_of)),
         ("customer_id", "amount", "transaction_date", "status", "is_success")),
    Mart("dim_customers", "raw_customers", DIMENSION, "customer_id", lambda: bucket_of("customer_id"),
         lambda raw, as_of: M.dim_customers(M.stage_customers(raw, as_of), as_of),
         ("first_name", "last_name", "email", "region", "signup_date")),
)


def withdraw_landing_day(spark: SparkSession, root: str, day: dt.date = WITHDRAWN_DAY, state: str | None = None,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Take the rows landed on ``day`` out of the tables at ``state``, and return the
    mart rows that this removed or restored to an earlier value, with the columns that
    changed. State without tables is filled from the landing tables first. A day that
    was withdrawn before, or on which nothing landed, changes nothing."""
    tables = TableSet(spark, state or fresh_path(spark, "withdrawals"))
    raw = {mart.raw: sources.source_scan(spark, root, mart.raw) for mart in MARTS}
    if not tables.number:
        for mart in MARTS:
            tables.replace(mart.raw, tables.write(raw[mart.raw], mart.raw, F.to_date("landed_at")))
            tables.replace(mart.name, tables.write(mart.build(raw[mart.raw], as_of), mart.name, mart.part()))
        tables.commit()
    landed = any(day.isoformat() in tables.parts(mart.raw) for mart in MARTS)
    changes = [_without_day(tables, mart, raw[mart.raw].schema, day.isoformat(), as_of) for mart in MARTS]
    if landed:
        tables.commit()
    return reduce(DataFrame.unionByName, changes)


def _of_keys(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    return rows.join(keys, null_safe_on(rows, keys, [key]), how)


def _without_day(tables: TableSet, mart: Mart, raw_schema, part: str, as_of: dt.datetime) -> DataFrame:
    key = mart.key
    gone = tables.parts(mart.raw).get(part)
    touched = checkpointed(tables.read(mart.raw, raw_schema, [part]).select(parse_id(key).alias(key)).distinct())
    if gone:
        tables.append(f"withdrawn_{mart.raw}", {part: gone})
        tables.replace(mart.raw, {}, [part])
    rest = tables.read(mart.raw, raw_schema)
    ids = touched.withColumnRenamed(key, "touched_id")
    rest = rest.join(ids, parse_id(key).eqNullSafe(F.col("touched_id")), "left_semi")
    after = checkpointed(mart.build(rest, as_of))
    before = checkpointed(_of_keys(tables.read(mart.name, mart.schema), touched, key, "left_semi"))

    # A mart has one part per month or hash bucket, so their names fit the driver.
    parts = sorted(r[0] for r in before.unionByName(after).select(
        F.coalesce(mart.part().cast("string"), F.lit("none"))).distinct().collect())
    if parts:
        kept = _of_keys(tables.read(mart.name, mart.schema, parts), touched, key, "left_anti")
        tables.replace(mart.name, tables.write(kept.unionByName(after), mart.name, mart.part()), parts)

    old = before.select(F.col(key).alias("id"), F.struct(*mart.reported).alias("old"))
    new = after.select(F.col(key).alias("id"), F.struct(*mart.reported).alias("new"))
    removed = F.col("new").isNull()
    changed = F.concat_ws(",", *(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in mart.reported))
    return (old.join(new, null_safe_on(old, new, ["id"]), "left")
            .select(F.lit(mart.name).alias("table_name"), old["id"],
                    F.when(removed, "removed").otherwise("restored").alias("action"),
                    F.when(~removed, changed).alias("changed_columns"))
            .where("action = 'removed' or changed_columns <> ''"))
