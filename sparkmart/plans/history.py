"""Customer history jobs: the type-2 snapshot replayed over the landing days,
and point-in-time views of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_AS_OF
from sparkmart.functions.clean import ntz_literal
from sparkmart.operators.history import replay_dimension_history
from sparkmart.operators.versions import landing_runs
from sparkmart.plans import models as M
from sparkmart.plans.stored_marts import HISTORY_PAYLOAD, first_history, new_runs, snapshot_day, stored_history
from sparkmart.plans.warehouse import transactions_fact
from sparkmart.session import fresh_path
from sparkmart.sources import tables as sources
from sparkmart.sources.commits import TableSet

HISTORY_COLUMNS = ("customer_id", *HISTORY_PAYLOAD, "ingestion_ts", "scd_id", "updated_at", "valid_from",
                   "valid_to")
POINT_IN_TIME = dt.datetime(2024, 6, 30, 12, 0, 0)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer version left by one snapshot run per landing day (run
    at the day after the landing date, over the dimension's winners)."""
    raw = sources.raw_customers(spark, root)
    runs = [tuple(r) for r in landing_runs(raw).orderBy("run_no").collect()]
    stg = M.stage_customers(raw, DEFAULT_AS_OF).where(F.col("customer_id").isNotNull()).drop("ingestion_ts")
    history = replay_dimension_history(spark, stg, runs, "customer_id", M.TRACKED_COLUMNS, HISTORY_PAYLOAD)
    return history.select(*HISTORY_COLUMNS)


def snapshot_customer_history(spark: SparkSession, root: str, target: str | None = None,
                              through: dt.date | None = None) -> DataFrame:
    """Type-2 customer history: a version closes and reopens when first or last name,
    email or region changes.

    The history stored at ``target`` takes one snapshot per landing day that it does
    not include yet, up to ``through``. A run appends the versions that it closes, and
    commits as a whole; without new landing days nothing is written."""
    tables = TableSet(spark, target or fresh_path(spark, "customers_snapshot"))
    raw = sources.raw_customers(spark, root)
    runs, first = new_runs(tables, raw, through=through)
    if runs and first:
        first_history(tables, raw.where(F.col("landed_at") < ntz_literal(runs[-1][2])), runs)
        tables.commit(last_run=runs[-1][1].isoformat())
    else:
        for _, run_date, as_of in runs:
            seen = M.stage_customers(raw.where(F.col("landed_at") < ntz_literal(as_of)), as_of)
            snapshot_day(tables, M.current_customers(seen, as_of), as_of)
            tables.commit(last_run=run_date.isoformat())
    return stored_history(tables)


def customers_as_of_time(spark: SparkSession, root: str, t: dt.datetime = POINT_IN_TIME) -> DataFrame:
    """The customer dimension as it stood at instant ``t``."""
    h = customer_history(spark, root)
    ts = ntz_literal(t)
    current = (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    return h.where(current).select("customer_id", "first_name", "last_name", "email", "region", "signup_date",
                                   "valid_from", "valid_to")


def transactions_with_customer_as_of(spark: SparkSession, root: str,
                                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each fact row with the customer version current at the end of its day.

    An equi-join on the customer id with a range condition on the version's
    validity; the history side holds a few versions per customer, and AQE
    splits the partitions of customers with very many transactions. Rows without
    a customer id take no part in the join."""
    every = transactions_fact(spark, root, as_of).select("transaction_id", "customer_id", "transaction_date", "amount")
    fact = every.where(F.col("customer_id").isNotNull()).alias("f")
    h = customer_history(spark, root).select("customer_id", "valid_from", "valid_to", "region", "email",
                                             "scd_id").alias("h")
    at = F.date_add(F.col("f.transaction_date"), 1).cast("timestamp_ntz")
    cond = ((F.col("f.customer_id") == F.col("h.customer_id")) & (F.col("h.valid_from") <= at)
            & (F.col("h.valid_to").isNull() | (at < F.col("h.valid_to"))))
    matched = fact.join(h, cond, "left").select(
        F.col("f.transaction_id").alias("transaction_id"), F.col("f.customer_id").alias("customer_id"),
        F.col("f.transaction_date").alias("transaction_date"), F.col("f.amount").alias("amount"),
        F.col("h.region").alias("region"), F.col("h.email").alias("email"), F.col("h.scd_id").alias("scd_id"))
    return matched.unionByName(every.where(F.col("customer_id").isNull()), allowMissingColumns=True)


def run_daily_snapshots(spark: SparkSession, raw: DataFrame, target: str,
                        stop_after: int | None = None) -> DataFrame:
    """Run the stored snapshot once per landing day in order over the
    dimension's winners at each run, skipping runs already logged, and return
    the stored history. ``stop_after`` ends after that run number."""
    from sparkmart.operators.history import snapshot_run
    for run_no, _, as_of in landing_runs(raw).orderBy("run_no").collect():
        stg = M.stage_customers(raw.where(F.col("landed_at") < ntz_literal(as_of)), as_of)
        src = M.current_customers(stg, as_of).select("customer_id", *HISTORY_PAYLOAD)
        snapshot_run(spark, src, target, ["customer_id"], M.TRACKED_COLUMNS, as_of)
        if stop_after == run_no:
            break
    return spark.read.parquet(target).select(*HISTORY_COLUMNS)
