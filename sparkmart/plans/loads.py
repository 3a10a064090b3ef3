"""Jobs that replay the daily landing runs: the incremental fact and the
freshness check as each run saw it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_AS_OF, FRESHNESS_LIMIT_SECONDS, LATE_DATA_LOOKBACK_DAYS
from sparkmart.functions.clean import ntz_literal
from sparkmart.operators.incremental import key_courses, month_of, replay_courses, replay_writes
from sparkmart.operators.keyed_parts import upsert_parts
from sparkmart.operators.versions import explode_validity, key_versions, landing_runs
from sparkmart.plans.models import FACT_COLUMNS, STAGE_TRANSACTION_ORDER, clean_transactions
from sparkmart.plans.stored_marts import FACT, first_fact, load_fact_day, new_runs
from sparkmart.plans.warehouse import transactions_fact
from sparkmart.session import checkpointed, fresh_path
from sparkmart.sources import tables
from sparkmart.sources.commits import TableSet


def transaction_versions(spark: SparkSession, root: str):
    """Landing runs (collected: one per landing day) and the staged version
    of each cleaned transaction id per landing day."""
    raw = tables.raw_transactions(spark, root)
    runs_df = checkpointed(landing_runs(raw))
    runs = [tuple(r) for r in runs_df.orderBy("run_no").collect()]
    cleaned = clean_transactions(raw).drop("ingestion_ts")
    versions = checkpointed(key_versions(cleaned, "transaction_id", list(STAGE_TRANSACTION_ORDER), runs_df))
    return runs_df, runs, versions


def incremental_load_transactions_fact(spark: SparkSession, root: str, days: int = LATE_DATA_LOOKBACK_DAYS,
                                       target: str | None = None, through: dt.date | None = None) -> DataFrame:
    """The fact after one incremental run per landing day (the first loads
    everything, later ones only rows on or after the watermark, upserting by
    transaction id); ``ingestion_ts`` is the as_of of the run that last wrote the row.

    The fact stored at ``target`` takes every landing day that it does not include
    yet, up to ``through``. A new day rewrites only the months that hold its rows or old
    rows of its transactions, and commits as a whole together with its watermark and
    number of rows; without new landing days nothing is written."""
    stored_fact = TableSet(spark, target or fresh_path(spark, "fact_transactions"))
    raw = tables.raw_transactions(spark, root)
    runs, first = new_runs(stored_fact, raw, through=through)
    if runs and first:
        first_fact(stored_fact, raw.where(F.col("landed_at") < ntz_literal(runs[-1][2])), runs, days)
        stored_fact.commit(last_run=runs[-1][1].isoformat())
    else:
        for _, run_date, as_of in runs:
            load_fact_day(stored_fact, raw, run_date, as_of, days)
            stored_fact.commit(last_run=run_date.isoformat())
    return stored_fact.read("fact_transactions", FACT)


def freshness_history(spark: SparkSession, root: str) -> DataFrame:
    """The fact freshness check as it stood after each daily landing run.

    A run's latest date is the greatest date among the versions valid at
    that run. Versions never superseded count from their start run on (a
    running maximum over the runs); a superseded version can only raise a
    run's maximum if its date beats that running maximum at its start, so
    only those few are expanded over the runs they were valid in."""
    runs_df, _, versions = transaction_versions(spark, root)
    open_max = (versions.where(F.col("end").isNull()).groupBy(F.col("start").alias("run_no"))
                .agg(F.max("transaction_date").alias("open_max")))
    # One row per landing day: this window's single partition stays small.
    upto = Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, 0)
    running = checkpointed(runs_df.join(open_max, "run_no", "left")
                           .withColumn("running_max", F.max("open_max").over(upto)))
    at_start = F.broadcast(running.select(F.col("run_no").alias("start"), "running_max"))
    contenders = (versions.where(F.col("end").isNotNull()).join(at_start, "start", "left")
                  .where(F.col("transaction_date").isNotNull()
                         & (F.col("running_max").isNull() | (F.col("transaction_date") > F.col("running_max"))))
                  .drop("running_max"))
    closed_max = (explode_validity(contenders).groupBy(F.col("run").alias("run_no"))
                  .agg(F.max("transaction_date").alias("closed_max")))
    per_run = (running.join(closed_max, "run_no", "left")
               .withColumn("latest_transaction_date", F.greatest("running_max", "closed_max")))
    seconds = F.timestamp_diff("SECOND", F.col("latest_transaction_date").cast("timestamp_ntz"), F.col("as_of"))
    return per_run.select(
        "landing_date", "as_of", "latest_transaction_date", seconds.cast("bigint").alias("freshness_seconds"),
        F.when(F.coalesce(seconds < FRESHNESS_LIMIT_SECONDS, F.lit(False)), "PASSED").otherwise("FAILED")
        .alias("status"))


#: Look-back lengths, in days, that ``lookback_tradeoff`` compares.
LOOKBACKS = (1, 2, 3, 7, 14, 30, 60)


def lookback_tradeoff(spark: SparkSession, root: str, lengths: tuple[int, ...] = LOOKBACKS) -> DataFrame:
    """What daily loads would cost and miss with longer look-backs: per length,
    rows loaded over all runs, and how many transactions of a full load the
    fact would lack, hold with other values, or hold as they are."""
    _, runs, versions = transaction_versions(spark, root)
    courses = key_courses(versions, "transaction_id", "transaction_date",
                          ("customer_id", "amount_clean", "transaction_date", "status", "is_success"))
    times = F.aggregate("write_spans", F.lit(0).cast("bigint"), lambda total, span: total + span["l"] - span["f"] + 1)
    rows = []
    for days in lengths:
        written, _ = replay_courses(spark, courses, runs, "transaction_date", days)
        # Whether the version written last has the latest values; NULL when none was written.
        per_course = written.groupBy("course", "keys").agg(F.sum(times).alias("loaded"), F.max_by("latest", "last_run").alias("same"))

        def count(rule: Column) -> Column:
            return F.coalesce(F.sum(F.when(rule, F.col("keys"))), F.lit(0)).cast("bigint")

        rows.append(per_course.agg(
            F.lit(days).alias("lookback_days"),
            F.coalesce(F.sum(F.col("loaded") * F.col("keys")), F.lit(0)).cast("bigint").alias("loaded"),
            count(F.col("same").isNull()).alias("missing"), count(~F.col("same")).alias("outdated"),
            count(F.col("same")).alias("complete")))
    return reduce(DataFrame.unionByName, rows)


def late_resend_value_changes(spark: SparkSession, root: str, days: int = LATE_DATA_LOOKBACK_DAYS) -> DataFrame:
    """Per landing day: transactions sent again, those whose amount or status
    changed, and how many of these changes the daily load wrote or dropped."""
    runs_df, runs, versions = transaction_versions(spark, root)
    written, *_ = replay_writes(spark, versions, runs, "transaction_id", "transaction_date", days)
    # A transaction has one version per day it landed, so these windows are small.
    by_id = Window.partitionBy("transaction_id").orderBy("start")
    earlier = by_id.rowsBetween(Window.unboundedPreceding, -1)
    resent = written.where(F.col("transaction_id").isNotNull()).select(
        F.col("start").alias("run_no"), F.lag("start").over(by_id).alias("before"),
        (~F.col("amount_clean").eqNullSafe(F.lag("amount_clean").over(by_id))).alias("amount"),
        (~F.col("status").eqNullSafe(F.lag("status").over(by_id))).alias("status"),
        F.coalesce(F.col("first_run") == F.col("start"), F.lit(False)).alias("loaded"),
        F.max(F.col("first_run").isNotNull()).over(earlier).alias("held")).where("before is not null")
    changed = F.col("amount") | F.col("status")
    counts = {"resent": F.lit(True), "changed": changed, "amount_changed": F.col("amount"),
              "status_changed": F.col("status"), "rewritten": changed & F.col("loaded") & F.col("held"),
              "dropped": changed & ~F.col("loaded")}
    per_run = resent.groupBy("run_no").agg(*(F.count_if(rule).alias(name) for name, rule in counts.items()))
    return (runs_df.join(per_run, "run_no", "left")
            .select("landing_date", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts)))


def repair_transactions_fact(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             target: str | None = None) -> DataFrame:
    """Bring the fact stored at ``target`` in line with a full load and return
    the transactions that it lacked or held with other values. If nothing is
    stored there, the daily loads are run first. Rows that agree are not
    touched, so a second repair finds nothing to do."""
    target = target or fresh_path(spark, "fact_transactions")
    stored_fact = TableSet(spark, target)
    if not stored_fact.number:
        incremental_load_transactions_fact(spark, root, target=target)
        stored_fact = TableSet(spark, target)
    fact = stored_fact.read("fact_transactions", FACT)
    values = ("customer_id", "amount", "transaction_date", "status", "is_success")
    held = fact.select(F.col("transaction_id").alias("held_id"), F.struct(*values).alias("old"))
    full = transactions_fact(spark, root, as_of)
    repairs = checkpointed(
        full.join(held, full["transaction_id"].eqNullSafe(held["held_id"]), "left")
        .where(~F.struct(*values).eqNullSafe(F.col("old"))).drop("held_id"))
    if not repairs.isEmpty():
        upsert_parts(stored_fact, "fact_transactions", repairs.select(*FACT_COLUMNS), FACT, "transaction_id",
                     month_of("transaction_date"))
        stored_fact.commit()
    return repairs.select(
        "transaction_id", F.when(F.col("old").isNull(), "inserted").otherwise("replaced").alias("repair"),
        *(F.col(f"old.{c}").alias(f"old_{c}") for c in ("amount", "transaction_date", "status")), *values)


FACT_STORE_SCHEMA = ("transaction_id bigint, customer_id bigint, amount decimal(18,2), transaction_date date, "
                     "status string, is_success boolean, ingestion_ts timestamp_ntz, txn_month string")


def run_daily_loads(spark: SparkSession, raw: DataFrame, target: str, days: int = LATE_DATA_LOOKBACK_DAYS,
                    stop_after: int | None = None) -> DataFrame:
    """Run the stored incremental load once per landing day in order (each
    run staging the rows landed before its as_of), skipping runs already
    logged, and return the stored fact. ``stop_after`` ends after that run
    number, to exercise restarts."""
    from sparkmart.operators.incremental import load_run
    from sparkmart.plans.models import fact_transactions, stage_transactions
    for run_no, _, as_of in landing_runs(raw).orderBy("run_no").collect():
        staged = fact_transactions(stage_transactions(raw.where(F.col("landed_at") < ntz_literal(as_of)), as_of))
        load_run(spark, staged, target, as_of.isoformat(), ["transaction_id"], "transaction_date",
                 FACT_STORE_SCHEMA, days=days)
        if stop_after == run_no:
            break
    return (spark.read.schema(FACT_STORE_SCHEMA).option("basePath", target).parquet(target)
            .select(*FACT_COLUMNS))
