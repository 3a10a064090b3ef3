"""Monthly revenue as each month-end closing saw it.

A closing freezes what had landed by the end of a calendar month. Rows that land later
change no closing that is stored, but show in the next one as restated amounts.

The first call computes all closings so far from the versions of each transaction. A
later one stages the rows landed since, and adds up only the months that they touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.clean import ntz_literal
from sparkmart.operators.incremental import month_of
from sparkmart.operators.keyed_parts import store_parts, upsert_parts
from sparkmart.operators.versions import key_versions
from sparkmart.plans import models as M
from sparkmart.plans.stored_marts import FACT
from sparkmart.session import checkpointed, fresh_path
from sparkmart.sources import tables as sources
from sparkmart.sources.commits import TableSet

CLOSINGS = "closing date, month date, transactions bigint, success_amount decimal(28,2), restated_amount decimal(28,2)"

#: What every month holds at the last closing, months that are still to come included.
TOTALS = "month date, transactions bigint, success_amount decimal(28,2)"


def restate_monthly_revenue(spark: SparkSession, root: str, target: str | None = None,
                            through: dt.date | None = None) -> DataFrame:
    """Transactions and successful amount of every month at each closing, and what the
    closing changed in a month that an earlier one held already.

    There is a closing at the end of each month in which transactions landed, up to
    ``through``. The tables at ``target`` take those that they lack, and a closing once
    stored is never written again."""
    tables = TableSet(spark, target or fresh_path(spark, "closings"))
    raw = sources.raw_transactions(spark, root)
    closing = F.add_months(F.trunc(F.to_date("landed_at"), "month"), 1)
    last = dt.date.fromisoformat(tables.notes.get("last_closing", dt.date.min.isoformat()))
    # One row per calendar month comes to the driver.
    due = [r.closing for r in raw.where("landed_at is not null").select(closing.alias("closing")).distinct()
           .orderBy("closing").collect() if r.closing > last and (through is None or r.closing <= through)]
    if due and "last_closing" not in tables.notes:
        _first_closings(tables, raw.withColumn("closing", closing).where(F.col("closing") <= F.lit(due[-1])), due)
        tables.commit(last_closing=due[-1].isoformat())
    else:
        for day in due:
            _next_closing(tables, raw, last, day)
            tables.commit(last_closing=day.isoformat())
            last = day
    return tables.read("closings", CLOSINGS)


def _month_start(date_col: str) -> Column:
    return F.trunc(F.col(date_col), "month")


def _first_closings(tables: TableSet, raw: DataFrame, due: list[dt.date]) -> None:
    runs = tables.spark.createDataFrame(list(enumerate(due, 1)), "run_no int, landing_date date")
    cleaned = M.clean_transactions(raw, keep=("landed_at", "closing")).drop("ingestion_ts")
    versions = checkpointed(key_versions(cleaned, "transaction_id", list(M.STAGE_TRANSACTION_ORDER), runs, ts="closing"))
    current = versions.where(F.col("end").isNull()).withColumn("ingestion_ts", F.col("closing").cast("timestamp_ntz"))
    store_parts(tables, "staged_transactions", M.fact_transactions(current), FACT, "transaction_id",
                month_of("transaction_date"))

    # A version adds to its month with the closing that first holds it, and takes away with the one that replaces it.
    amount = F.when(F.col("is_success"), F.col("amount_clean"))
    steps = F.array(F.struct(F.col("start").alias("run_no"), F.lit(1).alias("by"), amount.alias("amount")),
                    F.struct(F.col("end").alias("run_no"), F.lit(-1).alias("by"), (-amount).alias("amount")))
    changes = checkpointed(versions.where("transaction_date is not null")
                           .select(_month_start("transaction_date").alias("month"), F.inline(steps)).where("run_no is not null")
                           .groupBy("month", "run_no").agg(F.sum("by").alias("by"), F.sum("amount").alias("amount")))
    held = changes.groupBy("month").agg(F.min("run_no").alias("first_run")).select(
        "month", F.explode(F.sequence("first_run", F.lit(len(due)))).alias("run_no"))
    so_far = Window.partitionBy("month").orderBy("run_no")
    figures = held.join(changes, ["month", "run_no"], "left").select(
        "run_no", "month", F.coalesce(F.sum("by").over(so_far), F.lit(0)).alias("transactions"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(28,2)").alias("success_amount"))
    figures = checkpointed(figures.join(F.broadcast(runs.withColumnRenamed("landing_date", "closing")), "run_no"))
    tables.replace("month_totals", tables.write(figures.where(F.col("run_no") == len(due)).drop("run_no", "closing").coalesce(1),
                                                "month_totals"))
    begun = figures.where("month < closing").withColumn(
        "restated_amount", (F.col("success_amount") - F.lag("success_amount").over(so_far)).cast("decimal(28,2)"))
    tables.append("closings", tables.write(begun.drop("run_no").coalesce(1), "closings"))


def _next_closing(tables: TableSet, raw: DataFrame, last: dt.date, closing: dt.date) -> None:
    at = dt.datetime.combine(closing, dt.time())
    opened = dt.datetime.combine((closing - dt.timedelta(days=1)).replace(day=1), dt.time())
    landed = raw.where((F.col("landed_at") >= ntz_literal(opened)) & (F.col("landed_at") < ntz_literal(at)))
    # A later landing always wins, so the month's own rows are all that staging has to look at.
    staged = checkpointed(M.fact_transactions(M.stage_transactions(landed, at)))
    touched = upsert_parts(tables, "staged_transactions", staged, FACT, "transaction_id", month_of("transaction_date"))
    fresh = (tables.read("staged_transactions", FACT, touched).where("transaction_date is not null")
             .groupBy(_month_start("transaction_date").alias("month"))
             .agg(F.count("*").alias("n"), F.sum(F.when(F.col("is_success"), F.col("amount"))).alias("amount")))
    renewed = month_of("month").isin(touched)
    totals = checkpointed(tables.read("month_totals", TOTALS).join(fresh, "month", "full").select(
        "month", F.when(renewed, F.coalesce("n", F.lit(0))).otherwise(F.col("transactions")).alias("transactions"),
        F.when(renewed, F.coalesce("amount", F.lit(0))).otherwise(F.col("success_amount")).cast("decimal(28,2)")
        .alias("success_amount")))
    tables.replace("month_totals", tables.write(totals.coalesce(1), "month_totals"))
    before = tables.read("closings", CLOSINGS).where(F.col("closing") == F.lit(last)).select(
        "month", F.col("success_amount").alias("before"))
    figures = totals.where(F.col("month") < F.lit(closing)).join(before, "month", "left").select(
        F.lit(closing).alias("closing"), "month", "transactions", "success_amount",
        (F.col("success_amount") - F.col("before")).cast("decimal(28,2)").alias("restated_amount"))
    tables.append("closings", tables.write(figures.coalesce(1), "closings"))
