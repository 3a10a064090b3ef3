"""Reporting jobs over the customer dimension and the transaction fact.

The fact is skewed: one house account holds a large share of the rows. Every
job that joins the fact to the dimension first aggregates the fact by customer
(and day or month); that aggregate combines map-side, so the join sees one row
per customer and period and no partition is dominated by one key.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_AS_OF
from sparkmart.functions import clean as C
from sparkmart.operators.sketches import approx_distinct, approx_quantile
from sparkmart.plans.warehouse import customer_dimension, transactions_fact
from sparkmart.sources import tables

MONEY = "decimal(28,2)"


def money_sum(c: F.Column) -> F.Column:
    """Sum of non-NULL amounts, 0.00 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


class Marts(NamedTuple):
    """A stored fact and dimension for reports to read; without them, a report
    derives both from the landing tables."""

    fact: DataFrame
    dimension: DataFrame


def _fact(spark: SparkSession, root: str, as_of: dt.datetime, marts: Marts | None) -> DataFrame:
    return marts.fact if marts else transactions_fact(spark, root, as_of)


def _dimension(spark: SparkSession, root: str, as_of: dt.datetime, marts: Marts | None) -> DataFrame:
    return marts.dimension if marts else customer_dimension(spark, root, as_of)


def daily_revenue(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  marts: Marts | None = None) -> DataFrame:
    """Per transaction date: rows, successful rows, and successful, refunded
    and total amounts."""
    fact = _fact(spark, root, as_of, marts).where(F.col("transaction_date").isNotNull())
    return fact.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("is_success").alias("successful"),
        money_sum(F.when(F.col("is_success"), F.col("amount"))).alias("success_amount"),
        money_sum(F.when(F.col("status") == "REFUND", F.col("amount"))).alias("refund_amount"),
        money_sum(F.col("amount")).alias("total_amount"),
    )


def revenue_by_region_month(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                            marts: Marts | None = None) -> DataFrame:
    """Monthly transactions and successful revenue per customer region; a
    customer missing from the dimension counts under a NULL region."""
    per_customer = (_fact(spark, root, as_of, marts)
                    .where(F.col("transaction_date").isNotNull())
                    .groupBy("customer_id", F.trunc("transaction_date", "month").alias("month"))
                    .agg(F.count(F.lit(1)).alias("transactions"),
                         F.count_if("is_success").alias("successful"),
                         F.sum(F.when(F.col("is_success"), F.col("amount"))).alias("success_amount")))
    joined = per_customer.join(_dimension(spark, root, as_of, marts).select("customer_id", "region"), "customer_id", "left")
    return joined.groupBy("month", "region").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("successful").cast("bigint").alias("successful"),
        money_sum(F.col("success_amount")).alias("success_amount"),
    )


def rolling_7d_revenue_by_region(spark: SparkSession, root: str,
                                 as_of: dt.datetime = DEFAULT_AS_OF,
                                 marts: Marts | None = None) -> DataFrame:
    """Per region and day with a successful sale: successful amount and rows
    over that day and the six calendar days before it."""
    per_customer = (_fact(spark, root, as_of, marts)
                    .where(F.col("is_success") & F.col("transaction_date").isNotNull()
                           & F.col("amount").isNotNull())
                    .groupBy("customer_id", "transaction_date")
                    .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows")))
    daily = (per_customer.join(_dimension(spark, root, as_of, marts).select("customer_id", "region"), "customer_id", "left")
             .groupBy("region", F.col("transaction_date").alias("day"))
             .agg(F.sum("amount").alias("amount"), F.sum("rows").alias("rows")))
    # One row per region and day: each region's partition is bounded by the
    # number of calendar days, whatever the data volume.
    day_no = F.unix_date("day")
    week = Window.partitionBy("region").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "region", "day",
        F.sum("amount").over(week).cast(MONEY).alias("amount_7d"),
        F.sum("rows").over(week).cast("bigint").alias("transactions_7d"))


def customer_lifetime_summary(spark: SparkSession, root: str,
                              as_of: dt.datetime = DEFAULT_AS_OF,
                              marts: Marts | None = None) -> DataFrame:
    """Per customer id of the fact: rows, successes, successful spend, first
    and last dates, active days and whether the dimension holds the id."""
    fact = _fact(spark, root, as_of, marts).where(F.col("customer_id").isNotNull())
    # Day-level partial aggregate first: exact distinct days without a
    # distinct aggregate over the raw rows.
    per_day = fact.groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_success").alias("ok"),
        F.sum(F.when(F.col("is_success"), F.col("amount"))).alias("amt"))
    summary = per_day.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum("ok").cast("bigint").alias("successful"),
        money_sum(F.col("amt")).alias("success_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count("transaction_date").alias("active_days"))
    dim_ids = _dimension(spark, root, as_of, marts).select(
        "customer_id", F.lit(True).alias("in_dimension"))
    return (summary.join(dim_ids, "customer_id", "left")
            .withColumn("in_dimension", F.coalesce("in_dimension", F.lit(False))))


def top_customers_per_region(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             k: int = 10,
                             marts: Marts | None = None) -> DataFrame:
    """The k dimension customers with the highest successful spend per region."""
    spend = (_fact(spark, root, as_of, marts)
             .where(F.col("is_success") & F.col("amount").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("success_amount")))
    candidates = spend.join(_dimension(spark, root, as_of, marts).select("customer_id", "region"), "customer_id", "inner")
    # row_number with a rank filter lets Spark keep only the top k per region
    # in each map partition before the shuffle (a partial group limit).
    order = Window.partitionBy("region").orderBy(F.col("success_amount").desc(), F.col("customer_id").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("region", F.col("rank").cast("int"), "customer_id", "success_amount")


def monthly_signups_by_region(spark: SparkSession, root: str,
                              as_of: dt.datetime = DEFAULT_AS_OF,
                              marts: Marts | None = None) -> DataFrame:
    """Dimension customers per signup month and region, and how many have an email."""
    dim = _dimension(spark, root, as_of, marts)
    return dim.groupBy(F.trunc("signup_date", "month").alias("month"), "region").agg(
        F.count(F.lit(1)).alias("customers"), F.count("email").alias("with_email"))


def status_mix_by_month(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        marts: Marts | None = None) -> DataFrame:
    """Share of each normalised status among a month's dated fact rows."""
    counts = (_fact(spark, root, as_of, marts)
              .where(F.col("transaction_date").isNotNull())
              .groupBy(F.trunc("transaction_date", "month").alias("month"), "status")
              .agg(F.count(F.lit(1)).alias("transactions")))
    month_total = F.sum("transactions").over(Window.partitionBy("month"))
    return counts.withColumn("share", (F.col("transactions") / month_total).cast("double"))


def customer_cohort_retention(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                              marts: Marts | None = None) -> DataFrame:
    """Per signup month and month with purchases: how many of the month's new
    customers bought, their share of all of them, and for how much."""
    cohorts = (_dimension(spark, root, as_of, marts).where(F.col("signup_date").isNotNull())
               .select("customer_id", F.trunc("signup_date", "month").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("customers"))
    per_customer = (_fact(spark, root, as_of, marts)
                    .where(F.col("is_success") & F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
                    .groupBy("customer_id", F.trunc("transaction_date", "month").alias("activity_month"))
                    .agg(F.sum("amount").alias("amount")))
    active = (per_customer.join(cohorts, "customer_id").groupBy("cohort_month", "activity_month")
              .agg(F.count("*").alias("active"), money_sum(F.col("amount")).alias("success_amount")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"), "customers", "active",
        (F.col("active") / F.col("customers")).cast("double").alias("retention"), "success_amount")


def approx_daily_active_customers(spark: SparkSession, root: str,
                                  as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per transaction date: fact rows and an estimate of distinct customers."""
    fact = transactions_fact(spark, root, as_of).where(F.col("transaction_date").isNotNull())
    return fact.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        approx_distinct("customer_id").alias("active_customers"))


def approx_amount_quantiles(spark: SparkSession, root: str,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per status: count of amounts and approximate 50th, 90th, 99th percentiles."""
    fact = transactions_fact(spark, root, as_of).where(F.col("amount").isNotNull())
    return fact.groupBy("status").agg(
        F.count(F.lit(1)).alias("amounts"),
        approx_quantile("amount", 0.5).alias("p50"),
        approx_quantile("amount", 0.9).alias("p90"),
        approx_quantile("amount", 0.99).alias("p99"))


def approx_distinct_emails_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per raw region value (trimmed, blank as NULL): rows and an estimate of
    distinct normalised emails."""
    raw = tables.raw_customers(spark, root)
    return raw.groupBy(C.blank_to_null("region").alias("region")).agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct(C.normalize_email("email")).alias("distinct_emails"))


def heavy_hitter_customers(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Cleaned customer ids holding at least ``min_share`` of all raw
    transaction rows (rows with a NULL id count in the total).

    Per-id counts combine map-side, so even an id with a third of the rows is
    counted by partial sums; the counts are exact, well inside the allowed
    error of 0.5% of the rows.
    """
    raw = tables.raw_transactions(spark, root)
    counts = raw.groupBy(C.parse_id("customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return (counts.where(F.col("customer_id").isNotNull()
                         & (F.col("est_rows") >= F.lit(min_share) * total))
            .select("customer_id", "est_rows", (F.col("est_rows") / total).cast("double").alias("share")))
