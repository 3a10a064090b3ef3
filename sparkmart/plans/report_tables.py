"""The standard reports as stored tables, all built from one stored copy of the marts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_AS_OF
from sparkmart.plans import analytics
from sparkmart.plans.warehouse import build_customer_dimension, full_load_transactions_fact
from sparkmart.session import fresh_path
from sparkmart.sources.storage import materialize_table

REPORTS = (analytics.daily_revenue, analytics.revenue_by_region_month, analytics.rolling_7d_revenue_by_region,
           analytics.status_mix_by_month, analytics.customer_lifetime_summary, analytics.top_customers_per_region,
           analytics.monthly_signups_by_region)


def build_report_tables(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        target: str | None = None) -> DataFrame:
    """Store the marts, then every report, as folders of ``target``. Returns each
    report's rows and the totals of its ``transactions`` and ``success_amount``
    (NULL without such a column), which show whether the reports agree."""
    target = target or fresh_path(spark, "reports")
    marts = analytics.Marts(full_load_transactions_fact(spark, root, as_of, f"{target}/fact_transactions"),
                            build_customer_dimension(spark, root, as_of, f"{target}/dim_customers"))
    totals = []
    for report in REPORTS:
        table = materialize_table(report(spark, root, as_of, marts=marts), f"{target}/{report.__name__}")
        sums = [(F.coalesce(F.sum(c), F.lit(0)) if c in table.columns else F.lit(None)).cast(kind).alias(c)
                for c, kind in (("transactions", "bigint"), ("success_amount", "decimal(38,2)"))]
        totals.append(table.agg(F.lit(report.__name__).alias("report"), F.count("*").alias("rows"), *sums))
    return reduce(DataFrame.unionByName, totals)
