"""Jobs that build the warehouse tables from the landing tables under ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_AS_OF
from sparkmart.plans import models as M
from sparkmart.session import fresh_path
from sparkmart.sources import tables
from sparkmart.sources.storage import materialize_table


def staged_customers(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return M.stage_customers(tables.raw_customers(spark, root), as_of)


def staged_transactions(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return M.stage_transactions(tables.raw_transactions(spark, root), as_of)


def customer_dimension(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The dimension as a lazy plan (nothing stored)."""
    return M.dim_customers(staged_customers(spark, root, as_of), as_of)


def transactions_fact(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The fully loaded fact as a lazy plan (nothing stored)."""
    return M.fact_transactions(staged_transactions(spark, root, as_of))


def stage_customers(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Typed staging rows of every raw customer row."""
    return staged_customers(spark, root, as_of)


def stage_transactions(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Typed staging rows, the latest landing per cleaned transaction id."""
    return staged_transactions(spark, root, as_of)


def build_customer_dimension(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             target: str | None = None) -> DataFrame:
    """Build the dimension and replace the stored table with it as a whole."""
    target = target or fresh_path(spark, "dim_customers")
    return materialize_table(customer_dimension(spark, root, as_of), target)


def fact_month(date_col: str = "transaction_date") -> F.Column:
    """Partition value of a fact row: its transaction month, NULL dates apart."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def full_load_transactions_fact(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                target: str | None = None) -> DataFrame:
    """Full-refresh load of the fact from all staged transactions, stored by
    transaction month with NULL dates in their own partition."""
    target = target or fresh_path(spark, "fact_transactions")
    fact = transactions_fact(spark, root, as_of).withColumn("txn_month", fact_month())
    stored = materialize_table(fact, target, partition_by=["txn_month"])
    return stored.select(*M.FACT_COLUMNS)
