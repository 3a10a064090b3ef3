"""Customer identity and change jobs over the raw customer landings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_AS_OF
from sparkmart.functions.clean import ntz_literal
from sparkmart.operators.graph import connected_components
from sparkmart.operators.incremental import month_of
from sparkmart.plans import models as M
from sparkmart.plans.daily import DIMENSION
from sparkmart.plans.stored_marts import FACT
from sparkmart.session import fresh_path
from sparkmart.sources import tables
from sparkmart.sources.commits import TableSet

CHANGE_T1 = dt.datetime(2024, 7, 1)
CHANGE_T2 = dt.datetime(2025, 1, 1)


def customer_identity_clusters(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer ids linked through shared emails, directly or by chains: one
    row per id of a cluster with at least two ids."""
    stg = M.stage_customers(tables.raw_customers(spark, root), as_of)
    edges = stg.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull()).select("customer_id", "email")
    comp = connected_components(edges, "customer_id", "email")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    emails = (edges.distinct().join(comp, "customer_id")
              .groupBy("component").agg(F.count_distinct("email").alias("emails")))
    return (comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .join(emails, "component")
            .select("customer_id", F.col("component").alias("cluster_id"), "cluster_size", "emails"))


def customer_signup_conflicts(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer ids whose landed rows disagree, with the values the dimension kept."""
    stg = M.stage_customers(tables.raw_customers(spark, root), as_of).where(F.col("customer_id").isNotNull())
    # Version-level partial aggregate first: one row per id and distinct
    # combination, so distinct counts never gather an id's raw rows.
    versions = stg.groupBy("customer_id", "first_name", "last_name", "email", "region", "signup_date").agg(
        F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("email").alias("emails"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("signup_date").alias("signup_dates")).where(F.col("versions") > 1)
    kept = M.dim_customers(stg, as_of).select(
        "customer_id", F.col("email").alias("kept_email"), F.col("region").alias("kept_region"),
        F.col("signup_date").alias("kept_signup_date"))
    return per_id.join(kept, "customer_id", "left")


def customer_change_report(spark: SparkSession, root: str, t1: dt.datetime = CHANGE_T1,
                           t2: dt.datetime = CHANGE_T2) -> DataFrame:
    """Each current customer labelled new, changed or unchanged against the
    dimension built from rows landed before ``t1``."""
    raw = tables.raw_customers(spark, root)
    old = M.dim_customers(M.stage_customers(raw.where(F.col("landed_at") < ntz_literal(t1)), t1), t1)
    new = M.dim_customers(M.stage_customers(raw, t2), t2)
    o = old.select("customer_id", *[F.col(c).alias(f"old_{c}") for c in M.TRACKED_COLUMNS],
                   F.lit(True).alias("in_old"))
    joined = new.join(o, "customer_id", "left")
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in M.TRACKED_COLUMNS]
    changed_columns = F.concat_ws(",", *diffs)
    return joined.select(
        "customer_id",
        F.when(F.col("in_old").isNull(), "new").when(changed_columns != "", "changed")
        .otherwise("unchanged").alias("change"),
        F.when(F.col("in_old").isNotNull(), changed_columns).alias("changed_columns"))


PERSONS = "customer_id bigint, person_id bigint"
PERSON_FACT = f"{FACT}, person_id bigint"


def merge_duplicate_customers(spark: SparkSession, root: str, state: str | None = None,
                              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per person with what all their customer ids bought. Ids that share an
    email, directly or through others, are one person, known by the least id; the
    person's details come from the row that the dimension would keep if all had one id.

    The map from ids to persons, the merged dimension and the fact with a ``person_id``
    are stored at ``state`` together. Transactions of unknown customers have none."""
    store = TableSet(spark, state or fresh_path(spark, "persons"))
    staged = M.stage_customers(tables.raw_customers(spark, root), as_of).where("customer_id is not null")
    linked = connected_components(staged, "customer_id", "email")
    persons = staged.select("customer_id").distinct().join(linked, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    store.replace("customer_persons", store.write(persons, "customer_persons"))
    persons = store.read("customer_persons", PERSONS)

    merged = staged.join(persons, "customer_id").withColumn("customer_id", F.col("person_id"))
    store.replace("dim_persons", store.write(M.dim_customers(merged, as_of), "dim_persons"))

    fact = M.fact_transactions(M.stage_transactions(tables.raw_transactions(spark, root), as_of))
    # Rows without a customer stay out of the join, where they would all meet in one task.
    booked = fact.where("customer_id is not null").join(persons, "customer_id", "left")
    booked = booked.unionByName(fact.where("customer_id is null"), allowMissingColumns=True)
    store.replace("fact_transactions", store.write(booked.select(*M.FACT_COLUMNS, "person_id"), "fact_transactions",
                                                   month_of("transaction_date")))
    store.commit()

    bought = store.read("fact_transactions", PERSON_FACT).where("person_id is not null").groupBy("person_id").agg(
        F.count("*").alias("transactions"), F.count_if("is_success").alias("successful"),
        F.sum(F.when(F.col("is_success"), F.col("amount"))).alias("success_amount"))
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("merged_ids"))
    people = store.read("dim_persons", DIMENSION).withColumnRenamed("customer_id", "person_id")
    return people.join(sizes, "person_id").join(bought, "person_id", "left").select(
        F.col("person_id").alias("customer_id"), "merged_ids", "first_name", "last_name", "email", "region", "signup_date",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("transactions", "successful")),
        F.coalesce("success_amount", F.lit(0)).cast("decimal(28,2)").alias("success_amount"))
