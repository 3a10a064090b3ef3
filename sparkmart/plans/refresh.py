"""The whole validated refresh as one restartable job.

Order: source row tests, then the builds (dimension replaced, fact loaded
incrementally, customer history snapshot), then the mart row tests and one
metric scan over the stored marts, then the audit appends. Each step stores
its output and then a marker under the run's state folder; running the job
again with the same state folder skips every step whose marker exists, so a
stopped refresh resumes at its first unfinished step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_AS_OF
from sparkmart.functions.artifacts import scan_id
from sparkmart.functions.clean import ntz_literal
from sparkmart.operators.history import snapshot_run
from sparkmart.operators.incremental import load_run
from sparkmart.operators.reports import validation_summary
from sparkmart.plans import models as M
from sparkmart.plans import quality as Q
from sparkmart.session import fresh_path, path_exists, touch
from sparkmart.sources import tables
from sparkmart.sources.storage import audit_append, materialize_table

FACT_SCHEMA = ("transaction_id bigint, customer_id bigint, amount decimal(18,2), transaction_date date, "
               "status string, is_success boolean, ingestion_ts timestamp_ntz, txn_month string")
#: Tables that a refresh builds before it tests them.
BUILT = ("dim_customers", "fact_transactions", "customers_snapshot")
VERDICT_COLUMNS = ("layer", "table_name", "check_name", "value", "status")


class Refresh:
    """Paths and step bookkeeping of one refresh run."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.state = state.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.state}/{name}"

    def done(self, step: str) -> bool:
        return path_exists(self.spark, self.path(f"_steps/{step}"))

    def finish(self, step: str) -> None:
        touch(self.spark, self.path(f"_steps/{step}"))

    def step(self, name: str, action) -> None:
        if not self.done(name):
            action()
            self.finish(name)


def refresh_warehouse(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      state: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the validated refresh and return its 18 verdicts:
    ``layer, table_name, check_name, value, status``.

    ``stop_after`` names a step after which the run stops early, returning
    nothing; it exists to exercise restarts."""
    run = Refresh(spark, state or fresh_path(spark, "refresh"))
    raw_c = tables.raw_customers(spark, root)
    raw_t = tables.raw_transactions(spark, root)
    stg_c = M.stage_customers(raw_c, as_of)

    def source_tests():
        materialize_table(Q.source_row_tests(spark, root), run.path("source_tests"))

    def build_dimension():
        materialize_table(M.dim_customers(stg_c, as_of), run.path("dim_customers"))

    def load_fact():
        staged = M.fact_transactions(M.stage_transactions(raw_t, as_of))
        load_run(spark, staged, run.path("fact_transactions"), as_of.isoformat(), ["transaction_id"],
                 "transaction_date", FACT_SCHEMA)

    def snapshot():
        src = M.current_customers(stg_c, as_of).select(
            "customer_id", "full_name", "first_name", "last_name", "email", "region", "signup_date")
        snapshot_run(spark, src, run.path("customers_snapshot"), ["customer_id"], M.TRACKED_COLUMNS, as_of)

    def marts() -> dict[str, DataFrame]:
        fact = (spark.read.schema(FACT_SCHEMA).option("basePath", run.path("fact_transactions"))
                .parquet(run.path("fact_transactions")).drop("txn_month"))
        return {"dim_customers": spark.read.parquet(run.path("dim_customers")), "fact_transactions": fact}

    def mart_tests():
        materialize_table(Q.mart_row_tests_over(marts(), as_of), run.path("mart_tests"))

    def scan():
        materialize_table(Q.mart_quality_scan_over(marts(), as_of), run.path("scan"))

    def audit():
        scan_rows = spark.read.parquet(run.path("scan"))
        ts = ntz_literal(as_of)
        checks = scan_rows.select(
            scan_id(ts, "refresh_").alias("scan_id"),
            F.row_number().over(Window.orderBy("table_name", "check_name")).cast("int").alias("item_index"),
            F.lit("refresh").alias("source"), ts.alias("scan_start_timestamp"), ts.alias("scan_end_timestamp"),
            "table_name", "check_name", "check_type", F.col("status").alias("check_status"),
            F.col("metric_value").cast("string").alias("check_value"), F.lit("{}").alias("check_diagnostics"),
            F.lit("").alias("check_location_file"), F.lit(0).alias("check_location_line"),
            F.lit(0).alias("check_location_col"), ts.alias("scan_timestamp"))
        audit_append(checks, run.path("audit/check_results"), ["scan_id", "item_index"], as_of)
        tests = spark.read.parquet(run.path("source_tests")).unionByName(spark.read.parquet(run.path("mart_tests")))
        run_id = f"refresh-{as_of:%Y%m%dT%H%M%S}"
        built = spark.createDataFrame([(run_id, f"model.{name}", "success", as_of) for name in BUILT],
                                      "run_id string, model_name string, status string, run_timestamp timestamp_ntz")
        results = built.unionByName(tests.select(
            F.lit(run_id).alias("run_id"),
            F.concat_ws(".", F.lit("test"), "table_name", "test_name", "column_name").alias("model_name"),
            F.when(F.col("status") == "PASSED", "success").otherwise("error").alias("status"),
            ts.alias("run_timestamp")))
        audit_append(results, run.path("audit/run_results"), ["run_id", "model_name"], as_of)
        stored_results, stored_checks = (spark.read.parquet(run.path(f"audit/{name}"))
                                         for name in ("run_results", "check_results"))
        end = spark.createDataFrame([(run_id, as_of)], "run_id string, at timestamp_ntz")
        audit_append(validation_summary(stored_results, stored_checks, end), run.path("audit/validation_summary"),
                     ["run_id", "validation_type"], as_of)

    steps = [("source_tests", source_tests), ("build_dimension", build_dimension), ("load_fact", load_fact),
             ("snapshot", snapshot), ("mart_tests", mart_tests), ("scan", scan), ("audit", audit)]
    for name, action in steps:
        run.step(name, action)
        if stop_after == name:
            return spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'value' else 'string'}"
                                                       for c in VERDICT_COLUMNS))
    named = F.format_string("%s(%s)", F.col("test_name"), F.col("column_name"))
    source = spark.read.parquet(run.path("source_tests")).select(
        F.lit("source").alias("layer"), "table_name", named.alias("check_name"), F.col("failures").alias("value"),
        "status")
    mart = spark.read.parquet(run.path("mart_tests")).select(
        F.lit("mart").alias("layer"), "table_name", named.alias("check_name"), F.col("failures").alias("value"),
        "status")
    scanned = spark.read.parquet(run.path("scan")).select(
        F.lit("scan").alias("layer"), "table_name", "check_name", F.col("metric_value").alias("value"), "status")
    return source.unionByName(mart).unionByName(scanned)
