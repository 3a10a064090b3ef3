"""Named landing tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("load_id", T.LongType()),
])

RAW_TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("load_id", T.LongType()),
])

ARTIFACT_SCHEMAS = {
    "build_artifacts": "run_id string, path string, written_at timestamp_ntz, body string",
    "scan_artifacts": "scan_id string, run_id string, path string, written_at timestamp_ntz, body string",
    "scan_logs": "scan_id string, run_id string, path string, written_at timestamp_ntz, body string",
    "run_steps": ("run_id string, stage string, step string, check_type string, exit_code int, "
                  "output string, started_at timestamp_ntz, finished_at timestamp_ntz"),
}

RAW_SCHEMAS = {"raw_customers": RAW_CUSTOMERS_SCHEMA, "raw_transactions": RAW_TRANSACTIONS_SCHEMA}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def source_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row and column of a named landing table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def raw_customers(spark: SparkSession, root: str) -> DataFrame:
    return source_scan(spark, root, "raw_customers")


def raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    return source_scan(spark, root, "raw_transactions")


def build_artifacts(spark: SparkSession, root: str) -> DataFrame:
    return source_scan(spark, root, "build_artifacts")


def scan_artifacts(spark: SparkSession, root: str) -> DataFrame:
    return source_scan(spark, root, "scan_artifacts")


def scan_logs(spark: SparkSession, root: str) -> DataFrame:
    return source_scan(spark, root, "scan_logs")


def run_steps(spark: SparkSession, root: str) -> DataFrame:
    return source_scan(spark, root, "run_steps")
