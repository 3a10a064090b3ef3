"""Streaming jobs fed file by file equal their batch counterparts, whatever
the cut into micro-batches, and a restart adds nothing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkmart.plans import audit, quality, warehouse
from sparkmart.streaming import landings as S


@pytest.fixture(scope="module")
def landing(spark, small, tmp_path_factory):
    """The small landing tables re-written as several files per table, so
    that a stream reads them in several micro-batches."""
    root = str(tmp_path_factory.mktemp("landing"))
    for name, n in (("raw_transactions", 5), ("scan_artifacts", 3), ("scan_logs", 3)):
        df = spark.read.parquet(f"{small}/{name}.parquet")
        order = "landed_at" if name == "raw_transactions" else "written_at"
        df.repartitionByRange(n, order).write.parquet(f"{root}/{name}.parquet")
    return root


def same(a, b):
    cols = sorted(a.columns)
    left = Counter(tuple(r) for r in a.select(*cols).collect())
    right = Counter(tuple(r) for r in b.select(*cols).collect())
    assert left == right


def test_fact_upsert_matches_staging(spark, landing, small):
    got = S.fact_upsert(spark, landing, max_files=1)
    want = warehouse.stage_transactions(spark, small).select(
        "transaction_id", "customer_id", F.col("amount_clean").alias("amount"), "transaction_date", "status",
        "is_success", F.col("landed_at").alias("ingestion_ts"))
    same(got, want)


def test_clean_landings_restart_adds_nothing(spark, landing, small, scratch):
    sink, ck = scratch + "/sink", scratch + "/ck"
    first = S.clean_landings(spark, landing, sink, ck, max_files=2).count()
    again = S.clean_landings(spark, landing, sink, ck, max_files=2).count()
    raw = spark.read.parquet(f"{small}/raw_transactions.parquet")
    assert first == again == raw.distinct().count()


def test_late_alerts_match_report(spark, landing, small):
    same(S.late_arrival_alerts(spark, landing, max_files=1), quality.late_rows_report(spark, small))


def test_scan_ingest_matches_batch(spark, landing, small):
    cols = ["scan_id", "item_index", "source", "table_name", "check_name", "check_status", "check_value",
            "scan_timestamp"]
    same(S.scan_ingest(spark, landing, max_files=1), audit.check_results(spark, small).select(*cols))


def test_landing_metrics_per_day(spark, landing, small):
    got = S.landing_metrics(spark, landing, max_files=1)
    raw = spark.read.parquet(f"{small}/raw_transactions.parquet")
    per_day = raw.groupBy(F.date_trunc("day", "landed_at").cast("timestamp_ntz").alias("window_start")).count()
    same(got.select("window_start", F.col("rows").alias("count")), per_day)


@pytest.fixture(scope="module")
def reversed_landing(spark, small, tmp_path_factory):
    """The landing files with modification times reversed, so the stream
    reads the latest landings first."""
    import glob
    import os
    root = str(tmp_path_factory.mktemp("reversed"))
    df = spark.read.parquet(f"{small}/raw_transactions.parquet")
    df.repartitionByRange(5, "landed_at").write.parquet(f"{root}/raw_transactions.parquet")
    files = sorted(glob.glob(f"{root}/raw_transactions.parquet/part-*.parquet"))
    for i, f in enumerate(files):
        os.utime(f, (1_700_000_000 + (len(files) - i) * 60,) * 2)
    return root


def test_results_do_not_depend_on_arrival_order(spark, reversed_landing, small):
    raw = spark.read.parquet(f"{small}/raw_transactions.parquet")
    per_day = raw.groupBy(F.date_trunc("day", "landed_at").cast("timestamp_ntz").alias("window_start")).count()
    got = S.landing_metrics(spark, reversed_landing, max_files=1)
    same(got.select("window_start", F.col("rows").alias("count")), per_day)
    want = warehouse.stage_transactions(spark, small).select(
        "transaction_id", "customer_id", F.col("amount_clean").alias("amount"), "transaction_date", "status",
        "is_success", F.col("landed_at").alias("ingestion_ts"))
    same(S.fact_upsert(spark, reversed_landing, max_files=1), want)
