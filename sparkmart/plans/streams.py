"""Streaming jobs over the landing tables under ``root``, each run until the
available files are processed and returned as its stored table. Given the same
``target`` and ``checkpoint`` again, a job resumes where it stopped; without
them it starts a table of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.streaming import landings as S


def stream_clean_landings(spark: SparkSession, root: str, target: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    return S.clean_landings(spark, root, target, checkpoint)


def stream_fact_upsert(spark: SparkSession, root: str, target: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    return S.fact_upsert(spark, root, target, checkpoint)


def stream_landing_metrics(spark: SparkSession, root: str, target: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    return S.landing_metrics(spark, root, target, checkpoint)


def stream_late_arrival_alerts(spark: SparkSession, root: str, target: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    return S.late_arrival_alerts(spark, root, target, checkpoint)


def stream_scan_ingest(spark: SparkSession, root: str, target: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    return S.scan_ingest(spark, root, target, checkpoint)
