"""Summaries, verdicts and digests over audit rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_TOLERATED

SUMMARY_COLUMNS = ("validation_type", "total_checks", "passed_checks", "failed_checks", "error_checks",
                   "validation_timestamp")


def _tallies(status: str, passed: str, failed: str, errored: Sequence[str] | None) -> list[F.Column]:
    """Counts of all rows, and of rows whose status is exactly ``passed``,
    ``failed``, or one of ``errored`` (None: any other non-NULL value)."""
    s = F.col(status)
    error = s.isNotNull() & ~s.isin(passed, failed) if errored is None else s.isin(list(errored))
    return [F.count("*").alias("total_checks"), F.count_if(s == passed).alias("passed_checks"),
            F.count_if(s == failed).alias("failed_checks"), F.count_if(error).alias("error_checks")]


def _per_day(counts: DataFrame, validation_type: str) -> DataFrame:
    day = F.to_date("at").cast("timestamp_ntz").alias("validation_timestamp")
    return (counts.groupBy(day).agg(*(F.sum(c).cast("bigint").alias(c) for c in SUMMARY_COLUMNS[1:5]))
            .select(F.lit(validation_type).alias("validation_type"), *SUMMARY_COLUMNS[1:]))


def daily_summary(run_results: DataFrame, check_results: DataFrame) -> DataFrame:
    """Per day: build results (success passed, error failed, any other status
    errored) and scan checks (PASSED, FAILED, ERROR; warnings only in the total)."""
    return _per_day(run_summary(run_results), "build").unionByName(daily_scan_summary(check_results))


def daily_scan_summary(check_results: DataFrame) -> DataFrame:
    """The scan rows of ``daily_summary``."""
    return _per_day(scan_summary(check_results), "scan")


def step_passes(steps: DataFrame) -> F.Column:
    """A step passes with exit code 0, or 2 in the scan stage (the scan ran
    and found failed checks); a NULL exit code fails."""
    code = F.col("exit_code")
    return F.coalesce((code == 0) | ((F.col("stage") == "scan") & (code == 2)), F.lit(False))


def quality_gate(steps: DataFrame, tolerated: Sequence[str] = DEFAULT_TOLERATED) -> DataFrame:
    """Per run and stage: passing and total steps, and the run's verdict,
    true when every step passes or has a tolerated check type."""
    ok = step_passes(steps)
    forgiven = ok | F.coalesce(F.col("check_type").isin(list(tolerated)), F.lit(False))
    per_stage = steps.groupBy("run_id", "stage").agg(
        F.count_if(ok).alias("passed"), F.count(F.lit(1)).alias("total"),
        F.bool_and(forgiven).alias("stage_ok"))
    # A run has a handful of stages, so this window's partitions stay tiny.
    run_ok = F.bool_and("stage_ok").over(Window.partitionBy("run_id"))
    return per_stage.select("run_id", "stage", "passed", "total", run_ok.alias("run_ok"))


def flip_summary(rows: DataFrame, keys: Sequence[str], order: Sequence[str], status: str, ts: str,
                 bucket: F.Column) -> DataFrame:
    """Per ``keys``: observations, adjacent status flips in ``order``, the last
    status and the time (``ts``) of the later row of the last flip.

    ``order`` must start with ``ts`` and ``bucket`` must grow with ``ts`` (for
    example its day). Two levels keep every window small even when one key
    holds most rows: flips are counted inside each bucket of a key, then the
    per-bucket summaries (one per bucket) add the flips at bucket seams."""
    keys = list(keys)
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    staged = (rows.withColumn("_bucket", bucket)
              .withColumn("_prev", F.lag(status).over(w_in))
              .withColumn("_flip", F.col("_prev").isNotNull() & (F.col("_prev") != F.col(status))))
    sort_key = F.struct(*[F.col(c) for c in order])
    per_bucket = staged.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("_flip").alias("flips"),
        F.min_by(F.col(status), sort_key).alias("first_status"),
        F.max_by(F.col(status), sort_key).alias("last_status"),
        F.min(ts).alias("first_ts"),
        F.max(F.when(F.col("_flip"), F.col(ts))).alias("last_flip_ts"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("last_status").over(w_b)
    seam = F.coalesce(prev_last != F.col("first_status"), F.lit(False))
    per_bucket = per_bucket.withColumn("seam", seam)
    candidate = F.coalesce(F.col("last_flip_ts"), F.when(F.col("seam"), F.col("first_ts")))
    return per_bucket.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("observations"),
        (F.sum("flips") + F.count_if("seam")).cast("bigint").alias("flips"),
        F.max_by("last_status", "_bucket").alias("last_status"),
        F.max(candidate).alias("last_flip_at"))


def run_step_lines(steps: DataFrame) -> DataFrame:
    """Per run: its step outcome lines in start order, joined by newlines."""
    line = F.format_string("%s/%s: %s", F.col("stage"), F.col("step"),
                           F.when(step_passes(steps), "PASSED").otherwise("FAILED"))
    # A run has a bounded number of steps, so collecting its lines is safe.
    return steps.groupBy("run_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("started_at", line.alias("line")))),
                                 lambda x: x["line"]), "\n").alias("step_lines"))


def run_summary(run_results: DataFrame) -> DataFrame:
    """Build results tallied per instant they were written ``at``."""
    return run_results.groupBy(F.col("run_timestamp").alias("at")).agg(*_tallies("status", "success", "error", None))


def scan_summary(check_results: DataFrame, labels: Sequence[str] = ("PASSED", "FAILED", "ERROR")) -> DataFrame:
    """Scan checks tallied per instant they were written ``at``; ``labels``
    count as passed, failed and errored, others in the total alone."""
    passed, failed, errored = labels
    return (check_results.groupBy(F.col("scan_timestamp").alias("at"))
            .agg(*_tallies("check_status", passed, failed, [errored])))


def validation_summary(run_results: DataFrame, check_results: DataFrame, ends: DataFrame) -> DataFrame:
    """For every row of ``ends`` (``run_id``, ``at``), a build and a scan row:
    results of all runs from midnight through that instant, zeros if none."""
    kinds = F.explode(F.array(F.lit("build"), F.lit("scan"))).alias("validation_type")
    counts = (run_summary(run_results).withColumn("validation_type", F.lit("build"))
              .unionByName(scan_summary(check_results).withColumn("validation_type", F.lit("scan"))))
    points = counts.unionByName(ends.select("run_id", "at", kinds), allowMissingColumns=True)
    # A day's instants are those of its runs, whatever the number of their results.
    so_far = (Window.partitionBy("validation_type", F.to_date("at")).orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return points.select(
        "run_id", "validation_type",
        *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS[1:5]),
        F.col("at").alias("validation_timestamp")).where(F.col("run_id").isNotNull())
