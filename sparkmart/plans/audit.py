"""Audit jobs: ingest build and scan results, summarise them, and give runs a verdict."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_AS_OF
from sparkmart.functions import artifacts as A
from sparkmart.operators import artifacts as R
from sparkmart.operators import reports as P
from sparkmart.operators.sketches import approx_quantile
from sparkmart.session import checkpointed, fresh_path
from sparkmart.sources import tables
from sparkmart.sources.commits import TableSet
from sparkmart.sources.storage import audit_append, materialize_table


def _tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def run_results(spark: SparkSession, root: str) -> DataFrame:
    """Build result rows (not stored)."""
    return R.flatten_run_results(tables.build_artifacts(spark, root))


def check_results(spark: SparkSession, root: str) -> DataFrame:
    """Scan check rows, from documents or, failing those, console logs (not stored)."""
    return R.ingest_with_fallback(tables.scan_artifacts(spark, root), tables.scan_logs(spark, root), _tz(spark))


def ingest_build_results(spark: SparkSession, root: str, target: str | None = None,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append build results to the ``run_results`` audit table (one row per
    model or test result, with a stable row id; files already ingested add
    nothing) and return the table's rows."""
    target = target or fresh_path(spark, "run_results")
    rows = R.flatten_run_results(tables.build_artifacts(spark, root), ["path"])
    added = audit_append(rows, target, ["path", "item_index"], as_of)
    return spark.read.schema(added.schema).parquet(target).select(*R.RUN_RESULT_COLUMNS)


SCAN_ROWS = ("scan_id string, item_index int, source string, scan_start_timestamp timestamp_ntz, "
             "scan_end_timestamp timestamp_ntz, table_name string, check_name string, check_type string, "
             "check_status string, check_value string, check_diagnostics string, check_location_file string, "
             "check_location_line int, check_location_col int, metric_name string, metric_value string, "
             "column_name string, scan_timestamp timestamp_ntz, path string, digest bigint, generation bigint")


def _newest_scans(audit: TableSet) -> DataFrame:
    """The file that each scan was last read from."""
    read = audit.read(R.READ, SCAN_ROWS).groupBy("scan_id").agg(F.max_by(F.struct("path", "digest", "generation"), "generation")
                                                                .alias("file"))
    return read.select("scan_id", "file.*")


def stored_scan_rows(audit: TableSet, table: str) -> DataFrame:
    """The rows of every scan's newest generation."""
    return audit.read(table, SCAN_ROWS).join(_newest_scans(audit).select("scan_id", "generation"), ["scan_id", "generation"],
                                             "left_semi")


def _read_changed_scans(audit: TableSet, documents: DataFrame, logs: DataFrame) -> bool:
    """Add a new generation of every scan whose file is another one or has changed,
    without committing it. Returns whether there were any."""
    spark = audit.spark
    files = R.parsed_documents(documents).where("is_object")
    digest = F.xxhash64("body").alias("digest")
    docs = files.groupBy("scan_id").agg(F.min_by(F.struct("path", "written_at", "doc", digest), "path").alias("file"))
    rows = R.scan_rows(docs.select("scan_id", "file.*"), _tz(spark))
    found = checkpointed(rows)
    logs = R.one_log_per_scan(logs).join(found.where(F.col("kind") == R.READ).select("scan_id"), "scan_id", "left_anti")
    read_logs = logs.select(F.lit(R.READ).alias("kind"), "scan_id", "path", digest)
    log_rows = R.log_check_rows(R.parse_scan_logs(logs)).withColumn("kind", F.lit(R.CHECKS))
    found = found.unionByName(log_rows, allowMissingColumns=True).unionByName(read_logs, allowMissingColumns=True)
    known = _newest_scans(audit).select("scan_id", "path", "digest")
    changed = checkpointed(found.where(F.col("kind") == R.READ).join(known, ["scan_id", "path", "digest"], "left_anti")
                           .select("scan_id"))
    if changed.isEmpty():
        return False
    fresh = found.join(changed, "scan_id", "left_semi").withColumn("generation", F.lit(audit.number + 1).cast("bigint"))
    for table, folders in audit.write(fresh, "scan_rows", F.col("kind")).items():
        audit.append(table, {"all": folders})
    return True


def ingest_scan_results(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append scan checks to the ``check_results`` audit table and scan metrics to
    ``check_metrics``, both under ``target``, and return the check rows.

    A scan is read from its document, or from its console log while there is no
    readable one. It is read again when that file is another one or has changed, as a
    new generation that takes the place of the one before; nothing else is added.
    Documents are parsed in one pass for both tables, which change together."""
    audit = TableSet(spark, target or fresh_path(spark, "scan_results"))
    if _read_changed_scans(audit, tables.scan_artifacts(spark, root), tables.scan_logs(spark, root)):
        audit.commit()
    return stored_scan_rows(audit, R.CHECKS).select(*R.CHECK_RESULT_COLUMNS)


def correct_scan_summaries(spark: SparkSession, documents: DataFrame, logs: DataFrame, target: str) -> DataFrame:
    """Bring the scan checks stored under ``target``, and their daily summaries, in line
    with the files delivered so far. Returns the days whose summary this changed, with
    their counts before and after.

    A document that arrives after its scan's log replaces the log's checks, and the day's
    summary is corrected in the same commit. Files delivered again change nothing."""
    audit = TableSet(spark, target)
    before = _newest_summaries(audit)
    if _read_changed_scans(audit, documents, logs):
        _append_summaries(audit, P.daily_scan_summary(stored_scan_rows(audit, R.CHECKS)))
        audit.commit()
    after = _newest_summaries(audit)
    counts = {c: c.removesuffix("_checks") for c in P.SUMMARY_COLUMNS[1:5]}

    def per_day(summaries: DataFrame, prefix: str) -> DataFrame:
        return summaries.select(F.to_date("validation_timestamp").alias("day"),
                                *(F.col(c).alias(f"{prefix}_{name}") for c, name in counts.items()))

    both = per_day(before, "old").join(per_day(after, "new"), "day", "full")
    both = both.fillna(0, [c for c in both.columns if c != "day"])
    changed = reduce(Column.__or__, (F.col(f"old_{name}") != F.col(f"new_{name}") for name in counts.values()))
    return both.where(changed)


def parse_scan_logs(spark: SparkSession, root: str) -> DataFrame:
    """Console logs parsed into (table, check, status) rows."""
    return R.parse_scan_logs(tables.scan_logs(spark, root)).select(
        "scan_id", "line_no", "table_name", "check_name", "check_status")


def scan_metric_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scan metrics, one row per metric with its identity split."""
    return R.flatten_scan_metrics(R.scan_documents(tables.scan_artifacts(spark, root)))


def malformed_artifacts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build and scan documents that cannot be ingested, with the reason; the
    list is stored aside so the files can be collected again."""
    target = target or fresh_path(spark, "malformed_artifacts")
    listed = R.malformed_documents(tables.build_artifacts(spark, root), "build", "run_id").unionByName(
        R.malformed_documents(tables.scan_artifacts(spark, root), "scan", "scan_id"))
    return materialize_table(listed, target)


SUMMARIES = ("validation_type string, total_checks bigint, passed_checks bigint, failed_checks bigint, error_checks bigint, "
             "validation_timestamp timestamp_ntz, generation bigint")


def _newest_summaries(audit: TableSet) -> DataFrame:
    """The newest summary of every type and day; one of zeros for a day that lost all its rows."""
    rows = audit.read("validation_summary", SUMMARIES).groupBy("validation_type", "validation_timestamp").agg(
        F.max(F.struct("generation", *P.SUMMARY_COLUMNS)).alias("row"))
    return rows.select(*(F.col("row")[c].alias(c) for c in P.SUMMARY_COLUMNS))


def _append_summaries(audit: TableSet, summary: DataFrame) -> bool:
    """Add the summaries that differ from the stored ones, without committing them.
    Returns whether there were any."""
    day = ["validation_type", "validation_timestamp"]
    newest = _newest_summaries(audit)
    emptied = newest.where("total_checks > 0").join(summary, day, "left_anti").select(
        *day, *(F.lit(0).cast("bigint").alias(c) for c in P.SUMMARY_COLUMNS[1:5]))
    changed = checkpointed(summary.join(newest, list(P.SUMMARY_COLUMNS), "left_anti").unionByName(emptied))
    if changed.isEmpty():
        return False
    rows = changed.withColumn("generation", F.lit(audit.number + 1).cast("bigint"))
    audit.append("validation_summary", audit.write(rows.coalesce(1), "validation_summary"))
    return True


def daily_validation_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per day, build and scan tallies, appended to the ``validation_summary`` audit
    table under ``target``. A day whose tallies have changed is appended again, and its
    newest row is the one returned; a day that lost all its rows gets one of zeros,
    which is not."""
    audit = TableSet(spark, target or fresh_path(spark, "validation_summary"))
    if _append_summaries(audit, P.daily_summary(run_results(spark, root), check_results(spark, root))):
        audit.commit()
    return _newest_summaries(audit).where("total_checks > 0")


def validation_summary_per_run(spark: SparkSession, root: str, target: str | None = None,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The day so far as each run ended: build results and scan checks of all
    runs from midnight through the run's last written file, appended once per
    run to an audit table."""
    target = target or fresh_path(spark, "run_summaries")
    files = [table(spark, root).select("run_id", "written_at")
             for table in (tables.build_artifacts, tables.scan_artifacts, tables.scan_logs)]
    ends = (reduce(DataFrame.unionByName, files).where(F.col("run_id").isNotNull())
            .groupBy("run_id").agg(F.max("written_at").alias("at")))
    summary = P.validation_summary(run_results(spark, root), check_results(spark, root), ends)
    added = audit_append(summary, target, ["run_id", "validation_type"], as_of)
    return spark.read.schema(added.schema).parquet(target).select("run_id", *P.SUMMARY_COLUMNS)


def latest_summaries(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The newest ``k`` daily summaries, newest first."""
    summary = P.daily_summary(run_results(spark, root), check_results(spark, root))
    return (summary.orderBy(F.col("validation_timestamp").desc(), F.col("validation_type").asc()).limit(k)
            .select("validation_type", "total_checks", "passed_checks", "failed_checks", "validation_timestamp"))


def summary_history(spark: SparkSession, root: str) -> DataFrame:
    """Every daily summary, newest first."""
    summary = P.daily_summary(run_results(spark, root), check_results(spark, root))
    return summary.orderBy(F.col("validation_timestamp").desc(), F.col("validation_type").asc())


def failed_checks(spark: SparkSession, root: str) -> DataFrame:
    """Checks that failed, newest first."""
    rows = check_results(spark, root).where(F.col("check_status") == "FAILED")
    return (rows.select("scan_id", "item_index", "table_name", "check_name", "check_value", "scan_timestamp")
            .orderBy(F.col("scan_timestamp").desc(), "scan_id", "item_index"))


def check_pass_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per day, table and check: observations, passes, failures and pass rate."""
    rows = check_results(spark, root)
    return (rows.groupBy(F.to_date("scan_timestamp").alias("day"), "table_name", "check_name")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_if(F.col("check_status") == "PASSED").alias("passed"),
                 F.count_if(F.col("check_status") == "FAILED").alias("failed"))
            .withColumn("pass_rate", (F.col("passed") / F.col("observations")).cast("double")))


def flapping_checks(spark: SparkSession, root: str) -> DataFrame:
    """Checks whose passed/failed verdict flips between consecutive scans."""
    rows = check_results(spark, root).where(F.col("check_status").isin("PASSED", "FAILED"))
    flips = P.flip_summary(rows, ["table_name", "check_name"], ["scan_timestamp", "scan_id", "item_index"],
                           "check_status", "scan_timestamp", F.to_date("scan_timestamp"))
    return flips.where(F.col("observations") >= 2)


def failed_build_steps(spark: SparkSession, root: str) -> DataFrame:
    """Build results that errored or failed, with their message, newest first."""
    items = R.build_result_items(tables.build_artifacts(spark, root))
    status = A.text_or(F.col("item"), "$.status", None)
    rows = items.where(F.lower(status).isin("error", "fail")).select(
        "run_id", F.col("item_index").cast("int"),
        A.text_or(F.col("item"), "$.unique_id", "unknown").alias("model_name"),
        status.alias("status"), A.text_or(F.col("item"), "$.message", None).alias("message"), "run_timestamp")
    return rows.orderBy(F.col("run_timestamp").desc(), "run_id", "item_index")


def _timed_items(spark: SparkSession, root: str) -> DataFrame:
    items = R.build_result_items(tables.build_artifacts(spark, root))
    uid = A.text_or(F.col("item"), "$.unique_id", None)
    return items.select(uid.alias("model_name"), "run_timestamp",
                        A.json_number(F.col("item"), "$.execution_time").alias("seconds")
                        ).where(F.col("model_name").isNotNull())


def model_runtime_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per model or test and day: results, timed results, mean and max seconds."""
    return (_timed_items(spark, root).groupBy("model_name", F.to_date("run_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("results"), F.count("seconds").alias("timed"),
                 F.avg("seconds").alias("avg_seconds"), F.max("seconds").alias("max_seconds")))


def model_runtime_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per model or test: timed results and approximate median and 95th percentile."""
    timed = _timed_items(spark, root).where(F.col("seconds").isNotNull())
    return timed.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("timed"), approx_quantile("seconds", 0.5).alias("p50"),
        approx_quantile("seconds", 0.95).alias("p95"))


def scan_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of scan start: scans, checks, mean and max duration."""
    docs = R.scan_documents(tables.scan_artifacts(spark, root))
    offset = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
    start_text = A.text_or(F.col("doc"), "$.scanStartTimestamp", None)
    end_text = A.text_or(F.col("doc"), "$.scanEndTimestamp", None)
    start = A.utc_timestamp(start_text, _tz(spark))
    end = A.utc_timestamp(end_text, _tz(spark))
    is_text = ((F.schema_of_variant(A.json_field(F.col("doc"), "$.scanStartTimestamp")) == "STRING")
               & (F.schema_of_variant(A.json_field(F.col("doc"), "$.scanEndTimestamp")) == "STRING"))
    scans = docs.select(
        start.alias("start"), end.alias("end"),
        F.coalesce(F.size(F.try_variant_get("doc", "$.checks", "array<variant>")), F.lit(0)).alias("checks"),
        (is_text & start_text.rlike(offset) & end_text.rlike(offset)).alias("ok"))
    scans = scans.where(F.col("ok") & F.col("start").isNotNull() & F.col("end").isNotNull())
    seconds = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")) / 1e6
    return scans.groupBy(F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("scans"), F.sum(F.greatest("checks", F.lit(0))).cast("bigint").alias("checks"),
        F.avg(seconds).alias("avg_seconds"), F.max(seconds).alias("max_seconds"))


def step_seconds() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / 1e6


def step_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per stage and step: runs, failures, unfinished runs, mean and max seconds."""
    steps = tables.run_steps(spark, root)
    return steps.groupBy("stage", "step").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("exit_code").isNotNull() & (F.col("exit_code") != 0)).alias("failed"),
        F.count_if(F.col("finished_at").isNull()).alias("unfinished"),
        F.avg(step_seconds()).alias("avg_seconds"), F.max(step_seconds()).alias("max_seconds"))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per run and stage: passing and total steps, and the run's verdict."""
    return P.quality_gate(tables.run_steps(spark, root))


def _tally(rows: DataFrame, status: str, passed: str, failed: str, label: str) -> DataFrame:
    return rows.groupBy("run_id").agg(F.format_string(
        f"{label}: %d/%d passed, %d failed", F.count_if(F.col(status) == passed), F.count(F.lit(1)),
        F.count_if(F.col(status) == failed)).alias(f"{label}_line"))


def run_digest(spark: SparkSession, root: str) -> DataFrame:
    """One plain-text report per run: step outcomes, the start of its scan
    log, and build and scan tallies."""
    steps = tables.run_steps(spark, root)
    lines = P.run_step_lines(steps)
    starts = tables.scan_logs(spark, root).select("run_id", "path", F.substring("body", 1, 500).alias("start"))
    first_log = (starts.groupBy("run_id").agg(F.min_by("start", "path").alias("start"))
                 .select("run_id", F.concat(F.lit("scan log:\n"), F.col("start")).alias("log_part")))
    build = _tally(run_results(spark, root), "status", "success", "error", "build")
    scan_runs = (tables.scan_artifacts(spark, root).select("scan_id", "run_id")
                 .unionByName(tables.scan_logs(spark, root).select("scan_id", "run_id")).distinct())
    scans = _tally(check_results(spark, root).join(scan_runs, "scan_id"), "check_status", "PASSED", "FAILED", "scan")
    report = F.concat_ws("\n", F.concat(F.lit("run "), F.col("run_id")), F.col("step_lines"), F.col("log_part"),
                         F.col("build_line"), F.col("scan_line"))
    return (lines.join(first_log, "run_id", "left").join(build, "run_id", "left").join(scans, "run_id", "left")
            .select("run_id", report.alias("report")))
