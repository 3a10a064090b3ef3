"""Flatten build and scan result documents and console logs into audit rows.

Documents are one row per file; parsing and flattening run on executors with
``try_parse_json`` and ``posexplode``, so a malformed file yields no rows
instead of failing the job. Files collected twice share a path and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.config import LOG_SKIP_MARKERS, LOG_STATUSES, LOG_TABLE_MARKER
from sparkmart.functions import artifacts as A

RUN_RESULT_COLUMNS = ("run_id", "item_index", "tool_version", "model_name", "status", "execution_time",
                      "rows_affected", "run_timestamp")
CHECK_RESULT_COLUMNS = ("scan_id", "item_index", "source", "scan_start_timestamp", "scan_end_timestamp",
                        "table_name", "check_name", "check_type", "check_status", "check_value",
                        "check_diagnostics", "check_location_file", "check_location_line",
                        "check_location_col", "scan_timestamp")
METRIC_COLUMNS = ("scan_id", "item_index", "metric_name", "metric_value", "table_name", "column_name",
                  "scan_timestamp")


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per path (rows sharing a path are copies of one file)."""
    return files.dropDuplicates(["path"])


def parsed_documents(files: DataFrame) -> DataFrame:
    """Distinct files with ``doc`` (VARIANT) and ``is_object``."""
    doc = A.parse_document(F.col("body"))
    return (distinct_files(files).withColumn("doc", doc)
            .withColumn("is_object", A.is_json_object(F.col("doc"))))


def one_document_per(docs: DataFrame, key: str) -> DataFrame:
    """The readable document per ``key``, the least path when there are several."""
    readable = docs.where("is_object")
    best = readable.groupBy(key).agg(F.min("path").alias("path"))
    return readable.join(best, [key, "path"], "left_semi")


def build_result_items(files: DataFrame) -> DataFrame:
    """One row per ``results[]`` element of readable build documents, with
    the element as ``item`` and its position as ``item_index``. A run may have
    several documents, at paths of their own; all of them count."""
    docs = parsed_documents(files).where("is_object")
    return docs.select(
        "run_id", "path", F.col("written_at").alias("run_timestamp"),
        A.text_or(F.col("doc"), "$.metadata.tool_version", None).alias("tool_version"),
        F.posexplode(F.try_variant_get("doc", "$.results", "array<variant>")).alias("item_index", "item"))


def flatten_run_results(files: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Audit rows of build results: model or test, status, time and rows.
    ``more`` names further columns to keep, such as the document's ``path``."""
    items = build_result_items(files)
    item = F.col("item")
    return items.select(
        "run_id", F.col("item_index").cast("int"), "tool_version",
        A.text_or(item, "$.unique_id", "unknown").alias("model_name"),
        A.text_or(item, "$.status", "unknown").alias("status"),
        A.number_or(item, "$.execution_time", "double", 0.0).alias("execution_time"),
        A.number_or(item, "$.adapter_response.rows_affected", "bigint", 0).alias("rows_affected"),
        "run_timestamp", *more)


def scan_documents(files: DataFrame) -> DataFrame:
    """The readable document of each scan."""
    return one_document_per(parsed_documents(files), "scan_id")


def _scan_times(session_tz: str) -> list[Column]:
    """When a scan started and ended."""
    return [A.utc_timestamp(A.text_or(F.col("doc"), f"$.{field}", None), session_tz).alias(name) for field, name in
            (("scanStartTimestamp", "scan_start_timestamp"), ("scanEndTimestamp", "scan_end_timestamp"))]


def _check_fields(item: Column) -> dict[str, Column]:
    """Audit columns of a ``checks[]`` element."""
    diag = A.json_field(item, "$.diagnostics")
    return {
        "table_name": A.text_or(item, "$.table", "unknown"), "check_name": A.text_or(item, "$.name", "unknown"),
        "check_type": A.text_or(item, "$.type", "generic"), "check_status": A.map_outcome(A.text_or(item, "$.outcome", None)),
        "check_value": F.coalesce(A.json_text(A.json_field(item, "$.diagnostics.value")), F.lit("")),
        "check_diagnostics": F.coalesce(F.when(~A.is_json_null(diag), F.to_json(diag)), F.lit("{}")),
        "check_location_file": A.text_or(item, "$.location.filePath", ""),
        "check_location_line": A.number_or(item, "$.location.line", "int", 0),
        "check_location_col": A.number_or(item, "$.location.col", "int", 0)}


def _metric_fields(item: Column) -> dict[str, Column]:
    """Audit columns of a ``metrics[]`` element, its identity split into table
    (part 2) and column (part 3)."""
    identity = A.text_or(item, "$.identity", "")
    return {
        "metric_name": A.text_or(item, "$.metricName", ""), "metric_value": A.text_or(item, "$.value", ""),
        "table_name": F.coalesce(A.split_identity_part(identity, 2), F.lit("unknown")),
        "column_name": A.split_identity_part(identity, 3)}


def flatten_scan_checks(docs: DataFrame, session_tz: str) -> DataFrame:
    """One audit row per ``checks[]`` element of readable scan documents."""
    items = docs.select(
        "scan_id", F.col("written_at").alias("scan_timestamp"), *_scan_times(session_tz),
        F.posexplode(F.try_variant_get("doc", "$.checks", "array<variant>")).alias("item_index", "item"))
    fields = [column.alias(name) for name, column in _check_fields(F.col("item")).items()]
    return items.select("scan_id", F.col("item_index").cast("int"), F.lit("json").alias("source"),
                        "scan_start_timestamp", "scan_end_timestamp", *fields, "scan_timestamp")


def flatten_scan_metrics(docs: DataFrame) -> DataFrame:
    """One audit row per ``metrics[]`` element of readable scan documents."""
    items = docs.select(
        "scan_id", F.col("written_at").alias("scan_timestamp"),
        F.posexplode(F.try_variant_get("doc", "$.metrics", "array<variant>")).alias("item_index", "item"))
    fields = [column.alias(name) for name, column in _metric_fields(F.col("item")).items()]
    return items.select("scan_id", F.col("item_index").cast("int"), *fields, "scan_timestamp")


#: Tables that scan documents feed, and the kind of row that only says which file a scan was read from.
CHECKS, METRICS, READ = "check_results", "check_metrics", "scans"


def scan_rows(docs: DataFrame, session_tz: str) -> DataFrame:
    """Checks and metrics of readable scan documents from one pass over them: rows of
    both ``kind``s with the columns of either table, and a row that names the file."""
    def items(kind: str, field: str) -> Column:
        found = F.coalesce(F.try_variant_get("doc", field, "array<variant>"), F.array().cast("array<variant>"))
        return F.transform(found, lambda item, at: F.struct(F.lit(kind).alias("kind"), at.alias("item_index"), item.alias("item")))

    read = F.array(F.struct(F.lit(READ).alias("kind"), F.lit(0).alias("item_index"), F.lit(None).cast("variant").alias("item")))
    rows = docs.select("scan_id", "path", "digest", F.col("written_at").alias("scan_timestamp"), *_scan_times(session_tz),
                       F.inline(F.concat(items(CHECKS, "$.checks"), items(METRICS, "$.metrics"), read)))
    check, metric = _check_fields(F.col("item")), _metric_fields(F.col("item"))
    fields = {name: F.when(F.col("kind") == CHECKS, column) for name, column in check.items()}
    fields |= {name: F.when(F.col("kind") == METRICS, column).otherwise(fields.get(name)) if name in fields
               else F.when(F.col("kind") == METRICS, column) for name, column in metric.items()}
    return rows.select("kind", "scan_id", "item_index", F.lit("json").alias("source"), "scan_start_timestamp",
                       "scan_end_timestamp", *(column.alias(name) for name, column in fields.items()), "scan_timestamp",
                       "path", "digest")


def parse_scan_logs(logs: DataFrame) -> DataFrame:
    """Console logs to ``(scan_id, line_no, table_name, check_name,
    check_status)``, carrying each table header down to the lines below it.

    Lines come from ``posexplode`` over the whole file, so line order never
    depends on partitioning; the carry-down window is partitioned by file."""
    files = distinct_files(logs)
    lines = files.select("scan_id", "path", "written_at",
                         F.posexplode(F.split("body", "\n", -1)).alias("line_no", "raw"))
    raw = F.col("raw")
    after_prefix = raw.substr(F.instr(raw, "]") + 1, F.length(raw))
    text = F.when(raw.startswith("[") & (F.instr(raw, "]") > 0), A.strip_ws(after_prefix)).otherwise(raw)
    lines = lines.withColumn("text", text)
    t = F.col("text")
    skip = (A.strip_ws(t) == "")
    for marker in LOG_SKIP_MARKERS:
        skip = skip | F.contains(t, F.lit(marker))
    is_header = ~skip & F.contains(t, F.lit(LOG_TABLE_MARKER))
    header_name = A.strip_leading_dashes(F.substring_index(t, LOG_TABLE_MARKER, 1))
    lines = lines.select(
        "scan_id", "path", "written_at", "line_no", "text", skip.alias("skip"), is_header.alias("is_header"),
        F.when(is_header & (header_name != ""), header_name).alias("header"))
    above = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("table_name", F.last("header", ignorenulls=True).over(above))
    has_status = None
    for s in LOG_STATUSES:
        cond = F.contains(t, F.lit(f"[{s}]"))
        has_status = cond if has_status is None else (has_status | cond)
    check_name = A.strip_leading_dashes(F.substring_index(t, "[", 1))
    status = F.regexp_extract(t, r"\A[^\[]*\[([^\]]*)\]", 1)
    out = lines.where(~F.col("skip") & ~F.col("is_header") & F.col("table_name").isNotNull() & has_status)
    out = out.select("scan_id", "path", "written_at", F.col("line_no").cast("int"), "table_name",
                     check_name.alias("check_name"), status.alias("check_status"))
    return out.where((F.col("check_name") != "") & F.col("check_status").isin(list(LOG_STATUSES)))


def log_check_rows(parsed_logs: DataFrame) -> DataFrame:
    """Parsed log lines shaped as check audit rows."""
    null_ts = F.lit(None).cast("timestamp_ntz")
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    return parsed_logs.select(
        "scan_id", F.col("line_no").alias("item_index"), F.lit("log").alias("source"),
        null_ts.alias("scan_start_timestamp"), null_ts.alias("scan_end_timestamp"),
        "table_name", "check_name", null_s.alias("check_type"), "check_status", F.lit("").alias("check_value"),
        null_s.alias("check_diagnostics"), null_s.alias("check_location_file"),
        null_i.alias("check_location_line"), null_i.alias("check_location_col"),
        F.col("written_at").alias("scan_timestamp"))


def one_log_per_scan(logs: DataFrame) -> DataFrame:
    files = distinct_files(logs)
    first = files.groupBy("scan_id").agg(F.min("path").alias("path"))
    return files.join(first, ["scan_id", "path"], "left_semi")


def ingest_with_fallback(scan_files: DataFrame, log_files: DataFrame, session_tz: str) -> DataFrame:
    """Check audit rows per scan: from its readable document when there is
    one (even with no checks), otherwise from its console log."""
    docs = scan_documents(scan_files)
    json_rows = flatten_scan_checks(docs, session_tz)
    logs = one_log_per_scan(log_files).join(docs.select("scan_id"), "scan_id", "left_anti")
    return json_rows.unionByName(log_check_rows(parse_scan_logs(logs)))


def malformed_documents(files: DataFrame, kind: str, owner: str) -> DataFrame:
    """Distinct files whose body is not a JSON object, with the reason."""
    problem = A.document_problem(F.col("body"))
    return (distinct_files(files).select(F.lit(kind).alias("kind"), "path", F.col(owner).alias("owner_id"),
                                         problem.alias("reason"), "written_at")
            .where(F.col("reason").isNotNull()))
