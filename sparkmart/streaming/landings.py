"""Streaming versions of the landing jobs.

Each job reads landing files as a file stream, checkpoints its progress in the
session's checkpoint folder, and writes to a stored table:

* stateless jobs (``late_arrival_alerts``) use the file sink, which commits
  each micro-batch exactly once;
* jobs whose result depends on earlier batches (``clean_landings``,
  ``fact_upsert``, ``scan_ingest``) use ``foreachBatch`` with an idempotent
  merge into the stored table: a batch replayed after a failure finds its rows
  already there and changes nothing, so there is no unbounded state store;
* ``landing_metrics`` uses a windowed streaming aggregate whose state (one
  row per landing day) is kept in the checkpoint; each batch's changed windows
  are written by window start, so a replay overwrites rather than adds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.config import LATE_DATA_LOOKBACK_DAYS, SUCCESS_STATUSES
from sparkmart.functions import clean as C
from sparkmart.functions.artifacts import is_json_object, parse_document
from sparkmart.operators import artifacts as R
from sparkmart.operators.dedupe import latest_per_key
from sparkmart.operators.incremental import merge_into_partitions, month_of, null_safe_on
from sparkmart.plans.models import STAGE_TRANSACTION_ORDER, clean_transactions
from sparkmart.sources.storage import materialize_table, stored
from sparkmart.plans.quality import late_rows
from sparkmart.session import checkpointed, ensure_checkpoint_dir, fresh_path, path_exists
from sparkmart.sources.tables import ARTIFACT_SCHEMAS, RAW_TRANSACTIONS_SCHEMA, table_path


def table_stream(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of table ``name`` under ``root``: the folder
    ``root/name.parquet`` when it is one, else that single file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _checkpoint(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex[:12]}"


def run_to_end(query_builder, checkpoint: str):
    """Start a stream with ``availableNow`` (process everything there is,
    then stop) and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------------------
# Clean landings: verbatim re-landed rows dropped, append-only sink

CLEAN_SCHEMA = ("transaction_id bigint, customer_id bigint, amount_clean decimal(18,2), amount_invalid_raw string, "
                "transaction_date date, status string, is_success boolean, landed_at timestamp_ntz, "
                "load_id bigint, ingestion_ts timestamp_ntz")
RAW_COLUMNS = [f.name for f in RAW_TRANSACTIONS_SCHEMA.fields]
CLEAN_STORE_SCHEMA = ", ".join([CLEAN_SCHEMA, *(f"raw_{c} string" for c in RAW_COLUMNS if c not in ("landed_at", "load_id")),
                                "landing_day date"])


def _clean_batch(spark: SparkSession, sink: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(RAW_COLUMNS).withColumn("landing_day", F.to_date("landed_at"))
        if path_exists(spark, sink):
            days = [r[0] for r in rows.select("landing_day").distinct().collect()]
            stored = (spark.read.schema(CLEAN_STORE_SCHEMA).parquet(sink).where(F.col("landing_day").isin(days))
                      .select(*[F.col(f"raw_{c}").alias(c) if c not in ("landed_at", "load_id") else F.col(c)
                                for c in RAW_COLUMNS]))
            rows = rows.join(stored, null_safe_on(rows, stored, RAW_COLUMNS), "left_anti")
        # The sink keeps the raw text beside the cleaned values so that a
        # replayed batch can recognise rows it already appended.
        both = rows.select(
            C.parse_id("transaction_id").alias("transaction_id"), C.parse_id("customer_id").alias("customer_id"),
            C.parse_amount("amount").alias("amount_clean"), C.invalid_amount_raw("amount").alias("amount_invalid_raw"),
            C.parse_date_strict("transaction_date").alias("transaction_date"),
            C.normalize_status("status").alias("status"), C.success_flag("status").alias("is_success"),
            "landed_at", "load_id", F.col("landed_at").alias("ingestion_ts"),
            *[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS if c not in ("landed_at", "load_id")],
            "landing_day")
        both.write.mode("append").partitionBy("landing_day").parquet(sink)
    return apply


def clean_landings(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Clean landing transaction rows as they arrive into an append-only
    staging table, dropping rows already landed verbatim."""
    sink = sink or fresh_path(spark, "stream_clean_landings")
    checkpoint = checkpoint or _checkpoint(spark, "clean_landings")
    stream = table_stream(spark, root, "raw_transactions", RAW_TRANSACTIONS_SCHEMA, max_files)
    run_to_end(stream.writeStream.foreachBatch(_clean_batch(spark, sink)), checkpoint)
    return spark.read.schema(CLEAN_STORE_SCHEMA).parquet(sink).select(*[c.split()[0] for c in CLEAN_SCHEMA.split(", ")])


# ---------------------------------------------------------------------------
# Fact upsert per micro-batch

FACT_STORE_SCHEMA = ("transaction_id bigint, customer_id bigint, amount decimal(18,2), transaction_date date, "
                     "status string, is_success boolean, ingestion_ts timestamp_ntz, amount_invalid_raw string, "
                     "txn_month string")
ORDER = [("ingestion_ts" if c == "landed_at" else "amount" if c == "amount_clean" else c)
         for c in STAGE_TRANSACTION_ORDER]


def _upsert_batch(spark: SparkSession, target: str):
    def resolve(affected: DataFrame | None, delta: DataFrame) -> DataFrame:
        # The delta is already one row per key.
        if affected is None:
            return delta
        return latest_per_key(affected.unionByName(delta), ["transaction_id"], ORDER)

    def apply(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_transactions(batch, keep=("landed_at",))
        rows = cleaned.select("transaction_id", "customer_id", F.col("amount_clean").alias("amount"),
                              "transaction_date", "status", "is_success", F.col("landed_at").alias("ingestion_ts"),
                              "amount_invalid_raw")
        latest = latest_per_key(rows, ["transaction_id"], ORDER).withColumn("txn_month", month_of("transaction_date"))
        merge_into_partitions(spark, target, latest, ["transaction_id"], "txn_month", FACT_STORE_SCHEMA, resolve)
    return apply


def fact_upsert(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Keep the stored fact current from the landing stream: each batch is
    cleaned and upserted by transaction id, the latest landing winning, so the
    result does not depend on how the stream is cut into batches."""
    target = target or fresh_path(spark, "stream_fact")
    checkpoint = checkpoint or _checkpoint(spark, "fact_upsert")
    stream = table_stream(spark, root, "raw_transactions", RAW_TRANSACTIONS_SCHEMA, max_files)
    run_to_end(stream.writeStream.foreachBatch(_upsert_batch(spark, target)), checkpoint)
    stored = spark.read.schema(FACT_STORE_SCHEMA).option("basePath", target).parquet(target)
    return stored.select("transaction_id", "customer_id", "amount", "transaction_date", "status", "is_success",
                         "ingestion_ts")


# ---------------------------------------------------------------------------
# Windowed landing metrics

METRICS_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, rows bigint, bad_amounts bigint, "
                  "null_ids bigint, successful bigint")


def _metrics_batch(spark: SparkSession, target: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        if stored(spark, target):
            known = spark.read.schema(METRICS_SCHEMA).parquet(target)
            keep = known.join(batch.select("window_start"), "window_start", "left_anti")
            merged = keep.unionByName(batch.select(*known.columns))
        else:
            merged = batch.select(*[c.split()[0] for c in METRICS_SCHEMA.split(", ")])
        materialize_table(merged, target)
    return apply


def landing_metrics(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Per one-day landing window: rows, bad amounts, NULL ids and successes,
    counted as transactions arrive, in whatever order files arrive.

    No row is ever dropped as late: the streaming state holds one small row
    per landing day (bounded by the calendar, not by data volume), and each
    micro-batch's changed windows replace their stored rows, so a replayed
    batch overwrites instead of adding."""
    target = target or fresh_path(spark, "stream_landing_metrics")
    checkpoint = checkpoint or _checkpoint(spark, "landing_metrics")
    stream = table_stream(spark, root, "raw_transactions", RAW_TRANSACTIONS_SCHEMA, max_files)
    tz = spark.conf.get("spark.sql.session.timeZone")
    # landed_at is UTC wall-clock; as an instant it is that clock read in UTC.
    instant = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("landed_at")).cast("timestamp")
    events = stream.withColumn("event_ts", instant)
    agg = events.groupBy(F.window("event_ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount").isNotNull() & C.parse_amount("amount").isNull()).alias("bad_amounts"),
        F.count_if(C.parse_id("transaction_id").isNull()).alias("null_ids"),
        F.count_if(C.normalize_status("status").isin(list(SUCCESS_STATUSES))).alias("successful"))
    def wall(c: str) -> F.Column:
        return F.convert_timezone(F.lit(tz), F.lit("UTC"), F.col(c).cast("timestamp_ntz"))

    out = agg.select(wall("w.start").alias("window_start"), wall("w.end").alias("window_end"), "rows",
                     "bad_amounts", "null_ids",
                     "successful")
    run_to_end(out.writeStream.outputMode("update").foreachBatch(_metrics_batch(spark, target)), checkpoint)
    return spark.read.schema(METRICS_SCHEMA).parquet(target)


# ---------------------------------------------------------------------------
# Late-arrival alerts (stateless, file sink)


def late_arrival_alerts(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None,
                        max_files: int | None = None, days: int = LATE_DATA_LOOKBACK_DAYS) -> DataFrame:
    """An alert row for each arriving transaction dated more than the
    look-back before its landing date."""
    sink = sink or fresh_path(spark, "stream_late_alerts")
    checkpoint = checkpoint or _checkpoint(spark, "late_alerts")
    stream = table_stream(spark, root, "raw_transactions", RAW_TRANSACTIONS_SCHEMA, max_files)
    alerts = late_rows(stream, days)
    run_to_end(alerts.writeStream.format("parquet").option("path", sink), checkpoint)
    return spark.read.schema(alerts.schema).parquet(sink)


# ---------------------------------------------------------------------------
# Scan ingest: documents preferred over logs, whatever the arrival order

CHECK_STORE_COLUMNS = (*R.CHECK_RESULT_COLUMNS, "file_path", "scan_day")


def _files_to_read(batch: DataFrame) -> DataFrame:
    """The file that each scan is read from: its readable document with the least path,
    else its console log with the least path."""
    files = R.distinct_files(batch.where("kind = 'scan'")).where(is_json_object(parse_document(F.col("body"))))
    files = files.unionByName(R.distinct_files(batch.where("kind = 'log'"))).where("scan_id is not null and path is not null")
    first = F.min(F.struct((F.col("kind") == "log").alias("is_log"), "path", "written_at", "body")).alias("file")
    return files.groupBy("scan_id").agg(first).select("scan_id", "file.*")


def _scan_batch(spark: SparkSession, target: str, tz: str):
    rank_cols = ["scan_id", "source", "file_path"]

    def rows_of(batch: DataFrame) -> DataFrame:
        # Files are compared and parsed once, however often their rows are read below.
        files = checkpointed(_files_to_read(batch))
        docs = files.where("not is_log").withColumn("doc", parse_document(F.col("body")))
        checks = R.flatten_scan_checks(docs, tz).unionByName(R.log_check_rows(R.parse_scan_logs(files.where("is_log"))))
        checks = checks.join(files.select("scan_id", F.col("path").alias("file_path")), "scan_id")
        # A readable document with an empty checks array still wins over the
        # log: it leaves a marker row, removed when reading the table.
        markers = files.select("scan_id", F.lit(-1).alias("item_index"), F.when(F.col("is_log"), "log").otherwise("json").alias("source"),
                               F.col("path").alias("file_path"))
        # A scan's document and log share its id and hence the day in it.
        day = F.regexp_extract("scan_id", "([0-9]{8})", 1)
        return checks.unionByName(markers, allowMissingColumns=True).withColumn("scan_day", F.when(day != "", day))

    def resolve(affected: DataFrame | None, delta: DataFrame) -> DataFrame:
        if affected is None:  # A batch reads one file per scan.
            return delta
        every = affected.unionByName(delta.select(*affected.columns))
        # Per scan: a document beats a log, then the least file path wins.
        pick = (every.select("scan_id", "source", "file_path").distinct()
                .withColumn("rank", F.struct((F.col("source") == "log").alias("is_log"), F.col("file_path")))
                .groupBy("scan_id").agg(F.min("rank").alias("rank")))
        chosen = pick.select("scan_id", F.when(F.col("rank.is_log"), "log").otherwise("json").alias("source"),
                             F.col("rank.file_path").alias("file_path"))
        return every.join(chosen, rank_cols, "left_semi").dropDuplicates(["scan_id", "source", "file_path",
                                                                          "item_index"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        delta = rows_of(batch)
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in delta.schema.fields)
        merge_into_partitions(spark, target, delta, ["scan_id"], "scan_day", schema, resolve)
    return apply


SCAN_STREAM_SCHEMA = ("scan_id string, item_index int, source string, table_name string, check_name string, "
                      "check_status string, check_value string, scan_timestamp timestamp_ntz")


def scan_ingest(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Ingest scan documents and console logs as their files arrive; a scan's
    readable document replaces rows taken from its log, and a repeated file
    adds nothing."""
    target = target or fresh_path(spark, "stream_check_results")
    checkpoint = checkpoint or _checkpoint(spark, "scan_ingest")
    schema = T.StructType.fromDDL(ARTIFACT_SCHEMAS["scan_artifacts"])
    docs = table_stream(spark, root, "scan_artifacts", schema, max_files).withColumn("kind", F.lit("scan"))
    logs = table_stream(spark, root, "scan_logs", schema, max_files).withColumn("kind", F.lit("log"))
    stream = docs.unionByName(logs)
    run_to_end(stream.writeStream.foreachBatch(_scan_batch(spark, target, spark.conf.get(
        "spark.sql.session.timeZone"))), checkpoint)
    rows = spark.read.schema(SCAN_STREAM_SCHEMA).parquet(target) if stored(spark, target) else spark.createDataFrame(
        [], SCAN_STREAM_SCHEMA)
    return rows.where(F.col("item_index") >= 0).select(
        "scan_id", "item_index", "source", "table_name", "check_name", "check_status", "check_value",
        "scan_timestamp")
