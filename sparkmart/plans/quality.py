"""Data-quality jobs: row tests, metric scans, quarantines and raw profiles."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_AS_OF, SUCCESS_STATUSES, VALID_STATUSES
from sparkmart.functions import clean as C
from sparkmart.operators import row_tests as RT
from sparkmart.operators.checks import DIM_CHECKS, FACT_CHECKS, quality_scan
from sparkmart.plans.warehouse import customer_dimension, transactions_fact
from sparkmart.session import fresh_path
from sparkmart.sources import tables
from sparkmart.sources.storage import materialize_table

SOURCE_TESTS = (
    RT.RowTest("raw_customers", "customer_id", "not_null"),
    RT.RowTest("raw_customers", "customer_id", "unique"),
    RT.RowTest("raw_customers", "email", "not_null"),
    RT.RowTest("raw_transactions", "transaction_id", "not_null"),
    RT.RowTest("raw_transactions", "transaction_id", "unique"),
    RT.RowTest("raw_transactions", "customer_id", "not_null"),
    RT.RowTest("raw_transactions", "transaction_date", "not_null"),
)

MART_DATE_COLUMNS = (("dim_customers", "signup_date", "customer_id"),
                     ("fact_transactions", "transaction_date", "transaction_id"))


def source_row_tests(spark: SparkSession, root: str) -> DataFrame:
    """The seven bound not_null and unique tests on the raw tables."""
    raw = {"raw_customers": tables.raw_customers(spark, root),
           "raw_transactions": tables.raw_transactions(spark, root)}
    return RT.row_test_suite(raw, SOURCE_TESTS)


def mart_row_tests_over(marts: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    parts = []
    for table, column, _ in MART_DATE_COLUMNS:
        fails = RT.future_date_failures(marts[table], column, as_of).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(fails.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                  F.lit("no_future_date").alias("test_name"), "failures"))
    return parts[0].unionByName(parts[1]).withColumn(
        "status", F.when(F.col("failures") > 0, "FAILED").otherwise("PASSED"))


def _marts(spark: SparkSession, root: str, as_of: dt.datetime) -> dict[str, DataFrame]:
    return {"dim_customers": customer_dimension(spark, root, as_of),
            "fact_transactions": transactions_fact(spark, root, as_of)}


def mart_row_tests(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The no-future-date tests on the dimension's signup date and the fact's date."""
    return mart_row_tests_over(_marts(spark, root, as_of), as_of)


def future_dated_rows(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dimension and fact rows dated after ``as_of``'s date, with days ahead."""
    marts = _marts(spark, root, as_of)
    parts = []
    for table, column, key in MART_DATE_COLUMNS:
        rows = RT.future_date_failures(marts[table], column, as_of)
        parts.append(rows.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                                 F.col(column).alias("date_value"),
                                 F.datediff(F.col(column), F.lit(as_of.date())).cast("int").alias("days_ahead")))
    return parts[0].unionByName(parts[1])


def mart_quality_scan_over(marts: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    return quality_scan(marts, {"dim_customers": DIM_CHECKS, "fact_transactions": FACT_CHECKS}, as_of)


def mart_quality_scan(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The nine metric checks on the dimension and the fact, one pass per table."""
    return mart_quality_scan_over(_marts(spark, root, as_of), as_of)


def malformed_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """A user-defined row test: raw customer rows whose email is present but
    holds no '@', every raw column kept."""
    raw = tables.raw_customers(spark, root)
    return RT.custom_row_test(raw, "email", lambda c: ~F.contains(C.normalize_email(c), F.lit("@")))


def quarantined_amounts(raw: DataFrame) -> DataFrame:
    """Raw rows whose amount is present but fails the amount rule."""
    return raw.where(F.col("amount").isNotNull() & C.parse_amount("amount").isNull())


def invalid_amount_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write raw transaction rows with a present but unparseable amount to
    their own table, unchanged, and return them."""
    target = target or fresh_path(spark, "quarantine_amounts")
    return materialize_table(quarantined_amounts(tables.raw_transactions(spark, root)), target)


def invalid_status_values(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Normalised statuses outside the valid list: fact rows, raw spellings,
    and whether they count as successful."""
    fact = transactions_fact(spark, root, as_of)
    bad = (fact.where(F.col("status").isNotNull() & ~F.col("status").isin(list(VALID_STATUSES)))
           .groupBy("status").agg(F.count(F.lit(1)).alias("rows")))
    spellings = (tables.raw_transactions(spark, root).select("status").distinct()
                 .groupBy(F.upper(F.trim("status")).alias("status"))
                 .agg(F.count("status").alias("spellings")))
    spellings = spellings.select("status", "spellings")
    return (bad.join(spellings, "status", "left")
            .select("status", "rows", F.coalesce("spellings", F.lit(0)).alias("spellings"),
                    F.col("status").isin(list(SUCCESS_STATUSES)).alias("is_success")))


def orphan_transactions(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fact rows whose customer id is NULL or unknown to the dimension.

    NULL ids take no part in the join, where they would all meet in one
    partition. Both branches read the same shuffled fact."""
    fact = transactions_fact(spark, root, as_of).select("transaction_id", "customer_id", "amount", "transaction_date",
                                                        "status")
    dim_ids = customer_dimension(spark, root, as_of).select("customer_id")
    missing = fact.where(F.col("customer_id").isNull()).withColumn("reason", F.lit("missing_customer_id"))
    unknown = fact.where(F.col("customer_id").isNotNull()).join(dim_ids, "customer_id", "left_anti")
    return missing.unionByName(unknown.withColumn("reason", F.lit("unknown_customer")))


def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks, distinct values and text lengths of every raw column.

    Columns are unpivoted into (column, value) rows and grouped by value
    first, so distinct counts come from a map-side combined aggregate instead
    of one distinct aggregate per column."""
    parts = []
    for name, df in (("raw_customers", tables.raw_customers(spark, root)),
                     ("raw_transactions", tables.raw_transactions(spark, root))):
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                                   F.lit(c in text_cols).alias("is_text")) for c in df.columns])
        per_value = (df.select(F.inline(cells))
                     .groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n")))
        length = F.when(F.col("is_text"), F.char_length("value"))
        prof = per_value.groupBy("column_name").agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(F.sum(F.when(F.col("is_text") & (F.trim("value") == ""), F.col("n"))), F.lit(0))
            .cast("bigint").alias("blanks"),
            F.count("value").alias("distinct_values"),
            F.min(length).cast("int").alias("min_length"),
            F.max(length).cast("int").alias("max_length"))
        # A table without rows still has its columns.
        every = spark.createDataFrame([(c,) for c in df.columns], "column_name string").join(prof, "column_name", "left")
        parts.append(every.fillna(0, ["rows", "nulls", "blanks", "distinct_values"]).select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


#: Columns that sources spell in their own ways, with the rule that reads each.
SPELLED_COLUMNS = {
    "raw_customers": {"customer_id": C.parse_id, "signup_date": C.parse_date_prefix},
    "raw_transactions": {"transaction_id": C.parse_id, "customer_id": C.parse_id, "amount": C.parse_amount,
                         "transaction_date": C.parse_date_strict},
}


def source_format_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every text format in which ids, dates and amounts arrive, with its rows, those
    that cleaning can read, and the days it was first and last seen. A format is the
    untrimmed text with ASCII digits as 9 and ASCII letters as a."""
    parts = []
    for table, rules in SPELLED_COLUMNS.items():
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                                   rule(c).isNotNull().alias("is_readable")) for c, rule in rules.items()))
        letters = string.digits + string.ascii_letters
        shape = F.translate("value", letters, "9" * 10 + "a" * 52)
        parts.append(tables.source_scan(spark, root, table).select(F.to_date("landed_at").alias("landed"), F.inline(cells))
                     .where("value is not null").groupBy(F.lit(table).alias("table_name"), "column_name", shape.alias("format"))
                     .agg(F.count("*").alias("rows"), F.count_if("is_readable").alias("readable"),
                          F.min("landed").alias("first_landed"), F.max("landed").alias("last_landed")))
    return parts[0].unionByName(parts[1])


def _per_load(df: DataFrame, counts: dict) -> DataFrame:
    """Per load, from one pass grouped by whole rows: rows, repeated rows and
    the conditional ``counts`` (each a condition on the row's columns)."""
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeated"),
            F.min(F.to_date("landed_at")).alias("day")]
    aggs += [F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).alias(name) for name, cond in counts.items()]
    return whole.groupBy("load_id").agg(*aggs)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per landing batch: rows landed in each table and rows staging will
    reject or merge. Each table is read once and grouped by whole rows, so
    repeats and reject counts come from the same pass."""
    cust = _per_load(tables.raw_customers(spark, root),
                     {"null_customer_ids": C.parse_id("customer_id").isNull()})
    txn = _per_load(tables.raw_transactions(spark, root), {
        "null_transaction_ids": C.parse_id("transaction_id").isNull(),
        "bad_amounts": F.col("amount").isNotNull() & C.parse_amount("amount").isNull(),
        "bad_dates": F.col("transaction_date").isNotNull() & C.parse_date_strict("transaction_date").isNull()})
    c = cust.select("load_id", F.col("day").alias("c_day"), F.col("rows").alias("customer_rows"),
                    F.col("repeated").alias("c_rep"), "null_customer_ids")
    t = txn.select("load_id", F.col("day").alias("t_day"), F.col("rows").alias("transaction_rows"),
                   F.col("repeated").alias("t_rep"), "null_transaction_ids", "bad_amounts", "bad_dates")
    out = c.join(t, "load_id", "full")

    def z(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return out.select("load_id", F.least("c_day", "t_day").alias("landing_date"),
                      z("customer_rows").alias("customer_rows"), z("transaction_rows").alias("transaction_rows"),
                      (z("c_rep") + z("t_rep")).alias("repeated_rows"),
                      z("null_transaction_ids").alias("null_transaction_ids"), z("bad_amounts").alias("bad_amounts"),
                      z("bad_dates").alias("bad_dates"), z("null_customer_ids").alias("null_customer_ids"))


def duplicate_raw_ids(spark: SparkSession, root: str) -> DataFrame:
    """Raw id values found in more than one row, with loads and landing times."""
    parts = []
    for name, column in (("raw_customers", "customer_id"), ("raw_transactions", "transaction_id")):
        df = tables.source_scan(spark, root, name).where(F.col(column).isNotNull())
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_id = whole.groupBy(column).agg(
            F.sum("n").cast("bigint").alias("occurrences"),
            F.count_distinct("load_id").alias("loads"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"))
        parts.append(per_id.where(F.col("occurrences") > 1)
                     .select(F.lit(name).alias("table_name"), F.col(column).alias("id_value"),
                             "occurrences", "loads", "distinct_rows", "first_landed_at", "last_landed_at"))
    return parts[0].unionByName(parts[1])


def late_rows(raw: DataFrame, lookback_days: int = 1) -> DataFrame:
    """Raw rows whose strictly parsed date lies more than ``lookback_days``
    before their landing date."""
    tdate = C.parse_date_strict("transaction_date")
    lateness = F.datediff(F.to_date("landed_at"), tdate)
    return (raw.select("transaction_id", C.parse_id("transaction_id").alias("clean_id"),
                       tdate.alias("transaction_date"), "landed_at", "load_id",
                       lateness.cast("int").alias("lateness_days"))
            .where(F.col("lateness_days") > lookback_days))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that landed later than the one-day look-back allows."""
    return late_rows(tables.raw_transactions(spark, root))


def duplicate_resend_report(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned transaction ids sent in more than one raw row: loads, whether
    values changed, landing span and the status staging keeps."""
    from sparkmart.plans.models import STAGE_TRANSACTION_ORDER, clean_transactions
    cleaned = clean_transactions(tables.raw_transactions(spark, root), keep=("landed_at", "load_id"))
    cleaned = cleaned.where(F.col("transaction_id").isNotNull())
    # Group by the distinct cleaned values first; every figure below is
    # exact from these partial rows.
    value_cols = ["customer_id", "amount_clean", "transaction_date", "status"]
    per_value = cleaned.groupBy("transaction_id", *value_cols, "amount_invalid_raw", "load_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    winner = F.max(F.struct(*[F.col("last") if c == "landed_at" else F.col(c) for c in STAGE_TRANSACTION_ORDER]))
    per_id = per_value.groupBy("transaction_id").agg(
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.count_distinct("load_id").alias("loads"),
        (F.count_distinct(F.struct(*value_cols)) > 1).alias("changed"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
        winner.alias("w"))
    return (per_id.where(F.col("raw_rows") > 1)
            .select("transaction_id", "raw_rows", "loads", "changed", "first_landed_at", "last_landed_at",
                    F.col("w.status").alias("final_status")))


def daily_landing_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and landing date: rows and rows staging would reject
    (no usable id, or a present but unparseable amount, date or signup date)."""
    cust = tables.raw_customers(spark, root)
    txn = tables.raw_transactions(spark, root)
    c_reject = (C.parse_id("customer_id").isNull()
                | (F.col("signup_date").isNotNull() & C.parse_date_prefix("signup_date").isNull()))
    t_reject = (C.parse_id("transaction_id").isNull()
                | (F.col("amount").isNotNull() & C.parse_amount("amount").isNull())
                | (F.col("transaction_date").isNotNull() & C.parse_date_strict("transaction_date").isNull()))
    parts = []
    for name, df, rej in (("raw_customers", cust, c_reject), ("raw_transactions", txn, t_reject)):
        parts.append(df.groupBy(F.to_date("landed_at").alias("landing_date")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(rej).alias("rejects"))
            .select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1]).withColumn("reject_rate", F.col("rejects") / F.col("rows"))


def volume_anomaly_detection(spark: SparkSession, root: str, baseline_days: int = 28, threshold: float = 3.0,
                             min_history: int = 7) -> DataFrame:
    """Flag landing days whose volume or reject rate departs from the
    table's recent normal: the mean and standard deviation over the previous
    ``baseline_days`` landing days, with a z-score beyond ``threshold``
    (volume either way, reject rate upwards) once ``min_history`` days exist.

    Each table's window holds one row per landing day, so it stays small."""
    daily = daily_landing_volume(spark, root)
    before = Window.partitionBy("table_name").orderBy("landing_date").rowsBetween(-baseline_days, -1)
    stats = daily.select(
        "*", F.count(F.lit(1)).over(before).alias("history_days"),
        F.avg("rows").over(before).alias("baseline_rows"), F.stddev_samp("rows").over(before).alias("sd_rows"),
        F.avg("reject_rate").over(before).alias("baseline_reject_rate"),
        F.stddev_samp("reject_rate").over(before).alias("sd_reject"))

    def z(value: str, mean: str, sd: str) -> F.Column:
        return F.when(F.col(sd) > 0, (F.col(value) - F.col(mean)) / F.col(sd))

    ready = F.col("history_days") >= min_history
    out = stats.select("table_name", "landing_date", "rows", "rejects", "reject_rate", "history_days",
                       "baseline_rows", "baseline_reject_rate",
                       z("rows", "baseline_rows", "sd_rows").alias("rows_z"),
                       z("reject_rate", "baseline_reject_rate", "sd_reject").alias("reject_z"))
    return out.select("*", F.coalesce(ready & (F.abs("rows_z") > threshold), F.lit(False)).alias("volume_anomaly"),
                      F.coalesce(ready & (F.col("reject_z") > threshold), F.lit(False)).alias("reject_anomaly"))
