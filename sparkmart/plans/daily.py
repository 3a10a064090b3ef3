"""Daily refreshes of the warehouse on the state stored the day before.

Every landing day is one run: source tests, the dimension replaced, the fact loaded
behind its watermark, the customer history moved on, mart tests, one scan, and audit
rows for all of it. Whatever a run stores becomes visible in one commit, so a stopped
run leaves yesterday's warehouse whole and the next call starts it again.

The first call finds many landing days at once. It does not repeat the daily work for
each of them, but computes the state that all those runs leave, and every run's results,
from the versions of each key. Later calls refresh one new day after the other.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.config import LATE_DATA_LOOKBACK_DAYS, VALID_STATUSES
from sparkmart.functions.clean import ntz_literal
from sparkmart.operators.checks import DIM_CHECKS, FACT_CHECKS
from sparkmart.operators.incremental import FLOOR_DATE, LANDED_ONCE
from sparkmart.operators.reports import validation_summary
from sparkmart.operators.row_tests import row_test_suite
from sparkmart.plans import models as M
from sparkmart.plans import quality as Q
from sparkmart.plans import stored_marts as S
from sparkmart.session import checkpointed, fresh_path
from sparkmart.sources import tables as sources
from sparkmart.sources.commits import TableSet

DIMENSION = ("customer_id bigint, customer_sk string, first_name string, last_name string, email string, region string, "
             "signup_date date, loaded_at timestamp_ntz")
RESULTS = "run_date date, layer string, table_name string, check_name string, value bigint, status string"

#: Every assertion of a run: layer, table and check.
SOURCE = tuple(("source", t.table, f"{t.test}({t.column})") for t in Q.SOURCE_TESTS)
MART = tuple(("mart", table, f"no_future_date({column})") for table, column, _ in Q.MART_DATE_COLUMNS)
SCAN = {("scan", table, check.name): check for table, checks in (("dim_customers", DIM_CHECKS), ("fact_transactions", FACT_CHECKS))
        for check in checks}
BUILT = tuple(("build", table, "rows_written") for table in ("dim_customers", "fact_transactions", "customers_snapshot"))


def status_of(assertion: tuple[str, str, str], value: int | None) -> str:
    """A build succeeds, a test passes without failures, a check when its metric holds."""
    if assertion[0] == "build":
        return "success"
    if assertion in SCAN:
        check = SCAN[assertion]
        holds = {"=": lambda: value == check.threshold, ">": lambda: value > check.threshold,
                 "<": lambda: value < check.threshold}[check.op]
        return "PASSED" if value is not None and holds() else "FAILED"
    return "FAILED" if value else "PASSED"


def daily_warehouse_refreshes(spark: SparkSession, root: str, state: str | None = None,
                              days: int = LATE_DATA_LOOKBACK_DAYS, through: dt.date | None = None) -> DataFrame:
    """Refresh the warehouse stored at ``state`` for every landing day that it does
    not include yet (up to ``through``), and return the results of all runs: what
    each build wrote, and the value and status of each test and check.

    A call without new landing days changes nothing. Days are taken in order; rows
    that land under an earlier day than the last run's are seen by source tests and
    the dimension alone."""
    tables = TableSet(spark, state or fresh_path(spark, "daily-warehouse"))
    customers, transactions = sources.raw_customers(spark, root), sources.raw_transactions(spark, root)
    runs, first = S.new_runs(tables, customers, transactions, through=through)
    if runs and first:
        _first_runs(tables, customers, transactions, runs, days)
    else:
        for _, run_date, as_of in runs:
            _next_run(tables, customers, transactions, run_date, as_of, days)
    return tables.read("run_assertions", RESULTS)


def _store_results(tables: TableSet, runs: list, values: dict[tuple[str, str, str], list[int | None]]) -> None:
    """Append the runs' assertions and the audit rows made from them, and commit."""
    spark = tables.spark
    rows = [(run_date, *assertion, held[at], status_of(assertion, held[at]), as_of)
            for assertion, held in values.items() for at, (_, run_date, as_of) in enumerate(runs)]
    results = spark.createDataFrame(rows, f"{RESULTS}, as_of timestamp_ntz")
    run_id = F.concat(F.lit("refresh-"), F.date_format("run_date", "yyyyMMdd")).alias("run_id")
    scanned = F.col("layer") == "scan"
    builds = results.where(~scanned).select(
        run_id, F.concat_ws(".", F.when(F.col("layer") == "build", "model").otherwise("test"), "table_name", "check_name")
        .alias("model_name"), F.when(F.col("status") == "FAILED", "error").otherwise("success").alias("status"),
        F.when(F.col("layer") == "build", F.col("value")).alias("rows_affected"), F.col("as_of").alias("run_timestamp"))
    checks = results.where(scanned).select(
        run_id.alias("scan_id"), "table_name", "check_name", F.col("status").alias("check_status"),
        F.col("value").cast("string").alias("check_value"), F.col("as_of").alias("scan_timestamp"))
    ends = spark.createDataFrame([(f"refresh-{run_date:%Y%m%d}", as_of) for _, run_date, as_of in runs],
                                 "run_id string, at timestamp_ntz")
    audit = {"run_assertions": results.drop("as_of"), "run_results": builds, "check_results": checks,
             "validation_summary": validation_summary(builds, checks, ends)}
    for name, frame in audit.items():
        tables.append(name, tables.write(frame.coalesce(1), name))
    tables.commit(last_run=runs[-1][1].isoformat())


# --- One day on the stored state


def _next_run(tables: TableSet, customers: DataFrame, transactions: DataFrame, run_date: dt.date, as_of: dt.datetime,
              days: int) -> None:
    seen = F.col("landed_at") < ntz_literal(as_of)
    customers, transactions = customers.where(seen), transactions.where(seen)
    values = {("source", r.table_name, f"{r.test_name}({r.column_name})"): r.failures for r in row_test_suite(
        {"raw_customers": customers, "raw_transactions": transactions}, Q.SOURCE_TESTS).collect()}

    current = checkpointed(M.current_customers(M.stage_customers(customers, as_of), as_of))
    tables.replace("dim_customers", tables.write(M.dim_customers(current, as_of), "dim_customers"))

    loaded = S.load_fact_day(tables, transactions, run_date, as_of, days)
    opened = S.snapshot_day(tables, current, as_of)

    marts = {"dim_customers": tables.read("dim_customers", DIMENSION), "fact_transactions": tables.read("fact_transactions", S.FACT)}
    values |= {("mart", r.table_name, f"{r.test_name}({r.column_name})"): r.failures
               for r in Q.mart_row_tests_over(marts, as_of).collect()}
    values |= {("scan", r.table_name, r.check_name): r.metric_value for r in Q.mart_quality_scan_over(marts, as_of).collect()}
    written = (values["scan", "dim_customers", "row_count > 0"], loaded, opened)
    values |= dict(zip(BUILT, written, strict=True))
    _store_results(tables, [(1, run_date, as_of)], {assertion: [value] for assertion, value in values.items()})


# --- All days so far at once


def _held(rows: DataFrame, n: int, rules: dict[tuple[str, str, str], Column], start: str = "start",
          end: str | None = None) -> dict[tuple[str, str, str], list[int]]:
    """After each of ``n`` runs, the rows that meet each rule, where a row counts from
    run ``start`` until before run ``end``. One row per run comes to the driver."""
    steps = [F.struct(F.col(start).alias("run"), F.lit(1).alias("by"))]
    if end:
        steps.append(F.struct(F.col(end).alias("run"), F.lit(-1).alias("by")))
    marked = rows.select(*(F.coalesce(rule, F.lit(False)).alias(f"r{i}") for i, rule in enumerate(rules.values())),
                         F.inline(F.array(*steps))).where("run is not null")
    changes = {r["run"]: r for r in marked.groupBy("run").agg(
        *(F.sum(F.when(F.col(f"r{i}"), F.col("by")).otherwise(0)).alias(f"r{i}") for i in range(len(rules)))).collect()}
    return {name: list(accumulate(changes[run][f"r{i}"] if run in changes else 0 for run in range(1, n + 1)))
            for i, name in enumerate(rules)}


def _source_values(raw: DataFrame, table: str, run_of_day: DataFrame, n: int) -> dict:
    """Failures of the table's source tests as each run saw them."""
    rows = raw.join(run_of_day, F.to_date("landed_at") == F.col("landing_date"))
    tests = [(name, test) for name, test in zip(SOURCE, Q.SOURCE_TESTS, strict=True) if test.table == table]
    values = _held(rows, n, {name: F.col(t.column).isNull() for name, t in tests if t.test == "not_null"})
    for name, test in tests:
        if test.test == "unique":
            # A value fails from the run on that brings its second row. It has one row per run here.
            per_run = rows.where(F.col(test.column).isNotNull()).groupBy(test.column, "start").agg(F.count("*").alias("n"))
            so_far = F.sum("n").over(Window.partitionBy(test.column).orderBy("start"))
            repeated = per_run.withColumn("n", so_far).where("n > 1").groupBy(test.column).agg(F.min("start").alias("start"))
            values |= _held(repeated, n, {name: F.lit(True)})
    return values


def _first_runs(tables: TableSet, customers: DataFrame, transactions: DataFrame, runs: list, days: int) -> None:
    run_of_day = F.broadcast(S.run_table(tables.spark, runs).select("landing_date", F.col("run_no").alias("start")))
    seen = F.col("landed_at") < ntz_literal(runs[-1][2])
    customers, transactions = customers.where(seen), transactions.where(seen)
    values = (_source_values(customers, "raw_customers", run_of_day, len(runs))
              | _source_values(transactions, "raw_transactions", run_of_day, len(runs))
              | _first_dimension(tables, customers, runs) | _first_fact(tables, transactions, runs, days))
    _store_results(tables, runs, {name: values[name] for name in (*SOURCE, *MART, *SCAN, *BUILT)})


def _first_dimension(tables: TableSet, customers: DataFrame, runs: list) -> dict:
    """Store the dimension and history of the last run, and return what every run saw of them."""
    as_of = runs[-1][2]
    tables.replace("dim_customers", tables.write(M.dim_customers(M.stage_customers(customers, as_of), as_of), "dim_customers"))
    winners, opened = S.first_history(tables, customers, runs)
    until = F.lead("run_no").over(Window.partitionBy("customer_id").orderBy("run_no"))
    rows, keys, repeats, emails = (name for name in SCAN if name[1] == "dim_customers")
    values = _held(winners.withColumn("until", until), len(runs), {
        rows: F.lit(True), keys: F.lit(False), repeats: F.lit(False), emails: F.col("email").isNull(),
        MART[0]: F.col("signup_date") > F.to_date("as_of")}, "run_no", "until")
    return values | {BUILT[0]: values[rows], BUILT[2]: opened}


def _first_fact(tables: TableSet, transactions: DataFrame, runs: list, days: int) -> dict:
    """Store the fact of the last run, and return what every run saw of it."""
    n, key = len(runs), "transaction_id"
    written, watermarks, loaded = S.first_fact(tables, transactions, runs, days)
    columns, stored = (key, "transaction_date", "status", "first_run"), written.where("first_run is not null")
    until = F.lead("first_run").over(Window.partitionBy(key).orderBy("first_run"))
    held = checkpointed(stored.where(LANDED_ONCE).select(*columns, F.lit(None).cast("int").alias("until")).unionByName(
        stored.where(f"not ({LANDED_ONCE})").select(*columns, until.alias("until"))))
    rows, ids, repeats, statuses, fresh = (name for name in SCAN if name[1] == "fact_transactions")
    values = _held(held, n, {rows: F.lit(True), ids: F.col(key).isNull(), repeats: F.lit(False),
                             statuses: ~F.col("status").isin(list(VALID_STATUSES))}, "first_run", "until")
    # A future date stops being one with the first run that ends on or after it.
    ends = F.array(*(F.lit(at.date()) for _, _, at in runs))
    due = F.size(F.filter(ends, lambda end: end < F.col("transaction_date"))) + 1
    ahead = held.where(F.element_at(ends, F.col("first_run")) < F.col("transaction_date")).withColumn("until", F.least("until", due))
    values |= _held(ahead, n, {MART[1]: F.lit(True)}, "first_run", "until")
    # The watermark of the next run tells the greatest date after this one.
    latest = held.where("until is null").agg(F.max("transaction_date")).first()[0]
    after = [w + dt.timedelta(days=days) if w != FLOOR_DATE else None for w in watermarks[2:n + 1]] + [latest]
    values[fresh] = [int((at - dt.datetime.combine(day, dt.time())).total_seconds()) if day else None
                     for (_, _, at), day in zip(runs, after, strict=True)]
    return values | {BUILT[1]: loaded}
