"""Build and scan documents and console logs, including malformed ones.
Every document and log below is made up for the tests."""

import datetime as dt
import json

from sparkmart.operators import artifacts as R
from sparkmart.operators.reports import daily_summary
from sparkmart.plans import audit

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

BUILD = {"metadata": {"tool_version": "1.9.0"},
         "results": [{"unique_id": "model.shop.dim_customers", "status": "success", "execution_time": 0.25,
                      "adapter_response": {"rows_affected": 5}}, {}, {"unique_id": None, "status": "error",
                                                                      "execution_time": None}]}

SCAN = {"scanStartTimestamp": "2024-01-01T12:00:00+00:00", "scanEndTimestamp": "2024-01-01T14:00:02+02:00",
        "metrics": [{"identity": "metric-warehouse-dim_customers-email-missing_count", "metricName": "missing_count",
                     "value": 0},
                    {"identity": "metric-warehouse-dim_customers-row_count", "metricName": "row_count", "value": 5},
                    {}, {"identity": "metric-warehouse-fact_transactions-transaction_date-freshness",
                         "metricName": "freshness", "value": "1 days 01:44:00"},
                    {"metricName": "x", "value": None}, {"metricName": "y", "value": 2.50}],
        "checks": [{"table": "dim_customers", "name": "row_count > 0", "type": "generic", "outcome": "pass",
                    "diagnostics": {"value": 5}, "location": {"filePath": "checks.yml", "line": 2, "col": 5}}, {},
                   {"table": "t", "name": "n", "outcome": "Warning", "diagnostics": {"value": "1 days"}}]}

LOG = "\n".join([
    "[12:00:00] orphan check [PASSED]",
    "[12:00:01] Scan summary:",
    "[12:00:01] 1/3 checks PASSED:",
    "[12:00:01]     dim_customers in warehouse",
    "[12:00:01]       row_count > 0 [PASSED]",
    "[12:00:01] 2/3 checks FAILED:",
    "[12:00:01]     - fact_transactions in warehouse\r",
    "[12:00:01]       - freshness(transaction_date) < 1d [FAILED]",
    "[12:00:01]       status in [A, B] [FAILED]",
    "       detail line without a status",
    "[12:00:02] Oops! 2 failures.",
])


def files(spark, rows, scan=False):
    if scan:
        return spark.createDataFrame(rows, "scan_id string, run_id string, path string, written_at timestamp_ntz, "
                                           "body string")
    return spark.createDataFrame(rows, "run_id string, path string, written_at timestamp_ntz, body string")


def test_build_results(spark):
    docs = files(spark, [("r1", "a/run_results.json", T0, json.dumps(BUILD)),
                         ("r1", "a/run_results.json", T0, json.dumps(BUILD)),
                         ("r2", "b/run_results.json", T0, '{"results": null}'),
                         ("r3", "c/run_results.json", T0, '{"results": [1'),
                         ("r4", "d/run_results.json", T0, None)])
    rows = sorted(R.flatten_run_results(docs).collect())
    got = [(r.run_id, r.item_index, r.tool_version, r.model_name, r.status, r.execution_time, r.rows_affected)
           for r in rows]
    assert got == [("r1", 0, "1.9.0", "model.shop.dim_customers", "success", 0.25, 5),
                   ("r1", 1, "1.9.0", "unknown", "unknown", 0.0, 0),
                   ("r1", 2, "1.9.0", "unknown", "error", 0.0, 0)]


def test_malformed_reasons(spark):
    docs = files(spark, [("r1", "a", T0, None), ("r2", "b", T0, "  \n"), ("r3", "c", T0, '{"a": '),
                         ("r4", "d", T0, "[1, 2]"), ("r5", "e", T0, "{}"), ("r6", "f", T0, '{"results": null}')])
    got = {r.owner_id: r.reason for r in R.malformed_documents(docs, "build", "run_id").collect()}
    assert got == {"r1": "missing", "r2": "empty", "r3": "invalid_json", "r4": "not_object"}


def test_scan_checks_and_metrics(spark):
    docs = R.scan_documents(files(spark, [("s1", "r1", "p1", T0, json.dumps(SCAN))], scan=True))
    checks = sorted(R.flatten_scan_checks(docs, "UTC").collect(), key=lambda r: r.item_index)
    first, empty, warn = checks
    assert (first.table_name, first.check_status, first.check_value, first.check_location_line) == (
        "dim_customers", "PASSED", "5", 2)
    assert json.loads(first.check_diagnostics) == {"value": 5}
    assert first.scan_end_timestamp == dt.datetime(2024, 1, 1, 12, 0, 2)
    assert (empty.table_name, empty.check_name, empty.check_type, empty.check_status, empty.check_value,
            empty.check_diagnostics, empty.check_location_file, empty.check_location_col) == (
        "unknown", "unknown", "generic", "UNKNOWN", "", "{}", "", 0)
    assert (warn.check_status, warn.check_value) == ("WARNING", "1 days")
    metrics = sorted(R.flatten_scan_metrics(docs).collect(), key=lambda r: r.item_index)
    assert [(m.table_name, m.column_name, m.metric_value) for m in metrics] == [
        ("dim_customers", "email", "0"), ("dim_customers", "row_count", "5"), ("unknown", None, ""),
        ("fact_transactions", "transaction_date", "1 days 01:44:00"), ("unknown", None, ""), ("unknown", None, "2.5")]


def test_log_parsing(spark):
    logs = files(spark, [("s1", "r1", "s1/scan.log", T0, LOG)], scan=True)
    rows = sorted(R.parse_scan_logs(logs).collect(), key=lambda r: r.line_no)
    assert [(r.table_name, r.check_name, r.check_status) for r in rows] == [
        ("dim_customers", "row_count > 0", "PASSED"),
        ("fact_transactions", "freshness(transaction_date) < 1d", "FAILED")]


def test_documents_win_over_logs(spark):
    good = json.dumps({"checks": [{"name": "a", "outcome": "pass"}]})
    docs = files(spark, [("s1", "r", "s1/doc", T0, good), ("s2", "r", "s2/doc", T0, "{}"),
                         ("s3", "r", "s3/doc", T0, '{"checks": [')], scan=True)
    logs = files(spark, [(s, "r", f"{s}/scan.log", T0, LOG) for s in ("s1", "s2", "s3", "s4")], scan=True)
    rows = R.ingest_with_fallback(docs, logs, "UTC").collect()
    by_scan = {}
    for r in rows:
        by_scan.setdefault(r.scan_id, set()).add(r.source)
    assert by_scan == {"s1": {"json"}, "s3": {"log"}, "s4": {"log"}}


def test_daily_summary_buckets(spark):
    runs = spark.createDataFrame([(s, T0) for s in ("success", "success", "error", "skipped", None)] +
                                 [("error", T0 - dt.timedelta(days=1))], "status string, run_timestamp timestamp_ntz")
    checks = spark.createDataFrame([(s, T0) for s in ("PASSED", "PASSED", "FAILED", "WARNING")],
                                   "check_status string, scan_timestamp timestamp_ntz")
    got = {(r.validation_type, r.validation_timestamp): (r.total_checks, r.passed_checks, r.failed_checks,
                                                         r.error_checks)
           for r in daily_summary(runs, checks).collect()}
    day = dt.datetime(2024, 1, 1)
    assert got[("build", day)] == (5, 2, 1, 1)
    assert got[("scan", day)] == (4, 2, 1, 0)
    assert got[("build", day - dt.timedelta(days=1))] == (1, 0, 1, 0)


def test_every_document_of_a_run_counts_once(spark, scratch):
    # Made-up runs: one with two documents, of which one was collected twice.
    files(spark, [("r1", path, T0, json.dumps(BUILD)) for path in ("a/1.json", "a/2.json", "a/2.json")]
          ).write.parquet(f"{scratch}/build_artifacts.parquet")
    n = len(BUILD["results"])
    for _ in range(2):
        rows = audit.ingest_build_results(spark, scratch, f"{scratch}/stored").collect()
        assert sorted(r.item_index for r in rows) == sorted([*range(n), *range(n)])


def test_late_and_changed_scan_documents_replace_what_was_read(spark, tmp_path):
    """The stored tables give the same rows as fresh ones, whatever was ingested before."""
    from sparkmart.plans import audit
    log = "[08:00:00] dim in warehouse\n[08:00:01] a [PASSED]\n[08:00:01] b [FAILED]\n[08:00:01] c [PASSED]\n"
    three = {"checks": [{"name": f"c{i}", "outcome": "pass"} for i in range(3)], "metrics": [{"metricName": "m", "value": 1}]}
    one = {"checks": [{"name": "only", "outcome": "fail"}]}
    # Made-up landings, one after the other: a log; a document without checks; one with a check; an earlier path; new content.
    steps = [[], [("b", {})], [("b", one)], [("a", three), ("b", one)], [("a", one), ("b", one)]]
    schema = "scan_id string, run_id string, path string, written_at timestamp_ntz, body string"
    target, summaries = f"{tmp_path}/audit", f"{tmp_path}/summaries"
    for number, documents in enumerate(steps):
        root = f"{tmp_path}/{number}"
        spark.createDataFrame([("s", "r", path, T0, json.dumps(doc)) for path, doc in documents], schema).write.parquet(
            f"{root}/scan_artifacts.parquet")
        spark.createDataFrame([("s", "r", "log", T0, log)], schema).write.parquet(f"{root}/scan_logs.parquet")
        spark.createDataFrame([], "run_id string, path string, written_at timestamp_ntz, body string").write.parquet(
            f"{root}/build_artifacts.parquet")
        for _ in range(2):
            found = sorted(audit.ingest_scan_results(spark, root, target).collect())
            assert found == sorted(audit.ingest_scan_results(spark, root).collect())
            assert len(found) == [3, 0, 1, 3, 1][number]
            tallies = audit.daily_validation_summary(spark, root, summaries).where("validation_type = 'scan'").collect()
            assert [r.total_checks for r in tallies] == [[3], [], [1], [3], [1]][number]
        stored = audit.TableSet(spark, target)
        assert stored.number == number + 1
        assert audit.stored_scan_rows(stored, "check_metrics").count() == [0, 0, 0, 1, 0][number]
