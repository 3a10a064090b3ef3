"""Plan shape: built-in expressions only, one scan per table for fused
metrics, one shuffle per dedupe, partial aggregation before joins."""

import re

import pytest

from sparkmart.plans import analytics, audit, customers, history, loads, quality, warehouse


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]


@pytest.mark.parametrize("job", [warehouse.stage_transactions, analytics.revenue_by_region_month,
                                 quality.mart_quality_scan, audit.ingest_scan_results, audit.run_digest])
def test_no_python_evaluation(spark, small, job):
    plan = final_plan(job(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_fused_metrics_read_each_table_once(spark, small):
    plan = final_plan(quality.mart_quality_scan(spark, small))
    assert plan.count("raw_customers.parquet") == 1 and plan.count("raw_transactions.parquet") == 1
    plan = final_plan(quality.source_row_tests(spark, small))
    assert plan.count("raw_customers.parquet") == 1 and plan.count("raw_transactions.parquet") == 1


def test_dedupe_shuffles_once(spark, small):
    plan = final_plan(warehouse.stage_transactions(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1


def test_dedupe_carries_each_column_once(spark, small):
    plan = warehouse.stage_transactions(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    fields = re.findall(r"\b(_[op]\w+), ", plan[plan.index("max(struct("):])
    assert sorted(fields) == sorted(f"_p_{c}" for c in ("landed_at", "transaction_date", "amount_clean", "status",
                                                        "customer_id", "amount_invalid_raw"))


def test_scan_reads_only_needed_columns(spark, small):
    df = quality.source_row_tests(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "raw_customers" in line]
    assert scans
    columns = scans[0].split("FileScan parquet [")[1].split("]")[0]
    assert sorted(c.split("#")[0] for c in columns.split(",")) == ["customer_id", "email"]


LAZY_JOBS = [
    analytics.daily_revenue, analytics.revenue_by_region_month, analytics.rolling_7d_revenue_by_region,
    analytics.customer_lifetime_summary, analytics.top_customers_per_region, analytics.monthly_signups_by_region,
    analytics.status_mix_by_month, analytics.approx_daily_active_customers, analytics.approx_amount_quantiles,
    analytics.approx_distinct_emails_by_region, analytics.customer_cohort_retention, analytics.heavy_hitter_customers,
    quality.source_row_tests, quality.mart_row_tests, quality.future_dated_rows, quality.mart_quality_scan,
    quality.invalid_status_values, quality.orphan_transactions, quality.raw_column_profile,
    quality.load_reconciliation, quality.duplicate_raw_ids, quality.late_rows_report,
    quality.duplicate_resend_report, quality.volume_anomaly_detection,
    audit.parse_scan_logs, audit.scan_metric_rows, audit.check_pass_rate_trend, audit.flapping_checks,
    audit.failed_build_steps, audit.model_runtime_trend, audit.model_runtime_percentiles,
    audit.scan_duration_stats, audit.step_duration_stats, audit.quality_gate, audit.run_digest,
    customers.customer_signup_conflicts, customers.customer_change_report, history.customers_as_of_time,
    history.transactions_with_customer_as_of, loads.freshness_history,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_pairwise_joins(spark, small, job):
    plan = final_plan(job(spark, small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert node not in plan, (job.__name__, node)
