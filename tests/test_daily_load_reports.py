"""Reports on what the daily loads keep, lose and rewrite, and reports over
stored marts, compared with plain-Python readings of their definitions."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from sparkmart.plans import analytics, audit, loads, refresh, report_tables, warehouse
from tests import bruteforce as B

VALUES = ("customer_id", "amount_clean", "transaction_date", "status", "is_success")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def daily(folder, days=1):
    """``(date, staged, batch, target before)`` of every run, run literally,
    and the final target."""
    rows = B.cleaned_transactions(pd.read_parquet(f"{folder}/raw_transactions.parquet"))
    target, steps = {}, []
    for d in sorted({r["landed_at"].date() for r in rows}):
        staged = B.stage([r for r in rows if r["landed_at"].date() <= d])
        batch = staged
        if steps:
            dates = [v["transaction_date"] for v in target.values() if v["transaction_date"]]
            mark = max(dates) - dt.timedelta(days=days) if dates else dt.date(1970, 1, 1)
            batch = {k: v for k, v in staged.items() if v["transaction_date"] and v["transaction_date"] >= mark}
        steps.append((d, staged, batch, dict(target)))
        target.update(batch)
    return rows, steps, target


def differs(a, b, columns=VALUES):
    return any(a[c] != b[c] for c in columns)


def test_lookback_tradeoff(spark, folder):
    got = {r.lookback_days: tuple(r)[1:] for r in loads.lookback_tradeoff(spark, folder, (1, 7)).collect()}
    for days in (1, 7):
        _, steps, target = daily(folder, days)
        full = steps[-1][1]
        missing = sum(k not in target for k in full)
        outdated = sum(k in target and differs(target[k], v) for k, v in full.items())
        assert got[days] == (sum(len(batch) for _, _, batch, _ in steps), missing, outdated, len(full) - missing - outdated)


def test_late_resend_value_changes(spark, folder):
    rows, steps, _ = daily(folder)
    landed = defaultdict(set)
    for r in rows:
        landed[r["transaction_id"]].add(r["landed_at"].date())
    want, before = {}, {}
    for d, staged, batch, target in steps:
        resent = [k for k, days in landed.items() if k is not None and d in days and min(days) < d]
        amount = {k for k in resent if differs(staged[k], before[k], ["amount_clean"])}
        status = {k for k in resent if differs(staged[k], before[k], ["status"])}
        changed = amount | status
        want[d] = (len(resent), len(changed), len(amount), len(status), sum(k in batch and k in target for k in changed),
                   sum(k not in batch for k in changed))
        before = staged
    assert {r.landing_date: tuple(r)[1:] for r in loads.late_resend_value_changes(spark, folder).collect()} == want


def test_repair_makes_the_stored_fact_complete(spark, folder, scratch):
    repaired = loads.repair_transactions_fact(spark, folder, target=scratch).collect()
    _, steps, target = daily(folder)
    full = steps[-1][1]
    want = {k: "replaced" if k in target else "inserted" for k, v in full.items() if k not in target or differs(target[k], v)}
    assert {r.transaction_id: r.repair for r in repaired} == want and len(repaired) == len(want)
    for r in repaired:
        old = target.get(r.transaction_id) or dict.fromkeys(VALUES)
        assert (r.old_amount, r.old_transaction_date, r.old_status) == tuple(old[c] for c in VALUES[1:4])
    columns = [c for c in warehouse.transactions_fact(spark, folder).columns if c != "ingestion_ts"]
    stored = loads.incremental_load_transactions_fact(spark, folder, target=scratch)
    assert Counter(stored.select(columns).collect()) == Counter(warehouse.transactions_fact(spark, folder).select(columns).collect())
    assert loads.repair_transactions_fact(spark, folder, target=scratch).count() == 0


def test_cohort_retention(spark, folder):
    cohort = {r.customer_id: r.signup_date.replace(day=1) for r in warehouse.customer_dimension(spark, folder).collect()
              if r.signup_date}
    buyers, amounts = defaultdict(set), defaultdict(Decimal)
    for r in warehouse.transactions_fact(spark, folder).collect():
        if r.is_success and r.transaction_date and r.customer_id in cohort:
            key = cohort[r.customer_id], r.transaction_date.replace(day=1)
            buyers[key].add(r.customer_id)
            amounts[key] += r.amount or 0
    sizes = Counter(cohort.values())
    want = {(a, b): ((b.year - a.year) * 12 + b.month - a.month, sizes[a], len(ids), len(ids) / sizes[a], amounts[a, b])
            for (a, b), ids in buyers.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in analytics.customer_cohort_retention(spark, folder).collect()} == want


def test_report_tables_equal_the_reports_and_agree(spark, folder, scratch):
    totals = {r.report: r for r in report_tables.build_report_tables(spark, folder, target=scratch).collect()}
    assert len(totals) == 7
    for report in report_tables.REPORTS:
        want = Counter(report(spark, folder).collect())
        assert Counter(spark.read.parquet(f"{scratch}/{report.__name__}").collect()) == want
        assert totals[report.__name__].rows == sum(want.values())
    assert (totals["daily_revenue"].transactions == totals["revenue_by_region_month"].transactions
            == totals["status_mix_by_month"].transactions)
    assert totals["daily_revenue"].success_amount == totals["revenue_by_region_month"].success_amount
    assert totals["monthly_signups_by_region"].transactions is None


def test_summary_as_each_run_ends(spark, folder, scratch):
    builds, checks = audit.run_results(spark, folder).collect(), audit.check_results(spark, folder).collect()
    ends = {}
    for name in ("build_artifacts", "scan_artifacts", "scan_logs"):
        for r in pd.read_parquet(f"{folder}/{name}.parquet", columns=["run_id", "written_at"]).itertuples():
            if r.run_id is not None:
                ends[r.run_id] = max(ends.get(r.run_id, r.written_at), r.written_at)
    want = {}
    for run, end in ends.items():
        seen = [r.status for r in builds if end.normalize() <= r.run_timestamp <= end]
        good, bad = seen.count("success"), seen.count("error")
        want[run, "build"] = (len(seen), good, bad, len(seen) - good - bad, end)
        seen = [r.check_status for r in checks if end.normalize() <= r.scan_timestamp <= end]
        want[run, "scan"] = (len(seen), *(seen.count(s) for s in ("PASSED", "FAILED", "ERROR")), end)
    for _ in range(2):
        rows = audit.validation_summary_per_run(spark, folder, target=scratch).collect()
        assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def test_refresh_records_and_tallies_its_own_build(spark, folder, scratch):
    verdicts = refresh.refresh_warehouse(spark, folder, state=scratch).collect()
    results = spark.read.parquet(f"{scratch}/audit/run_results").collect()
    failed = sum(r.status == "FAILED" for r in verdicts if r.layer != "scan")
    assert len(results) == 12 and sum(r.status == "error" for r in results) == failed
    summary = {r.validation_type: r for r in spark.read.parquet(f"{scratch}/audit/validation_summary").collect()}
    assert (summary["build"].total_checks, summary["build"].passed_checks, summary["build"].failed_checks,
            summary["build"].error_checks) == (12, 12 - failed, failed, 0)
    assert summary["scan"].total_checks == 9
    assert summary["scan"].passed_checks == sum(r.status == "PASSED" for r in verdicts if r.layer == "scan")
