"""Jobs derived from verified building blocks, compared with plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from sparkmart.plans import audit, history
from tests import bruteforce as B
from tests import reference_artifacts as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_transactions_with_customer_as_of(spark, folder):
    versions = B.snapshot_runs(pd.read_parquet(f"{folder}/raw_customers.parquet"))
    by_id = defaultdict(list)
    for v in versions:
        by_id[v["customer_id"]].append(v)
    staged = B.stage(B.cleaned_transactions(pd.read_parquet(f"{folder}/raw_transactions.parquet")))
    want = Counter()
    for k, t in staged.items():
        match = None
        if t["customer_id"] is not None and t["transaction_date"] is not None:
            at = dt.datetime.combine(t["transaction_date"] + dt.timedelta(days=1), dt.time())
            for v in by_id.get(t["customer_id"], []):
                if v["valid_from"] <= at and (v["valid_to"] is None or at < v["valid_to"]):
                    match = v
        want[(k, t["customer_id"], t["transaction_date"], t["amount_clean"],
              match and match["region"], match and match["email"])] += 1
    got = Counter((r.transaction_id, r.customer_id, r.transaction_date, r.amount, r.region, r.email)
                  for r in history.transactions_with_customer_as_of(spark, folder).collect())
    assert got == want


def test_daily_summary_and_trends(spark, folder):
    builds, docs, logs = (pd.read_parquet(f"{folder}/{t}.parquet") for t in
                          ("build_artifacts", "scan_artifacts", "scan_logs"))
    b, s = P.build_rows(builds), P.scan_rows(docs, logs)
    want = Counter()
    for day, rows in pd.DataFrame(b, columns=range(8)).groupby(pd.DataFrame(b, columns=range(8))[7].dt.date):
        st = list(rows[4])
        want[("build", len(st), st.count("success"), st.count("error"),
              sum(x not in ("success", "error") for x in st), dt.datetime.combine(day, dt.time()))] += 1
    for day, rows in pd.DataFrame(s, columns=range(15)).groupby(pd.DataFrame(s, columns=range(15))[14].dt.date):
        st = list(rows[8])
        want[("scan", len(st), st.count("PASSED"), st.count("FAILED"), st.count("ERROR"),
              dt.datetime.combine(day, dt.time()))] += 1
    got = Counter(tuple(r) for r in audit.daily_validation_summary(spark, folder).collect())
    assert got == want


def test_model_runtime_trend(spark, folder):
    builds = P.distinct_paths(pd.read_parquet(f"{folder}/build_artifacts.parquet"))
    groups = defaultdict(list)
    seen_runs = set()
    for r in builds.sort_values("path").itertuples(index=False):
        doc = P.load(r.body)
        if doc is None or r.run_id in seen_runs:
            continue
        seen_runs.add(r.run_id)
        for item in doc.get("results") or []:
            it = item if isinstance(item, dict) else {}
            uid = P.text_or(it, "unique_id", None)
            if uid is None:
                continue
            t = it.get("execution_time")
            groups[(uid, r.written_at.date())].append(
                float(t) if isinstance(t, (int, float)) and not isinstance(t, bool) else None)
    want = {}
    for k, ts in groups.items():
        timed = [t for t in ts if t is not None]
        want[k] = (len(ts), len(timed), round(sum(timed) / len(timed), 9) if timed else None,
                   max(timed) if timed else None)
    got = {(r.model_name, r.day): (r.results, r.timed, round(r.avg_seconds, 9) if r.avg_seconds is not None
                                   else None, r.max_seconds)
           for r in audit.model_runtime_trend(spark, folder).collect()}
    assert got == want


def test_scan_duration_stats(spark, folder):
    docs = P.distinct_paths(pd.read_parquet(f"{folder}/scan_artifacts.parquet")).sort_values("path")
    per_day = defaultdict(list)
    seen = set()
    for r in docs.itertuples(index=False):
        doc = P.load(r.body)
        if doc is None or r.scan_id in seen:
            continue
        seen.add(r.scan_id)
        a, b = doc.get("scanStartTimestamp"), doc.get("scanEndTimestamp")
        if not (isinstance(a, str) and isinstance(b, str)):
            continue
        try:
            ta, tb = dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)
        except ValueError:
            continue
        if ta.tzinfo is None or tb.tzinfo is None:
            continue
        checks = doc.get("checks")
        per_day[ta.astimezone(dt.timezone.utc).date()].append(
            ((tb - ta).total_seconds(), len(checks) if isinstance(checks, list) else 0))
    want = {d: (len(v), sum(c for _, c in v), round(sum(x for x, _ in v) / len(v), 6), max(x for x, _ in v))
            for d, v in per_day.items()}
    got = {r.day: (r.scans, r.checks, round(r.avg_seconds, 6), r.max_seconds)
           for r in audit.scan_duration_stats(spark, folder).collect()}
    assert got == want


def desc_then_asc(rows, ts, *asc):
    def key(r):
        return (-(r[ts] - dt.datetime(1970, 1, 1)).total_seconds() if r[ts] else float("inf"),
                *[r[c] for c in asc])
    return sorted(rows, key=key)


def test_ordered_reports(spark, folder):
    rows = audit.failed_checks(spark, folder).collect()
    assert rows == desc_then_asc(rows, "scan_timestamp", "scan_id", "item_index")
    assert all(r.check_name is not None for r in rows)
    rows = audit.failed_build_steps(spark, folder).collect()
    assert rows == desc_then_asc(rows, "run_timestamp", "run_id", "item_index")
    assert all(r.status.lower() in ("error", "fail") for r in rows)
    history_rows = audit.summary_history(spark, folder).collect()
    assert history_rows == desc_then_asc(history_rows, "validation_timestamp", "validation_type")
    latest = audit.latest_summaries(spark, folder).collect()
    assert [tuple(r) for r in latest] == [
        (r.validation_type, r.total_checks, r.passed_checks, r.failed_checks, r.validation_timestamp)
        for r in history_rows[:2]]
