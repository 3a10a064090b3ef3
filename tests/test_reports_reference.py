"""Report jobs without a SQL statement, compared with brute-force versions."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkmart.plans import analytics, audit, customers, loads, quality, refresh
from tests import bruteforce as B


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_flapping_checks(spark, folder):
    rows = audit.check_results(spark, folder).where(F.col("check_status").isin("PASSED", "FAILED")).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.table_name, r.check_name)].append((r.scan_timestamp, r.scan_id, r.item_index, r.check_status))
    want = {}
    for k, obs in groups.items():
        obs.sort()
        if len(obs) < 2:
            continue
        flips = [obs[i][0] for i in range(1, len(obs)) if obs[i][3] != obs[i - 1][3]]
        want[k] = (len(obs), len(flips), obs[-1][3], flips[-1] if flips else None)
    got = {(r.table_name, r.check_name): (r.observations, r.flips, r.last_status, r.last_flip_at)
           for r in audit.flapping_checks(spark, folder).collect()}
    assert got == want


def test_identity_clusters(spark, folder):
    rows = B.cleaned_customers(pd.read_parquet(f"{folder}/raw_customers.parquet"))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r["customer_id"] is not None and r["email"] is not None:
            a, b = find(("id", r["customer_id"])), find(("email", r["email"]))
            if a != b:
                parent[a] = b
    members = defaultdict(set)
    emails = defaultdict(set)
    for r in rows:
        if r["customer_id"] is not None and r["email"] is not None:
            root = find(("id", r["customer_id"]))
            members[root].add(r["customer_id"])
            emails[root].add(r["email"])
    want = {i: (min(ids), len(ids), len(emails[root])) for root, ids in members.items() if len(ids) >= 2 for i in ids}
    got = {r.customer_id: (r.cluster_id, r.cluster_size, r.emails)
           for r in customers.customer_identity_clusters(spark, folder).collect()}
    assert got == want


def test_freshness_history(spark, folder):
    raw = pd.read_parquet(f"{folder}/raw_transactions.parquet")
    rows = B.cleaned_transactions(raw)
    want = {}
    for d in sorted({r["landed_at"].date() for r in rows}):
        as_of = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        staged = B.stage([r for r in rows if r["landed_at"] < as_of])
        dates = [v["transaction_date"] for v in staged.values() if v["transaction_date"] is not None]
        latest = max(dates) if dates else None
        secs = int((as_of - dt.datetime.combine(latest, dt.time())).total_seconds()) if latest else None
        want[d] = (latest, secs, "PASSED" if secs is not None and secs < 86400 else "FAILED")
    got = {r.landing_date: (r.latest_transaction_date, r.freshness_seconds, r.status)
           for r in loads.freshness_history(spark, folder).collect()}
    assert got == want


def test_sketch_estimates_within_bounds(spark, folder):
    exact = {r.transaction_date: r.n for r in analytics.transactions_fact(spark, folder)
             .where(F.col("transaction_date").isNotNull()).groupBy("transaction_date")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in analytics.approx_daily_active_customers(spark, folder).collect():
        e = exact[r.transaction_date]
        assert (r.active_customers == e) if e <= 100 else abs(r.active_customers - e) <= 0.05 * e
    amounts = defaultdict(list)
    for r in analytics.transactions_fact(spark, folder).where(F.col("amount").isNotNull()).collect():
        amounts[r.status].append(float(r.amount))
    for r in analytics.approx_amount_quantiles(spark, folder).collect():
        vals = sorted(amounts[r.status])
        n = len(vals)
        assert r.amounts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_refresh_verdicts_compose_the_tests_and_scan(spark, folder):
    got = Counter(tuple(r) for r in refresh.refresh_warehouse(spark, folder).collect())
    want = Counter()
    for r in quality.source_row_tests(spark, folder).collect():
        want[("source", r.table_name, f"{r.test_name}({r.column_name})", r.failures, r.status)] += 1
    for r in quality.mart_row_tests(spark, folder).collect():
        want[("mart", r.table_name, f"{r.test_name}({r.column_name})", r.failures, r.status)] += 1
    for r in quality.mart_quality_scan(spark, folder).collect():
        want[("scan", r.table_name, r.check_name, r.metric_value, r.status)] += 1
    assert got == want and sum(got.values()) == 18


def test_refresh_resumes_after_a_stop(spark, small, scratch):
    stopped = refresh.refresh_warehouse(spark, small, state=scratch, stop_after="load_fact")
    assert stopped.count() == 0
    resumed = refresh.refresh_warehouse(spark, small, state=scratch)
    assert resumed.count() == 18
    again = refresh.refresh_warehouse(spark, small, state=scratch)
    assert sorted(again.collect()) == sorted(resumed.collect())
    summaries = spark.read.parquet(f"{scratch}/audit/validation_summary")
    assert summaries.count() == 2


def test_long_chain_settles(spark):
    from sparkmart.operators.graph import connected_components
    # Made-up links: ids 0..199 chained through shared values, plus a
    # separate pair.
    edges = [(i, f"v{i}") for i in range(200)] + [(i + 1, f"v{i}") for i in range(199)] + [(500, "x"), (501, "x")]
    df = spark.createDataFrame(edges, "id bigint, v string")
    got = {r.id: r.component for r in connected_components(df, "id", "v").collect()}
    assert all(got[i] == 0 for i in range(200)) and got[500] == got[501] == 500
