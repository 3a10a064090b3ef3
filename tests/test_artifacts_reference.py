"""Artifact jobs compared with a literal Python reading of the same files."""

import json
import os
from collections import Counter

import pandas as pd
import pytest

from sparkmart.plans import audit
from tests import reference_artifacts as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def frames(folder, *names):
    return [pd.read_parquet(f"{folder}/{n}.parquet") for n in names]


def norm_json(v):
    try:
        return json.dumps(json.loads(v), sort_keys=True) if v is not None else None
    except ValueError:
        return v


def test_build_results(spark, folder):
    (docs,) = frames(folder, "build_artifacts")
    got = Counter(tuple(r) for r in audit.ingest_build_results(spark, folder).collect())
    assert got == Counter(P.build_rows(docs))


def test_scan_results(spark, folder):
    docs, logs = frames(folder, "scan_artifacts", "scan_logs")
    rows = audit.ingest_scan_results(spark, folder).collect()
    got = Counter(tuple(norm_json(v) if i == 10 else v for i, v in enumerate(r)) for r in rows)
    want = Counter(tuple(norm_json(v) if i == 10 else v for i, v in enumerate(r)) for r in P.scan_rows(docs, logs))
    assert got == want, (list((got - want).items())[:2], list((want - got).items())[:2])


def test_log_lines(spark, folder):
    (logs,) = frames(folder, "scan_logs")
    got = Counter(tuple(r) for r in audit.parse_scan_logs(spark, folder).collect())
    assert got == Counter(r[:5] for r in P.log_rows(logs))


def test_metrics(spark, folder):
    (docs,) = frames(folder, "scan_artifacts")
    got = Counter(tuple(r) for r in audit.scan_metric_rows(spark, folder).collect())
    want = Counter(P.metric_rows(docs))
    assert got == want, (list((got - want).items())[:2], list((want - got).items())[:2])


def test_malformed(spark, folder):
    b, s = frames(folder, "build_artifacts", "scan_artifacts")
    got = Counter(tuple(r) for r in audit.malformed_artifacts(spark, folder).collect())
    assert got == Counter(P.malformed(b, "build", "run_id") + P.malformed(s, "scan", "scan_id"))


def test_run_digest(spark, folder):
    steps, logs, docs, builds = frames(folder, "run_steps", "scan_logs", "scan_artifacts", "build_artifacts")
    build_rows = P.build_rows(builds)
    scan_rows = P.scan_rows(docs, logs)
    scan_run = {}
    for df in (docs, logs):
        for r in df.itertuples(index=False):
            scan_run.setdefault(r.scan_id, set()).add(r.run_id)
    logs_by_run = {}
    for r in P.distinct_paths(logs).sort_values("path").itertuples(index=False):
        logs_by_run.setdefault(r.run_id, r.body)
    want = {}
    for run_id, group in steps.groupby("run_id"):
        lines = [f"run {run_id}"]
        for r in group.sort_values("started_at").itertuples(index=False):
            code = None if pd.isna(r.exit_code) else int(r.exit_code)
            ok = code == 0 or (r.stage == "scan" and code == 2)
            lines.append(f"{r.stage}/{r.step}: {'PASSED' if ok else 'FAILED'}")
        if run_id in logs_by_run:
            lines += ["scan log:", logs_by_run[run_id][:500]]
        b = [row for row in build_rows if row[0] == run_id]
        if b:
            lines.append(f"build: {sum(x[4] == 'success' for x in b)}/{len(b)} passed, "
                         f"{sum(x[4] == 'error' for x in b)} failed")
        s = [row for row in scan_rows if run_id in scan_run.get(row[0], set())]
        if s:
            lines.append(f"scan: {sum(x[8] == 'PASSED' for x in s)}/{len(s)} passed, "
                         f"{sum(x[8] == 'FAILED' for x in s)} failed")
        want[run_id] = "\n".join(lines)
    got = {r.run_id: r.report for r in audit.run_digest(spark, folder).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:1], got[bad[0]][:300] if bad else None, want[bad[0]][:300] if bad else None)
