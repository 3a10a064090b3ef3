"""Literal Python readings of build and scan documents and console logs, for
comparing with the Spark flattening on small tables."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

LABELS = {"pass": "PASSED", "fail": "FAILED", "error": "ERROR", "warning": "WARNING"}
SKIP = ("Scan summary:", "checks PASSED:", "checks FAILED:", "Oops!")


def load(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def distinct_paths(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates("path")


def jtext(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def text_or(d, key, default):
    v = d.get(key) if isinstance(d, dict) else None
    return default if v is None else jtext(v)


def build_rows(files: pd.DataFrame) -> list[tuple]:
    out = []
    for r in distinct_paths(files).itertuples(index=False):
        doc = load(r.body)
        if doc is None:
            continue
        meta = doc.get("metadata")
        version = text_or(meta, "tool_version", None)
        for i, item in enumerate(doc.get("results") or []):
            it = item if isinstance(item, dict) else {}
            t = it.get("execution_time")
            resp = it.get("adapter_response") if isinstance(it.get("adapter_response"), dict) else {}
            rows = resp.get("rows_affected")
            out.append((r.run_id, i, version, text_or(it, "unique_id", "unknown"), text_or(it, "status", "unknown"),
                        float(t) if isinstance(t, (int, float)) and not isinstance(t, bool) else 0.0,
                        int(rows) if isinstance(rows, (int, float)) and not isinstance(rows, bool) else 0,
                        r.written_at.to_pydatetime()))
    return out


def strip(s):
    return s.strip()


def log_rows(files: pd.DataFrame) -> list[tuple]:
    out = []
    for r in distinct_paths(files).itertuples(index=False):
        table = None
        for n, line in enumerate(r.body.split("\n")):
            if line.startswith("[") and "]" in line:
                line = line[line.index("]") + 1:].strip()
            if line == "" or any(m in line for m in SKIP):
                continue
            if " in warehouse" in line:
                name = line.split(" in warehouse")[0].strip().lstrip("- ").strip()
                if name:
                    table = name
                continue
            if table is None or not any(f"[{s}]" in line for s in ("PASSED", "FAILED", "ERROR")):
                continue
            name = line[:line.index("[")].strip().lstrip("- ").strip()
            rest = line[line.index("[") + 1:]
            status = rest[:rest.index("]")] if "]" in rest else ""
            if name and status in ("PASSED", "FAILED", "ERROR"):
                out.append((r.scan_id, n, table, name, status, r.written_at.to_pydatetime()))
    return out


def utc(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def scan_rows(docs: pd.DataFrame, logs: pd.DataFrame) -> list[tuple]:
    out, readable = [], set()
    docs = distinct_paths(docs).sort_values("path")
    for r in docs.itertuples(index=False):
        doc = load(r.body)
        if doc is None or r.scan_id in readable:
            continue
        readable.add(r.scan_id)
        start, end = utc(doc.get("scanStartTimestamp")), utc(doc.get("scanEndTimestamp"))
        for i, item in enumerate(doc.get("checks") or []):
            it = item if isinstance(item, dict) else {}
            outcome = it.get("outcome")
            status = "UNKNOWN" if outcome is None else LABELS.get(jtext(outcome).lower(), jtext(outcome).upper())
            diag = it.get("diagnostics")
            value = diag["value"] if isinstance(diag, dict) and "value" in diag else ""
            loc = it.get("location") if isinstance(it.get("location"), dict) else {}
            out.append((r.scan_id, i, "json", start, end, text_or(it, "table", "unknown"), text_or(it, "name", "unknown"),
                        text_or(it, "type", "generic"), status, jtext(value) if value != "" else "",
                        "{}" if diag is None else json.dumps(diag, sort_keys=True),
                        text_or(loc, "filePath", ""), int(loc.get("line") or 0), int(loc.get("col") or 0),
                        r.written_at.to_pydatetime()))
    first_logs = distinct_paths(logs).sort_values("path").drop_duplicates("scan_id")
    for row in log_rows(first_logs[~first_logs.scan_id.isin(readable)]):
        scan, n, table, name, status, ts = row
        out.append((scan, n, "log", None, None, table, name, None, status, "", None, None, None, None, ts))
    return out


def metric_rows(docs: pd.DataFrame) -> list[tuple]:
    out, seen = [], set()
    for r in distinct_paths(docs).sort_values("path").itertuples(index=False):
        doc = load(r.body)
        if doc is None or r.scan_id in seen:
            continue
        seen.add(r.scan_id)
        for i, item in enumerate(doc.get("metrics") or []):
            it = item if isinstance(item, dict) else {}
            parts = text_or(it, "identity", "").split("-")
            out.append((r.scan_id, i, text_or(it, "metricName", ""), text_or(it, "value", ""),
                        parts[2] if len(parts) > 2 else "unknown", parts[3] if len(parts) > 3 else None,
                        r.written_at.to_pydatetime()))
    return out


def malformed(files: pd.DataFrame, kind: str, owner: str) -> list[tuple]:
    out = []
    for r in distinct_paths(files).itertuples(index=False):
        body = r.body
        if body is None:
            reason = "missing"
        elif body.strip() == "":
            reason = "empty"
        else:
            try:
                doc = json.loads(body)
                reason = None if isinstance(doc, dict) else "not_object"
            except ValueError:
                reason = "invalid_json"
        if reason:
            out.append((kind, r.path, getattr(r, owner), reason, r.written_at.to_pydatetime()))
    return out
