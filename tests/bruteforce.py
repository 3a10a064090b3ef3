"""Literal, run-by-run reference versions of the replayed daily jobs, in
pandas, for comparing small inputs with the set-based Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

DIGITS = re.compile(r"[0-9]+")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
AMOUNT = re.compile(r"-?[0-9]+(\.[0-9]+)?")
SUCCESS = {"SUCCESS", "COMPLETED", "PAID"}


def trim(s):
    return None if s is None else s.strip(" ")


def clean_id(s):
    t = trim(s)
    if t is None or not DIGITS.fullmatch(t):
        return None
    v = int(t)
    return v if v <= 2**63 - 1 else None


def clean_date(s):
    t = trim(s)
    if t is None or not DATE.fullmatch(t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def clean_amount(s):
    t = trim(s)
    if t is None or not AMOUNT.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def clean_status(s):
    t = trim(s)
    return None if t is None or t == "" else t.upper()


def _key(v):
    """Sort key with NULL lowest."""
    return (0, 0) if v is None else (1, v)


def cleaned_transactions(raw: pd.DataFrame) -> list[dict]:
    out = []
    for r in raw.itertuples(index=False):
        amt = clean_amount(r.amount)
        status = clean_status(r.status)
        out.append({
            "transaction_id": clean_id(r.transaction_id), "customer_id": clean_id(r.customer_id),
            "amount_clean": amt,
            "amount_invalid_raw": r.amount if (r.amount is not None and amt is None) else None,
            "transaction_date": clean_date(r.transaction_date), "status": status,
            "is_success": status in SUCCESS, "landed_at": r.landed_at.to_pydatetime()})
    return out


def order_key(row):
    return tuple(_key(row[c]) for c in ("landed_at", "transaction_date", "amount_clean", "status",
                                         "customer_id", "amount_invalid_raw"))


def stage(rows: list[dict]) -> dict:
    best = {}
    for row in rows:
        k = row["transaction_id"]
        if k not in best or order_key(row) > order_key(best[k]):
            best[k] = row
    return best


def incremental_runs(raw: pd.DataFrame, days: int = 1) -> dict:
    """Target after one run per landing date, literally as defined."""
    rows = cleaned_transactions(raw)
    dates = sorted({r["landed_at"].date() for r in rows})
    target: dict = {}
    first = True
    for d in dates:
        as_of = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        staged = stage([r for r in rows if r["landed_at"] < as_of])
        if first:
            batch = staged
            first = False
        else:
            ds = [v["transaction_date"] for v in target.values() if v["transaction_date"] is not None]
            wm = (max(ds) - dt.timedelta(days=days)) if ds else dt.date(1970, 1, 1)
            batch = {k: v for k, v in staged.items()
                     if v["transaction_date"] is not None and v["transaction_date"] >= wm}
        for k, v in batch.items():
            target[k] = dict(v, ingestion_ts=as_of)
    return target


PREFIX = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?", re.S)


def clean_date_prefix(s):
    t = trim(s)
    if t is None or not PREFIX.fullmatch(t):
        return None
    try:
        return dt.date.fromisoformat(t[:10])
    except ValueError:
        return None


def cleaned_customers(raw: pd.DataFrame) -> list[dict]:
    out = []
    for r in raw.itertuples(index=False):
        name = trim(r.name)
        first = None if name is None else name.split(" ")[0]
        last = None if name is None or " " not in name else name[name.index(" ") + 1:]
        email = trim(r.email)
        email = None if email in (None, "") else email.lower()
        region = trim(r.region)
        region = None if region in (None, "") else region
        signup = clean_date_prefix(r.signup_date)
        out.append({"customer_id": clean_id(r.customer_id), "full_name": name, "first_name": first,
                    "last_name": last, "email": email, "region": region, "signup_date": signup,
                    "landed_at": r.landed_at.to_pydatetime()})
    return out


def dimension(rows: list[dict], as_of: dt.datetime) -> dict:
    best = {}
    for row in rows:
        k = row["customer_id"]
        if k is None:
            continue
        eff = as_of if row["signup_date"] is None else dt.datetime.combine(row["signup_date"], dt.time())
        key = (eff, row["landed_at"]) + tuple(_key(row[c]) for c in ("email", "first_name", "last_name",
                                                                      "region", "full_name"))
        if k not in best or key > best[k][0]:
            best[k] = (key, row)
    return {k: v[1] for k, v in best.items()}


def snapshot_runs(raw: pd.DataFrame) -> list[dict]:
    """History after one snapshot run per landing date, literally as defined."""
    rows = cleaned_customers(raw)
    dates = sorted({r["landed_at"].date() for r in rows})
    tracked = ("first_name", "last_name", "email", "region")
    history: list[dict] = []
    open_by_id: dict = {}
    for d in dates:
        as_of = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        src = dimension([r for r in rows if r["landed_at"] < as_of], as_of)
        for k, row in src.items():
            cur = open_by_id.get(k)
            if cur is not None and all(cur[c] == row[c] for c in tracked):
                continue
            if cur is not None:
                cur["valid_to"] = as_of
            new = {c: row[c] for c in ("customer_id", "full_name", "first_name", "last_name", "email",
                                       "region", "signup_date")}
            new.update(valid_from=as_of, valid_to=None)
            history.append(new)
            open_by_id[k] = new
    return history
