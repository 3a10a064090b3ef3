"""The stored daily jobs, stopped and resumed, leave the same tables as the
set-based replays. All landings below are made up for the tests."""

import datetime as dt
from collections import Counter

from sparkmart.operators.history import replay_dimension_history
from sparkmart.operators.versions import landing_runs
from sparkmart.plans import models as M
from sparkmart.plans.history import HISTORY_COLUMNS, HISTORY_PAYLOAD, run_daily_snapshots
from sparkmart.sources.tables import RAW_CUSTOMERS_SCHEMA

DAY = dt.datetime(2024, 3, 1, 9)


def at(d, h=0):
    return DAY + dt.timedelta(days=d, hours=h)


TXNS = [
    ("1", "7", "10.00", "2024-03-01", "SUCCESS", at(0), 1), ("2", "7", "5.00", "2024-02-20", "PENDING", at(0), 1),
    (None, "8", "1.00", "2024-03-01", "FAILED", at(0), 1), ("3", "8", "x", "2024-03-02", "PAID", at(1), 2),
    ("2", "7", "6.00", "2024-02-20", "SUCCESS", at(1), 2), ("4", "9", "2.50", "2024-03-05", "SUCCESS", at(2), 3),
    (" 01", "7", "11.00", "2024-03-01", "REFUND", at(3), 4), ("5", "9", "3.00", None, "SUCCESS", at(3), 4),
    ("4", "9", "2.50", "2024-03-04", "SUCCESS", at(4), 5), ("6", None, "1.00", "2024-03-04", "success", at(4, 2), 5),
]

CUSTS = [
    ("1", "Ann Lee", "a@x", "North", "2023-01-01", at(0), 1), ("2", "Bo Ray", "b@x", "South", None, at(0), 1),
    ("2", "Bo Ray", "b@x", "West", "2024-03-03", at(1), 2), ("3", "Cy", None, "East", "2024-03-02", at(1), 2),
    ("1", "Ann Lee", "a2@x", "North", "2023-01-01", at(2), 3), ("4", "Di Fu", "d@x", "", "2020-05-05", at(3), 4),
    ("3", "Cy", "c@x", "East", None, at(4), 5),
]


def test_daily_snapshots_resume_and_match_the_replay(spark, scratch):
    raw = spark.createDataFrame(CUSTS, RAW_CUSTOMERS_SCHEMA)
    run_daily_snapshots(spark, raw, scratch, stop_after=3)
    stored = run_daily_snapshots(spark, raw, scratch)
    runs = [tuple(r) for r in landing_runs(raw).orderBy("run_no").collect()]
    stg = M.stage_customers(raw, dt.datetime(2025, 1, 1)).where("customer_id is not null").drop("ingestion_ts")
    replayed = replay_dimension_history(spark, stg, runs, "customer_id", M.TRACKED_COLUMNS, HISTORY_PAYLOAD)
    cols = list(HISTORY_COLUMNS)
    assert Counter(tuple(r[c] for c in cols) for r in stored.collect()) == Counter(
        tuple(r[c] for c in cols) for r in replayed.collect())
