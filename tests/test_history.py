"""Type-2 history: stored snapshot runs and the set-based replay."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from sparkmart.operators.history import snapshot_run
from sparkmart.plans.history import customer_history
from sparkmart.plans.models import TRACKED_COLUMNS
from tests import bruteforce as B

COLS = "customer_id bigint, first_name string, last_name string, email string, region string, signup_date date"


def test_snapshot_runs_close_and_open_versions(spark, scratch):
    target = scratch + "/history"
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    first = [(i, "F", "L", f"u{i}@x", "North", dt.date(2023, 1, i)) for i in range(1, 6)]
    snapshot_run(spark, spark.createDataFrame(first, COLS), target, ["customer_id"], TRACKED_COLUMNS, t1)
    second = [(1, "F", "L", "u1@x", "North", dt.date(2023, 1, 1)), (2, "F", "L", "u2@x", "South", dt.date(2023, 1, 2)),
              (3, "F", "L", None, "North", dt.date(2023, 1, 3)), (4, "F", "L", "u4@x", "North", dt.date(2023, 9, 9)),
              (6, "F", "L", "u6@x", "West", dt.date(2023, 1, 6))]
    src = spark.createDataFrame(second, COLS)
    snapshot_run(spark, src, target, ["customer_id"], TRACKED_COLUMNS, t2)
    hist = spark.read.parquet(target)
    assert hist.count() == 8 and hist.where(F.col("valid_to").isNull()).count() == 6
    closed = {r.customer_id for r in hist.where(F.col("valid_to") == F.lit(t2)).collect()}
    assert closed == {2, 3}
    four = hist.where("customer_id = 4").collect()
    assert len(four) == 1 and four[0].signup_date == dt.date(2023, 1, 4)
    assert snapshot_run(spark, src, target, ["customer_id"], TRACKED_COLUMNS, t2)["skipped"]
    assert spark.read.parquet(target).count() == 8


def test_replay_equals_run_by_run_on_odd_rows(spark, odd):
    got = customer_history(spark, odd).collect()
    expect = B.snapshot_runs(pd.read_parquet(f"{odd}/raw_customers.parquet"))
    cols = ("customer_id", "full_name", "first_name", "last_name", "email", "region", "signup_date", "valid_from",
            "valid_to")
    assert sorted(tuple(str(getattr(r, c)) for c in cols) for r in got) == sorted(
        tuple(str(v[c]) for c in cols) for v in expect)


def test_history_laws(spark, small):
    h = customer_history(spark, small)
    assert h.where(F.col("valid_to").isNull()).groupBy("customer_id").count().where("count > 1").count() == 0
    a, b = h.alias("a"), h.alias("b")
    overlap = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.valid_from") < F.col("b.valid_from"))
                     & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlap.count() == 0
