"""Row tests and metric checks on small hand-made tables."""

import datetime as dt

from pyspark.sql import functions as F

from sparkmart.operators import row_tests as RT
from sparkmart.operators.checks import FACT_CHECKS, Check, metric_values, quality_scan

AS_OF = dt.datetime(2024, 1, 1, 12)


def test_unique_missing_and_duplicate_counts(spark):
    df = spark.createDataFrame([("1",), ("1",), ("1",), ("2",), (None,), (None,)], "k string")
    fails = RT.unique_failures(df, "k").collect()
    assert [(r.k, r["count"]) for r in fails] == [("1", 3)]
    m = metric_values(df, [Check("m", "missing_count", "k"), Check("d", "duplicate_count", "k")], AS_OF).first()
    assert (m.m0, m.m1) == (2, 1)


def test_invalid_count_ignores_nulls(spark):
    df = spark.createDataFrame([("SUCCESS",), ("PAID",), (None,)], "status string")
    assert metric_values(df, [Check("i", "invalid_count", "status")], AS_OF).first().m0 == 1


def test_empty_fact_fails_row_count_and_freshness(spark):
    empty = spark.createDataFrame([], "transaction_id bigint, transaction_date date, status string")
    rows = {r.check_name: r.status for r in quality_scan({"f": empty}, {"f": FACT_CHECKS}, AS_OF).collect()}
    assert {k for k, v in rows.items() if v == "FAILED"} == {"row_count > 0", "freshness(transaction_date) < 1d"}


def test_future_dates_fail_but_today_and_null_pass(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),), (None,)], "d date")
    assert RT.future_date_failures(df, "d", AS_OF).count() == 1


def test_custom_row_test_treats_null_as_passing(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "v int")
    assert RT.custom_row_test(df, "v", lambda c: c > 2).count() == 1


def test_freshness_counts_from_midnight(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31),)], "transaction_date date")
    m = metric_values(df, [Check("f", "freshness", "transaction_date", "<", 86400)], AS_OF).first()
    assert m.m0 == 36 * 3600
    ahead = spark.createDataFrame([(dt.date(2024, 1, 3),)], "transaction_date date")
    assert metric_values(ahead, [Check("f", "freshness", "transaction_date")], AS_OF).first().m0 < 0


def test_row_test_suite_counts(spark):
    df = spark.createDataFrame([("1", None), ("1", "x"), (" 1", "y")], "id string, email string")
    out = RT.row_test_suite({"t": df}, [RT.RowTest("t", "id", "unique"), RT.RowTest("t", "email", "not_null")])
    got = {(r.column_name, r.test_name): (r.failures, r.status) for r in out.collect()}
    assert got == {("id", "unique"): (1, "FAILED"), ("email", "not_null"): (1, "FAILED")}
    assert out.where(F.col("status") == "PASSED").count() == 0


def test_not_null_failures_keep_blanks(spark):
    df = spark.createDataFrame([("",), (" ",), (None,)], "v string")
    assert RT.not_null_failures(df, "v").count() == 1
