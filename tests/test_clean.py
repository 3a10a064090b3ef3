"""Cleaning rules on hand-picked edge cases."""

import pytest
from pyspark.sql import functions as F

from sparkmart.functions import artifacts as A
from sparkmart.functions import clean as C

CASES = {
    "parse_id": [(" 42 ", "42"), ("007", "7"), ("TXN001", None), ("-1", None), ("+5", None), ("1.0", None),
                 ("", None), ("12\n", None), ("\t5", None), ("99999999999999999999", None), (None, None),
                 ("9223372036854775807", "9223372036854775807"), ("9223372036854775808", None)],
    "trim_text": [("  Ann Lee ", "Ann Lee"), ("  ", ""), ("\tAnn ", "\tAnn"), (None, None)],
    "first_name": [(" Ann Lee ", "Ann"), ("Ann", "Ann"), ("  ", ""), (None, None)],
    "last_name": [("Ann Marie Lee", "Marie Lee"), ("Ann  Lee", " Lee"), ("Ann ", None), ("", None), (None, None)],
    "normalize_email": [(" Ann@Example.COM ", "ann@example.com"), ("nope", "nope"), (" ", None), (None, None)],
    "blank_to_null": [(" North ", "North"), ("", None), (None, None)],
    "parse_date_prefix": [("2023-01-15", "2023-01-15"), (" 2023-01-15 10:30:00", "2023-01-15"),
                          ("2023-01-15T23:00:00Z", "2023-01-15"), ("2023-01-15abc", None), ("15/01/2023", None),
                          ("2023-1-5", None), ("2023-02-30", None), (None, None)],
    "parse_date_strict": [(" 2024-02-29 ", "2024-02-29"), ("2023-01-15 10:30:00", None), ("2023", None),
                          ("2023-02-30", None), ("2023-01-15\n", None), (None, None)],
    "parse_amount": [(" 12.5 ", "12.50"), ("-3", "-3.00"), ("1.005", "1.01"), ("-1.005", "-1.01"), ("+5", None),
                     (".5", None), ("5.", None), ("1e3", None), ("1,000", None), ("USD 5.00", None),
                     ("99999999999999999999", None), (None, None)],
    "invalid_amount_raw": [("12.5", None), (" $5 ", " $5 "), ("", ""), ("99999999999999999999", "99999999999999999999"),
                           (None, None)],
    "normalize_status": [(" paid ", "PAID"), (" ", None), (None, None)],
    "success_flag": [("success", "true"), (" Completed", "true"), ("PAID", "true"), ("REFUND", "false"),
                     ("", "false"), (None, "false")],
    "surrogate_key": [("1001", "b8c37e33defde51cf91e1e03e51657da"), (None, None)],
}


@pytest.mark.parametrize("rule", sorted(CASES))
def test_cleaning_rule(spark, rule):
    fn = getattr(C, rule)
    cases = CASES[rule]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r.i: r.out for r in df.select("i", fn(F.col("v")).cast("string").alias("out")).collect()}
    for i, (value, expected) in enumerate(cases):
        assert got[i] == expected, (rule, value, got[i], expected)


def test_a_nonnull_amount_is_parsed_or_kept_as_invalid(spark):
    values = [" 1.5", "x", "", "  ", "1e3", "-0", "12.345", "99999999999999999.99", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", C.parse_amount("v").alias("p"), C.invalid_amount_raw("v").alias("q")).collect()
    for r in rows:
        if r.v is None:
            assert r.p is None and r.q is None
        else:
            assert (r.p is None) != (r.q is None), r


def test_outcome_labels(spark):
    cases = [("pass", "PASSED"), ("FAIL", "FAILED"), ("error", "ERROR"), ("warning", "WARNING"),
             ("warn", "WARN"), (None, "UNKNOWN")]
    df = spark.createDataFrame(cases, "v string, want string")
    for r in df.select(A.map_outcome(F.col("v")).alias("got"), "want").collect():
        assert r.got == r.want


def test_identity_parts(spark):
    df = spark.createDataFrame([("metric-warehouse-dim_customers-email-missing_count",),
                                ("metric-warehouse-dim_customers-row_count",), ("",)], "v string")
    rows = df.select(A.split_identity_part(F.col("v"), 2).alias("t"),
                     A.split_identity_part(F.col("v"), 3).alias("c")).collect()
    assert [(r.t, r.c) for r in rows] == [("dim_customers", "email"), ("dim_customers", "row_count"), (None, None)]
