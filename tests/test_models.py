"""Warehouse models on the seed shop and on dedupe edge cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkmart.operators.checks import DIM_CHECKS, FACT_CHECKS, quality_scan
from sparkmart.plans import models as M
from sparkmart.plans.quality import mart_row_tests_over
from sparkmart.sources.tables import RAW_CUSTOMERS_SCHEMA, RAW_TRANSACTIONS_SCHEMA
from tests.seed import raw_frames

AS_OF = dt.datetime(2024, 1, 1)


def marts(spark, as_of, strip_prefix):
    c, t = raw_frames(spark, strip_prefix)
    dim = M.dim_customers(M.stage_customers(c, as_of), as_of)
    fact = M.fact_transactions(M.stage_transactions(t, as_of))
    return dim, fact


def passed(spark, as_of, strip_prefix):
    dim, fact = marts(spark, as_of, strip_prefix)
    scan = quality_scan({"dim_customers": dim, "fact_transactions": fact},
                        {"dim_customers": DIM_CHECKS, "fact_transactions": FACT_CHECKS}, as_of)
    tests = mart_row_tests_over({"dim_customers": dim, "fact_transactions": fact}, as_of)
    return ({r.check_name for r in scan.collect() if r.status == "FAILED"},
            sum(r.status == "PASSED" for r in tests.collect()))


def test_seed_dimension(spark):
    dim, _ = marts(spark, AS_OF, False)
    rows = {r.customer_id: r for r in dim.collect()}
    assert len(rows) == 5
    assert rows[1001].customer_sk == "b8c37e33defde51cf91e1e03e51657da"
    assert (rows[1001].first_name, rows[1001].last_name, rows[1001].email) == ("John", "Doe", "john.doe@email.com")


def test_seed_as_shipped_collapses_prefixed_ids(spark):
    _, fact = marts(spark, AS_OF, False)
    rows = fact.collect()
    assert len(rows) == 1 and rows[0].transaction_id is None
    # Every row ties on the load time; the latest date breaks the tie.
    assert rows[0].transaction_date == dt.date(2023, 6, 8) and rows[0].amount == Decimal("90.00")
    failed, tests_passed = passed(spark, AS_OF, False)
    assert failed == {"missing_count(transaction_id) = 0", "freshness(transaction_date) < 1d"}
    assert tests_passed == 2


def test_seed_without_prefix(spark):
    _, fact = marts(spark, AS_OF, True)
    agg = fact.agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"),
                   F.count_if("is_success").alias("ok"),
                   F.sum(F.when(F.col("is_success"), F.col("amount"))).alias("ok_total")).first()
    assert (agg.n, agg.total, agg.ok, agg.ok_total) == (8, Decimal("1471.50"), 5, Decimal("695.75"))
    assert passed(spark, AS_OF, True)[0] == {"freshness(transaction_date) < 1d"}
    assert passed(spark, dt.datetime(2023, 6, 8, 12), True)[0] == set()
    assert passed(spark, dt.datetime(2023, 6, 9), True)[0] == {"freshness(transaction_date) < 1d"}


def customers(spark, rows):
    landed = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, "A B", e, "North", d, landed + dt.timedelta(hours=h), 1)
                                  for i, e, d, h in rows], RAW_CUSTOMERS_SCHEMA)


def winner(spark, rows, as_of=dt.datetime(2024, 1, 1, 12)):
    return M.dim_customers(M.stage_customers(customers(spark, rows), as_of), as_of).collect()


def test_latest_signup_wins(spark):
    assert winner(spark, [("1", "a@x", "2023-01-01", 0), ("1", "b@x", "2023-06-01", 0)])[0].email == "b@x"


def test_missing_signup_counts_as_as_of(spark):
    assert winner(spark, [("1", "a@x", "2023-06-01", 0), ("1", "b@x", None, 0)])[0].email == "b@x"
    assert winner(spark, [("1", "a@x", "2030-01-01", 0), ("1", "b@x", None, 0)])[0].email == "a@x"


def test_ties_go_to_latest_landing_then_greatest_email(spark):
    assert winner(spark, [("1", "b@x", "2023-06-01", 0), ("1", "a@x", "2023-06-01", 1)])[0].email == "a@x"
    assert winner(spark, [("1", "b@x", "2023-06-01", 0), ("1", "a@x", "2023-06-01", 0)])[0].email == "b@x"


def test_cleaned_ids_merge_and_unparseable_ids_collapse(spark):
    landed = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame([(i, "1", "1.00", "2023-06-01", "SUCCESS", landed, 1) for i in ("7", "007", "A", "B")],
                                RAW_TRANSACTIONS_SCHEMA)
    staged = M.stage_transactions(raw, AS_OF).collect()
    assert sorted((r.transaction_id is None, r.transaction_id) for r in staged) == [(False, 7), (True, None)]
    assert all(r.rn == 1 for r in staged)


def test_dedupe_ignores_partitioning_and_row_order(spark):
    landed = dt.datetime(2024, 1, 1)
    rows = [(str(i % 5), str(i), f"{i}.00", f"2023-06-{1 + i % 9:02d}", "SUCCESS", landed + dt.timedelta(minutes=i % 3), 1)
            for i in range(60)]
    raw = spark.createDataFrame(rows, RAW_TRANSACTIONS_SCHEMA)
    a = sorted(M.stage_transactions(raw, AS_OF).collect())
    b = sorted(M.stage_transactions(raw.repartition(7).orderBy(F.rand(3)), AS_OF).collect())
    assert a == b
