"""Stored incremental runs and the set-based replay of daily runs."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F
from sparkmart.plans.loads import incremental_load_transactions_fact
from sparkmart.plans.models import STAGE_TRANSACTION_ORDER, clean_transactions

SCHEMA = "id bigint, d date, amount int, txn_month string"


def rows(spark, data):
    return spark.createDataFrame(data, "id bigint, d date, amount int")


def compare(final_rows, expect):
    got = {r.transaction_id: r for r in final_rows}
    assert set(got) == set(expect)
    for k, v in expect.items():
        g = got[k]
        assert (g.amount_clean, g.transaction_date, g.status, g.as_of) == (
            v["amount_clean"], v["transaction_date"], v["status"], v["ingestion_ts"]), k


def test_job_output_columns(spark, small):
    df = incremental_load_transactions_fact(spark, small)
    assert df.columns == ["transaction_id", "customer_id", "amount", "transaction_date", "status", "is_success",
                          "ingestion_ts"]
    assert df.groupBy("transaction_id").count().where(F.col("count") > 1).count() == 0
    assert df.where(F.col("amount") == Decimal("0.001")).count() == 0
