"""The warehouse refreshed day by day: all days at once, one by one, and stopped."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkmart.operators.versions import landing_runs
from sparkmart.plans import daily, warehouse
from sparkmart.plans.history import  snapshot_customer_history
from sparkmart.plans.loads import incremental_load_transactions_fact
from sparkmart.plans.models import FACT_COLUMNS


@pytest.fixture(scope="module")
def landings(spark, odd, tmp_path_factory):
    """Five landing days of the odd rows, the second without transactions."""
    root = str(tmp_path_factory.mktemp("landings"))
    raw = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("raw_customers", "raw_transactions")}
    days = [r.landing_date for r in landing_runs(*raw.values()).orderBy("run_no").limit(5).collect()]
    for name, rows in raw.items():
        day = F.to_date("landed_at")
        kept = rows.where(day.isin(days) & (F.lit(name == "raw_customers") | (day != F.lit(days[1]))))
        kept.write.parquet(f"{root}/{name}.parquet")
    return root, days


def rows_of(frame, *dropped):
    return Counter(map(tuple, frame.drop(*dropped).collect()))


@pytest.fixture(scope="module")
def at_once(spark, landings):
    from sparkmart.session import fresh_path
    folder = fresh_path(spark, "at-once")
    return folder, rows_of(daily.daily_warehouse_refreshes(spark, landings[0], folder))


def test_nothing_landed(spark, tmp_path):
    from sparkmart.sources.tables import RAW_SCHEMAS
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert daily.daily_warehouse_refreshes(spark, str(tmp_path)).collect() == []
