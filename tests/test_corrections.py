"""Corrections on stored tables: closings, withdrawn days, repaired amounts, merged customers and late documents."""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from sparkmart.config import DEFAULT_AS_OF
from sparkmart.functions.clean import written_amount
from sparkmart.plans.audit import correct_scan_summaries, daily_validation_summary
from sparkmart.plans.closings import restate_monthly_revenue
from sparkmart.plans.customers import merge_duplicate_customers
from sparkmart.plans.warehouse import customer_dimension, staged_customers, transactions_fact


def rows_of(frame):
    return Counter(map(tuple, frame.collect()))


@pytest.fixture(scope="module")
def landed(spark, odd, tmp_path_factory):
    """The landing tables, the same without their fullest day, and that day."""
    rest = str(tmp_path_factory.mktemp("rest"))
    rows = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("raw_customers", "raw_transactions")}
    days = rows["raw_transactions"].groupBy(F.to_date("landed_at").alias("day")).count().where("day is not null")
    day = days.orderBy(F.desc("count"), "day").first().day
    for name, raw in rows.items():
        raw.where(~F.to_date("landed_at").eqNullSafe(F.lit(day))).write.parquet(f"{rest}/{name}.parquet")
    return odd, rest, day


def differences(before, after, table, columns):
    """The rows that the withdrawal has to report, compared in plain Python."""
    after = {row[0]: row for row in after}
    out = Counter()
    for row in before:
        new = after.get(row[0])
        changed = new and ",".join(c for c in columns if row[c] != new[c])
        if new is None or changed:
            out[table, row[0], "restored" if new else "removed", changed or None] += 1
    return out


def read_amount(text):
    """The amount that a text states, by plain string rules."""
    text = text.strip(" \t\r\n")
    if text[:3].upper() == "USD" and text[:3].isascii():
        text = text[3:].lstrip(" ")
    negative, text = text[:1] == "-", text[1:] if text[:1] in ("+", "-") else text
    mantissa, _, power = text.replace("E", "e").partition("e")
    whole, point, fraction = mantissa.partition(".")
    groups = whole.split(",")
    if len(groups) > 1 and not (1 <= len(groups[0]) <= 3 and all(len(g) == 3 for g in groups[1:])):
        return None
    whole, digits = "".join(groups), power[1:] if power[:1] in ("+", "-") else power
    if not all(c in "0123456789" for c in whole + fraction + digits) or not whole + fraction or ("e" in text.lower() and not digits):
        return None
    with localcontext() as context:
        context.prec = 200
        value = Decimal(f"{'-' * negative}{whole or 0}.{fraction or 0}e{power or 0}")
        if abs(value) >= 10 ** 17:
            return None
        value = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if abs(value) < 10 ** 16 else None


def test_written_amounts(spark):
    # Made-up spellings of amounts.
    texts = [".5", "5.", "1e3", "USD -1,234.5", "usd+7", "Usd   1,000,000", "", "+-5", "1,23", "1234,567", ",123", "1,234567", ".", "e5",
             "1e", "1e+2", "1E-2", "0.005", "-0.005", "0.0049", "\t 12.345 \r\n", "1 2", "USD", "$5", "1e16", "9999999999999999.994",
             "9999999999999999.995", "1.2.3", "5 USD", "USD\t5", "1,234e1", "٣", "12\n3", "1e-30", "00012", "1e0003"]
    got = {r.text: r.amount for r in spark.createDataFrame([(t,) for t in texts], "text string")
           .select("text", written_amount("text").alias("amount")).collect()}
    assert got == {t: read_amount(t) for t in texts}
    extreme = spark.createDataFrame([("1e999999999",), ("1e-999999999",), ("0e99999999999",), (None,)], "text string")
    assert [r[0] for r in extreme.select(written_amount("text")).collect()] == [None, 0, 0, None]


def test_merged_customers(spark, small):
    staged = [r for r in staged_customers(spark, small).collect() if r.customer_id is not None]
    person, of_email = {r.customer_id: r.customer_id for r in staged}, {}

    def top(key):
        while person[key] != key:
            key = person[key]
        return key

    for r in staged:
        if r.email is not None:
            a, b = top(r.customer_id), top(of_email.setdefault(r.email, r.customer_id))
            person[max(a, b)] = min(a, b)
    best, sizes, bought = {}, Counter(top(key) for key in person), {}
    for r in staged:
        at = dt.datetime.combine(r.signup_date, dt.time()) if r.signup_date else DEFAULT_AS_OF
        order = (at, *((v is not None, v or "") for v in (r.landed_at and r.landed_at.isoformat(), r.email, r.first_name, r.last_name,
                                                         r.region, r.full_name)))
        best[top(r.customer_id)] = max(best.get(top(r.customer_id), (order, r)), (order, r), key=lambda x: x[0])
    for r in transactions_fact(spark, small).collect():
        if r.customer_id in person:
            n, good, total = bought.get(top(r.customer_id), (0, 0, Decimal(0)))
            bought[top(r.customer_id)] = n + 1, good + r.is_success, total + (r.amount or 0 if r.is_success else 0)
    want = Counter((key, sizes[key], r.first_name, r.last_name, r.email, r.region, r.signup_date, *bought.get(key, (0, 0, 0)))
                   for key, (_, r) in best.items())
    assert max(sizes.values()) > 1
    assert rows_of(merge_duplicate_customers(spark, small)) == want


def test_late_scan_documents_correct_their_days(spark, odd, scratch):
    documents, logs = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("scan_artifacts", "scan_logs"))
    none = documents.where(F.lit(False))
    first = {r.day: r for r in correct_scan_summaries(spark, none, logs, scratch).collect()}
    assert first and all(r.old_total == 0 for r in first.values())
    changed = {r.day: r for r in correct_scan_summaries(spark, documents, logs, scratch).collect()}
    final = {r.validation_timestamp.date(): r.total_checks for r in daily_validation_summary(spark, odd).collect()
             if r.validation_type == "scan"}
    before = {day: r.new_total for day, r in first.items()}
    assert changed and all(r.old_total == before.get(day, 0) for day, r in changed.items())
    assert {day: n for day, n in (before | {day: r.new_total for day, r in changed.items()}).items() if n} == final
    assert correct_scan_summaries(spark, documents, logs, scratch).isEmpty()
