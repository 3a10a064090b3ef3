"""A five-customer, eight-transaction seed shop, typed as text like the
landing tables (made up for the tests)."""

import datetime as dt

CUSTOMERS = [
    ("1001", "John Doe", "john.doe@email.com", "North", "2023-01-15"),
    ("1002", "Jane Smith", "jane.smith@email.com", "South", "2023-02-20"),
    ("1003", "Bob Johnson", "bob.johnson@email.com", "East", "2023-03-10"),
    ("1004", "Alice Brown", "alice.brown@email.com", "West", "2023-04-05"),
    ("1005", "Charlie Wilson", "charlie.wilson@email.com", "North", "2023-05-12"),
]

TRANSACTIONS = [
    ("TXN001", "1001", "150.00", "2023-06-01", "SUCCESS"),
    ("TXN002", "1002", "75.50", "2023-06-02", "SUCCESS"),
    ("TXN003", "1001", "200.00", "2023-06-03", "FAILED"),
    ("TXN004", "1003", "300.25", "2023-06-04", "SUCCESS"),
    ("TXN005", "1002", "125.75", "2023-06-05", "PENDING"),
    ("TXN006", "1004", "80.00", "2023-06-06", "SUCCESS"),
    ("TXN007", "1005", "450.00", "2023-06-07", "REFUND"),
    ("TXN008", "1001", "90.00", "2023-06-08", "SUCCESS"),
]

LANDED = dt.datetime(2023, 6, 8, 9, 0, 0)


def raw_frames(spark, strip_prefix=False):
    from sparkmart.sources.tables import RAW_CUSTOMERS_SCHEMA, RAW_TRANSACTIONS_SCHEMA
    c = spark.createDataFrame([(*r, LANDED, 1) for r in CUSTOMERS], RAW_CUSTOMERS_SCHEMA)
    rows = [((r[0][3:] if strip_prefix else r[0]), *r[1:], LANDED, 1) for r in TRANSACTIONS]
    t = spark.createDataFrame(rows, RAW_TRANSACTIONS_SCHEMA)
    return c, t
