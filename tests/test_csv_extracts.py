"""CSV extracts are read whole, and large files by many tasks."""

from sparkmart.sources.csv import source_csv
from sparkmart.sources.tables import RAW_CUSTOMERS_SCHEMA

HEADER = ",".join(RAW_CUSTOMERS_SCHEMA.names)


def record(n: int, name: str) -> str:
    return f'"{n}","{name}",,"EU","2024-01-01","2024-01-02 03:04:05.000006","1"'


def test_large_files_are_split_unless_fields_hold_line_breaks(spark, tmp_path):
    # Made-up customers; one file has a name with a line break and one record that is too short.
    (tmp_path / "a long.csv").write_text("\n".join([HEADER, *(record(n, "Ann ""Lee") for n in range(2000))]) + "\n")
    (tmp_path / "b.csv").write_text("\n".join([HEADER, record(2000, "Bo\nLi"), '"2001","x"', record(2002, 'C ""D""')]) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = source_csv(spark, str(tmp_path), RAW_CUSTOMERS_SCHEMA)
        assert rows.rdd.getNumPartitions() > 5
        got = {r.customer_id: r for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert set(got) == {str(n) for n in range(2003)}
    assert got["2000"].name == "Bo\nLi" and got["2002"].name == 'C "D"' and got["7"].email is None
    assert [n for n, r in got.items() if r["_corrupt_record"]] == ["2001"]
