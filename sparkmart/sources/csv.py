"""Land daily CSV extracts as all-text raw rows.

Extracts are read with a declared schema (source columns as text, landing
time as timestamp, batch id as bigint) and never inferred. Text is kept byte
for byte; an empty field and a missing value both land as NULL. Records with
the wrong number of fields are quarantined with their file name, and the
rest are appended to typed raw tables, which are created when absent.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.sources.tables import RAW_SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}

LANDED_COLUMNS = ("table_name", "transaction_id", "customer_id", "name", "email", "region", "signup_date",
                  "amount", "transaction_date", "status", "landed_at", "load_id")


def files_by_line_breaks(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The CSV files under ``path`` that may have line breaks within quotes, and the rest.

    Many tasks can share a file of the second kind, however large it is. One of the
    first kind has to be read from its start by one task. It is told by a line with an
    odd number of quotes."""
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = {r[0] for r in lines.where(quotes % 2 == 1).select(F.input_file_name()).distinct().collect()}
    files = sorted(lines.inputFiles())
    return [unquote(f) for f in files if f in broken], [unquote(f) for f in files if f not in broken]


def source_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files under ``path`` read with ``schema`` plus ``_corrupt_record``
    and ``file_name``; blank text becomes NULL."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    broken, whole = files_by_line_breaks(spark, path)
    reads = [spark.read.schema(with_corrupt).options(**CSV_OPTIONS).option("multiLine", spans).csv(files)
             for spans, files in ((True, broken), (False, whole)) if files]
    df = reduce(DataFrame.unionByName, reads) if reads else spark.createDataFrame([], with_corrupt)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in schema.names],
                     "_corrupt_record", F.input_file_name().alias("file_name"))


def typed_load(df: DataFrame, target: str, schema: T.StructType) -> None:
    """Append rows cast to ``schema`` to the table at ``target``, creating it if absent."""
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode(
        "append").parquet(target)


def land_raw_extracts(spark: SparkSession, extract_root: str, target_root: str) -> DataFrame:
    """Read ``extract_root/<table>/`` CSV folders for both raw tables, append
    good records to ``target_root/<table>`` and bad ones to
    ``target_root/<table>_quarantine``, and return the landed records of both
    tables stacked."""
    landed = []
    for name, schema in RAW_SCHEMAS.items():
        rows = source_csv(spark, f"{extract_root.rstrip('/')}/{name}", schema).cache()
        good = rows.where(F.col("_corrupt_record").isNull())
        bad = rows.where(F.col("_corrupt_record").isNotNull()).select("file_name", "_corrupt_record")
        typed_load(good, f"{target_root}/{name}", schema)
        bad.write.mode("append").parquet(f"{target_root}/{name}_quarantine")
        rows.unpersist()
        stored = spark.read.schema(schema).parquet(f"{target_root}/{name}")
        landed.append(stored.select(F.lit(name).alias("table_name"),
                                    *[(F.col(c) if c in schema.names else F.lit(None).cast(
                                        "timestamp_ntz" if c == "landed_at" else "bigint" if c == "load_id"
                                        else "string")).alias(c) for c in LANDED_COLUMNS[1:]]))
    return landed[0].unionByName(landed[1])
