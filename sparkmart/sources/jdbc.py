"""Relational database tables through Spark's JDBC source.

Reads split a numeric or date key range into ``num_partitions`` ranges so that
executors read in parallel; writes append in batches. The database's JDBC
driver must be on the class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, url: str, table: str, column: str | None = None, lower=None, upper=None,
         num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """A table (or ``(SELECT ...) AS q``) read in ``num_partitions`` key
    ranges of ``column`` between ``lower`` and ``upper``; in one piece when no
    column is given."""
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def write(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10000,
          properties: dict | None = None) -> None:
    """Append (or ``mode``) the rows of ``df`` to ``table``, creating it if absent."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
