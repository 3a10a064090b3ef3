"""Key versions across daily landing runs.

A daily run sees every row landed before its ``as_of`` (the day after the
landing date) and keeps, per key, the most recently landed row. Because a
later landing date always means a later landing time, the winner for a key
only changes on the days new rows for it land. So the staged state of every
run is described by *versions*: the winning row per key and landing day, valid
from that day's run until the next day the key lands again.

Versions are built with one map-side combined aggregate per (key, day) and one
window per key whose partitions hold at most one row per landing day, so a key
with a very large share of the rows never gathers its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.dedupe import ordered_row


def landing_runs(*landings: DataFrame, ts: str = "landed_at") -> DataFrame:
    """``(run_no, landing_date, as_of)``: one run per distinct landing date, in order.

    The table has one row per calendar day of landings, so it stays small
    whatever the data volume; its numbering window runs in one partition."""
    days = None
    for df in landings:
        d = df.select(F.to_date(ts).alias("landing_date")).distinct()
        days = d if days is None else days.unionByName(d).distinct()
    order = Window.orderBy("landing_date")
    return days.select(F.row_number().over(order).cast("int").alias("run_no"), "landing_date",
                       F.date_add("landing_date", 1).cast("timestamp_ntz").alias("as_of"))


def key_versions(rows: DataFrame, key: str, order: Sequence[Column | str], runs: DataFrame,
                 ts: str = "landed_at") -> DataFrame:
    """Per key and landing day, the winning row (greatest ``order``, NULLs
    lowest), with ``start`` (its run), ``before`` and ``end`` (the key's previous
    and next landing runs, NULL if none). NULL keys form one key."""
    payload = [c for c in rows.columns if c != key]
    per_day = (rows.withColumn("landing_date", F.to_date(ts))
               .groupBy(key, "landing_date").agg(F.max(ordered_row(order, payload)).alias("_w")))
    run_of_day = F.broadcast(runs.select("run_no", "landing_date"))
    v = per_day.join(run_of_day, "landing_date").select(
        key, F.col("run_no").alias("start"), *[F.col(f"_w._p_{c}").alias(c) for c in payload])
    nxt = Window.partitionBy(key).orderBy("start")
    return v.select("*", F.lag("start").over(nxt).alias("before"), F.lead("start").over(nxt).alias("end"))


def explode_validity(versions: DataFrame) -> DataFrame:
    """One row per version and run it is valid in (``run``), for versions
    with an ``end``; open-ended versions are left out."""
    closed = versions.where(F.col("end").isNotNull())
    return closed.withColumn("run", F.explode(F.sequence(F.col("start"), F.col("end") - 1)))
