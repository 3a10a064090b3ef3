"""Type-2 history: versions of a record with ``valid_from`` / ``valid_to``.

``snapshot_initial``, ``snapshot_changes`` and ``snapshot_apply`` are one run
of the stored snapshot: open versions are compared with the source on the
tracked columns (NULL equal to NULL); changed ones are closed at ``as_of`` and
reopened. Keys missing from the source stay open; untracked columns never
trigger a change.

``replay_dimension_history`` computes the history left by one snapshot run
per landing day in a single set-based pass; see its docstring.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.clean import ntz_literal
from sparkmart.session import checkpointed, path_exists
from sparkmart.sources.storage import materialize_table, stored

SCD_COLUMNS = ("ingestion_ts", "scd_id", "updated_at", "valid_from", "valid_to")


def scd_id(keys: Sequence[str], as_of: Column) -> Column:
    """MD5 hex of the key, '|' and the version's time as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    parts = []
    for k in keys:
        parts += [F.col(k).cast("string"), F.lit("|")]
    return F.md5(F.concat(*parts, F.date_format(as_of, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def open_versions(src: DataFrame, keys: Sequence[str], as_of: Column) -> DataFrame:
    """Source rows as newly opened versions at ``as_of``."""
    return src.select(*src.columns, as_of.alias("ingestion_ts"), scd_id(keys, as_of).alias("scd_id"),
                      as_of.alias("updated_at"), as_of.alias("valid_from"),
                      F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def snapshot_initial(src: DataFrame, keys: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """One open version per source row."""
    return open_versions(src, keys, ntz_literal(as_of))


def _differs(cols: Sequence[str], left: str = "s", right: str = "o") -> Column:
    cond = None
    for c in cols:
        d = ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = d if cond is None else (cond | d)
    return cond


def snapshot_changes(history: DataFrame, src: DataFrame, keys: Sequence[str],
                     check_cols: Sequence[str]) -> DataFrame:
    """Source keys labelled ``new``, ``changed`` or ``unchanged`` against the open versions."""
    open_rows = (history.where(F.col("valid_to").isNull())
                 .select(*keys, *check_cols, F.lit(True).alias("_open")))
    joined = src.alias("s").join(open_rows.alias("o"), list(keys), "left")
    change = (F.when(F.col("_open").isNull(), "new").when(_differs(check_cols), "changed").otherwise("unchanged"))
    return joined.select(*keys, change.alias("change"))


def snapshot_apply(history: DataFrame, src: DataFrame, keys: Sequence[str], check_cols: Sequence[str],
                   as_of: dt.datetime) -> DataFrame:
    """The history after one run at ``as_of``: changed versions closed, new
    and changed keys opened, everything else as it was."""
    ts = ntz_literal(as_of)
    labels = snapshot_changes(history, src, keys, check_cols)
    moved = labels.where(F.col("change") == "changed").select(*keys, F.lit(True).alias("_close"))
    closed = (history.join(moved, list(keys), "left")
              .withColumn("valid_to", F.when(F.col("_close") & F.col("valid_to").isNull(), ts)
                          .otherwise(F.col("valid_to")))
              .drop("_close"))
    opening = src.join(labels.where(F.col("change") != "unchanged").select(*keys), list(keys), "left_semi")
    return closed.unionByName(open_versions(opening, keys, ts).select(*history.columns))


def next_run_calendar(spark: SparkSession, runs: list) -> tuple[DataFrame, dt.date, dt.date]:
    """Rows (day, next_run): the first run whose landing date is on or after
    ``day``, for every day between the first and last landing date. Without runs
    there are no days, and the bounds stand for nothing."""
    if not runs:
        return spark.createDataFrame([], "day date, next_run int"), dt.date(1970, 1, 2), dt.date(1970, 1, 1)
    dates = [(r, d) for r, d, _ in runs]
    first, last = dates[0][1], dates[-1][1]
    rows, i = [], 0
    day = first
    while day <= last:
        while dates[i][1] < day:
            i += 1
        rows.append((day, dates[i][0]))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "day date, next_run int"), first, last


def dimension_winners(spark: SparkSession, stg: DataFrame, runs: list, key: str,
                      payload: Sequence[str]) -> DataFrame:
    """The current dimension's row per ``key`` at every run where it may change:
    ``key``, ``run_no``, ``as_of`` and ``payload``. ``stg`` holds staged rows with a
    non-NULL ``key``, ``signup_date``, ``landed_at`` and the payload.

    The dimension's winner per key at run r is the greatest of the best
    dated row landed so far and the best undated row, whose date counts as the
    run's as_of. It can only change on runs where the key lands again or
    where as_of reaches the best dated row's signup date, so only those
    *event* runs are evaluated: one row per key and landing day or crossing,
    bounded by calendar days rather than by rows per key."""
    run_df = F.broadcast(spark.createDataFrame(runs, "run_no int, landing_date date, as_of timestamp_ntz"))
    cal, first_day, last_day = next_run_calendar(spark, runs)
    cal = F.broadcast(cal)
    tie = ["landed_at", "email", "first_name", "last_name", "region", "full_name"]
    rest = [c for c in payload if c not in tie and c != "signup_date"]
    rows = stg.withColumn("landing_date", F.to_date("landed_at")).join(run_df, "landing_date")
    # One aggregate gives both bests of a key's landing day; it is checkpointed
    # because the crossings below read it again.
    has_date = F.col("signup_date").isNotNull()
    day_rows = rows.groupBy(key, "run_no").agg(
        F.max(F.when(has_date, F.struct(F.col("signup_date").cast("timestamp_ntz").alias("k"),
                                        *[F.col(c) for c in tie], F.col("signup_date"),
                                        *[F.col(c) for c in rest]))).alias("N"),
        F.max(F.when(~has_date, F.struct(*[F.col(c) for c in tie], *[F.col(c) for c in rest]))).alias("U"),
    )
    day_rows = checkpointed(day_rows)
    dated = day_rows.where(F.col("N").isNotNull())
    # Crossing events: the first runs with as_of >= and > each signup date.
    s = F.col("N.signup_date")
    crossings = None
    for shift in (1, 0):
        probe = F.date_sub(s, shift)
        day = F.when(probe < F.lit(first_day), F.lit(first_day)).otherwise(probe)
        c = (dated.select(key, F.col("run_no").alias("from_run"), day.alias("day"))
             .where(F.col("day") <= F.lit(last_day))
             .join(cal, "day").where(F.col("next_run") > F.col("from_run"))
             .select(key, F.col("next_run").alias("run_no")))
        crossings = c if crossings is None else crossings.unionByName(c)
    n_type = day_rows.schema["N"].dataType
    u_type = day_rows.schema["U"].dataType
    events = day_rows.unionByName(crossings.select(key, "run_no", F.lit(None).cast(n_type).alias("N"),
                                                   F.lit(None).cast(u_type).alias("U")))
    upto = Window.partitionBy(key).orderBy("run_no").rangeBetween(Window.unboundedPreceding, 0)
    cum = (events.select(key, "run_no", F.max("N").over(upto).alias("N"), F.max("U").over(upto).alias("U"))
           .dropDuplicates([key, "run_no"]).join(run_df.select("run_no", "as_of"), "run_no"))
    u_full = F.when(F.col("U").isNotNull(), F.struct(
        F.col("as_of").alias("k"), *[F.col(f"U.{c}").alias(c) for c in tie],
        F.lit(None).cast("date").alias("signup_date"), *[F.col(f"U.{c}").alias(c) for c in rest]))
    winner = F.greatest(F.col("N"), u_full)
    win = cum.select(key, "run_no", "as_of", winner.alias("w"))
    return win.select(key, "run_no", "as_of", *[F.col(f"w.{c}").alias(c) for c in payload])


def replay_dimension_history(spark: SparkSession, stg: DataFrame, runs: list, key: str,
                             check_cols: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """History left by one snapshot run per landing run over the current dimension
    of staged rows (see ``dimension_winners``)."""
    return history_of(dimension_winners(spark, stg, runs, key, payload), key, check_cols, payload)


def history_of(flat: DataFrame, key: str, check_cols: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The versions that open and close as the winners in ``flat`` change."""
    by_run = Window.partitionBy(key).orderBy("run_no")
    changed = None
    for c in check_cols:
        d = ~F.col(c).eqNullSafe(F.lag(c).over(by_run))
        changed = d if changed is None else (changed | d)
    first_event = F.lag("run_no").over(by_run).isNull()
    opened = flat.withColumn("_opens", first_event | changed).where("_opens")
    out = opened.select(key, *[c for c in payload], F.col("as_of"))
    return (out.withColumn("valid_to", F.lead("as_of").over(Window.partitionBy(key).orderBy("as_of")))
            .select(key, *payload, F.col("as_of").alias("ingestion_ts"), scd_id([key], F.col("as_of")).alias("scd_id"),
                    F.col("as_of").alias("updated_at"), F.col("as_of").alias("valid_from"), "valid_to"))


def snapshot_run(spark: SparkSession, src: DataFrame, target: str, keys: Sequence[str],
                 check_cols: Sequence[str], as_of: dt.datetime) -> dict:
    """One stored snapshot run: the first run opens every source row, later
    runs apply ``snapshot_apply`` and replace the stored history. Runs are
    logged in ``<target>_runs`` by ``as_of``; a logged run is skipped (replay
    is a no-op) and ``as_of`` must increase from run to run."""
    log_path = target.rstrip("/") + "_runs"
    log_schema = "as_of timestamp_ntz, versions bigint"
    if path_exists(spark, log_path):
        log = spark.read.schema(log_schema).parquet(log_path)
        last = log.agg(F.max("as_of")).first()[0]
        if last is not None and as_of <= last:
            return {"as_of": as_of, "skipped": True}
    if stored(spark, target):
        history = spark.read.parquet(target)
        new = snapshot_apply(history, src, keys, check_cols, as_of)
    else:
        new = snapshot_initial(src, keys, as_of)
    count = materialize_table(new, target).count()
    spark.createDataFrame([(as_of, count)], log_schema).write.mode("append").parquet(log_path)
    return {"as_of": as_of, "skipped": False, "versions": count}
