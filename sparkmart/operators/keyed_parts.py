"""Upserts into a table stored by part, with an index from keys to parts.

The index tells which parts hold old rows of the incoming keys, so an upsert opens
only those parts and the ones that it writes to, never the whole table. It lies in
hash buckets of its own, and only the buckets of the incoming keys are read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.incremental import null_safe_on, upsert_by_key
from sparkmart.sources.commits import TableSet

#: Hash buckets of an index, and the folders that a bucket gathers before it is rewritten as one.
KEY_BUCKETS, BUCKET_FOLDERS = 16, 30


def bucket_of(key: str, buckets: int = KEY_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def store_parts(tables: TableSet, table: str, rows: DataFrame, schema: str, key: str, part: Column,
                buckets: int = KEY_BUCKETS) -> None:
    """Let ``rows`` (one row per key) be the whole table, and index them anew."""
    tables.replace(table, tables.write(rows, table, part))
    stored = tables.read(table, schema).select(key, F.coalesce(part, F.lit("none")).alias("part"))
    tables.replace(f"{table}_keys", tables.write(stored, f"{table}_keys", bucket_of(key, buckets)))


def upsert_parts(tables: TableSet, table: str, rows: DataFrame, schema: str, key: str, part: Column,
                 buckets: int = KEY_BUCKETS) -> list[str]:
    """Replace the stored rows of the keys in ``rows`` (one row per key; NULL is a
    key) and insert the rest. ``rows`` are read several times and should be stored. Returns the parts rewritten. They and the buckets
    touched come to the driver: a table has one part per month.

    The index may name a part that a key has left since. That costs a part read in
    vain, and is put right when the bucket is rewritten."""
    kind = next(f.dataType.simpleString() for f in rows.schema.fields if f.name == key)
    index, entry = f"{table}_keys", f"{key} {kind}, part string"
    placed = rows.withColumn("part", F.coalesce(part, F.lit("none")))
    coming = placed.select(key, "part", bucket_of(key, buckets).cast("string").alias("bucket"))
    touched = [r[0] for r in coming.select("bucket").distinct().collect()]
    known = tables.read(index, entry, touched)
    mine = known.join(coming.select(key), null_safe_on(known, coming, [key]), "left_semi")
    parts = sorted(r[0] for r in coming.select("part").union(mine.select("part")).distinct().collect())
    merged = upsert_by_key(tables.read(table, schema, parts), placed.drop("part"), [key])
    tables.replace(table, tables.write(merged, table, part), parts)

    full = [bucket for bucket in touched if len(tables.parts(index).get(bucket, ())) >= BUCKET_FOLDERS]
    entries = coming.select(key, "part")
    kept = tables.read(index, entry, full)
    kept = kept.join(entries, null_safe_on(kept, entries, [key]), "left_anti")
    fresh = entries.join(known, null_safe_on(entries, known, [key, "part"]), "left_anti")
    fresh = fresh.unionByName(entries.where(bucket_of(key, buckets).cast("string").isin(full))).distinct()
    written = tables.write(fresh.unionByName(kept), index, bucket_of(key, buckets))
    tables.replace(index, {}, full)
    tables.append(index, written)
    return parts
