"""Trie of the prefixes that conversations share, by hashing blocks of turns.

Conversations are first grouped by the digests of successive blocks of turns, so
what is shuffled and compared is a row per block, and copies of a conversation
fold together before they leave their task. Turn boundaries matter only where
conversations part: blocks that follow the same prefix but differ are opened, and
their turns grouped one by one. All other blocks are plain chains of turns.

A node belongs to the smallest conversation that passes through it, so the nodes
of one conversation are the lower end of its path, a chain. Sums over a subtree
are the sum along the node's own chain plus the totals of the chains that hang
below it, which takes the same few steps for every depth.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm.common import map_batches
from sparkmart.session import checkpointed

#: Turns that are hashed together.
BLOCK_TURNS = 4

#: The node that every conversation starts at.
ROOT = "0.0"

WORD = r"[^\x20\x09-\x0D]+"


def _paths(turns: DataFrame) -> DataFrame:
    """``(conv, depth, node, up, words)``: every turn with the digest of all
    turns up to it (``node``) and before it (``up``).

    A prefix digest is the exclusive or of its turns' hashes, each taken with its
    position, so it is a running aggregate and holds two 64-bit halves."""
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "_a", "_b")
    numbered = turns.withColumn("depth", F.row_number().over(order))
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    halves = {half: F.xxhash64("depth", half) for half in ("_a", "_b")}
    sums = numbered.select("conv", "depth", "words", *(h.alias(half) for half, h in halves.items())).select(
        "*", F.bit_xor("_a").over(so_far).alias("_sa"), F.bit_xor("_b").over(so_far).alias("_sb"))
    return sums.select("conv", "depth", F.concat_ws(".", "_sa", "_sb").alias("node"),
                       F.concat_ws(".", F.col("_sa").bitwiseXOR(F.col("_a")), F.col("_sb").bitwiseXOR(F.col("_b")))
                       .alias("up"), "words")


def _nodes(paths: DataFrame, block_turns: int) -> DataFrame:
    """``(node, up, depth, words, n_convs, conv)`` for every node but the root."""
    turn = F.struct("depth", "node", "up", "words")
    blocks = (paths.groupBy("conv", F.floor((F.col("depth") - 1) / block_turns).alias("_block"))
              .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    blocks = checkpointed(
        blocks.groupBy(F.element_at("turns", 1)["up"].alias("start"), F.element_at("turns", -1)["node"].alias("end"))
        .agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv"), F.first("turns").alias("turns")))
    # First blocks all follow the root, so they are opened without a join on it.
    later = F.col("start") != ROOT
    forks = blocks.where(later).groupBy("start").count().where("count > 1").select("start")
    forked = blocks.where(later).join(forks.withColumn("forks", F.lit(True)), "start", "left")
    forked = forked.unionByName(blocks.where(~later).withColumn("forks", F.lit(True)))
    rows = forked.select("forks", "n_convs", "conv", F.inline("turns"))
    columns = ["node", "up", "depth", "words", "n_convs", "conv"]
    parted = rows.where("forks").groupBy("node", "up", "depth", "words").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv").alias("conv"))
    return rows.where("forks is null").select(*columns).unionByName(parted.select(*columns))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text",
                block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """``(nodes, ends)`` of the trie over all conversations in ``turns``.

    ``nodes`` has a row per distinct sequence of first turns: ``node`` (its
    digest), ``conv_id`` (the smallest conversation starting so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``: words that need no second computation in the node's subtree
    when shared turns are stored once. ``ends`` maps each conversation to its
    last node.

    Turns are ordered by ``turn_col``, a null first; turns of one number follow in
    an order that depends on their content alone. A null role or text counts as
    empty, rows without a conversation id take no part, and a row that occurs twice
    is two turns. ``ids`` may list conversations that have no turns: they end at the
    root. Without any conversation there are no nodes."""
    said = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col)]
    known = turns.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"), F.xxhash64(*said).alias("_a"),
        F.xxhash64(F.lit(1), *said).alias("_b"), F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    paths = checkpointed(_paths(known))
    ends = paths.groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
    if ids is not None:
        silent = ids.select(F.col(f"`{id_col}`").alias("conv")).where("conv is not null")
        ends = (ends.unionByName(silent.withColumn("node", F.lit(None).cast("string")))
                .groupBy("conv").agg(F.coalesce(F.max("node"), F.lit(ROOT)).alias("node")))
    ends = checkpointed(ends)
    nodes = checkpointed(_nodes(paths, block_turns))
    children = nodes.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("up"), F.lit(0).alias("depth"),
        F.lit(0).cast("long").alias("words"), "n_convs", "conv")
    counted = nodes.unionByName(root).join(children, "node", "left").fillna(0, ["n_children"])

    upwards = Window.partitionBy("conv").orderBy(F.desc("depth"))
    chained = checkpointed(counted.select(
        "*", F.sum((F.col("n_convs") - 1) * F.col("words")).over(upwards).alias("saved"),
        F.max((F.col("n_children") == 0).cast("long")).over(upwards).alias("leaf"),
        F.lead("depth").over(upwards).isNull().alias("top")))
    chains = chained.where("top and depth > 0").select("conv", F.col("depth").alias("_top"), "saved", "leaf")
    hanging = (paths.join(chains, "conv").where("depth < _top").select("node", "saved", "leaf")
               .unionByName(chains.select(F.lit(ROOT).alias("node"), "saved", "leaf"))
               .groupBy("node").agg(F.sum("saved").alias("below"), F.sum("leaf").alias("leaves")))
    # Only the top of a chain has its parent in another one. The root's children need no join.
    first = chained.where(F.col("node") == ROOT).select("conv").scalar()
    owners = chained.where(F.col("depth") > 0).select(F.col("node").alias("up"), F.col("conv").alias("owner"))
    tops = chained.where("top and depth > 1").select("node", "up").join(owners, "up").select("node", "owner")
    parent = (F.when(F.col("depth") == 0, None).when(~F.col("top"), F.col("conv"))
              .when(F.col("depth") == 1, first).otherwise(F.col("owner")))
    whole = chained.join(hanging, "node", "left").join(tops, "node", "left").select(
        "node", F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        parent.alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("leaf") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("below", F.lit(0))).alias("saved_tokens"))
    return whole, ends.select(F.col("conv").alias("conv_id"), "node")


#: Ids that are joined to one text before they are hashed: 2 to this power.
CHUNK_BITS = 8


def end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: for every node where conversations end, the SHA-256
    of their integer ids in ascending order, joined by commas.

    Ids are joined in chunks of neighbouring values first. A node's chunks then
    stream through one running hash, so a node at which very many conversations
    end needs little memory."""
    chunks = (ends.groupBy("node", F.shiftright("conv_id", CHUNK_BITS).alias("part"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
              .repartition("node").sortWithinPartitions("node", "part"))

    def start():
        open_node, running = None, sha256()

        def convert(batch: pa.RecordBatch) -> dict:
            nonlocal open_node, running
            found = []
            for node, last, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == open_node:
                    running.update(b",")
                else:
                    open_node, running = node, sha256()
                running.update(ids.encode())
                if last:
                    found.append((node, running.hexdigest()))
            return {"node": pa.array([n for n, _ in found], pa.string()),
                    "ends_sha256": pa.array([d for _, d in found], pa.string())}

        return convert

    after = F.lead("part").over(Window.partitionBy("node").orderBy("part"))
    return map_batches(chunks.select("node", after.isNull().alias("last"), "ids"), start,
                       "node string, ends_sha256 string")


def shared_prefixes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, ids)
    ended = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
    return nodes.join(end_digests(ends), "node", "left").drop("node").withColumn("ends_sha256", ended)
