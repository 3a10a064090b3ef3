"""Connected components by hooking and contraction.

Every component label hooks to the least label it is linked to, the hooks are
followed to their ends by pointer doubling, and links are then redrawn between
the labels that remain. A phase at least halves the labels that still have
links and a chain of hooks of any length is followed in a logarithmic number of
doublings, so the number of passes grows with the logarithm of the longest
chain. Each pass is checkpointed to the session's checkpoint folder, which
keeps the plan short and lets a lost executor recompute from the last pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.session import checkpointed


def _follow(hooks: DataFrame) -> DataFrame:
    """``hooks`` (``label`` to a lesser ``least``) with every chain of hooks
    followed to its end."""
    while True:
        onward = hooks.select(F.col("label").alias("_at"), F.col("least").alias("_end"))
        hooks = checkpointed(
            hooks.join(onward, hooks["least"] == onward["_at"], "left")
            .select("label", F.coalesce("_end", "least").alias("least"), F.col("_end").isNotNull().alias("_moved")))
        if hooks.where("_moved").isEmpty():
            return hooks.select("label", "least")
        hooks = hooks.select("label", "least")


def connected_nodes(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is the
    least node reachable. Edges with a null end are ignored."""
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    both = checkpointed(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = both.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    links = both.where("a > b")
    while not links.isEmpty():
        hooks = _follow(links.groupBy(F.col("a").alias("label")).agg(F.min("b").alias("least")))
        labels = checkpointed(labels.join(hooks, labels["component"] == hooks["label"], "left")
                              .select("node", F.coalesce("least", "component").alias("component")))
        ends = hooks.select(F.col("label").alias("_b"), F.col("least").alias("_least"))
        moved = (links.join(hooks, links["a"] == hooks["label"])
                 .join(ends, links["b"] == ends["_b"], "left")
                 .select(F.col("least").alias("a"), F.coalesce("_least", "b").alias("b")))
        links = checkpointed(moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .distinct())
    return labels


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, component)`` for every left node of ``edges`` (ids) that shares a
    right node (a value, such as an email) with itself or others; the component
    is the least left node reachable through shared values. Each value links its
    ids to the least of them, so a value shared by very many ids costs one link
    per id."""
    known = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull())
    least = known.groupBy(F.col(right).alias("_value")).agg(F.min(left).alias("_least"))
    linked = known.join(least, known[right] == least["_value"]).select(left, "_least")
    return connected_nodes(linked, left, "_least").withColumnRenamed("node", left)
