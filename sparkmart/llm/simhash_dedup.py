"""SimHash near-duplicates found with vantage-point trees.

Fingerprints within ``radius`` bits of each other are linked. Over all 64 bits
random fingerprints lie almost equally far from any vantage point, so a single
tree would send most of them to both sides of every split. The bits are
therefore dealt to three bands with a tree each: two fingerprints within 4 bits
are within 1 bit in at least one band, and there few lie near a boundary.

A tree node holds a vantage point and a distance. What lies within the distance
goes inside, the rest outside, and by the triangle inequality only what lies
within the band's radius of the boundary has to be looked up on both sides. The
trees are built from a bounded sample and only decide which shards meet; each
shard then finds its links exactly. With very many fingerprints the sample is too
small to tell enough shards apart, so a shard that is too large is split again where
it lies, by a tree over a sample of its own. A shard gives links that connect its
linked fingerprints, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.common import documents, free_name, map_batches
from sparkmart.operators.graph import connected_nodes
from sparkmart.session import checkpointed

#: Words in a shingle, and the greatest number of differing bits of a link.
SHINGLE_WORDS, MAX_BITS = 4, 4

#: Fingerprints that the trees are built from, and those a shard should hold.
SAMPLED, SHARD = 1 << 14, 1 << 12

#: Bits dealt to each band.
BANDS = (0x1FFFFF, 0x1FFFFF << 21, 0x3FFFFF << 42)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; zero for a
    text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:max(0, len(words) - shingle_words)].tolist()]
    stops = (ends[shingle_words - 1:] - 1).tolist() or [len(line)]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, stops, strict=True)], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, bits)`` per document; ``bits`` is the fingerprint as a signed long.
    A null text counts as one without words."""

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            bits = [fingerprint(text.as_py() or "", shingle_words) for text in batch.column(1)]
            return {id_col: batch.column(0), "bits": pa.array(np.array(bits, np.uint64).view(np.int64))}

        return convert

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), start, f"`{id_col}` {kind}, bits long")


class Tree:
    """Vantage-point tree over one band's bits. A leaf is a shard; ``first`` is
    the number of the tree's first shard."""

    def __init__(self, sample: np.ndarray, band: int, radius: int, leaf: int, first: int, seed: int):
        self.band, self.radius, self.leaves = np.uint64(band), radius, first
        self.root = self._split(sample, leaf, np.random.default_rng(seed), 0)

    def distance(self, bits: np.ndarray, point: np.uint64) -> np.ndarray:
        return np.bitwise_count((bits ^ point) & self.band)

    def _split(self, sample: np.ndarray, leaf: int, random: np.random.Generator, depth: int):
        if len(sample) > leaf and depth < 40:
            for point in random.choice(sample, 4):
                away = self.distance(sample, point)
                middle = max(int(np.median(away)), int(away.min()) + self.radius)
                if middle < away.max():
                    inside = self._split(sample[away <= middle], leaf, random, depth + 1)
                    outside = self._split(sample[away > middle - self.radius], leaf, random, depth + 1)
                    return point, middle, inside, outside
        self.leaves += 1
        return self.leaves - 1

    def shards(self, bits: np.ndarray, node=None):
        """``(shard, bits)`` for every shard that some of ``bits`` belong to."""
        node = self.root if node is None else node
        if isinstance(node, int):
            yield node, bits
        elif len(bits):
            point, middle, inside, outside = node
            away = self.distance(bits, point)
            yield from self.shards(bits[away <= middle], inside)
            yield from self.shards(bits[away > middle - self.radius], outside)


def shard_links(bits: np.ndarray, radius: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of a shard just as all links within
    ``radius`` would: each group is reached outwards from its first member."""
    rest, ends, starts = np.unique(bits), [], []
    while len(rest):
        root, rest, near = rest[0], rest[1:], rest[:1]
        while len(near) and len(rest):
            point, near = near[0], near[1:]
            linked = np.bitwise_count(rest ^ point) <= radius
            if linked.any():
                found, rest = rest[linked], rest[~linked]
                near = np.concatenate([near, found])
                ends.append(found)
                starts.append(np.full(len(found), root))
    none = np.zeros(0, bits.dtype)
    return np.concatenate([none, *starts]), np.concatenate([none, *ends])


def split_links(bits: np.ndarray, band: int, radius: int = MAX_BITS, shard: int = SHARD) -> tuple[np.ndarray, np.ndarray]:
    """``shard_links`` of a shard of any size, for fingerprints that differ little in
    ``band``: what is too large to compare goes through a tree of its own first. A
    split has to halve the comparisons; where it can't, the shard is compared whole."""
    bits = np.unique(bits)
    if len(bits) > 4 * shard:
        sample = np.random.default_rng(len(bits)).choice(bits, min(len(bits), SAMPLED), replace=False)
        tree = Tree(sample, band, radius // len(BANDS), max(8, shard * len(sample) // len(bits)), 0, seed=len(bits))
        parts = [part for _, part in tree.shards(bits)]
        if 2 * sum(len(part) ** 2 for part in parts) <= len(bits) ** 2:
            found = [split_links(part, band, radius, shard) for part in parts]
            return np.concatenate([src for src, _ in found]), np.concatenate([dst for _, dst in found])
    return shard_links(bits, radius)


def links(distinct_bits: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """``(src, dst)`` links between different fingerprints that connect whatever
    is within ``radius`` bits, directly or through others. ``distinct_bits`` has
    one column, ``bits``; it is read twice and should be stored."""
    total = distinct_bits.count()
    sample = np.array([r.bits for r in distinct_bits.orderBy(F.xxhash64("bits")).limit(SAMPLED).collect()],
                      np.int64).view(np.uint64)
    leaf = max(8, SHARD * len(sample) // max(total, 1))
    trees, first = [], 0
    for band in BANDS:
        trees.append(Tree(sample, band, radius // len(BANDS), leaf, first, seed=len(trees)))
        first = trees[-1].leaves

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            bits = batch.column(0).to_numpy().view(np.uint64)
            met = [found for tree in trees for found in tree.shards(bits)]
            return {"shard": pa.array(np.repeat([shard for shard, _ in met], [len(x) for _, x in met]), pa.int64()),
                    "bits": pa.array(np.concatenate([x for _, x in met]).view(np.int64))}

        return convert

    ends = [tree.leaves for tree in trees]

    def within(table: pa.Table) -> pa.Table:
        band = BANDS[int(np.searchsorted(ends, table["shard"][0].as_py(), side="right"))]
        src, dst = split_links(table["bits"].to_numpy().view(np.uint64), band, radius)
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    sharded = map_batches(distinct_bits, start, "shard long, bits long")
    return sharded.groupBy("shard").applyInArrow(within, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, bits, component_id)`` for every document: the least id reachable
    over links of at most ``radius`` differing bits, its own included. Equal
    texts share a fingerprint and hence a component, as do texts without words.
    Null ids are never the least; a component of null ids alone has a null id."""
    printed = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    firsts = checkpointed(printed.groupBy("bits").agg(F.min(id_col).alias("first_id")))
    groups = connected_nodes(links(firsts.select("bits"), radius), "src", "dst")
    grouped = (firsts.join(groups, firsts["bits"] == groups["node"], "left")
               .select("bits", "first_id", F.coalesce("component", "bits").alias("component")))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = checkpointed(grouped.join(least, "component").select(F.col("bits").alias("class_bits"), "component_id"))
    return (printed.join(classes, printed["bits"] == classes["class_bits"], "left")
            .select(id_col, "bits", "component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of least
    id. Documents without an id stay. Rows that share an id share its fate."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col)
    later = free_name(docs, "later_id")
    copies = found.where(F.col(id_col) > F.col("component_id")).select(F.col(id_col).alias(later)).distinct()
    return docs.join(copies, docs[id_col] == copies[later], "left_anti")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
