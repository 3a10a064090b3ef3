"""Best-two-fit packing of tokenised documents into fixed-length sequences.

Only piece lengths matter to a packing, and there are at most as many lengths
as tokens in a sequence. So the packing is decided on the histogram of lengths
(a table of bounded size, whatever the number of documents) and each piece then
finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken import Encoding

from sparkmart.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from sparkmart.llm.common import documents, map_batches, vocabulary_bytes
from sparkmart.session import checkpointed

#: Tokens in a sequence, and the id that ends every document.
SEQUENCE_TOKENS, END_ID = 2048, 0

#: Pieces of one length that are ranked together; longer runs are split.
RANKED_TOGETHER = 1 << 16


def cut(docs: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
        id_col: str = "doc_id", text_col: str = "text", id_type: str = "<u4") -> DataFrame:
    """``(id, piece, start, length, ids)`` rows: each document's token ids and
    the end id, cut into pieces of ``capacity`` tokens where it is longer; the
    first piece takes the remainder. ``ids`` are packed integers of ``id_type``,
    by default little-endian unsigned 32-bit. A null text counts as empty: one piece with the end id."""

    def start():
        encode = Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(vocabulary),
                          special_tokens={}).encode_ordinary

        def convert(batch: pa.RecordBatch) -> dict:
            row, piece, starts, lengths, packed = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], id_type)
                stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for k, stop in enumerate(stops):
                    begin = stops[k - 1] if k else 0
                    row.append(i)
                    piece.append(k)
                    starts.append(begin)
                    lengths.append(stop - begin)
                    packed.append(ids[begin:stop].tobytes())
            return {id_col: batch.column(0).take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()),
                    "ids": pa.array(packed, pa.binary())}

        return convert

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), start,
                       f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """``(lengths, times)`` patterns that use up ``counts`` (length to pieces).

    A sequence is filled greedily, longest piece first. Its smallest piece then
    gives way to the two unpacked pieces that fill the gap it leaves most
    tightly, if they fill it better. The pattern is repeated while its pieces
    last, so the number of steps depends on the number of lengths alone."""
    left = {length: count for length, count in counts.items() if count}
    lengths = sorted(left)
    patterns = []
    while lengths:
        used, gap, at = Counter(), capacity, len(lengths)
        while gap and (at := bisect_right(lengths, gap, 0, at)):
            length = lengths[at - 1]
            take = min(left[length] - used[length], gap // length)
            used[length] += take
            gap -= take * length
            if take == 0 or used[length] == left[length]:
                at -= 1
        used = +used
        smallest = min(used)
        low, high, best = 0, bisect_right(lengths, smallest + gap) - 1, (smallest, None)
        while gap and low <= high:
            a, b = lengths[low], lengths[high]
            free = left[b] - used[b] >= 1 + (a == b) and left[a] - used[a] >= 1
            if a + b > smallest + gap:
                high -= 1
            else:
                if free and a + b > best[0]:
                    best = (a + b, (a, b))
                if left[b] - used[b] < 1:
                    high -= 1
                else:
                    low += 1
        if best[1]:
            used[smallest] -= 1
            used.update(best[1])
            used = +used
        times = min(left[length] // n for length, n in used.items())
        patterns.append((sorted(used.elements(), reverse=True), times))
        for length, n in used.items():
            left[length] -= n * times
        lengths = [length for length in lengths if left[length]]
    return patterns


class Places:
    """Where the r-th piece of a length goes, as arrays to search."""

    def __init__(self, patterns: list[tuple[list[int], int]]):
        seen, first, rows = Counter(), 0, []
        for lengths, times in patterns:
            offset = 0
            for length, copies in Counter(lengths).items():
                rows.append((length, seen[length], copies, first, offset))
                seen[length] += copies * times
                offset += copies * length
            first += times
        self.length, self.rank, self.copies, self.first, self.offset = np.array(sorted(rows) or np.zeros((0, 5)),
                                                                                np.int64).T
        self.key = self.length << 48 | self.rank

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, length << 48 | rank, "right") - 1
        sequence, copy = np.divmod(rank - self.rank[at], self.copies[at])
        return self.first[at] + sequence, self.offset[at] + copy * length


def pack(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies, gapless
    from 0, in as few sequences as best-two-fit needs. ``order`` names columns
    that tell the pieces apart; equal rows get places of their own. ``pieces``
    is read several times and should be stored. A piece as long as a sequence fills
    one by itself and is numbered where it lies, without a shuffle."""
    full = pieces.where(F.col("length") == capacity)
    pieces = pieces.where(F.col("length") < capacity)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    patterns = plan_sequences(counts, capacity)
    places = Places(patterns)
    groups = -(-max(counts.values(), default=1) // RANKED_TOGETHER)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    by_group = Window.partitionBy("length").orderBy("_group")
    firsts = sizes.select("length", "_group", (F.sum("_size").over(by_group) - F.col("_size")).alias("_first"))
    within = Window.partitionBy("length", "_group").orderBy(*order)
    ranked = (dealt.withColumn("_rank", F.row_number().over(within).cast("long") - 1)
              .join(firsts, ["length", "_group"])
              .select(*pieces.columns, (F.col("_rank") + F.col("_first")).alias("_rank")))

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            rank = columns.pop("_rank").to_numpy(zero_copy_only=False)
            sequence, offset = places.find(columns["length"].to_numpy(zero_copy_only=False), rank)
            return columns | {"sequence_id": pa.array(sequence, pa.int64()), "offset": pa.array(offset, pa.int64())}

        return convert

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    packed = map_batches(ranked, start, f"{schema}, sequence_id long, offset long")
    shared = sum(times for _, times in patterns)
    return packed.unionByName(full.select(*full.columns, (F.monotonically_increasing_id() + shared).alias("sequence_id"),
                                          F.lit(0).cast("long").alias("offset")))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Every piece of every document with its token ids and where it lies in the
    packed sequences. The vocabulary's ids fit in 16 bits, so they are stored and
    shuffled in that form, and widened to 32 bits at the end."""
    pieces = checkpointed(cut(docs, vocabulary_bytes("byte_bpe_50k.tiktoken"), id_type="<u2"))
    packed = pack(pieces, ["doc_id", "piece", "ids"])

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            wide = [np.frombuffer(ids.as_buffer(), "<u2").astype("<u4").tobytes() for ids in columns["ids"]]
            return columns | {"ids": pa.array(wide, pa.binary())}

        return convert

    return map_batches(packed, start, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in packed.schema.fields))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the pieces of all documents lie in the training sequences, with a
    checksum of their token ids."""
    return (pack_documents(documents(spark, root))
            .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"))
