"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

A text is cut by the vocabulary's split pattern and every match is merged on
its own. The segment tree spans the match's byte positions; a leaf holds the
rank of the pair that starts there, so the root gives the leftmost pair of
least rank. A merge changes at most three leaves, each in logarithmic time,
which keeps a match of a hundred thousand bytes affordable. Encoding needs no
shuffle: it is one pass over the documents.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.common import documents, map_batches, vocabulary_bytes

#: Split pattern published with the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Matches a Python worker remembers with their ids, and their greatest length.
CACHED_MATCHES, CACHED_LENGTH = 1 << 19, 64

_NONE = 1 << 62


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match: merge the leftmost pair of least rank until no
    neighbouring pair is a token."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def pair(start: int) -> int:
        middle = end[start]
        rank = ranks.get(piece[start:end[middle]]) if middle < n else None
        return _NONE if rank is None else rank << 32 | start

    tree = [_NONE] * leaves + [pair(i) for i in range(n)] + [_NONE] * (leaves - n)
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(start: int, key: int) -> None:
        node = start + leaves
        tree[node] = key
        while node > 1:
            least, other = tree[node], tree[node ^ 1]
            if other < least:
                least = other
            node >>= 1
            if tree[node] == least:
                break
            tree[node] = least

    while tree[1] != _NONE:
        start = tree[1] & 0xFFFFFFFF
        gone = end[start]
        end[start] = end[gone]
        if end[start] < n:
            before[end[start]] = start
        put(gone, _NONE)
        put(start, pair(start))
        if before[start] >= 0:
            put(before[start], pair(before[start]))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class Encoder(dict):
    """Maps a match to its packed ids, remembering short matches up to a fixed
    number. Ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks, self.find = ranks, regex.compile(pattern).findall

    def __missing__(self, match: str) -> bytes:
        ids = np.array(merge(match.encode(), self.ranks), "<u4").tobytes()
        if len(match) <= CACHED_LENGTH:
            if len(self) >= CACHED_MATCHES:
                self.clear()
            self[match] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.find(text)))


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: bytes) -> Encoder:
    """One encoder per Python worker, so tasks share what it remembers."""
    return Encoder(parse_ranks(vocabulary))


def encode(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, token_ids)`` per document; the ids are packed as
    little-endian unsigned 32-bit integers, the form training loaders map into
    memory. A null text counts as empty and has no tokens; other columns are
    not read."""

    def start():
        encoder = shared_encoder(vocabulary)

        def convert(batch: pa.RecordBatch) -> dict:
            ids = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            return {id_col: batch.column(0), "n_tokens": pa.array((len(x) // 4 for x in ids), pa.int64()),
                    "token_ids": pa.array(ids, pa.binary())}

        return convert

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), start, f"`{id_col}` {kind}, n_tokens long, token_ids binary")


def decode(encoded: DataFrame, vocabulary: bytes, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its token ids stand for."""

    def start():
        tokens = {rank: token for token, rank in parse_ranks(vocabulary).items()}

        def convert(batch: pa.RecordBatch) -> dict:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            packed = columns["token_ids"].to_pylist()
            texts = (b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in packed)
            return columns | {"decoded": pa.array(texts, pa.binary())}

        return convert

    kind = encoded.schema[id_col].dataType.simpleString()
    return map_batches(encoded.select(id_col, "n_tokens", "token_ids"), start,
                       f"`{id_col}` {kind}, n_tokens long, token_ids binary, decoded binary")


def encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every
    document: equal digests show that two runs or two tokenisers agree."""
    vocabulary = vocabulary_bytes("byte_bpe_multi_50k.tiktoken")
    decoded = decode(encode(documents(spark, root), vocabulary), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
