"""Unigram token counts that share work between common prefixes.

The best unigram segmentation of a word's prefix does not depend on what
follows it. Distinct pre-tokens are therefore inserted into a trie whose nodes
hold the forward score of the prefix they spell, computed once however many
words begin with it, and the token count of that prefix; a word's count is the
one stored where it ends. Counting needs no shuffle.
"""

from __future__ import annotations

import math
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from sparkmart.llm.common import documents, map_batches, vocabulary_bytes

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"

#: Trie nodes and words a Python worker keeps before it starts afresh, and the
#: length beyond which a word is counted without being kept.
KEPT_NODES, KEPT_WORDS, KEPT_LENGTH = 1 << 20, 1 << 20, 64


def unigram_scores(model: bytes) -> dict[str, float]:
    """Log-probability of each ordinary piece of a vocabulary ordered by
    frequency, taken from its rank by Zipf's law."""
    pieces = SentencePieceProcessor(model_proto=model)
    ordinary = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())
                if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(ordinary) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(ordinary, 1)}


class PrefixTrie(dict):
    """Maps a word to its number of tokens in the segmentation of highest
    score; of equal scores, the one with fewer tokens. A character that no piece
    covers costs one token per UTF-8 byte and scores below every piece."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.clear_trie()

    def clear_trie(self) -> None:
        self.clear()
        self.children: dict[int, int] = {}
        self.score, self.tokens = array("d", [0.0]), array("q", [0])

    def score_prefix(self, word: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        """Forward score and negated token count of ``word[:end]``, given those
        of all shorter prefixes."""
        score, tokens = path[end - 1]
        best = (score + self.unknown, tokens - len(word[end - 1].encode()))
        known = False
        for begin in range(max(0, end - self.longest), end):
            piece = self.scores.get(word[begin:end])
            if piece is not None:
                found = (path[begin][0] + piece, path[begin][1] - 1)
                if found > best or (begin == end - 1 and not known):
                    best = max(found, best) if known else found
                known = True
        return best

    def __missing__(self, word: str) -> int:
        marked = WORD_START + word
        keep = len(word) <= KEPT_LENGTH
        if keep and (len(self) >= KEPT_WORDS or len(self.score) >= KEPT_NODES):
            self.clear_trie()
        node, path = 0, [(0.0, 0)]
        for end, letter in enumerate(marked, 1):
            edge = node << 21 | ord(letter)
            child = self.children.get(edge) if keep else None
            if child is None:
                path.append(self.score_prefix(marked, end, path))
                if keep:
                    child = self.children[edge] = len(self.score)
                    self.score.append(path[-1][0])
                    self.tokens.append(path[-1][1])
            else:
                path.append((self.score[child], self.tokens[child]))
            node = child if keep else 0
        if keep:
            self[word] = -path[-1][1]
        return -path[-1][1]


@lru_cache(maxsize=1)
def shared_trie(model: bytes) -> PrefixTrie:
    """One trie per Python worker, shared by its tasks."""
    return PrefixTrie(unigram_scores(model))


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)`` per document. Pre-tokens are the words between
    white space; a null or blank text has none."""

    def start():
        trie = shared_trie(model)

        def convert(batch: pa.RecordBatch) -> dict:
            words = [(text.as_py() or "").split() for text in batch.column(1)]
            return {id_col: batch.column(0), "n_words": pa.array(map(len, words), pa.int64()),
                    "n_tokens": pa.array((sum(map(trie.__getitem__, x)) for x in words), pa.int64())}

        return convert

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), start, f"`{id_col}` {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every document, to size a training run."""
    return count_tokens(documents(spark, root), vocabulary_bytes("piece_bpe_32k.model"))
