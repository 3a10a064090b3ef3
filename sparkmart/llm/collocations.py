"""Phrases whose words occur together far more often than apart, per language.

Phrases are counted in a HAT-trie: a shallow trie over word ids whose leaves are
hash tables. Neighbouring subtrees share a table until it grows too large and bursts. When a task's tries reach their memory limit, whole subtrees are written out in
sorted order and dropped, and Spark merges the runs. They are dealt by the whole
phrase, so a word that starts very many phrases does not fill one partition.

Words and pairs are counted first. A longer phrase is at most as frequent as the
phrases in it, so only those whose parts are frequent are counted next. A bitmap of
fixed size tells tasks which parts are; a false hit costs a count, not a result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sparkmart.llm.common import documents, map_batches, map_partitions
from sparkmart.session import checkpointed

#: Words in the longest phrases, and the occurrences that make a phrase a candidate.
PHRASE_WORDS, LEAST_COUNT = 3, 10

#: A phrase goes if a longer one around it has this share of its occurrences, in percent.
COVERED_PERCENT = 50

#: Phrases reported per language, and the language of documents without one.
REPORTED, UNKNOWN_LANGUAGE = 2000, "und"

#: Phrases in a hash table before it bursts, and in a task's tries before subtrees go.
TABLE_PHRASES, TRIE_PHRASES = 1 << 15, 1 << 19

#: Words that are counted at once, and bytes of distinct words that a task numbers.
WORDS_AT_ONCE, VOCABULARY_BYTES = 1 << 17, 1 << 24

#: Bits of the map of frequent phrases: 8 MB.
MAP_BITS = 26

#: Bytes that end a piece of text, and those between its words.
STOPS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_PLAIN = bytes.maketrans(STOPS + BLANKS, b"." * len(STOPS) + b" " * len(BLANKS))

RUN_SCHEMA = "lang string, phrase string, words int, n long"


def split_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased, with ``b"."`` where a piece ends."""
    return text.lower().translate(_PLAIN).replace(b".", b" . ").split()


class Vocabulary(dict):
    """Numbers for a task's words, from 1; 0 ends a piece."""

    def __init__(self):
        super().__init__({b".": 0})
        self.size = 0
        self.hashes = np.zeros(1, np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.size += len(word)
        return number

    def slots(self, numbers: np.ndarray, words: int) -> np.ndarray:
        """For every place, the bit that stands for the phrase of ``words`` words there."""
        if len(self.hashes) < len(self):
            new = list(self)[len(self.hashes):]
            self.hashes = np.r_[self.hashes, np.array([xxh64_intdigest(word) for word in new], np.uint64)]
        found = self.hashes[numbers]
        places = len(numbers) - words + 1
        mixed = reduce(np.bitwise_xor, (found[k:k + places] >> np.uint64(k) for k in range(words)))
        return (mixed & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)


class HatTrie:
    """Counts of phrases, each packed into an integer with its first word on top.

    A table holds the subtrees of neighbouring words. When it grows too large it
    bursts in two, between two first words if it can, else between two next ones."""

    def __init__(self, shifts: list[int]):
        self.shifts = shifts
        self.firsts, self.tables = [0], [{}]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add sorted distinct ``keys``."""
        stops = [*np.searchsorted(keys, self.firsts[1:]).tolist(), len(keys)]
        start, grown = 0, []
        for at, (table, stop) in enumerate(zip(self.tables, stops, strict=True)):
            for key, count in zip(keys[start:stop].tolist(), counts[start:stop].tolist(), strict=True):
                table[key] = table.get(key, 0) + count
            start = stop
            if len(table) > TABLE_PHRASES:
                grown.append(at)
        for at in reversed(grown):
            self._burst(at)

    def _burst(self, at: int) -> None:
        keys = sorted(self.tables[at])
        middle = keys[len(keys) // 2]
        first = next(start for shift in self.shifts if (start := middle >> shift << shift) > keys[0])
        self.firsts.insert(at + 1, first)
        self.tables.insert(at + 1, {key: self.tables[at].pop(key) for key in keys[bisect_left(keys, first):]})
        for half in (at + 1, at):
            if len(self.tables[half]) > TABLE_PHRASES:
                self._burst(half)

    def __len__(self) -> int:
        return sum(map(len, self.tables))

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out whole tables as sorted runs, the largest first, until at most
        ``keep`` phrases are left."""
        left = len(self)
        for at in sorted(range(len(self.tables)), key=lambda at: -len(self.tables[at])):
            if left > keep and self.tables[at]:
                run = np.array(list(self.tables[at].items()), np.int64)
                left -= len(run)
                self.tables[at] = {}
                yield tuple(run[np.argsort(run[:, 0])].T)


class PhraseCounter:
    """Counts the phrases of one length in a task's texts, per language. The first
    round (two words) also gives counts of single words and of all words."""

    def __init__(self, words: int, frequent: np.ndarray | None):
        self.words, self.frequent = words, frequent
        self.bits = 63 // words
        self.shifts = [self.bits * k for k in reversed(range(words))]
        self.start_anew()

    def start_anew(self) -> None:
        self.vocabulary = Vocabulary()
        self.tries = defaultdict(lambda: HatTrie(self.shifts))

    def add(self, lang: str, words: list[bytes], ahead: int) -> None:
        """Count the phrases that start in ``words``, but for the last ``ahead``."""
        places = len(words) - ahead
        numbers = np.zeros(places + self.words - 1, np.int64)
        numbers[:len(words)] = np.fromiter(map(self.vocabulary.__getitem__, words), np.int64, len(words))
        keys = reduce(np.bitwise_or, (numbers[k:k + places] << shift for k, shift in enumerate(self.shifts)))
        counted = numbers[:places] > 0
        if self.frequent is not None:
            for k in range(1, self.words):
                counted &= numbers[k:k + places] > 0
            slots = self.vocabulary.slots(numbers, self.words - 1)
            known = (self.frequent[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
            counted &= known[:places] & known[1:places + 1]
        found, counts = np.unique(keys[counted], return_counts=True)
        if len(found):
            self.tries[lang].add(found, counts)

    def runs(self, everything: bool) -> Iterator[pa.RecordBatch]:
        """What has to leave memory now, as rows of phrases and counts."""
        anew = len(self.vocabulary) > 1 << (self.bits - 1) or self.vocabulary.size > VOCABULARY_BYTES
        if everything or anew or sum(map(len, self.tries.values())) > TRIE_PHRASES:
            names = pa.array(list(self.vocabulary), pa.binary())
            for lang, trie in self.tries.items():
                for keys, counts in trie.spill(0 if everything or anew else len(trie) // 2):
                    yield from self._rows(lang, names, keys, counts)
        if anew:
            self.start_anew()

    def _rows(self, lang: str, names: pa.Array, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for length in range(0 if self.frequent is None else self.words, self.words + 1):
            heads = keys >> (self.shifts[length - 1] if length else 63)
            starts = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]])
            sums = np.add.reduceat(counts, starts)
            ids = [keys[starts] >> shift & (1 << self.bits) - 1 for shift in self.shifts[:length]]
            full = ids[-1] > 0 if ids else np.ones(len(starts), bool)
            texts = [names.take(pa.array(column[full])) for column in ids]
            phrase = pc.binary_join_element_wise(*texts, b" ") if texts else pa.array([b""], pa.binary())
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(phrase), pa.string()), "phrase": phrase.cast(pa.string()),
                "words": pa.array([length] * len(phrase), pa.int32()), "n": pa.array(sums[full])})


def _counted(docs: DataFrame, words: int, frequent: np.ndarray | None, least: int) -> DataFrame:
    """``(lang, phrase, words, n)`` for phrases that occur ``least`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(words, frequent)
        at_once = min(WORDS_AT_ONCE, 1 << (counter.bits - 2))

        def count(lang: str, said: list[bytes]) -> Iterator[pa.RecordBatch]:
            for first in range(0, len(said), at_once):
                part = said[first:first + at_once + words - 1]
                counter.add(lang, part, max(len(part) - at_once, 0))
                yield from counter.runs(everything=False)

        for batch in batches:
            waiting = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                waiting[lang] += [*split_words(text.as_py()), b"."]
                if len(waiting[lang]) >= at_once:
                    yield from count(lang, waiting.pop(lang))
            for lang, said in waiting.items():
                yield from count(lang, said)
        yield from counter.runs(everything=True)

    sums = map_partitions(docs, run, RUN_SCHEMA).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return checkpointed(sums.where((F.col("n") >= least) | (F.col("words") == 0)))


def _map_of(phrases: DataFrame, words: int) -> np.ndarray:
    """Bits set for all ``phrases``, each of ``words`` words."""

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            vocabulary = Vocabulary()
            said = b" ".join(batch.column(0).cast(pa.binary()).to_pylist()).split(b" ")
            numbers = np.fromiter(map(vocabulary.__getitem__, said), np.int64, len(said))
            return {"slot": pa.array(vocabulary.slots(numbers, words)[::words])}

        return convert

    slots = map_batches(phrases.select("phrase"), start, "slot long")
    filled = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toArrow()
    table = np.zeros(1 << (MAP_BITS - 6), "<i8")
    table[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return table.view(np.uint8)


def count_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", phrase_words: int = PHRASE_WORDS,
                  least: int = LEAST_COUNT) -> DataFrame:
    """``(lang, phrase, words, n)``: how often each phrase of up to ``phrase_words``
    words occurs within a piece of text, where that is ``least`` times or more. The
    empty phrase has the number of all words of its language."""
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.col(f"`{text_col}`").alias("text")).where("text is not null")
    counts = found = _counted(texts, 2, None, least)
    for words in range(3, phrase_words + 1):
        found = _counted(texts, words, _map_of(found.where(F.col("words") == words - 1), words - 1), least)
        counts = counts.unionByName(found)
    return counts


def _joined(first: str, length: str) -> str:
    return f"array_join(slice(_words, {first}, {length}), ' ')"


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", phrase_words: int = PHRASE_WORDS,
                 least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """Per language, the ``reported`` best phrases of 2 to ``phrase_words`` words
    that occur ``least`` times or more: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase of ``a`` occurrences, cut into parts of ``l`` and ``r`` occurrences,
    scores ``1000000 * a * a / (l * r)``, rounded down, at its lowest-scoring cut.
    Phrases found mostly inside one longer phrase are left out. ``n`` is the number
    of words of the language. Documents without text have no words, those without a
    language share the language ``und``, and rows that occur twice count twice."""
    counts = count_phrases(docs, lang_col, text_col, phrase_words, least)
    phrases = counts.where("words > 1").withColumn("_words", F.split("phrase", " "))
    inner = (f"flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), "
             f"i -> {_joined('i', 's')})))")
    covered = (phrases.where("words > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "n")
               .groupBy("lang", "phrase").agg(F.max("n").alias("_longer")))
    alone = (phrases.join(covered, ["lang", "phrase"], "left")
             .where(F.coalesce(100 * F.col("_longer") < COVERED_PERCENT * F.col("n"), F.lit(True))))
    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), "words", "_words",
                        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr(_joined("1", "cut")).alias("first"),
                       F.expr(_joined("cut + 1", "words - cut")).alias("rest"))
    parts = counts.where("words > 0")
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    exact = "cast(1000000 as decimal(7, 0)) * (cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))"
    score = F.expr(f"({exact}) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("_cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "_cut.l",
                                              "_cut.r", "n", "_cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return collocations(documents(spark, root))
