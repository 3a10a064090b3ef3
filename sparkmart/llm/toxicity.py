"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

The lexicon is learnt from labelled documents: word beginnings and whole words
that toxic documents hold far more often than others, weighted by their log
odds. Phrases in which such a word occurs in clean documents only are
exceptions. Texts are folded first, so that look-alike letters, accents and
digits written for letters do not hide a word. A document's score is a logistic
function of its matched weight relative to its length.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.common import documents, map_batches
from sparkmart.session import checkpointed
from sparkmart.sources.tables import source_scan

#: Labelled documents that the lexicon is learnt from, at most (about).
LEARNT_FROM = 20_000

#: Letters of a word beginning; share of toxic documents that a term must occur
#: in, and in how many at least; least log odds of a term; clean documents that
#: make a phrase an exception.
BEGINNINGS, SUPPORT, LEAST_DOCS, LEAST_ODDS, EXEMPT_DOCS = range(3, 11), 0.01, 3, 2.5, 3

#: Score from which a document is predicted to be toxic.
THRESHOLD = 0.3

# Cyrillic and Greek letters that look like Latin ones, and those they look like.
_ALIKE = dict(zip("абвгеёзіїјкмнорсѕтухԁαβγεηικνορτυχω", "a6breeziijkmhopcstyxdabyenikvoptuxw", strict=True))
# Letters with marks and full-width letters stand for their plain forms.
_PLAIN = {c: base for c in map(chr, [*range(0xC0, 0x250), *range(0xFF01, 0xFF5F)])
          if (base := unicodedata.normalize("NFKD", c)[0].lower()) != c and base.isascii()}
# Invisible characters.
_HIDDEN = dict.fromkeys("­​‌‍⁠﻿")
_FOLD = str.maketrans(_PLAIN | _ALIKE | _HIDDEN)
# Digits and signs written for letters.
_DIGITS = str.maketrans("013457@$", "oieastas")
_FOR_LETTERS = re.compile(r"[013457@$]+(?=[^\W\d_])")
_BETWEEN = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Lower-case words with one space before and after each."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(_FOLD)
    text = _FOR_LETTERS.sub(lambda match: match[0].translate(_DIGITS), text)
    return f" {_BETWEEN.sub(' ', text).strip()} "


class Lexicon:
    """Terms with weights, and exception phrases. A term begins with a space and
    matches where a word begins; one that also ends with a space is a word."""

    def __init__(self, weights: dict[str, float], exceptions: set[str] = frozenset(), slope=(0.0, 0.0)):
        self.weights, self.exceptions, self.slope = weights, exceptions, slope

    def matcher(self):
        """Function from a folded text to ``(start, term)`` of every match
        outside the exception phrases."""
        automaton = ahocorasick.Automaton()
        for term in {*self.weights, *self.exceptions}:
            automaton.add_word(term, term)
        if not len(automaton):
            return lambda folded: []
        automaton.make_automaton()

        def matches(folded: str) -> list[tuple[int, str]]:
            found = [(end + 1 - len(term), term) for end, term in automaton.iter(folded)]
            exempt = [(at, at + len(term)) for at, term in found if term in self.exceptions]
            return [(at, term) for at, term in found if term in self.weights
                    and not any(a <= at and at + len(term) <= b for a, b in exempt)]

        return matches

    def strength(self, folded: str, matches: list[tuple[int, str]]) -> float:
        """Matched weight per hundred words, on a logarithmic scale."""
        return math.log1p(100 * sum(self.weights[term] for _, term in matches) / max(folded.count(" ") - 1, 1))


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) >= n} | {f" {w} " for w in words if len(w) > 2}


def _count(sample: DataFrame, begin) -> DataFrame:
    """``(term, toxic, clean)``: documents of either kind that hold each term.
    ``begin`` runs once per task and returns the function from a folded text to
    its terms."""

    def start():
        terms_of = begin()

        def convert(batch: pa.RecordBatch) -> dict:
            toxic, clean = Counter(), Counter()
            for label, folded in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                (toxic if label else clean).update(terms_of(folded))
            terms = [*(toxic | clean)]
            return {"term": pa.array(terms, pa.string()), "toxic": pa.array([toxic[t] for t in terms], pa.int64()),
                    "clean": pa.array([clean[t] for t in terms], pa.int64())}

        return convert

    return (map_batches(sample, start, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def choose_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the terms worth keeping: of nested terms, the longest that
    loses no toxic documents, and then none that a shorter kept one covers."""
    covered = defaultdict(int)
    for term, (hits, _) in counts.items():
        if not term.endswith(" "):
            covered[term[:-1]] = max(covered[term[:-1]], hits)
    kept: dict[str, float] = {}
    for term in sorted(counts, key=len):
        hits, misses = counts[term]
        odds = math.log((hits + 0.5) / (toxic + 1)) - math.log((misses + 0.5) / (clean + 1))
        nested = any(term[:n] in kept for n in range(2, len(term)))
        if odds >= LEAST_ODDS and not nested and covered[term] < 0.95 * hits:
            kept[term] = odds
    return kept


def fit_slope(strengths: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression, kept finite by a small
    penalty. Each strength and label stands for ``counts`` texts."""
    x, beta = np.stack([np.ones_like(strengths), strengths], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        beta += np.linalg.solve(hessian, x.T @ (counts * (labels - p)) - 0.01 * beta)
    return float(beta[0]), float(max(beta[1], 0.0))


def learn(labelled: DataFrame, learnt_from: int = LEARNT_FROM) -> Lexicon:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``toxic``). Above
    ``learnt_from`` rows a sample of about that many is used, chosen by a hash of
    the id; of texts that copy one another, mostly one counts."""
    total = labelled.select("toxic").where("toxic is not null").count()
    share = min(1.0, learnt_from / max(total, 1))
    chosen = labelled.where(F.col("toxic").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))))

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            folded = [fold(text or "") for text in batch.column(1).to_pylist()]
            words = [text.split() for text in folded]
            same = [min((xxhash.xxh64_intdigest(" ".join(w[i:i + 5])) for i in range(max(1, len(w) - 4))), default=0) >> 1
                    for w in words]
            return {"toxic": batch.column(0), "folded": pa.array(folded, pa.string()), "same": pa.array(same, pa.int64())}

        return convert

    sample = checkpointed(map_batches(chosen.select(F.col("toxic").cast("int").alias("toxic"), "text"), start,
                                      "toxic int, folded string, same long")
                          .groupBy("same", "toxic").agg(F.min("folded").alias("folded")).select("toxic", "folded"))
    toxic, clean = (sample.where(F.col("toxic") == k).count() for k in (1, 0))
    support = max(LEAST_DOCS, SUPPORT * toxic)
    candidates = _count(sample.where("toxic = 1"), lambda: _terms).where(F.col("toxic") >= support)
    wanted = {r.term for r in candidates.collect()}
    counts = _count(sample, lambda: lambda folded: _terms(folded) & wanted).where(F.col("toxic") >= support).collect()
    lexicon = Lexicon(choose_terms({r.term: (r.toxic, r.clean) for r in counts}, toxic, clean))

    def phrases_of(matches):
        def phrases(folded: str) -> set[str]:
            found = set()
            for at, _ in matches(folded):
                end = folded.index(" ", at + 1)
                before, after = folded.rfind(" ", 0, at), folded.find(" ", end + 1)
                found |= {folded[before:end + 1]} if before >= 0 else set()
                found |= {folded[at:after + 1]} if after >= 0 else set()
            return found
        return phrases

    exempt = _count(sample, lambda: phrases_of(lexicon.matcher()))
    lexicon.exceptions = {r.term for r in exempt.where((F.col("toxic") == 0) & (F.col("clean") >= EXEMPT_DOCS)).collect()}

    def rate():
        matches = lexicon.matcher()

        def convert(batch: pa.RecordBatch) -> dict:
            return {"toxic": batch.column(0),
                    "strength": pa.array([lexicon.strength(x, matches(x)) for x in batch.column(1).to_pylist()], pa.float64())}

        return convert

    # Most texts have no match and hence one strength, so they are counted before they leave their tasks.
    rated = map_batches(sample, rate, "toxic int, strength double").groupBy("strength", "toxic").count().collect()
    lexicon.slope = fit_slope(*np.array(sorted(map(tuple, rated)), float).reshape(-1, 3).T)
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_matches, score)`` per document; a null text counts as empty."""

    def start():
        matches, (base, slope) = lexicon.matcher(), lexicon.slope

        def convert(batch: pa.RecordBatch) -> dict:
            counts, scores = [], []
            for text in batch.column(1):
                folded = fold(text.as_py() or "")
                found = matches(folded)
                counts.append(len(found))
                scores.append(1 / (1 + math.exp(-base - slope * lexicon.strength(folded, found))))
            return {id_col: batch.column(0), "n_matches": pa.array(counts, pa.int64()), "score": pa.array(scores, pa.float64())}

        return convert

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), start, f"`{id_col}` {kind}, n_matches long, score double")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a lexicon learnt from three quarters of the
    labels; ``held_out`` marks the documents of the last quarter."""
    docs = documents(spark, root).select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = source_scan(spark, root, "labels").select("doc_id", "toxic").where(~held_out)
    lexicon = learn(docs.join(labels, "doc_id"))
    return score(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score",
                                       (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_matches")
