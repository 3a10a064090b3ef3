"""Operators on small tables with nulls, ties, repeats, odd texts and clashing
column names, against brute force. All texts are made up for the tests."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.byte_bpe import decode, encode
from sparkmart.llm.common import vocabulary_bytes
from sparkmart.llm.line_dedup import delete_repeated_runs
from sparkmart.llm.packing import cut, pack, pack_documents
from sparkmart.llm.pseudonyms import pseudonymize
from sparkmart.llm.quality_rules import STATISTICS, fit, judge, keep_good_documents, text_statistics
from sparkmart.llm.simhash_dedup import keep_one_per_group, near_duplicates
from sparkmart.llm.token_counts import count_tokens
from sparkmart.llm.topk_search import top_k
from sparkmart.llm.toxicity import learn, score
from sparkmart.llm.url_filter import judge_pages
from sparkmart.session import checkpointed

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, bits string"
LONG = " ".join(f"w{i}" for i in range(30_000))
TEXTS = [None, "", " \n\t", "one", "a b c\n\na b c\na b c", "A long line of ten words or more, for the run.\nnext",
         "a long line of ten words or more, for the run.", "A long line of ten words or more, for the run.\r\nlast", LONG, LONG,
         "# $ % é\u2003x\x85y"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "s", "extra", "extra") for i, t in enumerate(TEXTS)]
    return checkpointed(spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], SCHEMA))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_statistics_by_counting(docs):
    found = text_statistics(docs.select("doc_id", "text")).where("doc_id is not null").collect()
    for row in found:
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        assert [row[c] for c in STATISTICS] == [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                                len(lines) - len(set(lines)), len(repeated)]


def test_long_texts_have_no_false_repeats(spark):
    # Made-up words: the hashes of these two windows share their low 48 bits.
    text = " ".join(["a x3305 x1751 a x6223 x1024", *(f"w{i}" for i in range(40_000))])
    found = text_statistics(spark.createDataFrame([(text,), (f"{text} w7 w8 w9",)], "text string"))
    assert sorted(r.n_repeat_words for r in found.collect()) == [0, 6]


def test_outliers_go_and_ordinary_documents_stay(spark, empty):
    plain = [(i, " ".join(f"{'abcdefgh'[:3 + (i + j) % 5]}{j}" for j in range(60 + i % 40)), "en", "s") for i in range(120)]
    junk = [(1000 + i, " ".join(f"###{j}$$$" for j in range(80)), "en", "s") for i in range(10)]
    docs = spark.createDataFrame([*plain, *junk, (2000, "short", "en", "s"), (2001, None, None, None)],
                                 "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in keep_good_documents(docs).collect()} == set(range(120))
    statistics = checkpointed(text_statistics(empty.select("doc_id", "text", "lang", "source")))
    assert judge(statistics, fit(statistics)).count() == 0


def test_repeated_runs_are_deleted_after_their_first_copy(docs, empty):
    out = delete_repeated_runs(docs)
    texts = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and out.count() == docs.count()
    assert texts[5] == TEXTS[5] and texts[6] == TEXTS[6] and texts[7] == "last"
    assert texts[0] is None and texts[1] == "" and texts[4] == TEXTS[4] and texts[8] == LONG and texts[9] == ""
    assert delete_repeated_runs(empty).count() == 0


def test_runs_of_short_lines_count_together(spark):
    run = "one two three\nfour five six\nseven eight\nnine ten"
    rows = [(1, f"a\n{run}\nb"), (2, f"c\n{run}\nfour five six\nd"), (3, "four five six\nseven eight\ne")]
    out = {r.doc_id: r.text for r in delete_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: rows[0][1], 2: "c\nfour five six\nd", 3: rows[2][1]}


def test_near_duplicates_keep_the_least_id(docs, empty):
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[8] == groups[9] == 8 and groups[5] == 5 and groups[None] is None
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 3, 4, 5, 6, 7, 8, 10, None} - {
        i for i, least in groups.items() if i is not None and i > least}
    assert near_duplicates(empty).count() == 0


def test_encoding_round_trip_and_packing(docs, empty):
    vocabulary = vocabulary_bytes("byte_bpe_50k.tiktoken")
    for row in decode(encode(docs, vocabulary), vocabulary).where("doc_id is not null").collect():
        assert bytes(row.decoded).decode() == (TEXTS[row.doc_id] or "") and len(row.token_ids) == 4 * row.n_tokens
    pieces = checkpointed(cut(docs, vocabulary).drop("ids"))
    placed = pack(pieces, ["doc_id", "piece"]).orderBy("sequence_id", "offset").collect()
    assert len(placed) == pieces.count()
    ends = Counter()
    for row in placed:
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 2048
    assert pack(checkpointed(cut(empty, vocabulary).drop("ids")), ["doc_id", "piece"]).count() == 0


def test_packed_documents_keep_their_tokens(docs):
    vocabulary = vocabulary_bytes("byte_bpe_50k.tiktoken")
    tokens = {}
    for row in pack_documents(docs.where("doc_id is not null").distinct()).orderBy("doc_id", "piece").collect():
        assert len(row.ids) == 4 * row.length
        tokens[row.doc_id] = tokens.get(row.doc_id, b"") + row.ids
    whole = encode(docs, vocabulary).where("doc_id is not null").collect()
    assert tokens == {r.doc_id: bytes(r.token_ids) + bytes(4) for r in whole}


def test_counts_pseudonyms_and_scores_keep_every_row(spark, docs, empty):
    model = vocabulary_bytes("piece_bpe_32k.model")
    counts = {r.doc_id: r.n_words for r in count_tokens(docs, model).collect()}
    assert counts[0] == counts[2] == 0 and counts[8] == 30_000 and count_tokens(empty, model).count() == 0
    hidden = pseudonymize(docs, "key")
    assert hidden.select(docs.columns).exceptAll(docs).count() == 0 and hidden.agg(F.sum("n_pseudonyms")).first()[0] == 0
    labelled = spark.createDataFrame([(i, f"text {i} of many plain words" + (" you idiot" if i % 4 == 0 else ""), int(i % 4 == 0))
                                      for i in range(200)], "doc_id long, text string, toxic int")
    lexicon = learn(labelled)
    asked = spark.createDataFrame([(1, "such an 1d10t here"), (2, "such a day here"), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score(asked, lexicon).collect()}
    assert scores[1] > 0.5 > 0.3 > scores[2] == scores[3]
    assert score(docs, learn(labelled.where("false"))).count() == docs.count()


def test_urls_by_rule_and_list(spark):
    urls = ["http://a.example.net/en/1", "http://a.example.net/de/1", "https://EXAMPLE.com/de/x", "http://b.org/fr/", "http://b.org/x?ref=1#t",
            "http://www.b.org/x/", "http://b.org/y", None, "no scheme", "http://notexample.com/de/", "x://h?q=http://b.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://b.org/x",), (None,), ("junk",)], "url string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, listed).collect()}
    assert out == {0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("a.example.net", "/de/1", "net/", "block"),
                   2: ("example.com", "/de/x", "example.com/de/", "block"), 3: ("b.org", "/fr/", "org/fr/", "allow"),
                   4: ("b.org", "/x", None, "block"), 5: ("www.b.org", "/x/", None, "block"), 6: ("b.org", "/y", None, "allow"),
                   7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notexample.com", "/de/", None, "allow"),
                   10: ("h", "", None, "allow")}
    assert judge_pages(pages.where("false"), listed.where("false")).count() == 0


def test_top_matches_with_ties_and_odd_vectors(spark):
    rows = [(0, [1, 2]), (1, [3]), (2, [1, 2]), (3, None), (4, [None, 1]), (5, [-1, 0]), (None, [9, 9]), (6, [1, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k(vectors, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 5), (6, 5), (1, 3)]
    assert top_k(vectors.where("false"), F.col("vec_id") == 0).count() == 0
    repeated = vectors.union(vectors.where("vec_id = 0"))
    assert top_k(repeated, F.col("vec_id") == 0, k=3).orderBy("rank").collect() == found
