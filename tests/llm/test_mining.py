"""Prefix tries, collocations and license scans on small tables with nulls, ties,
repeats and clashing column names, against brute force. All texts are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkmart.llm import collocations as C
from sparkmart.llm.license_scan import LICENSES, scan_licenses
from sparkmart.llm.prefix_trie import shared_prefixes

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def brute_trie(paths):
    members, children = defaultdict(list), Counter()
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    rows = set()
    for prefix, convs in members.items():
        under = [p for p in members if p[:len(prefix)] == prefix]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in under if p)
        ended = sorted(c for c in convs if len(paths[c]) == len(prefix))
        rows.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), children[prefix],
                  sum(not children[p] for p in under), saved, hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_prefix_trie(spark, seed):
    # Made-up chats of up to eleven turns from few texts, so that many paths part late.
    rng = random.Random(seed)
    paths = {}
    for conv in range(-3, 60):
        path = list(rng.choice([*paths.values(), ()]))[:rng.randrange(12)]
        path += [(rng.choice(["user", ""]), rng.choice(["", "hi there", "one two three"])) for _ in range(rng.randrange(4))]
        paths[conv] = tuple(path[:11])
    rows = [(conv, at or None, role or None, text or None, "x", "y") for conv, path in paths.items()
            for at, (role, text) in enumerate(path)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x", "y")], TURNS)
    ids = spark.createDataFrame([(conv,) for conv in [*paths, 5, None]], "conv_id long")
    found = shared_prefixes(turns, ids)
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert {tuple(r) for r in found.select(*columns).collect()} == brute_trie(paths)


def test_prefix_trie_of_nothing(spark):
    assert shared_prefixes(spark.createDataFrame([], TURNS)).collect() == []


WORDS = ["new", "york", "city", "the", "The", "a", "é", "x-y"]


def made_up_texts():
    rng = random.Random(7)
    texts = [" ".join(rng.choice([*WORDS, "new york", "new york city.", "san\tjose,", "st\nlo"]) for _ in range(rng.randrange(40)))
             for _ in range(150)]
    return [*zip(texts, [None, "und", "en"] * 50, strict=True), (None, "en"), ("", "en"), (" \t.,", None), (texts[0], "en")]


def brute_phrases(rows, longest, least):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").replace("T", "t")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, held in counts.items():
        total = sum(n for phrase, n in held.items() if len(phrase) == 1)
        often = {p: n for p, n in held.items() if len(p) > 1 and n >= least}
        inner = {p[i:i + size] for p, n in often.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                 if 100 * n >= 50 * often[p[i:i + size]]}
        rows = []
        for phrase, n in often.items():
            if phrase not in inner:
                score, _, left, right = min((1000000 * n * n // (held[phrase[:k]] * held[phrase[k:]]), k, held[phrase[:k]],
                                             held[phrase[k:]]) for k in range(1, len(phrase)))
                rows.append((-score, -n, " ".join(phrase).encode(), left, right))
        for rank, (score, n, phrase, left, right) in enumerate(sorted(rows)[:20], 1):
            yield lang, rank, phrase.decode(), -n, left, right, total, -score


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations(spark, longest):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, phrase string").repartition(3)
    found = C.collocations(docs, phrase_words=longest, least=4, reported=20)
    assert sorted(map(tuple, found.collect())) == sorted(brute_phrases(rows, longest, 4))


def test_tries_that_burst_and_spill_lose_no_count(monkeypatch):
    monkeypatch.setattr(C, "TABLE_PHRASES", 8)
    monkeypatch.setattr(C, "TRIE_PHRASES", 50)
    monkeypatch.setattr(C, "VOCABULARY_BYTES", 200)
    rng = random.Random(1)
    counter, counts, want = C.PhraseCounter(2, None), Counter(), Counter()
    for _ in range(40):
        words = [f"w{int(rng.paretovariate(0.7)) % 300}".encode() for _ in range(50)]
        counter.add("en", [*words, b"."], 0)
        for size in (1, 2):
            want.update(b" ".join(words[i:i + size]).decode() for i in range(len(words) - size + 1))
        for run in counter.runs(everything=False):
            counts.update(dict(zip(run["phrase"].to_pylist(), run["n"].to_pylist(), strict=True)))
    for run in counter.runs(everything=True):
        counts.update(dict(zip(run["phrase"].to_pylist(), run["n"].to_pylist(), strict=True)))
    assert counts.pop("") == 2000
    assert counts == want


NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "SPDX-License-Identifier: MIT": "mit",
    "see https://creativecommons.org/licenses/by-sa/4.0/ for terms": "cc-by-sa-4.0",
    "This is licensed under the GNU General Public License, version 3": "gpl,gpl-3",
    "Redistribution and use in source and binary forms": "permissive",
    "All rights reserved. Released under the MIT License. all-rights  reserved": "mit,reserved",
    "ein Kind mit Hund und general terms": "",
}


def test_license_scan(spark):
    texts = [*NOTICES, None, "", "...", "CC BY", "cc\nby " * 500]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate([*texts, texts[0]])],
                                 "doc_id long, text string, labels string, n_words string")
    rows = {}
    for row in scan_licenses(docs).collect():
        assert rows.setdefault(row["row"]["doc_id"], row) == row
        text = (row["row"]["text"] or "").lower()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [i for phrase in ("cc by", "general public license", "all rights reserved") for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(places, default=None), max(places, default=None))
        assert (row.score > 0) == bool(row.labels)
    assert [rows[i].labels for i in range(len(NOTICES))] == list(NOTICES.values())
    assert rows[len(texts) - 1].n_base == 500
    assert scan_licenses(docs.where(F.lit(False))).collect() == []


def test_every_license_is_found_by_name_and_tag(spark):
    # Made-up notices for all licenses.
    notices = []
    for label, names, tag in LICENSES:
        for name in names:
            name = re.sub(r"\(\?:([^|()]*)[^()]*\)\??", r"\1", name.replace("[cs]", "s")).replace(" ?", "")
            notices.append((label, f"It is released under the terms of the {name}, version 2.0."))
        notices.append((label, f"SPDX-License-Identifier: {tag.replace(' ', '-')}"))
    docs = spark.createDataFrame(notices, "label string, text string")
    missed = [row["row"] for row in scan_licenses(docs).collect()
              if not any(found.startswith(row["row"]["label"]) for found in row.labels.split(","))]
    assert not missed
