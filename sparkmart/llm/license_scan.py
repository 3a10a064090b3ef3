"""License notices in documents, found by ordered signature rules.

Several hundred regular expressions describe how licenses are named: by tag, by
address, in a grant ("licensed under ...") or by title alone. Texts without a
keyword of any rule are skipped. In the others, every word that may start a notice
gives a short window, and only the rules that start with this word are tried on it.

Rules are ordered by how sure they are. A detection that lies inside a detection of
a rule as sure or surer is dropped, so "GNU General Public License" within "licensed
under the GNU General Public License, version 3" does not count again. One pass over
a document's detections, ordered by place, settles that. Everything runs on built-in
functions, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.common import documents

#: Phrases that are always reported, with their labels. They may not overlap themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licenses: label, names as regular expressions over lower-case words, and SPDX identifier.
#: A name's first word is plain text.
LICENSES = (
    ("apache", ("apache software licen[cs]e", "apache licen[cs]e", "apache"), "apache"),
    ("mit", ("mit x11 licen[cs]e", "mit licen[cs]e", "expat licen[cs]e", "mit"), "mit"),
    ("mit-0", ("mit no attribution",), "mit 0"),
    ("bsd-2-clause", ("bsd 2 clause", "simplified bsd", "freebsd licen[cs]e"), "bsd 2 clause"),
    ("bsd-3-clause", ("bsd 3 clause", "new bsd", "modified bsd", "revised bsd"), "bsd 3 clause"),
    ("bsd-4-clause", ("bsd 4 clause", "original bsd"), "bsd 4 clause"),
    ("bsd-zero-clause", ("zero clause bsd", "bsd zero clause"), "0bsd"),
    ("bsd", ("bsd style licen[cs]e", "bsd licen[cs]e", "bsd"), "bsd"),
    ("isc", ("isc licen[cs]e", "isc"), "isc"),
    ("agpl", ("gnu affero general public licen[cs]e", "affero general public licen[cs]e", "gnu agpl", "agpl"), "agpl"),
    ("lgpl", ("gnu (?:lesser|library) general public licen[cs]e", "lesser general public licen[cs]e", "gnu lgpl", "lgpl"),
     "lgpl"),
    ("gpl", ("gnu general public licen[cs]e", "gnu public licen[cs]e", "general public licen[cs]e", "gnu gpl", "gpl"), "gpl"),
    ("gfdl", ("gnu free documentation licen[cs]e", "free documentation licen[cs]e", "gnu fdl", "gfdl"), "gfdl"),
    ("mpl", ("mozilla public licen[cs]e", "mpl"), "mpl"),
    ("epl", ("eclipse public licen[cs]e", "epl"), "epl"),
    ("edl", ("eclipse distribution licen[cs]e",), "edl"),
    ("eupl", ("european union public licen[cs]e", "eupl"), "eupl"),
    ("cddl", ("common development and distribution licen[cs]e", "cddl"), "cddl"),
    ("cpl", ("common public licen[cs]e",), "cpl"),
    ("ipl", ("ibm public licen[cs]e",), "ipl"),
    ("artistic", ("artistic licen[cs]e", "perl artistic licen[cs]e"), "artistic"),
    ("boost", ("boost software licen[cs]e", "boost licen[cs]e"), "bsl"),
    ("zlib", ("zlib libpng licen[cs]e", "zlib licen[cs]e"), "zlib"),
    ("libpng", ("libpng licen[cs]e",), "libpng"),
    ("unlicense", ("unlicense",), "unlicense"),
    ("wtfpl", ("wtfpl",), "wtfpl"),
    ("cc0", ("cc0", "creative commons zero"), "cc0"),
    ("cc-by-nc-sa", ("cc by nc sa", "creative commons attribution non ?commercial share ?alike"), "cc by nc sa"),
    ("cc-by-nc-nd", ("cc by nc nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"), "cc by nc nd"),
    ("cc-by-nc", ("cc by nc", "creative commons attribution non ?commercial"), "cc by nc"),
    ("cc-by-nd", ("cc by nd", "creative commons attribution no ?deriv(?:ative)?s"), "cc by nd"),
    ("cc-by-sa", ("cc by sa", "creative commons attribution share ?alike"), "cc by sa"),
    ("cc-by", ("cc by", "creative commons attribution"), "cc by"),
    ("odbl", ("open database licen[cs]e", "odbl"), "odbl"),
    ("odc-by", ("open data commons attribution",), "odc by"),
    ("pddl", ("public domain dedication and licen[cs]e",), "pddl"),
    ("ofl", ("sil open font licen[cs]e", "open font licen[cs]e"), "ofl"),
    ("ogl", ("open government licen[cs]e",), "ogl uk"),
    ("osl", ("open software licen[cs]e",), "osl"),
    ("afl", ("academic free licen[cs]e",), "afl"),
    ("lppl", ("latex project public licen[cs]e", "lppl"), "lppl"),
    ("ms-pl", ("microsoft public licen[cs]e",), "ms pl"),
    ("ms-rl", ("microsoft reciprocal licen[cs]e",), "ms rl"),
    ("python", ("python software foundation licen[cs]e", "psf licen[cs]e"), "psf"),
    ("php", ("php licen[cs]e",), "php"),
    ("ruby", ("ruby licen[cs]e",), "ruby"),
    ("openssl", ("openssl licen[cs]e",), "openssl"),
    ("postgresql", ("postgresql licen[cs]e",), "postgresql"),
    ("ncsa", ("university of illinois ncsa", "ncsa licen[cs]e"), "ncsa"),
    ("w3c", ("w3c software (?:notice and )?licen[cs]e", "w3c licen[cs]e"), "w3c"),
    ("bsl-1.1", ("business source licen[cs]e",), "busl"),
    ("sspl", ("server side public licen[cs]e", "sspl"), "sspl"),
    ("elastic", ("elastic licen[cs]e",), "elastic"),
)

#: Notices without a license's name: label and expression.
GENERAL = (
    ("public-domain", "(?:released|dedicated|placed|committed) (?:in|into|to) the public domain"),
    ("permissive", "permission is hereby granted free of charge"),
    ("permissive", "permission to use copy modify and(?: or)? distribute"),
    ("permissive", "redistribution and use in source and binary forms"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "unauthorized copying of this"),
    ("proprietary", "unauthorised copying of this"),
    ("commercial", "(?:licensed|available) under a commercial licen[cs]e"),
)

#: How a grant starts, and a version at the end of a name.
GRANTED = ("licensed", "released", "distributed", "published", "available", "provided")
VERSION = r"(?: licen[cs]e)?(?: (?:version|v))?(?: v?([0-9]+(?: [0-9]+)?))?"

#: How sure a kind of rule is: by tag or address, by grant, by title, by general notice.
TAG, GRANT, TITLE, NOTICE = 1, 2, 3, 4
SURE = {TAG: 1.0, GRANT: 0.9, TITLE: 0.7, NOTICE: 0.5}

#: A text without any of these holds no notice that a rule describes.
KEYWORDS = ("licens", "licenc", "gpl", "spdx", "bsd", "creative", "domain", "permission", "redistribution", "proprietary",
            "copying", "attribution", *GRANTED)

#: Words in a window, and what lies between words.
WINDOW_WORDS, BETWEEN = 24, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def signature_rules() -> list[tuple[int, str, str]]:
    """``(rank, label, expression)`` of every rule, surest first. A name of one
    word counts in a grant or tag only, as it may mean something else."""
    rules = []
    for label, names, tag in LICENSES:
        rules.append((TAG, label, f"spdx license identifier {tag}{VERSION}"))
        rules.append((TAG, label, f"opensource org licenses? {tag}{VERSION}"))
        if tag.startswith("cc "):
            rules.append((TAG, label, f"creativecommons org licenses {tag[3:]}{VERSION}"))
        for name in names:
            rules.append((GRANT, label, f"(?:{'|'.join(GRANTED)}) under (?:the )?(?:terms of )?(?:the )?{name}{VERSION}"))
            if " " in name:
                rules.append((TITLE, label, f"{name}{VERSION}"))
    rules += [(NOTICE, label, f"{notice}()") for label, notice in GENERAL]
    return sorted(rules, key=lambda rule: rule[0])


def _by_first_word(phrases: dict[str, str]) -> dict[str, list[str]]:
    """For every word that starts a phrase or rule, those that it starts, in SQL."""
    found = defaultdict(list)
    for rank, label, expression in [*((0, label, f"{phrase}()") for phrase, label in phrases.items()), *signature_rules()]:
        head = expression.split(" ")[0]
        for word in head.removeprefix("(?:").removesuffix(")").split("|"):
            found[word].append(f"struct({rank} as rank, '{label}' as label, '^ {expression}(?= )' as rule)")
    return found


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _group(text: Column, expression: Column, group: int) -> Column:
    return F.call_function("regexp_extract", text, expression, F.lit(group))


def _detections(window: Column, rules: Column) -> Column:
    """The rules that match at the start of a window, the longest match first."""
    tried = F.transform(F.element_at(rules, F.substring_index(F.ltrim(window), " ", 1)), lambda rule: F.struct(
        (-_spaces(_group(window, rule["rule"], 0))).alias("words"), rule["rank"].alias("rank"),
        F.concat_ws("-", rule["label"], F.nullif(F.replace(_group(window, rule["rule"], 1), F.lit(" "), F.lit(".")),
                                                 F.lit(""))).alias("label")))
    return F.array_sort(F.filter(tried, lambda match: match["words"] < 0))


def _with(state: Column, **changes: Column) -> Column:
    """The scan's state with some fields changed."""
    names = ("at", "ends", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    return F.struct(*(changes.get(name, state[name]).alias(name) for name in names))


def _take(state: Column, match: Column) -> Column:
    """The state after one more detection. ``ends`` holds, for every rank, how far
    the detections so far reach; they all start at or before this one."""
    end = state["at"] - match["words"]
    inside = F.exists(F.slice(state["ends"], 1, match["rank"] + 1), lambda reached: reached >= end)
    base = match["rank"] == 0
    reached = F.transform(state["ends"], lambda far, rank: F.when(rank == match["rank"], F.greatest(far, end)).otherwise(far))
    sure = F.element_at(F.array(*(F.lit(SURE[max(rank, TAG)] if rank else SURE[TITLE]) for rank in range(NOTICE + 1))),
                        match["rank"] + 1)
    label = F.array(match["label"])
    return F.when(inside & ~base, state).otherwise(_with(
        state, ends=reached, n_base=state["n_base"] + base.cast("long"),
        first_word=F.when(base, F.least(state["first_word"], state["at"])).otherwise(state["first_word"]),
        last_word=F.when(base, state["at"]).otherwise(state["last_word"]),
        base_labels=F.when(base, F.array_union(state["base_labels"], label)).otherwise(state["base_labels"]),
        labels=F.array_union(state["labels"], label), score=F.greatest(state["score"], sure)))


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` as a struct ``row`` beside what its text says about licenses.

    Words are runs of letters, digits and characters beyond ASCII, in lower case
    where they are A-Z. ``n_words`` counts them. ``n_base`` is the number of places
    where one of ``phrases`` stands, ``first_word`` and ``last_word`` the first and
    last of these places, in words from 0, or null. ``base_labels`` are the labels of
    these phrases, ``labels`` those of all detections that count, both distinct,
    sorted and joined by commas. ``score`` is how sure the surest detection is, from
    0 (none) to 1. A null text counts as empty; equal rows give equal results."""
    rules = _by_first_word(phrases)
    words = "[^" + BETWEEN[1:]
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    small = F.lower(text)
    needed = reduce(or_, [*(small.contains(keyword) for keyword in KEYWORDS), *(
        reduce(and_, (small.contains(word) for word in phrase.split(" "))) for phrase in phrases)])
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(F.concat(F.lit("."), F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), BETWEEN, " ")),
                        upper, upper.lower())
    heads = f" (?:{'|'.join(sorted(rules))}) "
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).select(
        "row", F.regexp_count(text, F.lit(words)).cast("long").alias("n_words"),
        F.when(needed, plain).alias("plain"))
    window = f"(?=( [^ ]+(?: [^ ]+){{0,{WINDOW_WORDS - 1}}} ))(?={heads})"
    lookup = F.expr(f"map({', '.join(f"'{word}', array({', '.join(held)})" for word, held in rules.items())})")
    rows = rows.select("row", "n_words", F.split("plain", f"(?={heads})", -1).alias("between"),
                       F.regexp_extract_all("plain", F.lit(window), F.lit(1)).alias("windows"))
    nothing = F.lit(None).cast("long")
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array_repeat(F.lit(-1).cast("long"), NOTICE + 1).alias("ends"),
                     F.lit(0).cast("long").alias("n_base"), nothing.alias("first_word"), nothing.alias("last_word"),
                     F.array().cast("array<string>").alias("base_labels"), F.array().cast("array<string>").alias("labels"),
                     F.lit(0.0).alias("score"))
    places = F.transform("windows", lambda window, at: F.struct(
        _spaces(F.get("between", at)).alias("before"), _detections(window, lookup).alias("found")))
    scanned = F.aggregate(places, state, lambda so_far, place: F.aggregate(
        place["found"], _with(so_far, at=so_far["at"] + place["before"]), _take))
    found = rows.select("row", "n_words", F.when(F.size("windows") > 0, scanned).alias("found"))
    joined = {name: F.coalesce(F.array_join(F.array_sort(F.col("found")[name]), ","), F.lit("")).alias(name)
              for name in ("base_labels", "labels")}
    return found.select("row", "n_words", F.coalesce("found.n_base", F.lit(0).cast("long")).alias("n_base"),
                        "found.first_word", "found.last_word", *joined.values(),
                        F.coalesce("found.score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of every document."""
    return scan_licenses(documents(spark, root).select("doc_id", "text")).select("row.doc_id", "*").drop("row")
