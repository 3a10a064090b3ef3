"""URL filter: host and path rules, then a blocklist of canonical URLs.

A blocked Bloom filter of the listed URLs (one 512-bit block per URL, several
bits in it) lets through the pages that may be listed; an exact hash join with
the list removes its false positives. Pages that the filter excludes never take
part in the join with the list. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.session import checkpointed

#: Host and path rules: an allowed or blocked site, with all its subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Bits set for a URL, and listed URLs meant for a block of 512 bits.
BITS, PER_BLOCK = 6, 32

#: Query parameters that only track visitors.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"

_WORDS = [f"_w{i}" for i in range(8)]


#: Blocks of 64 bytes that may be sent to every task: 16 MB.
BROADCAST_BLOCKS = 1 << 18


def host_of(url: Column) -> Column:
    """Lower-case text between the first ``://`` and the path; else empty."""
    rest = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(rest, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for URLs of the same page: no scheme, ``www.``, fragment,
    tracking parameters or closing slash."""
    query = F.coalesce(F.regexp_extract(url, "(?s)^[^?#]*\\?([^#]*)", 1), F.lit(""))
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(f"^({TRACKING})="))), "&")
    page = F.concat(F.regexp_replace(host_of(url), "^www\\.", ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(query == "", page).otherwise(F.concat(page, F.lit("?"), query))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _bits(url: Column) -> list[Column]:
    """For each word of a block, the bits that ``url`` sets in it."""
    places = [F.shiftrightunsigned(F.xxhash64(F.lit(1), url), 9 * i).bitwiseAND(511) for i in range(BITS)]
    none = F.lit(0).cast("long")
    words = []
    for word in range(len(_WORDS)):
        bits = none
        for place in places:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
            bits = bits.bitwiseOR(F.when(F.shiftrightunsigned(place, 6) == word, bit).otherwise(none))
        words.append(bits)
    return words


def build_filter(listed: DataFrame, url_col: str = "url") -> tuple[DataFrame, int]:
    """The blocked Bloom filter of canonical ``url_col`` as one row per block in
    use, and its number of blocks."""
    blocks = max(1, -(-listed.count() // PER_BLOCK))
    url = F.col(url_col)
    rows = listed.select(F.pmod(F.xxhash64(url), F.lit(blocks)).alias("_block"),
                         *(bits.alias(word) for word, bits in zip(_WORDS, _bits(url), strict=True)))
    return checkpointed(rows.groupBy("_block").agg(*(F.bit_or(w).alias(w) for w in _WORDS))), blocks


def judge_pages(pages: DataFrame, listed: DataFrame, rules: dict[str, str] = RULES, id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every page. The longest
    fitting rule decides; without one, a page is blocked if ``listed`` (column
    ``url``) holds its canonical URL. A null URL has an empty host and path and
    is allowed."""
    url = F.col(url_col)
    cut = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"),
                       F.when(url.contains("://"), canonical(url)).alias("_url"))
    cut = cut.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    block_list = checkpointed(listed.select(canonical(F.col("url")).alias("_listed")).where("_listed <> ''").distinct())
    blocks, n_blocks = build_filter(block_list, "_listed")
    # Pages are probed where they lie while the filter is small enough to send to every task.
    send = F.broadcast if n_blocks <= BROADCAST_BLOCKS else lambda table: table
    block = F.when(F.col("rule").isNull(), F.pmod(F.xxhash64("_url"), F.lit(n_blocks)))
    probed = cut.withColumn("_block", block).join(send(blocks), "_block", "left")
    possible = F.lit(True)
    for word, bits in zip(_WORDS, _bits(F.col("_url")), strict=True):
        possible &= F.coalesce(F.col(word).bitwiseAND(bits) == bits, F.lit(False))
    probed = probed.select(*cut.columns, (F.col("_url").isNotNull() & possible).alias("_possible"))
    hits = probed.where("_possible").join(block_list, F.col("_url") == F.col("_listed"), "left")
    judged = hits.unionByName(probed.where("not _possible").withColumn("_listed", F.lit(None).cast("string")))
    is_listed = F.col("_listed").isNotNull()
    verdict = F.coalesce(F.create_map(*(F.lit(x) for rule in rules.items() for x in rule))[F.col("rule")],
                         F.when(is_listed, F.lit("block")).otherwise(F.lit("allow")))
    return judged.select(id_col, "host", "path", "rule", verdict.alias("verdict"))
