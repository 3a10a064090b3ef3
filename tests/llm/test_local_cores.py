"""The per-text parts of the operators against brute force and public libraries."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from sparkmart.llm.byte_bpe import SPLIT_PATTERN, Encoder, parse_ranks
from sparkmart.llm.common import vocabulary_bytes
from sparkmart.llm.packing import Places, plan_sequences
from sparkmart.llm.pseudonyms import Permutation, Pseudonyms, luhn_digit
from sparkmart.llm.simhash_dedup import BANDS, Tree, fingerprint, shard_links, split_links
from sparkmart.llm.token_counts import WORD_START, PrefixTrie, unigram_scores
from sparkmart.llm.topk_search import choose_pivots, search_block
from sparkmart.llm.toxicity import Lexicon, fit_slope, fold

# Characters invented to upset tokenisers.
ODD = "ab \n\t\r\x0b\x0c\x1c\x85\xa0　é1½٣'sdlIREre漢字😀́\x00.!$"


def odd_texts(count, length=30):
    chance = random.Random(1)
    return ["".join(chance.choice(ODD) for _ in range(chance.randint(0, length))) for _ in range(count)]


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_byte_bpe_equals_the_public_encoder(name):
    import tiktoken
    ranks = parse_ranks(vocabulary_bytes(name))
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    mine = Encoder(ranks)
    for text in [*odd_texts(2000), "ab" * 5000, "", "hello's  world"]:
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == public.encode_ordinary(text)


def test_packing_vocabulary_equals_its_other_form():
    import tiktoken
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(vocabulary_bytes("byte_bpe_50k.json").decode())
    whole.encode_special_tokens = True
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                               mergeable_ranks=parse_ranks(vocabulary_bytes("byte_bpe_50k.tiktoken")))
    texts = [*odd_texts(2000), "<|endoftext|> a"]
    assert [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)] == [public.encode_ordinary(t) for t in texts]


@pytest.mark.parametrize("counts", [{}, {2048: 3}, {1: 5000}, {1500: 2, 600: 1, 300: 2, 248: 2}, {1025: 7, 1023: 7, 3: 1},
                                    dict(Counter(random.Random(3).choices(range(1, 2049), k=3000)))])
def test_every_piece_gets_a_place_of_its_own(counts):
    places = Places(plan_sequences(counts))
    used = {}
    for length, count in counts.items():
        for sequence, offset in zip(*places.find(np.full(count, length), np.arange(count)), strict=True):
            used.setdefault(int(sequence), []).append((int(offset), length))
    total = sum(length * count for length, count in counts.items())
    assert sum(length for pieces in used.values() for _, length in pieces) == total
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(used) <= 11 / 9 * -(-total // 2048) + 1 or min(counts) > 1024


def test_a_smallest_piece_gives_way_to_two_that_fit_better():
    assert plan_sequences({60: 1, 30: 1, 20: 1, 19: 1}, 100)[0] == ([60, 20, 19], 1)


def test_permutations_are_one_to_one_and_keyed():
    for size in (1, 2, 3, 10, 97, 1000):
        assert sorted(Permutation("k")(i, size, "x") for i in range(size)) == list(range(size))
    assert [Permutation("a")(i, 1000, "x") for i in range(9)] != [Permutation("b")(i, 1000, "x") for i in range(9)]


# Personal data made up for this test.
@pytest.mark.parametrize("text", ["4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32", "123-45-6789", "2020-02-29", "10.0.0.1",
                                  "bob.smith3@mail.example", "+49 30 1234567", "+1 (578) 555-6437", "555-123-4567"])
def test_pseudonyms_keep_their_format(text):
    names = Pseudonyms("key")
    changed = names.text(f"x {text} y")[2:-2]
    assert changed != text and names.found == 1
    def shape(value):
        return "".join("9" if c.isdigit() else "a" if c.islower() else c for c in value)

    assert text == "10.0.0.1" or shape(changed) == shape(text)
    assert names.text(f"{text}\n{text}") == f"{changed}\n{changed}"


def test_invalid_values_and_other_numbers_stay():
    text = "4111 1111 1111 1112, 000-12-3456, 2020-13-01, 999.1.1.1, version 1.2.3, 12345 and 3.14"
    assert Pseudonyms("key").text(text) == text
    card = Pseudonyms("key").text("4111111111111111")
    assert luhn_digit(card[:-1]) == card[-1]


# Numbers made up for the test, as public examples of their formats.
@pytest.mark.parametrize(("before", "value", "after"), [
    ("", "4111111111111111", " 123"), ("", "4111111111111111", " 12/26"), ("", "4111 1111 1111 1111", " 12/26"),
    ("", "ES91 2100 0418 4502 0005 1332", " BIC"), ("", "ES91 2100 0418 4502 0005 1332", " CODE AB"),
    ("12 ", "4111111111111111", ""), ("1 ", "4111-1111-1111-1111", " 12"), ("AB12 ", "DE89370400440532013000", " BIC"),
    ("", "+49 1512 3456 789", " 2024 2025")])
def test_values_among_other_groups_get_their_own_pseudonym(before, value, after):
    names = Pseudonyms("key")
    alone = names.text(value)
    assert alone != value and names.text(before + value + after) == before + alone + after


def test_rows_of_small_numbers_stay():
    text = "12 15 18 22 25 31 35 40 42 48 51 57 60 66 71 75 83 88 90 97"
    assert Pseudonyms("key").text(text) == text


@pytest.mark.parametrize("text", ["12/25/1990", "2020-02-09T10:00:00", "555 123 4567", "(555) 123-4567x12", "jané@example.com"])
def test_common_ways_to_write_personal_data(text):
    # Made-up values.
    found = Pseudonyms("key").text(f"see {text} now")
    shape = [c if not c.isalnum() else c.isdigit() for c in found[4:-4]]
    assert text not in found and shape == [c if not c.isalnum() else c.isdigit() for c in text]


def test_one_day_has_one_pseudonym():
    year, month, day = Pseudonyms("key").text("2020-02-09").split("-")
    assert Pseudonyms("key").text("09.02.2020") == f"{day}.{month}.{year}"


def test_shared_prefix_scores_equal_separate_ones():
    scores = unigram_scores(vocabulary_bytes("piece_bpe_32k.model"))
    trie = PrefixTrie(scores)

    def separate(word):
        word, best = WORD_START + word, [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(best[b][0] + scores[word[b:end]], best[b][1] - 1) for b in range(end) if word[b:end] in scores]
            if word[end - 1] not in scores:
                ways.append((best[end - 1][0] + trie.unknown, best[end - 1][1] - len(word[end - 1].encode())))
            best.append(max(ways))
        return -best[-1][1]

    words = ["the", "then", "thenceforth", "zq", "漢字", "a漢", "😀x", "un" * 60, *"".join(odd_texts(300)).split()]
    assert [trie[w] for w in words] == [separate(w) for w in words] == [trie[w] for w in words]


@pytest.mark.parametrize("text", ["", " \n", "a b c", "A  b\x0bc d\n", "a b c d e É é", "x " * 9000])
def test_fingerprint_by_counting_bits(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_trees_bring_all_close_fingerprints_together():
    chance = np.random.default_rng(5)
    bits = chance.integers(0, 1 << 63, 3000, np.uint64)
    near = bits[:1000].copy()
    for _ in range(4):
        near ^= np.uint64(1) << chance.integers(0, 64, 1000, np.uint64)
    met = set()
    for band in BANDS:
        tree = Tree(np.concatenate([bits, near])[::7], band, 1, 40, 0, seed=1)
        assert tree.leaves > 10
        shards = [set(x.tolist()) for _, x in tree.shards(np.concatenate([bits, near]))]
        met |= {i for i in range(1000) if any(int(bits[i]) in s and int(near[i]) in s for s in shards)}
    assert len(met) == 1000


def test_shard_links_connect_like_all_pairs():
    bits = np.array([0, 0b1111, 0b11111111, 1 << 40, 0xFFFF << 40, 0], np.uint64)
    assert {(int(a), int(b)) for a, b in zip(*shard_links(bits), strict=True)} == {(0, 0b1111), (0, 0b11111111), (0, 1 << 40)}
    assert all(len(x) == 0 for x in shard_links(np.zeros(0, np.uint64)))


def components(nodes, sources, targets):
    """The least fingerprint reachable from each of ``nodes``."""
    top = {int(x): int(x) for x in nodes}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for a, b in zip(sources.tolist(), targets.tolist(), strict=True):
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {x: find(x) for x in top}


def test_large_shards_are_split_without_losing_links():
    chance = np.random.default_rng(4)
    bits = chance.integers(0, 1 << 63, 3000, np.uint64)
    for _ in range(3):
        flips = np.bitwise_or.reduce(np.uint64(1) << chance.integers(0, 64, (4, len(bits) // 2)).astype(np.uint64))
        bits = np.concatenate([bits, bits[:len(bits) // 2] ^ flips])
    bits = np.unique(bits)
    found = [split_links(bits, band, shard=100) for band in BANDS]
    split = components(bits, *(np.concatenate(side) for side in zip(*found, strict=True)))
    assert split == components(bits, *shard_links(bits))
    assert len(set(split.values())) < len(bits)
    # Equal in the band, so that no tree can tell them apart.
    alike = np.arange(600, dtype=np.uint64) << np.uint64(21)
    assert components(alike, *split_links(alike, BANDS[0], shard=50)) == components(alike, *shard_links(alike))


def test_counted_strengths_fit_like_single_ones():
    strengths, labels, counts = np.array([0.0, 0.0, 1.5, 2.0]), np.array([0.0, 1.0, 0.0, 1.0]), np.array([40, 2, 3, 9])
    single = fit_slope(np.repeat(strengths, counts), np.repeat(labels, counts), np.ones(counts.sum()))
    assert fit_slope(strengths, labels, counts) == pytest.approx(single)


def test_search_stops_early_but_exactly():
    chance = np.random.default_rng(2)
    v = np.concatenate([chance.integers(-50, 50, (1500, 8)), np.full((50, 8), 7)])
    ids, f = np.arange(len(v))[::-1].copy(), v.astype(float)
    pivots = choose_pivots(f[:100])
    away = np.stack([np.linalg.norm(f - p, axis=1) for p in pivots], 1)
    side = {"id": ids, "v": v, "square": (f**2).sum(1), "away": away, "floor": np.full(len(v), -(1 << 62))}
    asked = {name: column[::100] for name, column in side.items()}
    found = list(zip(*search_block(asked, side, 5), strict=True))
    wanted = []
    for q, vector in zip(asked["id"], asked["v"], strict=True):
        scores = v @ vector
        wanted += [(q, ids[i], scores[i]) for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
    assert found == wanted


def test_folding_and_exception_phrases():
    assert fold("An 1D10T, іdіоt & ïdiöt!") == " an idiot idiot idiot "
    matches = Lexicon({" clown": 3.0}, {" clown fish "}).matcher()
    assert [t for _, t in matches(fold("Clowns and a clown fish"))] == [" clown"]
    assert Lexicon({}).matcher()(" a ") == []
