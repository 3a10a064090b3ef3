"""Format-preserving pseudonyms for personal data in texts.

Every value that passes its kind's validation is replaced by another valid
value of the same format, chosen by a keyed Feistel permutation. The same value
always gets the same pseudonym, so mentions stay linked across documents, and
two values never share one. Text that fails validation is left as it is.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import logging
import re
import secrets
import string
from collections.abc import Callable
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.common import documents, free_name, map_batches

#: Session setting that holds the secret key, and the key of local trial runs without it.
KEY_CONF, TRIAL_KEY = "spark.sparkmart.pseudonym.key", "trial key: set your own"

log = logging.getLogger(__name__)

ROUNDS = 10

#: Days that count as dates of a person's records.
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


class Permutation:
    """Keyed permutations of the numbers below a size, one for every label."""

    def __init__(self, key: str):
        self.key = hashlib.sha256(key.encode()).digest()

    def __call__(self, value: int, size: int, label: str) -> int:
        """Feistel rounds over two digits in base ``side``, repeated until the
        result is below ``size``."""
        side = isqrt(size - 1) + 1
        width = side.bit_length() // 8 + 9
        while True:
            left, right = divmod(value, side)
            for turn in range(ROUNDS):
                text = f"{label}|{size}|{turn}|{right}".encode()
                mixed = int.from_bytes(hashlib.shake_128(self.key + text).digest(width))
                left, right = right, (left + mixed) % side
            value = left * side + right
            if value < size:
                return value


def refill(template: str, digits: str) -> str:
    """``template`` with its digits replaced in order."""
    found = iter(digits)
    return "".join(next(found) if c.isdigit() else c for c in template)


def luhn_digit(payload: str) -> str:
    """The check digit that completes a payment card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def card(text: str, permute: Permutation) -> str | None:
    """A payment card keeps its first digit, which names the network."""
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
        return None
    n = len(digits) - 2
    payload = digits[0] + str(permute(int(digits[1:-1]), 10**n, f"card{digits[0]}")).zfill(n)
    return refill(text, payload + luhn_digit(payload))


def phone(text: str, permute: Permutation) -> str | None:
    """A phone number keeps its country code."""
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d", text)
    prefix = country[0] if country else ""
    digits = re.sub(r"\D", "", text[len(prefix):])
    if not 7 <= len(digits) <= 14:
        return None
    moved = str(permute(int(digits), 10 ** len(digits), f"phone{prefix or '+1'}")).zfill(len(digits))
    return prefix + refill(text[len(prefix):], moved)


def social_security(text: str, permute: Permutation) -> str | None:
    """Numbers of ranges that are never issued are not personal."""
    def issued(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    digits = text.replace("-", "")
    if not issued(digits):
        return None
    while True:
        digits = str(permute(int(digits), 10**9, "ssn")).zfill(9)
        if issued(digits):
            return refill(text, digits)


def iban_number(code: str) -> int:
    """An IBAN's letters and digits as one number, letters counting from 10."""
    return int("".join(str(int(c, 36)) for c in code))


def bank_account(text: str, permute: Permutation) -> str | None:
    """An IBAN keeps its country and letters; its check digits are renewed."""
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or iban_number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    digits = re.sub(r"\D", "", plain[4:])
    moved = refill(plain[4:], str(permute(int(digits), 10 ** len(digits), plain[:2])).zfill(len(digits)))
    whole = iter(f"{plain[:2]}{98 - iban_number(moved + plain[:2] + '00') % 97:02d}{moved}")
    return "".join(next(whole) if c != " " else c for c in text)


def address(text: str, permute: Permutation) -> str | None:
    """An IPv4 address in any public or private range."""
    try:
        value = int(ipaddress.IPv4Address(text))
    except ValueError:
        return None
    return str(ipaddress.IPv4Address(permute(value, 1 << 32, "ip")))


def date(text: str, permute: Permutation) -> str | None:
    """A calendar date; one day has one pseudonym however it is written. A date that
    ends in its year has the day first or, if there is no such day, the month."""
    parts = re.split(r"([-/.])", text)
    for order in ((0, 2, 4),) if len(parts[0]) == 4 else ((4, 2, 0), (4, 0, 2)):
        try:
            day = dt.date(*(int(parts[i]) for i in order)).toordinal()
            break
        except ValueError:
            continue
    else:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    moved = dt.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
    for i, value in zip(order, (moved.year, moved.month, moved.day), strict=True):
        parts[i] = str(value).zfill(len(parts[i]))
    return "".join(parts)


def characters(text: str, permute: Permutation, label: str) -> str:
    """``text`` with letters replaced by letters of their alphabet and digits by
    digits, permuted as one number; other characters stay."""
    sets = [next((s for s in (string.digits, *ALPHABETS) if c in s), c) for c in text]
    value, size = 0, 1
    for c, among in zip(text, sets, strict=True):
        value, size = value * len(among) + among.index(c), size * len(among)
    moved, out = permute(value, size, label + re.sub(r"\d", "9", text.translate(_SHAPE))) if size > 1 else 0, []
    for among in reversed(sets):
        moved, at = divmod(moved, len(among))
        out.append(among[at])
    return "".join(reversed(out))


#: Letters that stand for each other: English, accented Latin, Greek and Cyrillic.
ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7),
             "".join(map(chr, range(0x3B1, 0x3CA))), "".join(map(chr, range(0x430, 0x450))))
_SHAPE = {ord(letter): letters[0] for letters in ALPHABETS for letter in letters}


def email(text: str, permute: Permutation) -> str:
    """An email address keeps its domain; case does not tell mailboxes apart."""
    name, _, domain = text.rpartition("@")
    return f"{characters(name.lower(), permute, 'email' + domain.lower())}@{domain}"


#: Characters of an IBAN in every country that issues them.
IBAN_LENGTHS = {code[:2]: int(code[2:]) for code in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 "
    "YE30").split()}


def whole(found: str, alone: bool) -> list[str]:
    """A match that can only be a value as a whole."""
    return [found]


def shorter(found: str, alone: bool) -> list[str]:
    """A match and what is left of it without its last groups, longest first:
    these may be other numbers or words that follow the value."""
    return [found, *(found[:i] for i in range(len(found) - 1, 0, -1) if found[i] in " .-")]


def shorter_card(found: str, alone: bool) -> list[str]:
    """Among further groups, all groups of a card but the last have four digits
    or more. Otherwise some part of most rows of small numbers would be valid."""
    return [form for form in shorter(found, alone)
            if alone and form == found or re.fullmatch(r"(?:\d{4,}[ -])*\d+", form)]


def shorter_iban(found: str, alone: bool) -> list[str]:
    """The form that has the length of its country's IBANs comes first."""
    return sorted(shorter(found, alone), key=lambda form: len(form.replace(" ", "")) != IBAN_LENGTHS.get(form[:2]))


#: Kinds of personal data: pattern; the values that a match may begin with, in the
#: order to try, given the match and whether no earlier match overlaps it; and the
#: function that validates and replaces. Undivided card numbers go first, so groups
#: beside them are not taken for a part.
KINDS: dict[str, tuple[str, Callable[[str, bool], list[str]], Callable[[str, Permutation], str | None]]] = {
    "email": (r"(?<![\w.%+\x80-\U0010FFFF-])[\w.%+\xC0-\uFFEF-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}", whole, email),
    "iban": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", shorter_iban, bank_account),
    "ip": (r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)", whole, address),
    "date": (r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}([/.-])\d{1,2}\1\d{4})(?!(?!T\d\d:)[\w/-]|\.\d)",
             whole, date),
    "ssn": (r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", whole, social_security),
    "phone": (r"(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!(?!x\d)\w)"
              r"|(?<![\w+])(?<!\d )[2-9]\d\d \d{3} \d{4}(?!(?!x\d)\w| \d)"
              r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w)", shorter, phone),
    "card": (r"(?<![\w.])\d{13,19}(?!\w|\.\d)", whole, card),
    "card in groups": (r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w|\.\d)", shorter_card, card),
}


class Pseudonyms:
    """Replaces personal data in texts; ``found`` counts replacements."""

    def __init__(self, key: str):
        self.permute, self.found = Permutation(key), 0
        self.kinds = [(re.compile(pattern, re.ASCII), *rest) for pattern, *rest in KINDS.values()]

    def text(self, text: str) -> str:
        """``text`` with every validated value replaced. Values are looked for
        kind by kind, and what one kind replaced is not looked at again. Where
        no form of a match is valid, another value may begin within it."""
        if "@" not in text and not _DIGIT(text):
            return text
        parts = [text]
        for pattern, forms, replace in self.kinds:
            cut = []
            for i, part in enumerate(parts):
                if i % 2:
                    cut.append(part)
                    continue
                at = done = seen = 0
                while match := pattern.search(part, at):
                    start = match.start()
                    at = start + 1
                    for form in forms(match[0], start >= seen):
                        new = replace(form, self.permute)
                        if new is not None:
                            cut += [part[done:start], new]
                            at = done = start + len(form)
                            self.found += 1
                            break
                    seen = match.end()
                cut.append(part[done:])
            parts = cut
        return "".join(parts)


_DIGIT = re.compile(r"\d", re.ASCII).search


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", found_col: str = "n_pseudonyms") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and the number of
    replacements in ``found_col``, which must be a new name. A null text stays
    null; all other columns pass through."""

    def start():
        names = Pseudonyms(key)

        def convert(batch: pa.RecordBatch) -> dict:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            texts, counts = [], []
            for text in columns[text_col]:
                names.found, text = 0, text.as_py()
                texts.append(text and names.text(text))
                counts.append(names.found)
            return columns | {text_col: pa.array(texts, pa.string()), found_col: pa.array(counts, pa.int64())}

        return convert

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return map_batches(docs, start, f"{schema}, `{found_col}` long")


def session_key(spark: SparkSession) -> str:
    """The secret key of the session's pseudonyms. A cluster session without one gets
    a random key, so nobody can reverse its pseudonyms, nor link them to a later session's."""
    key = spark.conf.get(KEY_CONF, TRIAL_KEY if spark.sparkContext.master.startswith("local") else None)
    if key is None:
        log.warning("%s is not set: pseudonyms of this session will not match those of others", KEY_CONF)
        key = secrets.token_hex(32)
        spark.conf.set(KEY_CONF, key)
    return key


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with pseudonyms for personal data; lengths stay true."""
    found = free_name(docs, "n_pseudonyms")
    out = pseudonymize(docs, session_key(docs.sparkSession), found_col=found).drop(found)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with pseudonyms, and how many it holds."""
    docs = documents(spark, root).select("doc_id", "text")
    return pseudonymize(docs, session_key(spark))
