"""Cleaning rules for raw landing text, as Spark ``Column`` expressions.

Every rule accepts typed or all-text input (it casts to text first), trims
only outer U+0020 spaces (Spark's ``trim``), and gives NULL for NULL. Regex
guards are anchored with ``\\A`` and ``\\z`` because Java's ``$`` also matches
before a final newline; ``try_cast`` then turns impossible values (an overlong
id, ``2023-02-30``) into NULL instead of failing the query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.config import SUCCESS_STATUSES

DIGITS = r"\A[0-9]+\z"
DATE_ONLY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_PREFIX = r"(?s)\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?\z"
AMOUNT = r"\A-?[0-9]+(\.[0-9]+)?\z"

#: Currency, sign, digits (plain or in groups of three), fraction and exponent of a number as people write it.
WRITTEN_AMOUNT = (r"\A(?:[Uu][Ss][Dd] *)?([+-]?(?=[0-9.]*[0-9])(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]*)(?:\.[0-9]*)?)"
                  r"(?:[eE]([+-]?)0*([0-9]+))?\z")

DEFAULT_AMOUNT_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """The value as text; dates and decimals keep their plain spelling."""
    return _col(c).cast("string")


def trim_text(c: Column | str) -> Column:
    """Outer spaces removed; blank stays ''."""
    return F.trim(as_text(c))


def parse_id(c: Column | str) -> Column:
    """Trimmed ASCII digits that fit a bigint, else NULL ('007' gives 7)."""
    t = trim_text(c)
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))


def first_name(c: Column | str) -> Column:
    """Trimmed text before its first space, or all of it."""
    return F.split_part(trim_text(c), F.lit(" "), F.lit(1))


def last_name(c: Column | str) -> Column:
    """Trimmed text after its first space, not trimmed again; NULL without a space."""
    t = trim_text(c)
    pos = F.instr(t, " ")
    return F.when(pos > 0, t.substr(pos + 1, F.length(t)))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed, with blank as NULL; case kept."""
    return F.nullif(trim_text(c), F.lit(""))


def normalize_email(c: Column | str) -> Column:
    """Trimmed, blank as NULL, lower-cased. No format check."""
    return F.lower(blank_to_null(c))


def parse_date_prefix(c: Column | str) -> Column:
    """Date of trimmed text that starts with a real YYYY-MM-DD followed by
    nothing, or by a space or 'T' and anything."""
    t = trim_text(c)
    return F.when(t.rlike(DATE_PREFIX), F.substring(t, 1, 10).try_cast("date"))


def parse_date_strict(c: Column | str) -> Column:
    """Date of trimmed text that is exactly a real YYYY-MM-DD."""
    t = trim_text(c)
    return F.when(t.rlike(DATE_ONLY), t.try_cast("date"))


def parse_amount(c: Column | str, dtype: str = DEFAULT_AMOUNT_TYPE) -> Column:
    """Optional '-', digits, optional '.' and digits, as a decimal rounded half
    up; anything else, or an overflow, is NULL."""
    t = trim_text(c)
    return F.when(t.rlike(AMOUNT), t.try_cast(dtype))


def invalid_amount_raw(c: Column | str, dtype: str = DEFAULT_AMOUNT_TYPE) -> Column:
    """The untrimmed text of a non-NULL amount that ``parse_amount`` rejects."""
    return F.when(_col(c).isNotNull() & parse_amount(c, dtype).isNull(), as_text(c))


def written_amount(c: Column | str, dtype: str = DEFAULT_AMOUNT_TYPE) -> Column:
    """An amount that ``parse_amount`` rejects but that can be read in one way only:
    with 'USD' before it, a plus sign, commas between groups of three digits, no digit
    on one side of the point, or an exponent. Outer spaces, tabs and line breaks do not
    count. Rounded half up; NULL for any other text and for an overflow.

    An exponent of five digits or more gives zero or an overflow by its sign, as no
    amount has enough digits to make up for it."""
    t = F.btrim(as_text(c), F.lit(" \t\r\n"))
    number = F.replace(F.regexp_extract(t, WRITTEN_AMOUNT, 1), F.lit(","), F.lit(""))
    sign, exponent = F.regexp_extract(t, WRITTEN_AMOUNT, 2), F.regexp_extract(t, WRITTEN_AMOUNT, 3)
    vanishes = (F.length(exponent) > 4) & ((sign == "-") | ~number.rlike("[1-9]"))
    value = (F.when(vanishes, F.lit("0")).when(F.length(exponent) > 4, F.lit(None))
             .when(exponent != "", F.concat(number, F.lit("e"), sign, exponent)).otherwise(number))
    return F.when(t.rlike(WRITTEN_AMOUNT), value.try_cast(dtype))


def normalize_status(c: Column | str) -> Column:
    """Trimmed, blank as NULL, upper-cased."""
    return F.upper(blank_to_null(c))


def success_flag(c: Column | str, values: Iterable[str] = SUCCESS_STATUSES) -> Column:
    """True for a successful status after ``normalize_status``; false otherwise,
    NULL included."""
    return F.coalesce(normalize_status(c).isin(list(values)), F.lit(False))


def ntz_literal(value: dt.datetime) -> Column:
    """A naive UTC wall-clock instant as a ``timestamp_ntz`` literal, built
    from text so the session time zone never shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ingestion_stamp(as_of: dt.datetime) -> Column:
    """One UTC timestamp shared by every row of a run."""
    return ntz_literal(as_of)


def surrogate_key(c: Column | str) -> Column:
    """Lower-case MD5 hex of the cleaned id's decimal text."""
    return F.md5(as_text(c))
