"""Column rules for build and scan result documents and console logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.config import OUTCOME_LABELS

# Python's str.strip() whitespace: ASCII whitespace, the information
# separators U+001C to U+001F, U+0085 and every Unicode space separator.
_WS = r"[\s\x1c-\x1f\x85\p{Z}]"
NUMERIC_VARIANT = r"\A(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL).*"


def strip_ws(c: Column) -> Column:
    """Outer whitespace removed, tabs, CR and Unicode spaces included."""
    return F.regexp_replace(c, rf"\A{_WS}+|{_WS}+\z", "")


def strip_leading_dashes(c: Column) -> Column:
    """Leading '-' and spaces removed, then outer whitespace."""
    return strip_ws(F.regexp_replace(strip_ws(c), r"\A[- ]+", ""))


def parse_document(body: Column) -> Column:
    """The body as a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(body)


def is_json_object(doc: Column) -> Column:
    """Whether a parsed document is a JSON object."""
    return F.coalesce(F.try_variant_get(doc, "$", "map<string,variant>").isNotNull(), F.lit(False))


def document_problem(body: Column) -> Column:
    """Why a body cannot be ingested: missing, empty, invalid_json or
    not_object; NULL for a JSON object."""
    doc = parse_document(body)
    return (F.when(body.isNull(), "missing")
            .when(body.rlike(rf"\A{_WS}*\z"), "empty")
            .when(doc.isNull(), "invalid_json")
            .when(~is_json_object(doc), "not_object"))


def json_field(doc: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(doc, path, "variant")


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def json_text(v: Column) -> Column:
    """A value as text: strings unquoted, anything else in JSON spelling."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def text_or(doc: Column, path: str, default: str | None) -> Column:
    """Text of a field, ``default`` when absent or JSON null."""
    v = json_field(doc, path)
    value = F.when(v.isNotNull() & ~is_json_null(v), json_text(v))
    return F.coalesce(value, F.lit(default)) if default is not None else value


def number_or(doc: Column, path: str, dtype: str, default) -> Column:
    return F.coalesce(F.try_variant_get(doc, path, dtype), F.lit(default).cast(dtype))


def json_number(doc: Column, path: str) -> Column:
    """A field as double when it is a JSON number, else NULL."""
    v = json_field(doc, path)
    return F.when(F.schema_of_variant(v).rlike(NUMERIC_VARIANT), F.try_variant_get(v, "$", "double"))


def utc_timestamp(text: Column, session_tz: str) -> Column:
    """ISO-8601 text with an offset as UTC wall-clock ``timestamp_ntz``."""
    instant = text.try_cast("timestamp")
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), instant.cast("timestamp_ntz"))


def map_outcome(c: Column) -> Column:
    """pass, fail, error, warning (any case) become PASSED, FAILED, ERROR,
    WARNING; other text is upper-cased; NULL gives UNKNOWN."""
    labels = F.create_map(*[F.lit(x) for kv in OUTCOME_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(labels, F.lower(c)), F.upper(c), F.lit("UNKNOWN"))


def split_identity_part(identity: Column, index: int) -> Column:
    """0-based part ``index`` of an identity split on '-', NULL when missing."""
    return F.get(F.split(identity, "-", -1), index)


def scan_id(ts: Column, prefix: str = "scan_") -> Column:
    """Tag for a scan's rows: ``prefix`` and its time to the second."""
    return F.concat(F.lit(prefix), F.date_format(ts, "yyyyMMdd_HHmmss"))
