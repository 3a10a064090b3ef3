"""The warehouse models: staging views, the customer dimension and the fact.

Each model is a lazy ``DataFrame -> DataFrame`` function; nothing is written
here, so Catalyst sees the whole plan from the raw scan to the mart and prunes
columns and pushes filters through it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions import clean as C
from sparkmart.operators.dedupe import drop_null_keys, latest_per_key, latest_with_fallback, project_rename

STAGE_TRANSACTION_ORDER = ("landed_at", "transaction_date", "amount_clean", "status",
                           "customer_id", "amount_invalid_raw")
DIMENSION_TIEBREAK = ("landed_at", "email", "first_name", "last_name", "region", "full_name")
TRACKED_COLUMNS = ("first_name", "last_name", "email", "region")
DIMENSION_COLUMNS = ("customer_id", "customer_sk", "first_name", "last_name", "email",
                     "region", "signup_date", "loaded_at")
FACT_COLUMNS = ("transaction_id", "customer_id", "amount", "transaction_date", "status",
                "is_success", "ingestion_ts")


def stage_customers(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clean raw customer rows into typed rows; no row is dropped or merged."""
    return raw.select(
        C.parse_id("customer_id").alias("customer_id"),
        C.trim_text("name").alias("full_name"),
        C.first_name("name").alias("first_name"),
        C.last_name("name").alias("last_name"),
        C.normalize_email("email").alias("email"),
        C.blank_to_null("region").alias("region"),
        C.parse_date_prefix("signup_date").alias("signup_date"),
        C.ingestion_stamp(as_of).alias("ingestion_ts"),
        F.col("landed_at"),
    )


def clean_transactions(raw: DataFrame, ingestion_ts=None, amount_type: str = C.DEFAULT_AMOUNT_TYPE,
                       keep: tuple[str, ...] = ("landed_at",)) -> DataFrame:
    """Clean raw transaction rows without deduplicating them."""
    stamp = ingestion_ts if ingestion_ts is not None else F.lit(None).cast("timestamp_ntz")
    return raw.select(
        C.parse_id("transaction_id").alias("transaction_id"),
        C.parse_id("customer_id").alias("customer_id"),
        C.parse_amount("amount", amount_type).alias("amount_clean"),
        C.invalid_amount_raw("amount", amount_type).alias("amount_invalid_raw"),
        C.parse_date_strict("transaction_date").alias("transaction_date"),
        C.normalize_status("status").alias("status"),
        C.success_flag("status").alias("is_success"),
        stamp.alias("ingestion_ts"),
        *[F.col(k) for k in keep],
    )


def stage_transactions(raw: DataFrame, as_of: dt.datetime, null_keys: str = "collapse") -> DataFrame:
    """Clean raw transactions and keep the most recently landed row per cleaned
    id; all NULL ids form one group unless ``null_keys`` says otherwise."""
    cleaned = clean_transactions(raw).drop("is_success", "ingestion_ts")
    latest = latest_per_key(cleaned, ["transaction_id"], list(STAGE_TRANSACTION_ORDER), null_keys=null_keys)
    return latest.select(
        "transaction_id", "customer_id", "amount_clean", "amount_invalid_raw", "transaction_date",
        "status", C.success_flag("status").alias("is_success"), C.ingestion_stamp(as_of).alias("ingestion_ts"),
        F.lit(1).alias("rn"), "landed_at")


def current_customers(stg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Winning staged row per non-NULL customer id, every staged column kept.

    The greatest signup date wins, a NULL date counting as ``as_of``; ties go to
    the latest landing, then the greatest email, first, last name and region.
    """
    return latest_with_fallback(
        drop_null_keys(stg, ["customer_id"]), ["customer_id"], "signup_date",
        C.ingestion_stamp(as_of), list(DIMENSION_TIEBREAK), null_keys="drop")


def dim_customers(stg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The current customer dimension with its surrogate key."""
    return current_customers(stg, as_of).select(
        "customer_id", C.surrogate_key("customer_id").alias("customer_sk"), "first_name",
        "last_name", "email", "region", "signup_date", C.ingestion_stamp(as_of).alias("loaded_at"))


def fact_transactions(stg: DataFrame) -> DataFrame:
    """Fact rows from staged transactions; nothing is filtered."""
    return project_rename(stg, {"transaction_id": "transaction_id", "customer_id": "customer_id",
                                "amount_clean": "amount", "transaction_date": "transaction_date",
                                "status": "status", "is_success": "is_success", "ingestion_ts": "ingestion_ts"})
