"""Constants shared by the cleaning rules, checks and reports."""

from __future__ import annotations

import datetime as dt

# Reporting instant used by jobs when the caller gives none, so that repeated
# runs over the same landing tables give the same result. All times are naive
# UTC wall-clock values.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)

# Statuses that count as a successful transaction.
SUCCESS_STATUSES = ("SUCCESS", "COMPLETED", "PAID")

# Statuses the fact's valid-status check accepts (COMPLETED and PAID are not in it).
VALID_STATUSES = ("SUCCESS", "FAILED", "PENDING", "REFUND")

# Scan outcome spellings (lower-cased) and the labels they are stored as.
OUTCOME_LABELS = {"pass": "PASSED", "fail": "FAILED", "error": "ERROR", "warning": "WARNING"}

# Console-log lines that carry no check result.
LOG_SKIP_MARKERS = ("Scan summary:", "checks PASSED:", "checks FAILED:", "Oops!")

# A console-log line holding this text names the table of the lines below it.
LOG_TABLE_MARKER = " in warehouse"

# Check statuses a console-log check line may end with.
LOG_STATUSES = ("PASSED", "FAILED", "ERROR")

# Look-back of the incremental fact load, in days.
LATE_DATA_LOOKBACK_DAYS = 1

# Freshness limit of the fact's date, in seconds (strictly under one day).
FRESHNESS_LIMIT_SECONDS = 86400

# Check types a quality gate forgives by default.
DEFAULT_TOLERATED = ("freshness",)
