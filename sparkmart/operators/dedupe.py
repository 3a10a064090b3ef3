"""Keep one row per key: the greatest by an ordering, NULLs lowest.

The winner is picked with ``max(struct(order..., row...))`` in a grouped
aggregate rather than a ranking window. The aggregate combines map-side, so a
key holding a large share of the rows (or the one group of NULL keys) is cut
down to one candidate per input partition before the shuffle, and the result
is deterministic: rows that tie on the ordering are compared on their other
columns too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_row(order: Sequence[Column | str], payload: Sequence[str]) -> Column:
    """A struct to take the greatest of: the ordering, then what else there is
    of ``payload``. Every payload column ``c`` is in it once, as ``_p_c``."""
    fields = {f"_p_{o}" if isinstance(o, str) and o in payload else f"_o{i}": _as_col(o) for i, o in enumerate(order)}
    for c in payload:
        fields.setdefault(f"_p_{c}", F.col(c))
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   null_keys: str = "collapse") -> DataFrame:
    """One row per value of ``keys``: the row greatest in ``order`` (all
    descending, NULLs lowest), later columns breaking ties of earlier ones.

    ``null_keys``: 'collapse' treats rows with a NULL key as one group, 'drop'
    removes them, 'keep' passes them through undeduplicated.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    if null_keys not in ("collapse", "drop", "keep"):
        raise ValueError(f"null_keys must be collapse, drop or keep, not {null_keys!r}")
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    source = df.where(~any_null) if null_keys in ("drop", "keep") else df
    best = (source.groupBy(*keys)
            .agg(F.max(ordered_row(order, payload)).alias("_best"))
            .select(*keys, *[F.col(f"_best._p_{c}").alias(c) for c in payload]))
    best = best.select(*df.columns)
    if null_keys == "keep":
        best = best.unionByName(df.where(any_null))
    return best


def latest_with_fallback(df: DataFrame, keys: Sequence[str], order: Column | str,
                         fallback: Column, tiebreak: Sequence[Column | str] = (),
                         null_keys: str = "drop") -> DataFrame:
    """``latest_per_key`` ordered first by ``order`` as a timestamp, a NULL
    counting as ``fallback`` (so it beats every earlier value and loses to a
    later one), then by ``tiebreak``."""
    primary = F.coalesce(_as_col(order).cast("timestamp_ntz"), fallback)
    return latest_per_key(df, keys, [primary, *tiebreak], null_keys=null_keys)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys are all present."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else (cond & c)
    return df.where(cond)


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(a).alias(b) for a, b in mapping.items()])
