"""One row per key, chosen by an order: first-wins and last-wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ("path", "line_no")


def _pick(df: DataFrame, key: str, order: tuple[str, ...], agg, keep_order: bool) -> DataFrame:
    # The aggregate of a struct that starts with the order columns selects the
    # first (min) or last (max) row per key.  Partial aggregation runs before
    # the shuffle, so a hot key sends one row per map task, not all its rows.
    payload = [c for c in df.columns if c != key and c not in order]
    picked = df.groupBy(key).agg(agg(F.struct(*order, *payload)).alias("_r"))
    cols = [F.col(key)] + [F.col("_r." + c).alias(c) for c in (list(order) if keep_order else []) + payload]
    out = picked.select(*cols)
    return out.select(*[c for c in df.columns if keep_order or c not in order])


def first_per_key(df: DataFrame, key: str = "id", order: tuple[str, ...] = ORDER, keep_order: bool = True) -> DataFrame:
    """The first row per key in ``order`` (first-wins)."""
    return _pick(df, key, order, F.min, keep_order)


def last_per_key(df: DataFrame, key: str = "id", order: tuple[str, ...] = ORDER, keep_order: bool = True) -> DataFrame:
    """The last row per key in ``order`` (last-wins)."""
    return _pick(df, key, order, F.max, keep_order)
