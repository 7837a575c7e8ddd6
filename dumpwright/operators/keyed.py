"""Keyed load semantics against a stored table: skip, insert-ignore, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpwright.operators.dedupe import first_per_key, last_per_key


def skip_existing(incoming: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """Incoming rows whose key equals no stored key exactly (repeats of a new key all remain)."""
    return incoming.join(stored.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def insert_ignore(incoming: DataFrame, stored: DataFrame, key: str = "id", keep_order: bool = False,
                  buckets: int | None = None) -> DataFrame:
    """Rows an insert-ignore load appends: the first incoming row per new key.

    ``incoming`` carries the order columns ``path, line_no``.  Both steps
    partition on the key, so the anti-join reuses the shuffle of the
    first-row aggregate.  With the number of ``buckets`` of a stored table
    that is bucketed by the key, only incoming rows are shuffled, whatever
    the session's number of shuffle partitions.
    """
    first = first_per_key(incoming, key, keep_order=keep_order)
    return skip_existing(first.repartition(buckets, key) if buckets else first, stored, key)


def upsert(
    incoming: DataFrame,
    stored: DataFrame,
    columns: list[str],
    key: str = "id",
    preserve: tuple[str, ...] = (),
) -> DataFrame:
    """The table, or the part of it that ``stored`` holds, after a last-wins merge.

    For each incoming key its last row (by ``path, line_no``) replaces the
    stored values of every column except the key and ``preserve`` (which keep
    their stored value, NULL for new keys).  Stored keys without incoming rows
    stay as they are.  Returns ``columns`` in order.
    """
    latest = last_per_key(incoming, key, keep_order=False).select(
        key, *[F.col(c).alias("_n_" + c) for c in columns if c != key]
    )
    old = stored.select(key, *[F.col(c).alias("_o_" + c) for c in columns if c != key]).withColumn("_stored", F.lit(True))
    merged = old.join(latest.withColumn("_new", F.lit(True)), key, "full_outer")
    out = []
    for c in columns:
        if c == key:
            out.append(F.col(key))
        elif c in preserve:
            out.append(F.col("_o_" + c).alias(c))
        else:
            out.append(F.when(F.col("_new"), F.col("_n_" + c)).otherwise(F.col("_o_" + c)).alias(c))
    return merged.select(*out)
