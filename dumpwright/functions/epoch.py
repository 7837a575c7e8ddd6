"""Conversion of loosely typed epoch values to seconds and timestamps.

A raw timestamp may be a JSON integer, any other number, a string or a
boolean:

* an integer is itself (negative values allowed);
* any other number is truncated toward zero;
* a string of an optional sign and digits is parsed, and gives 0 when it does
  not fit a signed 64-bit integer; every other string gives 0;
* true and false give 0.

So an ``edited: false`` becomes 1970-01-01 00:00:00 UTC, never NULL.

Functions take the SQL text of a variant expression; ``*_sql`` return SQL
text (so a whole projection is one ``selectExpr``), the others a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dumpwright.functions.json_values import INT_DECIMAL, U64_MAX, variant_type_sql
from dumpwright.functions.sql import decimal, quote
from dumpwright.schemas import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
UNSIGNED_DIGITS = r"^[+]?[0-9]+\z"


def _text(v: str) -> str:
    return f"cast({v} AS STRING)"


def _double(v: str) -> str:
    return f"try_variant_get({v}, '$', 'double')"


def _truncated(d: str) -> str:
    """Double truncated toward zero, still a double (exact for any magnitude)."""
    return f"({d} - {d} % 1.0)"


def epoch_seconds_sql(v: str, t: str | None = None) -> str:
    """Signed epoch seconds (BIGINT) of a validated raw timestamp variant."""
    t = t or variant_type_sql(v)
    s = _text(v)
    return (
        f"CASE WHEN {v} IS NULL OR {t} = 'VOID' THEN CAST(NULL AS BIGINT) "
        f"WHEN {t} = 'BOOLEAN' THEN CAST(0 AS BIGINT) "
        f"WHEN {t} = 'STRING' THEN coalesce(CASE WHEN {s} RLIKE {quote(SIGNED_DIGITS)} "
        f"THEN try_cast({s} AS BIGINT) END, CAST(0 AS BIGINT)) "
        f"WHEN {t} = 'BIGINT' THEN try_variant_get({v}, '$', 'bigint') "
        f"WHEN startswith({t}, 'DECIMAL') OR {t} = 'DOUBLE' THEN try_cast({_double(v)} AS BIGINT) END"
    )


def epoch_in_range_sql(v: str, lo: int, hi: int, t: str | None = None) -> str:
    """False when a raw timestamp converts to seconds outside [lo, hi]; true otherwise (never NULL)."""
    t = t or variant_type_sql(v)
    s = _text(v)
    d = _truncated(_double(v))
    return (
        f"CASE WHEN {t} = 'STRING' THEN coalesce((CASE WHEN {s} RLIKE {quote(SIGNED_DIGITS)} "
        f"THEN try_cast({s} AS BIGINT) END) BETWEEN {lo} AND {hi}, true) "
        f"WHEN {t} = 'BIGINT' THEN coalesce(try_variant_get({v}, '$', 'bigint') BETWEEN {lo} AND {hi}, true) "
        f"WHEN startswith({t}, 'DECIMAL') OR {t} = 'DOUBLE' THEN "
        f"coalesce({d} BETWEEN CAST({lo} AS DOUBLE) AND CAST({hi} AS DOUBLE), false) "
        f"ELSE true END"
    )


def epoch_timestamp_sql(v: str) -> str:
    """UTC timestamp of whole seconds for a validated raw timestamp variant.

    Values outside the calendar range (which validation rejects) give NULL
    instead of an overflow error.
    """
    secs = epoch_seconds_sql(v)
    return (f"CASE WHEN ({secs}) BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS} "
            f"THEN timestamp_seconds({secs}) END")


def epoch_seconds_unsigned_sql(v: str) -> str:
    """Unsigned epoch seconds as DECIMAL(20,0).

    A negative integer n wraps to 2^64 + n; another number is truncated and
    clamped to 0 .. 2^64-1; a string must be an optional '+' and digits that
    fit the range, else 0; booleans give 0.
    """
    t = variant_type_sql(v)
    s = _text(v)
    dec = "DECIMAL(20,0)"
    zero = f"CAST(0 AS {dec})"
    top = f"CAST({decimal(U64_MAX)} AS {dec})"
    parsed = f"try_cast({s} AS DECIMAL(38,0))"
    n = f"CAST(try_variant_get({v}, '$', 'bigint') AS DECIMAL(38,0))"
    big = f"try_variant_get({v}, '$', 'decimal(38,0)')"
    d = _double(v)
    return (
        f"CASE WHEN {v} IS NULL OR {t} = 'VOID' THEN CAST(NULL AS {dec}) "
        f"WHEN {t} = 'BOOLEAN' THEN {zero} "
        f"WHEN {t} = 'STRING' THEN CASE WHEN {s} RLIKE {quote(UNSIGNED_DIGITS)} AND {parsed} <= {decimal(U64_MAX)} "
        f"THEN CAST({parsed} AS {dec}) ELSE {zero} END "
        f"WHEN {t} = 'BIGINT' THEN CAST(CASE WHEN {n} < 0 THEN {n} + {decimal(2**64)} ELSE {n} END AS {dec}) "
        f"WHEN {t} RLIKE {quote(INT_DECIMAL)} THEN CASE WHEN {big} < 0 THEN {zero} "
        f"WHEN {big} > {decimal(U64_MAX)} THEN {top} ELSE CAST({big} AS {dec}) END "
        f"ELSE CASE WHEN {d} IS NULL OR isnan({d}) OR {d} <= 0 THEN {zero} "
        f"WHEN {d} >= CAST({float(2**64)!r} AS DOUBLE) THEN {top} ELSE CAST({_truncated(d)} AS {dec}) END END"
    )


def epoch_seconds(v: str) -> Column:
    return F.expr(epoch_seconds_sql(v))


def epoch_timestamp(v: str) -> Column:
    return F.expr(epoch_timestamp_sql(v))


def epoch_seconds_unsigned(v: str) -> Column:
    return F.expr(epoch_seconds_unsigned_sql(v))
