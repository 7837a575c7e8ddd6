"""Typing of JSON values held in VARIANT columns.

Spark's JSON-to-variant parser keeps an integer literal that fits a signed
64-bit integer as BIGINT.  Any other number becomes a DECIMAL (trailing zeros
of the fraction dropped, so ``12.0`` and ``12`` look alike apart from the
type) or a DOUBLE (exponent forms and very long literals).  These helpers turn
``schema_of_variant`` into JSON value classes.

Functions take the SQL text of a variant expression (a column name such as
``v`` or ``try_element_at(rec, 'id')``); ``*_sql`` return SQL text, the
others a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dumpwright.functions.sql import decimal, quote

I64_MIN = -(2**63)
I64_MAX = 2**63 - 1
U64_MAX = 2**64 - 1

INT_DECIMAL = r"^DECIMAL\([0-9]+,0\)$"


def variant_type_sql(v: str) -> str:
    """Spark type name of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ARRAY<..>, OBJECT<..>."""
    return f"schema_of_variant({v})"


def big_integer_literal_sql(v: str) -> str:
    """True for an integer literal outside the signed 64-bit range.

    An integer literal inside the range parses as BIGINT, so a scale-0 DECIMAL
    inside it must come from a literal with a zero fraction such as ``5.0``.
    """
    d = f"try_variant_get({v}, '$', 'decimal(38,0)')"
    return (f"({variant_type_sql(v)} RLIKE {quote(INT_DECIMAL)} "
            f"AND NOT ({d} BETWEEN {decimal(I64_MIN)} AND {decimal(I64_MAX)}))")


def json_type_sql(v: str) -> str:
    """JSON value class: null, boolean, integer, number, string, array or object."""
    t = variant_type_sql(v)
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN {t} = 'VOID' THEN 'null' WHEN {t} = 'BOOLEAN' THEN 'boolean' "
        f"WHEN {t} = 'STRING' THEN 'string' WHEN {t} = 'BIGINT' THEN 'integer' "
        f"WHEN {big_integer_literal_sql(v)} THEN 'integer' "
        f"WHEN startswith({t}, 'DECIMAL') OR {t} = 'DOUBLE' THEN 'number' "
        f"WHEN startswith({t}, 'ARRAY') THEN 'array' WHEN startswith({t}, 'OBJECT') THEN 'object' END"
    )


def variant_type(v: str) -> Column:
    return F.expr(variant_type_sql(v))


def json_type(v: str) -> Column:
    return F.expr(json_type_sql(v))
