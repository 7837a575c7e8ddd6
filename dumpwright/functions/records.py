"""Fields of a parsed record (a ``map<string, variant>`` column), as SQL text or Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dumpwright.functions.json_values import variant_type_sql
from dumpwright.functions.sql import quote


def field_sql(rec: str, name: str) -> str:
    """The variant value of a top-level key, SQL NULL when absent."""
    return f"try_element_at({rec}, {quote(name)})"


def string_field_sql(rec: str, name: str) -> str:
    """A string field; JSON null, absence or another type give SQL NULL."""
    v = field_sql(rec, name)
    return f"CASE WHEN {variant_type_sql(v)} = 'STRING' THEN cast({v} AS STRING) END"


def bool_field_sql(rec: str, name: str) -> str:
    v = field_sql(rec, name)
    return f"CASE WHEN {variant_type_sql(v)} = 'BOOLEAN' THEN cast({v} AS BOOLEAN) END"


def int_field_sql(rec: str, name: str, sql_type: str) -> str:
    """An integer field narrowed to ``sql_type`` (NULL, never an error, when it does not fit)."""
    v = field_sql(rec, name)
    return f"CASE WHEN {variant_type_sql(v)} = 'BIGINT' THEN try_cast(try_variant_get({v}, '$', 'bigint') AS {sql_type}) END"


def parent_id_sql(v: str) -> str:
    """A parent reference as text: a string as is, integer n as 'unknown-n', null or absent as ''."""
    t = variant_type_sql(v)
    return (f"CASE WHEN {t} = 'STRING' THEN cast({v} AS STRING) "
            f"WHEN {t} = 'BIGINT' THEN concat('unknown-', cast(try_variant_get({v}, '$', 'bigint') AS STRING)) "
            f"ELSE '' END")


def field(rec: str, name: str) -> Column:
    return F.expr(field_sql(rec, name))


def string_field(rec: str, name: str) -> Column:
    return F.expr(string_field_sql(rec, name))


def bool_field(rec: str, name: str) -> Column:
    return F.expr(bool_field_sql(rec, name))


def int_field(rec: str, name: str, sql_type: str) -> Column:
    return F.expr(int_field_sql(rec, name, sql_type))


def parent_id_text(rec: str, name: str = "parent_id") -> Column:
    return F.expr(parent_id_sql(field_sql(rec, name)))
