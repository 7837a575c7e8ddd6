"""Helpers to write Spark SQL expression text."""

from __future__ import annotations


def quote(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def decimal(n: int) -> str:
    """An exact integer literal of up to 38 digits, as DECIMAL(38,0)."""
    return f"CAST('{n}' AS DECIMAL(38,0))"
