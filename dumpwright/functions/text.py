"""String column functions used on raw lines and record names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_leading_nuls(line: Column | str) -> Column:
    """Remove the run of U+0000 characters at the start of a line, and no others."""
    return F.ltrim(F.col(line) if isinstance(line, str) else line, F.lit("\0"))


def line_bytes(line: Column | str) -> Column:
    """UTF-8 byte length of a line without its terminator.

    Leading NULs count; a carriage return just before the newline does not.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.octet_length(c) - F.when(c.endswith("\r"), 1).otherwise(0)


def name_key(name: Column | str) -> Column:
    """Case-insensitive match key of a community name: Unicode lower case, untrimmed."""
    return F.lower(F.col(name) if isinstance(name, str) else name)


def file_name(path: Column | str) -> Column:
    """Last segment of a slash-separated path."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]*)$", 1)


def archive_kind(name: Column) -> Column:
    """'submission' when the text contains 'RS_' (case-sensitive), else 'comment'."""
    return F.when(name.contains("RS_"), F.lit("submission")).otherwise(F.lit("comment"))
