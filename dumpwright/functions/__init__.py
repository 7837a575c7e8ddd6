"""Column functions: line text, JSON value typing, epoch conversion, record fields."""

from dumpwright.functions.epoch import epoch_seconds, epoch_seconds_unsigned, epoch_timestamp
from dumpwright.functions.json_values import json_type, variant_type
from dumpwright.functions.records import bool_field, field, int_field, parent_id_text, string_field
from dumpwright.functions.text import archive_kind, file_name, line_bytes, name_key, strip_leading_nuls

__all__ = [
    "archive_kind", "bool_field", "epoch_seconds", "epoch_seconds_unsigned", "epoch_timestamp",
    "field", "file_name", "int_field", "json_type", "line_bytes", "name_key", "parent_id_text",
    "string_field", "strip_leading_nuls", "variant_type",
]
