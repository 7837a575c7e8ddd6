"""A plain-Python statement of the validation rules, used to check the Spark validator line by line.

It decodes each line with Python's json module, which keeps integer and
float literals apart, and applies the closed schemas of ``dumpwright.schemas``.
"""

from __future__ import annotations

import json
import re

from dumpwright import schemas as S

I32 = (-(2**31), 2**31 - 1)
I64 = (-(2**63), 2**63 - 1)
U64 = (0, 2**64 - 1)
DIGITS = re.compile(r"[+-]?[0-9]+")


class Malformed(Exception):
    pass


def _reject_constant(name):
    raise Malformed(name)


def _has_surrogate(value) -> bool:
    if isinstance(value, str):
        return any(0xD800 <= ord(ch) <= 0xDFFF for ch in value)
    if isinstance(value, list):
        return any(_has_surrogate(v) for v in value)
    if isinstance(value, dict):
        return any(_has_surrogate(k) or _has_surrogate(v) for k, v in value.items())
    return False


class _Object(dict):
    """A decoded JSON object that remembers whether a key was repeated (the last value wins)."""

    repeated = False


def _pairs(pairs):
    obj = _Object(pairs)
    obj.repeated = len(obj) != len(pairs)
    return obj


def decode(line: str):
    """The top-level object as a dict, or None when the line is malformed."""
    text = line.lstrip("\x00")
    try:
        value = json.loads(text, object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except (ValueError, Malformed, RecursionError):
        return None
    if not isinstance(value, _Object) or value.repeated or _has_surrogate(value):
        return None
    return value


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _ts_seconds(v):
    if isinstance(v, bool):
        return 0
    if _is_int(v):
        return v
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        return int(v)
    if isinstance(v, str):
        if DIGITS.fullmatch(v):
            n = int(v)
            return n if I64[0] <= n <= I64[1] else 0
        return 0
    return None


def check(obj: dict, schema: S.RecordSchema, allow_unknown: bool = False) -> set[str]:
    return {reason for _, reason in findings(obj, schema, allow_unknown)}


def findings(obj: dict, schema: S.RecordSchema, allow_unknown: bool = False) -> set[tuple[str, str]]:
    """(field, reason) pairs of a decoded object."""
    out: set[tuple[str, str]] = set()

    for key, value in obj.items():
        spec = schema.fields.get(key)
        if spec is None:
            if not allow_unknown:
                out.add((key, S.UNKNOWN_FIELD))
            continue
        code, required = spec
        if value is None:
            if required and code != "any":
                out.add((key, S.MISSING_REQUIRED))
            continue
        if code == "any":
            continue
        if code == "str" and not isinstance(value, str):
            out.add((key, S.WRONG_TYPE))
        elif code == "bool" and not isinstance(value, bool):
            out.add((key, S.WRONG_TYPE))
        elif code == "arr" and not isinstance(value, list):
            out.add((key, S.WRONG_TYPE))
        elif code in ("i32", "i64", "u64"):
            if not _is_int(value):
                out.add((key, S.WRONG_TYPE))
            else:
                lo, hi = {"i32": I32, "i64": I64, "u64": U64}[code]
                if not lo <= value <= hi:
                    out.add((key, S.OUT_OF_RANGE))
        elif code == "pid":
            if isinstance(value, str):
                pass
            elif _is_int(value):
                if not I64[0] <= value <= I64[1]:
                    out.add((key, S.OUT_OF_RANGE))
            else:
                out.add((key, S.WRONG_TYPE))
        elif code in ("ts", "tsc"):
            if not (isinstance(value, (str, bool, float)) or _is_int(value)):
                out.add((key, S.WRONG_TYPE))
            elif code == "tsc":
                secs = _ts_seconds(value)
                if secs is None or not S.MIN_EPOCH_SECONDS <= secs <= S.MAX_EPOCH_SECONDS:
                    out.add((key, S.OUT_OF_RANGE))
    for key in schema.required:
        if key not in obj:
            out.add((key, S.MISSING_REQUIRED))
    return out


def validate(line: str, kind: str, allow_unknown: bool = False) -> tuple[bool, list[str], str | None]:
    obj = decode(line)
    if obj is None:
        return False, [S.MALFORMED], None
    reasons = sorted(check(obj, S.RECORD_SCHEMAS[kind], allow_unknown))
    return not reasons, reasons, (obj.get("id") if not reasons else None)


def epoch_seconds(value) -> int:
    """Seconds of a valid raw timestamp value."""
    return _ts_seconds(value)
