"""Plain-Python expectations of the projections and loads, computed from the raw lines."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from tests import plain_validator as pv

EPOCH = dt.datetime(1970, 1, 1)


def ts(value) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=pv.epoch_seconds(value))


def u64(value) -> Decimal:
    if isinstance(value, bool):
        return Decimal(0)
    if isinstance(value, int):
        return Decimal(value % 2**64)
    if isinstance(value, float):
        if value != value or value <= 0:
            return Decimal(0)
        return Decimal(min(int(value), 2**64 - 1))
    s = value
    if pv.re.fullmatch(r"\+?[0-9]+", s):
        n = int(s)
        return Decimal(n) if n <= 2**64 - 1 else Decimal(0)
    return Decimal(0)


def parent_id(rec: dict) -> str:
    v = rec.get("parent_id")
    if isinstance(v, str):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return f"unknown-{v}"
    return ""


def valid_records(rows, kind: str):
    """(path, line_no, record) of valid lines."""
    out = []
    for path, line_no, line in rows:
        ok, _, _ = pv.validate(line, kind)
        if ok:
            out.append((path, line_no, json.loads(line.lstrip("\x00"))))
    return out


def comment_row(rec: dict) -> tuple:
    return (rec["author"], rec["body"], ts(rec["created_utc"]), ts(rec["edited"]), rec["id"], rec["link_id"],
            parent_id(rec), rec.get("permalink") or "", ts(rec["retrieved_on"]), rec["score"], rec["subreddit"])


def submission_row(rec: dict) -> tuple:
    domain = rec.get("domain")
    stickied = rec.get("stickied")
    return (rec["author"], ts(rec["created_utc"]), "" if domain is None else domain, ts(rec["edited"]), rec["id"],
            rec["is_self"], rec["num_comments"], rec["permalink"], ts(rec["retrieved_on"]), rec["score"],
            rec["selftext"], False if stickied is None else stickied, rec["subreddit"], None, rec["title"], rec["url"])


def listed(names: list[str]) -> set[str]:
    return {n.lower() for n in names}


def first_kept(valid, names: set[str], row, last: bool = False) -> dict[str, tuple]:
    """id -> projected row of its first (or last) kept record in binary (path, line_no) order."""
    kept = sorted(((p.encode(), n, r) for p, n, r in valid if r["subreddit"].lower() in names),
                  key=lambda x: (x[0], x[1]), reverse=last)
    out: dict[str, tuple] = {}
    for _, _, r in kept:
        out.setdefault(r["id"], row(r))
    return out
