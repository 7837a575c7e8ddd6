"""Quarantine, censuses and audits checked against plain-Python computations over the raw lines."""

from collections import Counter, defaultdict

import pytest

from dumpwright import schemas as S
from dumpwright.plans import jobs
from dumpwright.sources.tables import read_lines, read_table
from tests import expected as E
from tests import plain_validator as pv
from tests.compare import rows_of, tuples

KINDS = ("comment", "submission")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def raw(spark, folder):
    return {k: [(r["path"], r["line_no"], r["line"]) for r in read_lines(spark, folder, k).collect()] for k in KINDS}


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_diagnose_rejects_and_summary(spark, folder, raw):
    want = []
    for kind in KINDS:
        for path, no, line in raw[kind]:
            obj = pv.decode(line)
            if obj is None:
                want.append((kind, path, no, None, S.MALFORMED, line))
                continue
            for field, reason in pv.findings(obj, S.RECORD_SCHEMAS[kind]):
                want.append((kind, path, no, field, reason, line))
    assert rows_of(jobs.diagnose_rejects(spark, folder)) == tuples(want)
    groups = defaultdict(list)
    for kind, path, no, field, reason, _ in want:
        groups[(kind, field, reason)].append((path, no))
    summary = [k + (len(v), len(set(v))) for k, v in groups.items()]
    assert rows_of(jobs.reject_summary(spark, folder)) == tuples(summary)


def test_censuses(spark, folder, raw):
    types, unknown = Counter(), defaultdict(lambda: [0, set(), 0])
    for kind in KINDS:
        schema = S.RECORD_SCHEMAS[kind]
        for path, _, line in raw[kind]:
            obj = pv.decode(line)
            if obj is None:
                continue
            found = pv.findings(obj, schema)
            for key, value in obj.items():
                types[(kind, key, _json_type(value))] += 1
                if key not in schema.fields:
                    u = unknown[(kind, key)]
                    u[0] += 1
                    u[1].add(path)
                    u[2] += all(r == S.UNKNOWN_FIELD for _, r in found)
    assert rows_of(jobs.field_type_census(spark, folder)) == tuples(k + (n,) for k, n in types.items())
    want = [k + (v[0], len(v[1]), v[2]) for k, v in unknown.items()]
    assert rows_of(jobs.unknown_field_census(spark, folder)) == tuples(want)


def test_timestamp_fallback_audit(spark, folder, raw):
    got = Counter()
    for kind in KINDS:
        for _, _, rec in E.valid_records(raw[kind], kind):
            for f in ("created_utc", "edited", "retrieved_on"):
                v = rec[f]
                if isinstance(v, bool):
                    got[(kind, f, "bool")] += 1
                elif isinstance(v, str) and not (pv.DIGITS.fullmatch(v) and pv.I64[0] <= int(v) <= pv.I64[1]):
                    got[(kind, f, "bad_string")] += 1
                elif pv.epoch_seconds(v) == 0:
                    got[(kind, f, "zero")] += 1
    assert rows_of(jobs.timestamp_fallback_audit(spark, folder)) == tuples(k + (n,) for k, n in got.items())


def test_duplicate_ids(spark, folder, raw):
    want = []
    for kind in KINDS:
        seen = defaultdict(list)
        for path, no, rec in E.valid_records(raw[kind], kind):
            seen[rec["id"]].append((path.encode(), no, path))
        for i, occ in seen.items():
            if len(occ) > 1:
                first = min(occ)
                want.append((kind, i, len(occ), len({o[2] for o in occ}), first[2], first[1]))
    assert rows_of(jobs.duplicate_ids(spark, folder)) == tuples(want)


def test_allowlist_coverage(spark, folder, raw):
    names = {r["name"] for r in read_table(spark, folder, "subreddit_allowlist").collect()}
    counts = {k: Counter(rec["subreddit"].lower() for _, _, rec in E.valid_records(raw[k], k)) for k in KINDS}
    want = [(n, n.lower(), counts["comment"][n.lower()], counts["submission"][n.lower()]) for n in names]
    assert rows_of(jobs.allowlist_coverage(spark, folder)) == tuples(want)


def test_conflicts_and_nul_text(spark, folder, raw):
    listed = E.listed([r["name"] for r in read_table(spark, folder, "subreddit_allowlist").collect()])
    kept = sorted(((p.encode(), n, p, rec) for p, n, rec in E.valid_records(raw["comment"], "comment")
                   if rec["subreddit"].lower() in listed), key=lambda x: (x[0], x[1]))
    by_id = defaultdict(list)
    nul = []
    for _, n, p, rec in kept:
        row = E.comment_row(rec)
        by_id[rec["id"]].append(row)
        cols = sorted(c for c, v in zip(S.COMMENTS.schema.fieldNames(), row) if isinstance(v, str) and "\x00" in v)
        if cols:
            nul.append((p, n, rec["id"], cols))
    want = [(i, len(set(rows)), rows[0][9], rows[-1][9]) for i, rows in by_id.items() if len(set(rows)) > 1]
    assert rows_of(jobs.conflicting_duplicates(spark, folder)) == tuples(want)
    assert rows_of(jobs.nul_text_records(spark, folder)) == tuples(nul)


def test_late_records(spark, folder, raw):
    import datetime as dt
    import re

    groups = defaultdict(lambda: [0, 0, None])
    for kind in KINDS:
        for path, _, rec in E.valid_records(raw[kind], kind):
            m = re.search(r"_([0-9]{4})-([0-9]{2})", path.rsplit("/", 1)[-1])
            if not m:
                continue
            start = dt.datetime(int(m.group(1)), int(m.group(2)), 1)
            created = E.ts(rec["created_utc"])
            g = groups[(kind, path, start)]
            g[0] += 1
            g[1] += created < start
            g[2] = created if g[2] is None else min(g[2], created)
    want = [k + tuple(v) for k, v in groups.items()]
    assert rows_of(jobs.late_records(spark, folder)) == tuples(want)
