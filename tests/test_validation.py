"""Validation of raw lines: rule cases and a line-by-line check against a plain-Python statement."""

import json

import pytest
from pyspark.sql import functions as F

from dumpwright import schemas as S
from dumpwright.operators.parse import parse_records, validation_report
from dumpwright.sources.tables import read_lines
from tests import plain_validator

# Minimal valid records, made up for the tests.
SUBMISSION = {
    "author": "a", "created_utc": 1500000000, "edited": False, "id": "s1", "is_self": True, "media": None,
    "media_embed": {}, "num_comments": 2, "over_18": False, "permalink": "/s1", "retrieved_on": "1500086400",
    "score": 7, "selftext": "", "subreddit": "Science", "title": "t", "url": "https://example.com/s1",
}
COMMENT = {
    "author": "b", "body": "hi", "created_utc": "1500000000", "edited": 1500000060.5, "gilded": 0, "id": "c1",
    "link_id": "t3_s1", "retrieved_on": 1500086400, "score": -3, "subreddit": "science", "subreddit_id": "t5_1",
}


def _line(base: dict, **changes) -> str:
    rec = dict(base)
    for k, v in changes.items():
        if v is _ABSENT:
            rec.pop(k, None)
        else:
            rec[k] = v
    return json.dumps(rec, separators=(",", ":"))


_ABSENT = object()


def _validate(spark, lines: list[str], kind: str, allow_unknown: bool = False):
    df = spark.createDataFrame([("p", i + 1, s) for i, s in enumerate(lines)], "path string, line_no bigint, line string")
    rows = validation_report(parse_records(df, kind, allow_unknown=allow_unknown)).orderBy("line_no").collect()
    return [(r["valid"], list(r["reasons"])) for r in rows]


COMMENT_CASES = [
    (_line(COMMENT), []),
    ("\x00\x00" + _line(COMMENT), []),
    (_line(COMMENT, created_utc=1500000000.9), []),
    (_line(COMMENT, created_utc=True), []),
    (_line(COMMENT, created_utc=""), []),
    (_line(COMMENT, created_utc="99999999999999999999"), []),
    (_line(COMMENT, created_utc=[1]), [S.WRONG_TYPE]),
    (_line(COMMENT, created_utc=1e30), [S.OUT_OF_RANGE]),
    (_line(COMMENT, created_utc=None), [S.MISSING_REQUIRED]),
    (_line(COMMENT, author=_ABSENT), [S.MISSING_REQUIRED]),
    (_line(COMMENT, parent_id="t1_x"), []),
    (_line(COMMENT, parent_id=42), []),
    (_line(COMMENT, parent_id=None), []),
    (_line(COMMENT, parent_id=1.5), [S.WRONG_TYPE]),
    (_line(COMMENT, parent_id=True), [S.WRONG_TYPE]),
    (_line(COMMENT, parent_id=2**63), [S.OUT_OF_RANGE]),
    (_line(COMMENT, score="5"), [S.WRONG_TYPE]),
    (_line(COMMENT, score=5.0), [S.WRONG_TYPE]),
    (_line(COMMENT, author=5), [S.WRONG_TYPE]),
    (_line(COMMENT, score=3000000000), [S.OUT_OF_RANGE]),
    (_line(COMMENT, gilded=2**63), [S.OUT_OF_RANGE]),
    (_line(COMMENT, approved_at_utc=-1), [S.OUT_OF_RANGE]),
    (_line(COMMENT, approved_at_utc=2**64 - 1), []),
    (_line(COMMENT, all_awardings={}), [S.WRONG_TYPE]),
    (_line(COMMENT, all_awardings=[{}, 1]), []),
    (_line(COMMENT, surprise=1), [S.UNKNOWN_FIELD]),
    (_line(COMMENT, ID="x"), [S.UNKNOWN_FIELD]),
    (_line(COMMENT, surprise=1, score="5"), [S.UNKNOWN_FIELD, S.WRONG_TYPE]),
    ("", [S.MALFORMED]),
    (_line(COMMENT)[:-5], [S.MALFORMED]),
    (_line(COMMENT) + " x", [S.MALFORMED]),
    (_line(COMMENT) + "  \r", []),
    (_line(COMMENT).replace('"', "'"), [S.MALFORMED]),
    ('{"score":1,' + _line(COMMENT)[1:], [S.MALFORMED]),
    (_line(COMMENT, gildings=None)[:-1] + ',"gildings":{"a":1,"a":2}}', [S.MALFORMED]),
    (_line(COMMENT, body="x")[:-1].replace('"body":"x"', '"body":"\\ud800"') + "}", [S.MALFORMED]),
    (_line(COMMENT).replace('"body":"hi"', '"body":"\\ud83d\\ude00 \\\\ud800"'), []),
    (_line(COMMENT).replace('"body":"hi"', '"body":"a\\u0000b"'), []),
    ("[1,2]", [S.MALFORMED]),
]


def test_comment_rules(spark):
    got = _validate(spark, [c for c, _ in COMMENT_CASES], "comment")
    for (line, expected), (valid, reasons) in zip(COMMENT_CASES, got):
        assert reasons == sorted(expected), line
        assert valid == (not expected)


NUMBERS = ["5", "-5", "5.0", "5e0", "-0", "3000000000", "9223372036854775807", "9223372036854775808", "9223372036854775808.0",
           "-9223372036854775808", "-9223372036854775809", "-9223372036854775809.0", "18446744073709551615",
           "18446744073709551616", "18446744073709551615.0", "1" * 38, "1" * 39, "-" + "1" * 40, "1" * 40 + ".0",
           "1" * 40 + ".5", "1e2", "1E30", "1e18", "123456789012345678901234567890e-10", "0.1e40"]


@pytest.mark.parametrize("kind, base, fields", [
    ("comment", COMMENT, ["score", "gilded", "parent_id", "approved_at_utc", "created_utc", "author"]),
    ("submission", SUBMISSION, ["num_comments", "score", "thumbnail_width", "edited", "title"])])
def test_numbers_are_judged_as_written(spark, kind, base, fields):
    lines = ["\x00" * (i % 3) + _line(base, **{f: "NUMBER"}).replace('"NUMBER"', n)
             for f in fields for i, n in enumerate(NUMBERS)]
    for line, got in zip(lines, _validate(spark, lines, kind)):
        assert got == plain_validator.validate(line, kind)[:2], line


def test_nested_repeated_key_is_legal(spark):
    # A repeated key inside a nested value is accepted; only top-level repeats are malformed.
    line = _line(COMMENT)[:-1] + ',"gildings":{"a":1,"a":2}}'
    assert _validate(spark, [line], "comment") == [(True, [])]


SUBMISSION_CASES = [
    (_line(SUBMISSION), []),
    (_line(SUBMISSION, media=_ABSENT), [S.MISSING_REQUIRED]),
    (_line(SUBMISSION, media={"x": 1}), []),
    (_line(SUBMISSION, score=3000000000), []),
    (_line(SUBMISSION, num_comments=3000000000), [S.OUT_OF_RANGE]),
    (_line(SUBMISSION, thumbnail_width=-1), [S.OUT_OF_RANGE]),
    (_line(SUBMISSION, is_self="true"), [S.WRONG_TYPE]),
    (_line(SUBMISSION, over_18=None), [S.MISSING_REQUIRED]),
    (_line(SUBMISSION, domain=None, stickied=None), []),
]


def test_submission_rules(spark):
    got = _validate(spark, [c for c, _ in SUBMISSION_CASES], "submission")
    for (line, expected), (valid, reasons) in zip(SUBMISSION_CASES, got):
        assert reasons == sorted(expected), line


def test_lenient_ignores_unknown_keys(spark):
    lines = [_line(COMMENT, surprise=1), _line(COMMENT, Score=1, score="5"), '{"a":1,"a":2}']
    got = _validate(spark, lines, "comment", allow_unknown=True)
    assert got[0] == (True, [])
    assert got[1] == (False, [S.WRONG_TYPE])
    assert got[2] == (False, [S.MALFORMED])


@pytest.mark.parametrize("kind", ["comment", "submission"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_validator(spark, data_root, folder, kind):
    lines = read_lines(spark, str(data_root / folder), kind)
    report = validation_report(parse_records(lines, kind))
    joined = report.join(lines, ["path", "line_no"]).collect()
    assert joined
    mismatches = []
    for r in joined:
        valid, reasons, rid = plain_validator.validate(r["line"], kind)
        if (r["valid"], list(r["reasons"]), r["id"]) != (valid, reasons, rid):
            mismatches.append((r["path"], r["line_no"], r["reasons"], reasons, r["line"][:200]))
    assert not mismatches, mismatches[:5]


def test_one_parse_per_line(spark, sf001):
    lines = read_lines(spark, sf001, "comment")
    parsed = parse_records(lines, "comment")
    plan = parsed.where("valid").select("path", "line_no", F.col("rec")["id"])._jdf.queryExecution().optimizedPlan().toString()
    # One strict parse, and one lenient parse guarded for lines the strict one rejects.
    assert plan.count("parseJson") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_load_plan_stays_in_the_jvm(spark, sf001):
    from dumpwright.operators.filter import build_allowlist
    from dumpwright.plans.load import line_outcomes
    from dumpwright.sources.tables import read_table

    allow = build_allowlist(read_table(spark, sf001, "subreddit_allowlist"))
    plan = line_outcomes(read_lines(spark, sf001, "comment"), "comment", allow)._jdf.queryExecution() \
        .executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan  # no line is shuffled by its community


def _random_value():
    from hypothesis import strategies as st

    scalars = st.one_of(
        st.none(), st.booleans(), st.integers(min_value=-(2**70), max_value=2**70), st.integers(),
        st.integers(min_value=10**37, max_value=10**45), st.sampled_from([2.0**63, -(2.0**63), 2.0**64, 1e15, 1e40]),
        st.floats(allow_nan=False, allow_infinity=False, width=64), st.text(max_size=6),
        st.from_regex(r"\A[+-]?[0-9]{1,21}\Z"),
    )
    return st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=2),
                                                         st.dictionaries(st.text(max_size=3), inner, max_size=2)),
                        max_leaves=4)


def _random_lines():
    from hypothesis import strategies as st

    keys = st.sampled_from(sorted(S.COMMENT.fields) + ["surprise", "ID", "Score"])
    record = st.dictionaries(keys, _random_value(), max_size=14)
    base = st.builds(lambda r, extra: {**{k: v for k, v in COMMENT.items()}, **r} if extra else r,
                     record, st.booleans())
    tail = st.sampled_from(["", " ", "\r", " x", ",", "}"])
    return st.lists(st.tuples(base, tail), min_size=60, max_size=120)


def test_random_records_match_plain_validator(spark):
    from hypothesis import given, settings

    @settings(max_examples=4, deadline=None)
    @given(_random_lines())
    def check(items):
        # Generated records, made up for the test: schema keys with values of random JSON types.
        lines = [json.dumps(r, separators=(",", ":")) + tail for r, tail in items]
        got = _validate(spark, lines, "comment")
        for line, (valid, reasons) in zip(lines, got):
            want_valid, want_reasons, _ = plain_validator.validate(line, "comment")
            assert (valid, reasons) == (want_valid, want_reasons), line

    check()


def test_forged_end_marks_and_lone_surrogates_after_escaped_backslashes_are_malformed(spark):
    """The lines are made up for the test."""
    from dumpwright.operators.parse import parse_objects

    good = r'{"a": "\\\\ \ud83d\ude00 \\ud83d"}'
    lines = [good, '{"a": 1},"eol"] any text', r'{"a": "\\\ud83d"}', r'{"a": "\\ud83d\ude00"}', r'{"a": "\ude00\ud83d"}']
    rows = spark.createDataFrame([("p", i, x) for i, x in enumerate(lines)], "path string, line_no long, line string")
    found = {r.line_no for r in parse_objects(rows).where("rec is not null").select("line_no").collect()}
    assert found == {0}


@pytest.mark.parametrize("kind", ["comment", "submission"])
def test_plain_records_need_no_check_of_each_field(spark, sf001, kind):
    from dumpwright import schemas as S
    from dumpwright.operators.parse import _parse_variants, findings_sql, plain_record_sql

    schema = S.RECORD_SCHEMAS[kind]
    rows = _parse_variants(read_lines(spark, sf001, kind)).withColumn(
        "rec", F.expr("try_cast(obj AS MAP<STRING, VARIANT>)")).select(
        F.expr(plain_record_sql(schema)).alias("plain"), (F.size(F.expr(findings_sql(schema, False))) == 0).alias("valid"))
    counts = {(r.plain or False, r.valid): r["count"] for r in rows.groupBy("plain", "valid").count().collect()}
    assert (True, False) not in counts and counts[True, True] > 20 * counts.get((False, True), 0)


def test_projection_looks_up_each_loose_field_once(spark, sf001):
    from dumpwright.operators.parse import valid_records
    from dumpwright.operators.project import project

    rows = project(valid_records(parse_records(read_lines(spark, sf001, "comment"), "comment")), "comment")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    top = plan[:plan.index("Generate")]
    assert top.count("$.retrieved_on") == top.count("$.created_utc") == top.count("$.parent_id") == 1
