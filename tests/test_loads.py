"""Projections and keyed loads checked against plain-Python expectations."""

import json

import pytest
from pyspark.sql import functions as F

from dumpwright import schemas as S
from dumpwright.plans import jobs
from dumpwright.plans.load import INSERT_IGNORE, UPSERT, Targets, check_strategy, load_lines
from dumpwright.operators.filter import build_allowlist
from dumpwright.sources.tables import read_lines, read_table
from tests import expected as E
from tests.compare import rows_of, tuples


def _lines(spark, d, kind):
    return [(r["path"], r["line_no"], r["line"]) for r in read_lines(spark, d, kind).collect()]


def _names(spark, d):
    return E.listed([r["name"] for r in read_table(spark, d, "subreddit_allowlist").collect()])


@pytest.fixture(scope="module")
def valid_comments(spark, sf001):
    return E.valid_records(_lines(spark, sf001, "comment"), "comment")


@pytest.fixture(scope="module")
def valid_submissions(spark, sf001):
    return E.valid_records(_lines(spark, sf001, "submission"), "submission")


def test_normalize_timestamps(spark, sf001, valid_comments):
    want = [(p, n, E.ts(r["created_utc"]), E.ts(r["edited"]), E.ts(r["retrieved_on"])) for p, n, r in valid_comments]
    assert rows_of(jobs.normalize_timestamps(spark, sf001)) == tuples(want)


def test_to_epoch_seconds(spark, sf001, valid_submissions):
    want = [(p, n, E.u64(r["created_utc"]), E.u64(r["edited"]), E.u64(r["retrieved_on"]))
            for p, n, r in valid_submissions]
    got = jobs.to_epoch_seconds(spark, sf001)
    assert [f.dataType.simpleString() for f in got.schema.fields[2:]] == ["decimal(20,0)"] * 3
    assert rows_of(got) == tuples(want)


def test_normalize_parent_ids(spark, sf001, valid_comments):
    want = [(p, n, E.parent_id(r)) for p, n, r in valid_comments]
    assert rows_of(jobs.normalize_parent_ids(spark, sf001)) == tuples(want)


def test_project_submissions_and_defaults(spark, sf001, valid_submissions):
    names = _names(spark, sf001)
    want = [(p, n) + E.submission_row(r) for p, n, r in valid_submissions if r["subreddit"].lower() in names]
    assert rows_of(jobs.project_submissions(spark, sf001)) == tuples(want)
    defaults = [(p, n, E.submission_row(r)[2], E.submission_row(r)[11]) for p, n, r in valid_submissions]
    assert rows_of(jobs.fill_defaults(spark, sf001)) == tuples(defaults)


def test_load_comment_lines_first_wins(spark, sf001, valid_comments):
    want = E.first_kept(valid_comments, _names(spark, sf001), E.comment_row)
    got = jobs.load_comment_lines(spark, sf001)
    assert got.columns == S.COMMENTS.schema.fieldNames()
    assert rows_of(got) == tuples(want.values())


def test_load_submission_lines_first_wins(spark, sf001, valid_submissions):
    want = E.first_kept(valid_submissions, _names(spark, sf001), E.submission_row)
    assert rows_of(jobs.load_submission_lines(spark, sf001)) == tuples(want.values())


def test_subreddit_counts_sum_to_load(spark, sf001):
    counts = jobs.subreddit_comment_counts(spark, sf001).agg(F.sum("comments")).first()[0]
    assert counts == jobs.load_comment_lines(spark, sf001).count()


def test_load_twice_and_partitioning(spark, sf001, scratch):
    lines = read_lines(spark, sf001, "comment")
    allow = build_allowlist(read_table(spark, sf001, "subreddit_allowlist"))
    a = Targets(spark, scratch + "/a")
    load_lines(lines.repartition(1), "comment", allow, a, scratch + "/wa1")
    first = rows_of(a.for_kind("comment").read())
    second = load_lines(lines.repartition(7), "comment", allow, a, scratch + "/wa2")
    assert rows_of(a.for_kind("comment").read()) == first
    assert second.counts.agg(F.sum("inserted")).first()[0] == 0
    b = Targets(spark, scratch + "/b")
    load_lines(lines.repartition(5, "line_no"), "comment", allow, b, scratch + "/wb")
    assert rows_of(b.for_kind("comment").read()) == first


def test_reconciliation_accounts_for_every_line(spark, sf001):
    rec = jobs.load_reconciliation(spark, sf001)
    bad = rec.where(F.col("lines") != F.col("rejected") + F.col("filtered") + F.col("duplicates") + F.col("inserted"))
    assert bad.count() == 0
    total_lines = read_lines(spark, sf001, "comment").count() + read_lines(spark, sf001, "submission").count()
    assert rec.agg(F.sum("lines")).first()[0] == total_lines
    inserted = rec.agg(F.sum("inserted")).first()[0]
    assert inserted == jobs.load_comment_lines(spark, sf001).count() + jobs.load_submission_lines(spark, sf001).count()


def test_upsert_last_wins_and_keeps_subreddit_id(spark, sf001, valid_submissions):
    names = _names(spark, sf001)
    last = E.first_kept(valid_submissions, names, E.submission_row, last=True)
    stored = {r["id"]: tuple(r) for r in read_table(spark, sf001, "stored_submissions").collect()}
    got = {r["id"]: tuple(r) for r in jobs.upsert_submissions(spark, sf001).collect()}
    assert set(got) == set(stored) | set(last)
    for i, row in got.items():
        if i in last:
            want = list(last[i])
            want[13] = stored[i][13] if i in stored else None
            assert tuples([row]) == tuples([tuple(want)])
        else:
            assert tuples([row]) == tuples([stored[i]])


def test_upsert_refuses_skip_existing():
    with pytest.raises(ValueError):
        check_strategy(UPSERT, skip_existing=True)
    check_strategy(INSERT_IGNORE, skip_existing=True)


def test_incremental_load_keeps_stored_rows(spark, sf001, valid_comments):
    names = _names(spark, sf001)
    first = E.first_kept(valid_comments, names, E.comment_row)
    stored = read_table(spark, sf001, "stored_comments")
    stored_ids = {r["id"] for r in stored.select("id").collect()}
    got = jobs.incremental_load_comments(spark, sf001)
    assert got.columns == S.COMMENTS.schema.fieldNames()
    assert got.count() == len(stored_ids | set(first))
    new = got.join(stored.select("id"), "id", "left_anti").select(*S.COMMENTS.schema.fieldNames())
    assert rows_of(new) == tuples(v for k, v in first.items() if k not in stored_ids)
    kept = got.join(stored.select("id"), "id", "left_semi")
    assert kept.where(F.col("permalink").isNotNull()).count() == 0
    appended = jobs.insert_ignore_comments(spark, sf001)
    assert rows_of(appended) == rows_of(new)


def test_skip_existing_keeps_repeats_of_new_ids(spark, sf001):
    got = jobs.skip_existing_submissions(spark, sf001)
    stored = read_table(spark, sf001, "stored_submissions").select("id")
    assert got.join(stored, "id", "left_semi").count() == 0
    kept = jobs.project_submissions(spark, sf001).join(stored, "id", "left_anti")
    assert got.count() == kept.count()


def test_append_summary_twice(spark, sf001):
    small = jobs.project_submissions_small(spark, sf001)
    got = jobs.append_summary(spark, sf001)
    assert got.count() == 2 * small.count()
    once = rows_of(small.drop("path", "line_no"))
    assert rows_of(got) == once + once


def test_on_error_fail_aborts_before_writing(spark, sf001, scratch):
    lines = read_lines(spark, sf001, "submission")
    allow = build_allowlist(read_table(spark, sf001, "subreddit_allowlist"))
    targets = Targets(spark, scratch + "/f")
    with pytest.raises(ValueError, match="rejected submission line"):
        load_lines(lines, "submission", allow, targets, scratch + "/wf", on_error="fail")
    assert targets.for_kind("submission").read().count() == 0


def test_upsert_comments_last_wins_in_declared_layout(spark, sf001, valid_comments):
    last = E.first_kept(valid_comments, _names(spark, sf001), E.comment_row, last=True)
    stored = read_table(spark, sf001, "stored_comments")
    got = jobs.upsert_comments(spark, sf001)
    assert got.columns == S.COMMENTS.schema.fieldNames()
    rows = {r["id"]: tuple(r) for r in got.collect()}
    stored_ids = {r["id"] for r in stored.select("id").collect()}
    assert set(rows) == stored_ids | set(last)
    for i, want in last.items():
        assert tuples([rows[i]]) == tuples([want])
    untouched = got.join(stored.select("id"), "id", "left_semi").where(~F.col("id").isin(list(last)))
    assert untouched.where(F.col("permalink").isNotNull()).count() == 0
    assert dict(got.dtypes)["score"] == "int"


def test_allow_list_of_any_length_selects_alike(spark):
    from dumpwright.operators.filter import build_allowlist, keep_listed

    rows = spark.createDataFrame([("Science",), ("other",), (None,)], "subreddit string")
    for more in (1, 20_000):
        names = build_allowlist(spark.range(more).selectExpr("concat('n', id) name").union(
            spark.createDataFrame([("science",), ("SCIENCE",)], "name string")))
        names = names.union(names)  # a name listed twice gives no second row
        flagged = keep_listed(rows, names, flag="kept").collect()
        assert sorted((r.subreddit or "", r.kept) for r in flagged) == [("", False), ("Science", True), ("other", False)]
        assert [r.subreddit for r in keep_listed(rows, names).collect()] == ["Science"]


def test_first_wins_replay_after_a_stop_between_writes_ends_clean(spark, scratch, monkeypatch):
    """Stop the load of an earlier record after each of its table writes, then replay it."""
    from dumpwright import schemas as S
    from dumpwright.plans.load import Targets, merge_first_wins
    from dumpwright.sinks.bucketed import BucketedTable

    def outcome(path, score):
        row = {f.name: None for f in S.SUBMISSIONS.schema} | {"id": "a", "score": score, "path": path, "line_no": 1,
                                                              "kept": True}
        schema = "path string, line_no long, kept boolean, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in S.SUBMISSIONS.schema)
        return spark.createDataFrame([row], schema)

    for stop_after in (1, 2, 3, 4):
        targets, writes = Targets(spark, f"{scratch}/stop{stop_after}"), [0]
        merge_first_wins(outcome("b", 9), "submission", targets, f"{scratch}/w{stop_after}")

        def stopping(method):
            def run(self, df):
                method(self, df)
                writes[0] += 1
                if writes[0] == stop_after:
                    raise RuntimeError("stopped")
            return run

        with monkeypatch.context() as m:
            m.setattr(BucketedTable, "append", stopping(BucketedTable.append))
            m.setattr(BucketedTable, "replace_parts", stopping(BucketedTable.replace_parts))
            try:
                merge_first_wins(outcome("a", 1), "submission", targets, f"{scratch}/w{stop_after}")
            except RuntimeError:
                pass
        merge_first_wins(outcome("a", 1), "submission", targets, f"{scratch}/w{stop_after}")
        assert [r.score for r in targets.for_kind("submission").read().collect()] == [1]


def test_thread_coverage_counts_every_loaded_comment_of_a_submission(spark, sf0001):
    from dumpwright.plans import jobs

    rows = jobs.thread_coverage(spark, sf0001).collect()
    assert len({r.submission_id for r in rows}) == len(rows)
    assert sum(r.loaded for r in rows) == jobs.load_submission_lines(spark, sf0001).count()
    threads = jobs.load_comment_lines(spark, sf0001).where("link_id like 't3\\_%'").count()
    assert sum(r.comments for r in rows) == threads
    assert all((r.gap is None) == (not r.loaded) for r in rows)


def test_quarantine_keeps_both_parts_of_an_archive_and_a_clean_retry_clears(spark, scratch):
    from pyspark.sql import functions as F

    from dumpwright.plans.load import Targets, write_quarantine

    targets = Targets(spark, scratch)
    schema = "path string, line_no long, valid boolean, findings array<struct<field:string,reason:string>>, line string"
    bad = lambda n: spark.createDataFrame([("a", n, False, [(None, "malformed")], "x")], schema)
    unit = lambda n: spark.createDataFrame([("a", n)], "path string, batch long")
    write_quarantine(bad(1), "comment", targets, units=unit(0))
    write_quarantine(bad(7), "comment", targets, units=unit(5))
    assert sorted(r.line_no for r in targets.read_quarantine().collect()) == [1, 7]
    write_quarantine(bad(7).withColumn("valid", F.lit(True)), "comment", targets, units=unit(5))
    assert [r.line_no for r in targets.read_quarantine().collect()] == [1]


def test_late_archives_leave_each_id_its_earliest_record(spark, sf001, valid_comments, valid_submissions):
    names, want = _names(spark, sf001), {}
    for kind, valid in (("comment", valid_comments), ("submission", valid_submissions)):
        origins = read_table(spark, sf001, "stored_origins").where(F.col("kind") == kind).collect()
        origin = {r["id"]: (r["path"].encode(), r["line_no"]) for r in origins}
        for r in read_table(spark, sf001, f"stored_{kind}s").collect():
            want[kind, r["id"]] = (origin.get(r["id"]), r["score"])
        first = {}
        for path, n, rec in sorted(valid, key=lambda x: (x[0].encode(), x[1])):
            if rec["subreddit"].lower() in names:
                first.setdefault(rec["id"], ((path.encode(), n), rec["score"]))
        for i, new in first.items():
            old = want.get((kind, i))
            if old is None or (old[0] and new[0] < old[0]):
                want[kind, i] = new
    rows = jobs.load_late_archives(spark, sf001).collect()
    assert len(rows) == len(want)
    assert {(r["kind"], r["id"]): (r["path"] and (r["path"].encode(), r["line_no"]), r["score"]) for r in rows} == want


def test_resumed_load_takes_only_lines_after_the_saved_ones(spark, sf001, valid_comments):
    saved = {r["fname"]: r for r in read_table(spark, sf001, "load_ledger").collect()}
    left = [(p, n, r) for p, n, r in valid_comments
            if p not in saved or (not saved[p]["is_done"] and n > saved[p]["total_lines"])]
    want = E.first_kept(left, _names(spark, sf001), E.comment_row)
    assert rows_of(jobs.resume_interrupted_load(spark, sf001)) == tuples(want.values())


def test_submission_loads_beside_stored_rows_and_as_a_stream(spark, sf001, valid_submissions):
    first = E.first_kept(valid_submissions, _names(spark, sf001), E.submission_row)
    stored = {r["id"]: tuple(r) for r in read_table(spark, sf001, "stored_submissions").collect()}
    new = tuples(v for k, v in first.items() if k not in stored)
    assert rows_of(jobs.insert_ignore_submissions(spark, sf001)) == new
    assert rows_of(jobs.incremental_load_submissions(spark, sf001)) == new + tuples(stored.values())
    assert rows_of(jobs.stream_load_submission_lines(spark, sf001)) == tuples(first.values())
    small = jobs.project_submissions_small(spark, sf001).drop("path", "line_no")
    assert rows_of(jobs.load_submissions_with_summary(spark, sf001)) == rows_of(small)


def test_added_names_load_what_the_longer_list_would_have_loaded(spark, sf001, valid_comments, valid_submissions):
    added = ("FjordFishing", "slowtravel", "TIDETABLES")
    got = {(r["kind"], r["id"]): (r["path"], r["line_no"], r["subreddit"])
           for r in jobs.extend_allowlist(spark, sf001, added).collect()}
    want = {}
    for kind, valid in (("comment", valid_comments), ("submission", valid_submissions)):
        stored = E.first_kept(valid, E.listed(_names(spark, sf001)), lambda rec: rec["id"])
        lines = [(p, n, {**rec, "at": (p, n, rec["subreddit"])}) for p, n, rec in valid]
        first = E.first_kept(lines, E.listed(list(added)), lambda rec: rec["at"])
        want.update({(kind, i): at for i, at in first.items() if i not in stored})
    assert want and got == want


def test_names_already_listed_add_nothing(spark, sf0001):
    assert jobs.extend_allowlist(spark, sf0001, tuple(_names(spark, sf0001))).count() == 0


def test_added_names_validate_only_the_lines_that_name_them(spark, scratch):
    from dumpwright.plans.load import Targets, load_added_names

    record = {"author": "a", "body": "b", "created_utc": 1, "edited": False, "gilded": 0, "id": "c", "link_id": "t3_s",
              "retrieved_on": 2, "score": 1, "subreddit_id": "t5_1"}  # made up for the test
    texts = [json.dumps({**record, "id": f"c{i}", "subreddit": s}) for i, s in enumerate(["Tides", "other", "TIDES ", "tides"])]
    texts = [texts[0].replace("Tides", "\\u0054ides"), *texts[1:3], "\0 " + texts[3], texts[3] + "x", "{bad"]
    lines = spark.createDataFrame([("p", i, t) for i, t in enumerate(texts)], "path string, line_no long, line string")
    names = spark.createDataFrame([("tides",)], "name_lc string")
    rows = load_added_names({"comment": lines}, names, Targets(spark, scratch), f"{scratch}/w").collect()
    assert sorted((r.id, r.line_no, r.subreddit) for r in rows) == [("c0", 0, "Tides"), ("c3", 3, "tides")]
    assert {r.line_no for r in spark.read.parquet(f"{scratch}/w/outcomes_comment").collect()} <= {0, 3, 4}
