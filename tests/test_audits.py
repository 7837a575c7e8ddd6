"""Table audits and progress checkpoints on small tables built by the tests."""

from collections import defaultdict

from pyspark.sql import functions as F

from dumpwright import schemas as S
from dumpwright.operators import audit, progress
from dumpwright.plans import jobs
from dumpwright.sources.tables import read_lines, read_table
from tests.compare import rows_of, tuples


def test_schema_drift_reports_each_column_once(spark):
    df = spark.createDataFrame([], "author string, body string, created_utc timestamp, edited timestamp, id string, "
                                   "link_id string, parent_id string, retrieved_on timestamp, score bigint, "
                                   "subreddit string, loaded_at timestamp, Extra int")
    got = audit.schema_drift(spark, [(df, S.COMMENTS)])
    assert rows_of(got) == tuples([
        ("comments", "permalink", "missing", "string", None),
        ("comments", "score", "type_mismatch", "int", "bigint"),
        ("comments", "loaded_at", "extra", None, "timestamp"),
        ("comments", "Extra", "extra", None, "int"),
    ])
    same = spark.createDataFrame([], S.SUBMISSIONS.schema)
    assert audit.schema_drift(spark, [(same.select(*reversed(same.columns)), S.SUBMISSIONS)]).count() == 0


def test_table_stats(spark, sf001):
    stats = {r["target"]: r for r in jobs.table_stats(spark, sf001).collect()}
    assert stats["submissions"]["rows"] == read_table(spark, sf001, "stored_submissions").count()
    assert stats["comments"]["rows"] == read_table(spark, sf001, "stored_comments").count()
    for r in stats.values():
        assert r["bytes"] > 0 and r["gib"] == round(r["bytes"] / 2**30, 3)
    est = {r["target"]: r["rows_estimate"] for r in jobs.table_stats_estimate(spark, sf001).collect()}
    for t in ("submissions", "comments"):
        assert abs(est[t] - stats[t]["rows"]) <= 0.1 * stats[t]["rows"]


def test_ingest_metrics_buckets(spark, sf001):
    lines = read_lines(spark, sf001, "comment")
    every = 500
    got = progress.ingest_metrics(lines, every)
    per = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in lines.select("path", "line_no", "line").collect():
        b = -(-r["line_no"] // every)
        raw = r["line"].encode("utf-8")
        per[r["path"]][b][0] += 1
        per[r["path"]][b][1] += len(raw) - (1 if raw.endswith(b"\r") else 0)
    want = []
    for path, buckets in per.items():
        n = s = 0
        for b in sorted(buckets):
            n += buckets[b][0]
            s += buckets[b][1]
            want.append((path, b, n, s))
    assert rows_of(got) == tuples(want)
    last = got.groupBy("path").agg(F.max("cum_lines").alias("n"), F.max("cum_bytes").alias("b"))
    fp = progress.file_progress(lines).select("path", F.col("total_lines").alias("n"), F.col("total_read").alias("b"))
    assert rows_of(last) == rows_of(fp)
