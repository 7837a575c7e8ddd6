"""Streaming loads equal the batch loads, across micro-batches and restarts."""

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from dumpwright import schemas as S
from dumpwright.operators import progress
from dumpwright.operators.filter import build_allowlist
from dumpwright.plans.ledger import Ledger
from dumpwright.plans.load import Targets, load_lines
from dumpwright.sources.tables import read_lines, read_table
from dumpwright.streaming.loads import read_table_stream, stream_load_lines
from dumpwright.streaming.progress import ledger_with_gib, mark_done, stream_file_progress
from tests.compare import rows_of


def _split(spark, lines, folder, parts):
    """Write the lines as ``parts`` files in (path, line_no) order, oldest first."""
    ordered = lines.withColumn("_k", F.row_number().over(Window.orderBy("path", "line_no")))
    n = ordered.count()
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        out = f"{folder}/tmp_{i}"
        ordered.where((F.col("_k") > bounds[i]) & (F.col("_k") <= bounds[i + 1])).drop("_k").coalesce(1) \
            .write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        paths.append((f"{out}/{part}", f"{folder}/lines/part-{i:03d}.parquet"))
    return paths


def _publish(path_pair):
    src, dst = path_pair
    os.makedirs(os.path.dirname(dst), exist_ok=True)
    with open(src, "rb") as a, open(dst, "wb") as b:
        b.write(a.read())
    time.sleep(1.1)


def test_stream_load_equals_batch_with_restart(spark, sf001, scratch):
    lines = read_lines(spark, sf001, "comment")
    allow = build_allowlist(read_table(spark, sf001, "subreddit_allowlist"))
    batch = Targets(spark, scratch + "/batch")
    load_lines(lines, "comment", allow, batch, scratch + "/wb")
    files = _split(spark, lines, scratch, 3)
    for f in files[:2]:
        _publish(f)
    targets = Targets(spark, scratch + "/stream")
    ckpt = scratch + "/ckpt"
    q = stream_load_lines(read_table_stream(spark, scratch + "/lines", S.LINES_SCHEMA, 1), "comment", allow,
                          targets, ckpt)
    q.awaitTermination()
    assert q.exception() is None
    partial = targets.for_kind("comment").read().count()
    _publish(files[2])
    q = stream_load_lines(read_table_stream(spark, scratch + "/lines", S.LINES_SCHEMA, 1), "comment", allow,
                          targets, ckpt)
    q.awaitTermination()
    assert targets.for_kind("comment").read().count() >= partial
    assert rows_of(targets.for_kind("comment").read()) == rows_of(batch.for_kind("comment").read())


def test_stream_file_progress_with_restart(spark, sf001, scratch):
    lines = read_lines(spark, sf001, "submission")
    files = _split(spark, lines, scratch, 3)
    for f in files[:1]:
        _publish(f)
    ledger = Ledger(spark, scratch + "/ledger")
    ckpt = scratch + "/ckpt"
    stream_file_progress(read_table_stream(spark, scratch + "/lines", S.LINES_SCHEMA, 1), ledger, ckpt).awaitTermination()
    for f in files[1:]:
        _publish(f)
    stream_file_progress(read_table_stream(spark, scratch + "/lines", S.LINES_SCHEMA, 1), ledger, ckpt).awaitTermination()
    # More lines of an archive may follow until the stream has caught up.
    assert ledger.current().where("is_done").count() == 0
    mark_done(ledger)
    assert rows_of(ledger_with_gib(ledger)) == rows_of(progress.file_progress(lines))


def test_stream_first_wins_when_batches_arrive_out_of_order(spark, sf001, scratch):
    lines = read_lines(spark, sf001, "comment")
    allow = build_allowlist(read_table(spark, sf001, "subreddit_allowlist"))
    batch = Targets(spark, scratch + "/batch")
    load_lines(lines, "comment", allow, batch, scratch + "/wb")
    files = _split(spark, lines, scratch, 3)
    for f in reversed(files):
        _publish(f)
    targets = Targets(spark, scratch + "/stream")
    q = stream_load_lines(read_table_stream(spark, scratch + "/lines", S.LINES_SCHEMA, 1), "comment", allow,
                          targets, scratch + "/ckpt")
    q.awaitTermination()
    assert q.exception() is None
    assert rows_of(targets.for_kind("comment").read()) == rows_of(batch.for_kind("comment").read())
