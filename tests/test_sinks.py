"""Table sinks: Parquet snapshots, per-archive replace writes, and the JDBC statements."""

from dumpwright import schemas as S
from dumpwright.sinks.jdbc import DERBY, POSTGRES, create_table_sql, merge_sql, unstorable
from dumpwright.sinks.parquet import ParquetTable, write_partitioned_replace
from tests.compare import rows_of


def test_snapshots_and_appends(spark, scratch):
    t = ParquetTable(spark, scratch + "/t", S.SUBMISSIONS_SMALL.schema)
    assert t.read().count() == 0
    rows = spark.createDataFrame([("a", None, "1", "x")], "author string, created_utc timestamp, id string, subreddit string")
    t.append(rows)
    t.append(rows)
    assert t.read().count() == 2
    t.replace(t.read().limit(1))
    assert t.read().count() == 1
    assert t.storage_bytes() > 0


def test_partitioned_replace_only_touches_written_partitions(spark, scratch):
    loc = scratch + "/q"
    a = spark.createDataFrame([("p1", 1), ("p2", 2)], "archive string, n int")
    write_partitioned_replace(a, loc, ["archive"])
    write_partitioned_replace(spark.createDataFrame([("p1", 9)], "archive string, n int"), loc, ["archive"])
    assert rows_of(spark.read.parquet(loc).select("n", "archive")) == rows_of(
        spark.createDataFrame([(9, "p1"), (2, "p2")], "n int, archive string"))


def test_jdbc_statements():
    ddl = create_table_sql(S.SUBMISSIONS, "submissions", POSTGRES)
    assert ddl.startswith("CREATE TABLE submissions (author TEXT, created_utc TIMESTAMP WITH TIME ZONE")
    assert "id TEXT NOT NULL" in ddl and ddl.endswith("PRIMARY KEY (id))")
    assert "num_comments INTEGER" in ddl and "score BIGINT" in ddl
    merge = merge_sql(S.SUBMISSIONS, "submissions", "stage", POSTGRES)
    assert merge.startswith("INSERT INTO submissions (author, created_utc,")
    assert "WHERE NOT EXISTS (SELECT 1 FROM submissions t WHERE t.id = s.id)" in merge
    derby = merge_sql(S.COMMENTS, "comments", "stage", DERBY)
    assert "t.id = CAST(s.id AS VARCHAR(1024))" in derby


def test_rows_that_a_database_would_alter_are_set_aside(spark):
    rows = spark.createDataFrame([("a" * 1024, "x"), ("b" * 1025, "x"), ("c", "\0"), ("d", None)], "id string, body string")
    kept = lambda dialect: {r.id[0] for r in rows.where(~unstorable(rows, "id", dialect)).collect()}
    assert kept(DERBY) == {"a", "d"} and kept(POSTGRES) == {"a", "b", "d"}


def test_run_folders_live_under_the_checkpoint_folder(spark):
    from dumpwright.session import checkpoint_root, run_folder

    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def small_rows(spark, *ids):
    return spark.createDataFrame([("a", None, i, "x") for i in ids], S.SUBMISSIONS_SMALL.schema)


def test_reading_never_writes_and_needs_no_success_file(spark, scratch):
    from dumpwright.sinks import fs

    t = ParquetTable(spark, scratch + "/t", S.SUBMISSIONS_SMALL.schema)
    assert t.read().count() == 0 and not fs.exists(spark, scratch + "/t")
    setting = "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(setting.removeprefix("spark.hadoop."), "false")
    try:
        t.append(small_rows(spark, "1"))
        t.replace(small_rows(spark, "1", "2"))
    finally:
        conf.set(setting.removeprefix("spark.hadoop."), "true")
    assert not fs.exists(spark, t.current_path() + "/_SUCCESS")
    assert t.read().count() == 2


def test_an_interrupted_replace_is_ignored_and_blocks_nothing(spark, scratch):
    t = ParquetTable(spark, scratch + "/t", S.SUBMISSIONS_SMALL.schema)
    t.append(small_rows(spark, "1"))
    small_rows(spark, "1", "2", "3").write.parquet(scratch + "/t/v=000002")  # written, never committed
    assert t.read().count() == 1
    t.replace(small_rows(spark, "1", "2"))
    assert t.read().count() == 2
