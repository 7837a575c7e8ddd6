"""Tables bucketed by their key: plans, untouched files and interrupted writes, on rows made up for the tests."""

import os
from collections import Counter

import pytest

from dumpwright import schemas as S
from dumpwright.operators.keyed import insert_ignore
from dumpwright.plans.load import INSERT_IGNORE, UPSERT, Targets, load_staged, merge_first_wins
from dumpwright.sinks.bucketed import BucketedTable


def outcomes(spark, path, ids, score):
    """Kept submission records, one per id."""
    names = [f for f in S.SUBMISSIONS.schema if f.name not in ("id", "score")]
    nulls = [f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in names]
    return spark.createDataFrame([(i,) for i in ids], "id string").selectExpr(
        "id", f"cast({score} as long) score", f"'{path}' path", "row_number() over (order by id) + 0L line_no",
        "true kept", "true valid", *nulls)


def files(table):
    return {os.path.join(d, n) for d, _, names in os.walk(table.location) for n in names if n.endswith(".parquet")}


def scores(table):
    return Counter((r.id, r.score) for r in table.read().select("id", "score").collect())


def shuffled_scans(plan):
    """Scans of stored tables that lie below a shuffle in a printed plan."""
    above, found = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-*()0123456789"))
        above = [(d, text) for d, text in above if d < depth]
        if "FileScan" in line and "dumpwright_" in line:
            found += [text for _, text in above if "Exchange" in text]
        above.append((depth, line))
    return found


@pytest.mark.parametrize("partitions", ["8", "13"])
def test_incremental_loads_shuffle_no_stored_rows(spark, scratch, partitions):
    table = Targets(spark, scratch).for_kind("submission")
    table.replace(outcomes(spark, "a", map(str, range(500)), 1))
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        new = insert_ignore(outcomes(spark, "b", map(str, range(490, 510)), 2), table.read(), buckets=table.buckets())
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan and "Exchange" in plan and not shuffled_scans(plan)
        assert sorted(r.id for r in new.collect()) == [str(i) for i in range(500, 510)]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("strategy", ["upsert", "first_wins"])
def test_a_merge_leaves_the_files_of_other_buckets_untouched(spark, scratch, strategy):
    targets = Targets(spark, scratch + "/t")
    table, ids = targets.for_kind("submission"), [str(i) for i in range(200)]
    merge_first_wins(outcomes(spark, "m", ids, 1), "submission", targets, scratch + "/w0")
    before, part = files(table), table.changed_parts(spark.createDataFrame([("7",)], "id string"))
    earlier = outcomes(spark, "a", ["7"], 5)
    if strategy == "upsert":
        load_staged(earlier, "submission", targets, scratch + "/w1", strategy=UPSERT)
    else:
        merge_first_wins(earlier, "submission", targets, scratch + "/w1")
    added = files(table) - before
    assert before <= files(table) and len(part) == 1
    assert {os.path.basename(os.path.dirname(f)) for f in added} == {f"part={part[0]}"}
    assert scores(table) == Counter({(i, 5 if i == "7" else 1): 1 for i in ids})
    load_staged(outcomes(spark, "z", ["7", "new"], 9), "submission", targets, scratch + "/w2", strategy=INSERT_IGNORE)
    assert scores(table) == Counter({(i, 5 if i == "7" else 1): 1 for i in ids} | {("new", 9): 1})


def test_an_interrupted_merge_is_never_seen(spark, scratch, monkeypatch):
    from dumpwright.sinks import fs

    table = BucketedTable(spark, scratch + "/t", S.SUBMISSIONS_SMALL.schema)
    rows = lambda author, *ids: spark.createDataFrame([(author, None, i, "x") for i in ids], S.SUBMISSIONS_SMALL.schema)
    assert table.read().count() == 0 and not fs.exists(spark, table.location)
    table.append(rows("a", "1", "2", "3"))
    with monkeypatch.context() as m:
        m.setattr(fs, "touch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.replace_parts(rows("b", "1"))
    assert Counter(r.author for r in table.read().collect()) == {"a": 3}
    table.replace(rows("c", "1"))
    table.append(rows("d", "2", "3", "4", "5", "6", "7"))
    assert Counter(r.author for r in table.read().collect()) == {"c": 1, "d": 6}
    again = BucketedTable(spark.newSession(), table.location, table.schema)
    assert again.read().count() == 7 and again.storage_bytes() > 0
