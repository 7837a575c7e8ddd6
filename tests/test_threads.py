"""Reply threads against a plain walk up the parents. All comments are made up for the tests."""

import random

from dumpwright.operators.threads import reply_threads
from dumpwright.plans import jobs

SCHEMA = "id string, link_id string, parent_id string"


def walked(rows):
    """Thread of every comment, found by walking up one parent at a time."""
    parents = {i: p for i, _, p in rows}
    out = {}
    for i, link, _ in rows:
        at, seen = i, {i}
        while (p := parents[at]) and p.startswith("t1_") and p[3:] in parents:
            at = p[3:]
            if at in seen:
                out[i] = (link, None, None, False)
                break
            seen.add(at)
        else:
            out[i] = (link, at, len(seen), bool(parents[at] and parents[at].startswith("t3_")))
    return out


def threads(spark, rows, work):
    got = reply_threads(spark.createDataFrame(rows, SCHEMA), work).collect()
    assert len(got) == len(rows)
    return {r.id: (r.link_id, r.top_id, r.depth, r.complete) for r in got}


def test_a_long_chain_loops_and_missing_parents(spark, scratch):
    chain = [("c0", "t3_s", "t3_s")] + [(f"c{i}", "t3_s", f"t1_c{i - 1}") for i in range(1, 10_000)]
    odd = [("x1", "t3_s", "t1_x3"), ("x2", "t3_s", "t1_x1"), ("x3", "t3_s", "t1_x2"), ("x4", "t3_s", "t1_x2"),
           ("self", None, "t1_self"), ("under", None, "t1_self"), ("gap", "t3_s", "t1_gone"), ("gap2", "t3_s", "t1_gap"),
           ("n", "t3_s", None), ("e", "t3_s", ""), ("u", "t3_s", "unknown-5"), ("u2", "t3_s", "t1_u"), ("C0", "t3_s", "T1_c0"),
           ("p", "t3_s", "t1_"), ("", "t3_s", "t3_s")]
    rows = chain + odd
    random.Random(3).shuffle(rows)
    want = {i: t for i, t in walked(odd).items()} | {f"c{i}": ("t3_s", "c0", i + 1, True) for i in range(10_000)}
    got = threads(spark, rows, scratch)
    assert got == want
    assert got["x4"] == ("t3_s", None, None, False) and got["gap2"] == ("t3_s", "gap", 2, False)


def test_random_forests(spark, scratch):
    draw = random.Random(5)
    for n in (1, 60, 400):
        rows = [(str(i), "t3_s", draw.choice(["t3_s", None, "t1_" + str(draw.randrange(n + 9)), f"t1_{max(i - 1, 0)}"]))
                for i in range(n)]
        assert threads(spark, rows, f"{scratch}/{n}") == walked(rows)


def test_no_comments(spark, scratch):
    assert threads(spark, [], scratch) == {}


def test_threads_of_loaded_comments(spark, sf001):
    loaded = jobs.load_comment_lines(spark, sf001).select("id", "link_id", "parent_id").collect()
    got = jobs.comment_threads(spark, sf001)
    assert got.dtypes == [("id", "string"), ("link_id", "string"), ("top_id", "string"), ("depth", "int"), ("complete", "boolean")]
    assert {r.id: tuple(r)[1:] for r in got.collect()} == walked([tuple(r) for r in loaded])
