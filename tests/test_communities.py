"""Activity and common authors of communities against plain Python. All records are made up for the tests."""

import random
from collections import defaultdict
from datetime import UTC, datetime
from itertools import combinations

from pyspark.sql import functions as F

from dumpwright.operators import communities
from dumpwright.plans import jobs

SCHEMA = "kind string, subreddit string, author string, created_utc timestamp"


def plain_activity(rows):
    months, first = defaultdict(lambda: [0, 0, set()]), {}
    for kind, subreddit, author, created in rows:
        key = subreddit.lower(), created.astimezone(UTC).date().replace(day=1)
        months[key][kind == "comment"] += 1
        if author not in (None, "[deleted]"):
            months[key][2].add(author)
            first[key[0], author] = min(first.get((key[0], author), key[1]), key[1])
    return {key: (s, c, len(who), sum(first[key[0], a] == key[1] for a in who)) for key, (s, c, who) in months.items()}


def plain_overlap(rows, listed):
    authors = defaultdict(set)
    for subreddit, author in rows:
        if author not in (None, "[deleted]"):
            authors[subreddit.lower()].add(author)
    out = {}
    for a, b in combinations(sorted(authors, key=str.encode), 2):
        both = len(authors[a] & authors[b])
        if both:
            out[a, b] = (len(authors[a]), len(authors[b]), both, both / len(authors[a] | authors[b]), a in listed, b in listed)
    return out


def pairs_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2:] for r in rows}


def test_activity_of_random_records(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["comment", "submission"]), draw.choice(["A", "a", " a", "É", "b"]),
             draw.choice(["x", "X", "y", "z", "[deleted]", "[Deleted]", None]),
             datetime.fromtimestamp(draw.choice([1_580_515_199, 1_580_515_200, 1_583_020_800, 1_600_000_000]), UTC))
            for _ in range(300)]
    got = communities.monthly_activity(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.subreddit_lc, r.month): tuple(r)[2:] for r in got} == plain_activity(rows) and len(got) == len(plain_activity(rows))
    assert communities.monthly_activity(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_authors_with_one_in_every_community(spark, monkeypatch):
    monkeypatch.setattr(communities, "PAIRED_AT_ONCE", 7)  # deals the bot's communities to several parts
    draw = random.Random(4)
    names = [f"S{i}" for i in range(40)] + ["s1", "É", " s1"]
    rows = [(n, "bot") for n in names] + [(draw.choice(names), draw.choice(["[deleted]", None, *"abcdefgh"])) for _ in range(200)]
    allowlist = spark.createDataFrame([("s1",), ("é",)], "name_lc string")
    got = pairs_of(communities.shared_authors(spark.createDataFrame(rows, "subreddit string, author string"), allowlist))
    assert got == plain_overlap(rows, {"s1", "é"})


def test_jobs_equal_plain_counts_of_the_loaded_records(spark, sf001):
    loaded = []
    for kind, load in (("comment", jobs.load_comment_lines), ("submission", jobs.load_submission_lines)):
        rows = load(spark, sf001).where("unix_seconds(created_utc) >= 631152000")
        loaded += [(kind, r.subreddit, r.author, datetime.fromtimestamp(r.t, UTC)) for r in rows.select(
            "subreddit", "author", F.unix_seconds("created_utc").alias("t")).collect()]
    got = jobs.subreddit_activity(spark, sf001)
    assert got.dtypes == [("subreddit_lc", "string"), ("month", "date"), *[
        (c, "bigint") for c in ("submissions", "comments", "authors", "new_authors")]]
    assert {(r.subreddit_lc, r.month): tuple(r)[2:] for r in got.collect()} == plain_activity(loaded)
    members = [tuple(r) for kind in jobs.KINDS for r in jobs.valid_authors(spark, sf001, kind).collect()]
    listed = {r.name_lc for r in jobs.build_allowlist(spark, sf001).collect()}
    assert pairs_of(jobs.subreddit_overlap(spark, sf001)) == plain_overlap(members, listed)
