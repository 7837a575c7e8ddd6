"""URL rules and nearest neighbours against plain-Python versions. All rows are made up for the tests."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from dumpwright.llm import url_rules, vector_search


def test_host_rules_and_mined_rules(spark):
    urls = [None, "", "no-scheme.net/", "http://Www.Example.NET/en/1?x#y", "https://a.net", "https://a.net/en/",
            "http://xexample.com/de/1", "http://b.example.com/de/1", "http://c.org/fr/", "x://h.org#/fr/"]
    urls += [f"https://h{i}.example.com/de/{i}" for i in range(30)] + ["http://new.org/de/9", "http://new.org/en/9"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages).collect()}
    assert len(rows) == len(urls)
    assert rows[0] == rows[1] == rows[2] == ("", "", None, "allow")
    assert rows[3] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert rows[4] == ("a.net", "", None, "allow") and rows[5] == ("a.net", "/en/", "net/", "block")
    assert rows[6][2] is None and rows[7][2:] == ("example.com/de/", "block")
    assert rows[8][2:] == ("org/fr/", "allow") and rows[9] == ("h.org", "", None, "allow")
    # The words of a rule say nothing about other hosts.
    assert rows[40][2:] == rows[41][2:] == (None, "allow")
    assert url_rules.judge(pages.limit(0)).count() == 0


def test_words_of_blocked_sites_are_known_on_new_domains(spark):
    urls = [f"https://free-bets{i % 3}.example.net/win/{i}" for i in range(12)]  # "win" is a rule by itself
    urls += [f"http://a{i}.net/cheap/pills/" for i in range(12)]  # only both words together are
    urls += [f"http://b{i}.org/cheap/" for i in range(9)] + [f"http://c{i}.org/pills" for i in range(9)]
    new = ["http://x.io/Win?a", "http://x.io/pills-cheap", "http://x.io/cheap", "http://x.io/wind", "http://x.io/de/"]
    good = [f"http://page{i}.org/text/{i}" for i in range(2000)]  # support does not depend on the number of URLs
    pages = spark.createDataFrame(list(enumerate(new + urls + good)), "page_id long, url string")
    judged = {r.page_id: r.verdict for r in url_rules.judge(pages).where("rule is null").collect()}
    assert [judged[i] for i in range(5)] == ["block", "block", "allow", "allow", "allow"]
    assert [i for i, v in judged.items() if v == "block"] == [0, 1]


def plain_rules(pages, support, confidence):
    """Word sets that mean block, by trying all sets: the smallest of those with enough support and confidence."""
    rules = []
    for size in range(1, 5):
        for words in combinations(sorted({w for tokens, _ in pages for w in tokens}), size):
            hit = [ruled == "block" for tokens, ruled in pages if set(words) <= set(tokens)]
            if sum(hit) >= support and sum(hit) >= confidence * len(hit) and not any(r < set(words) for r in rules):
                rules.append(set(words))
    return {tuple(sorted(r)) for r in rules}


def test_mined_rules_equal_trying_all_word_sets(spark):
    draw = random.Random(7)
    pages = []
    for _ in range(400):
        words = draw.sample("abcdefg", draw.randint(0, 4))
        bad = "a" in words or {"b", "c"} <= set(words) or draw.random() < 0.2
        pages.append((words, "block" if bad else draw.choice([None, "allow"])))
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, tokens array<string>, ruled string")
    found = [tuple(r.tokens) for r in url_rules.mine_rules(table, "page_id", 6, 0.8).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_rules(pages, 6, 0.8) >= {("a",), ("b", "c")}


def test_neighbours_reach_high_recall_with_ties_and_unusable_rows(spark):
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(12, 16))
    vectors = (centres[draw.integers(0, 12, 1500)] + 0.3 * draw.normal(size=(1500, 16))).astype(np.float32)
    vectors[0] *= 3
    vectors[100:140] = vectors[0]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (2080, [None] * 16), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.search(table, F.col("id") % 20 == 0, k=10, block_rows=200).collect()
    by = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by.setdefault(r.query_id, []).append(r.vec_id)
    assert set(by) == set(range(0, 1500, 20))
    exact, hits = vectors.astype(np.float64), 0
    for q, ids in by.items():
        scores = (exact * exact[q]).sum(1)
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(1500), -scores))[:10]))
    assert hits >= 0.9 * 10 * len(by)
    assert by[0] == list(range(100, 110))
    assert vector_search.search(table.limit(0), F.col("id") % 20 == 0).count() == 0
