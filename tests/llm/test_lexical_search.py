"""Ranked search against scoring every text for every item. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dumpwright.llm import lexical_search
from dumpwright.llm.lexical_search import Search, grow, search, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score int, item_id string", "item_id long, text string, rank int"


def terms(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(small)


def plain(docs, items, k):
    """Best texts of each item, from all scores."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, size = len(counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in counts:
            m = 100 - 90 + (90 * sum(c.values()) * n) // size
            score = 0
            for t in set(terms(text)):
                df = sum(t in other for _, other in counts)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
            if score:
                scores.append((-score, i is None, i or 0))
        out += [(item, r, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


def made(draw, n, words):
    kinds = [[w + end for w in words] for end in ("", "er", "ó")]
    return [" ".join(draw.choice(draw.choice([kinds[i % 3], words])) for _ in range(draw.randrange(1, 40))) for i in range(n)]


@pytest.mark.parametrize("block", [5_000_000, 300])
def test_results_equal_full_scoring(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdeé漢1") for _ in range(draw.randrange(1, 5))) for _ in range(60)]
    texts = made(draw, 150, words) + [None, "", " .,\x7f", "A-b_c", "\x80\xa0x", "x" * 3000, "word " * 3000]
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[5])]
    items = [*enumerate(made(draw, 40, words)), (90, None), (91, "?"), (92, "nowhere"), (0, "a again")]
    got = search(spark.createDataFrame([(*r, 1, "x") for r in docs], DOCS),
                 spark.createDataFrame([(*r, 1) for r in [*items, items[1]]], ITEMS), k=4)
    assert Counter(map(tuple, got.collect())) == plain(docs, items, 4)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b", 0)], ITEMS)
    assert search(docs, items).count() == 0
    assert search(spark.createDataFrame([(1, "a", 0, "")], DOCS), items.limit(0)).count() == 0


def test_terms_follow_the_pattern():
    text = "".join(map(chr, [*range(0x250), 0x2028, 0x1F600])) + " Ab9É"
    assert [t.decode() for t in terms_of(text)] == terms(text)


def test_bounds_pass_over_unlike_texts():
    """Texts and items of 20 subjects without common terms: most pairs are never scored."""
    draw = np.random.default_rng(0)
    rows = lambda n: lexical_search.Rows(np.concatenate([np.sort(draw.choice(50, 12, False)) + i % 20 * 50 for i in range(n)]),
                                         draw.integers(1, 1000, 12 * n), np.arange(1, n + 1) * 12)
    items, texts = rows(400), rows(4000)
    found = Search(grow(items, np.arange(400), 1000, 16), 400, 1000, 5)
    found.see(np.arange(4000), texts)
    full = np.zeros((2, 4000, 1000), np.int64)
    for table, data in zip(full, (items, texts)):
        table[np.repeat(np.arange(len(data.ends)), 12), data.terms] = data.values
    scores = full[0, :400] @ full[1].T
    best = np.argsort(-scores, kind="stable")[:, :5]
    assert (found.keys == best).all() and (found.scores == np.take_along_axis(scores, best, 1)).all()
    assert found.scored < scores.size / 5
