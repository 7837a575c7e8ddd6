"""Mixing many small sources, against targets shared out step by step. All texts are made up for the tests."""

import pytest

from dumpwright.llm import mixing


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets of all sources: what a full source cannot take goes to the others by weight."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        open_ -= full or set(open_)
    return target


def check(rows):
    made = mixing.with_repeats(rows, mixing.plan_mixture(rows)).collect()
    sizes = {}
    for r in made:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    targets = shared_out(sizes)
    for r in made:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source], abs=1e-6)
        assert 0 <= r.repeats <= 2
    return made


@pytest.mark.parametrize("first", [1245, 0])
def test_a_single_document(spark, first):
    """Document 1245 has one of the largest hashes, so its budget ends in the last bucket."""
    rows = mixing.sized(spark.createDataFrame([(first, "a b c", "s")], "doc_id long, text string, source string"))
    assert [r.doc_id for r in check(rows)] == [first]


def test_thousands_of_sources_with_one_document_each(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "repeat('w ', int(1 + id % 9)) text", "concat('s', id) source")
    assert len(check(mixing.sized(docs))) == 5000


def test_taken_words_come_near_the_targets(spark):
    docs = spark.range(3000).selectExpr(
        "id doc_id", "repeat('w ', int(id % 7)) text", "if(id % 3 = 0, null, if(id % 3 = 1, 'ä', array('Z', 'a', 'é')[id % 5 % 3])) source")
    taken, target = {}, {}
    for r in check(mixing.sized(docs)):
        taken[r.source] = taken.get(r.source, 0) + r.size * r.repeats
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 6 for s in target)
