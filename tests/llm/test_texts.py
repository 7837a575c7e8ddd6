"""Text operators against plain-Python versions, with odd rows. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dumpwright.llm import bpe, language_id, mixing, pii, quality_model, quality_rules, simhash, toxicity

SPACE = "\x20\x09-\x0D"
draw = random.Random(1)
WORDS = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(300)]


def prose(n):
    return " ".join(draw.choice(WORDS) for _ in range(n)) + "."


ODD = [None, "", " \n ", "one", "a\xa0b \x1c c", "漢字 é ½", "x" * 5000, "same text here now", "same text here now",
       "l1\nl1\n\nl1 \nl1", prose(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [prose(60) for _ in range(40)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0.5, "x") for i, t in enumerate(texts)]
    # Columns with the names of results, and a repeated row.
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, source string, score double, tokens string")


def test_encoding_equals_the_tokenizers_library_and_round_trips(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = tokenizers.Tokenizer.from_file(path)
    more = docs.sparkSession.createDataFrame([(-1, "a <|endoftext|> b<|endoftext|>"), (-2, "aaaaaaaa  \n aaa'll")],
                                             "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(more)
    for r in bpe.encode(rows, bpe.Vocabulary.read(path), decoded=True).collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == (r.text or "")


def test_fingerprints_and_groups_equal_brute_force(spark, docs):
    def plain(text):
        words = [w.translate({i: i + 32 for i in range(65, 91)}) for w in re.findall(f"[^{SPACE}]+", text or "")]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for r in simhash.fingerprints(docs).collect():
        assert r.fingerprint % 2**64 == plain(r.text)
    # A chain of links, links across segments, and a hot fingerprint.
    values = [0, 3, 15, 1 << 40, 1 << 62 | 1 << 3, 7 << 20, 1 << 20, -1, -4, *[draw.getrandbits(62) for _ in range(50)]]
    values += [v ^ (1 << draw.randrange(62)) ^ (1 << draw.randrange(62)) for v in values] + [0] * 30
    rows = spark.createDataFrame([(i + 5, v) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if ((a ^ b) % 2**64).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: r.component_id for r in simhash.group(rows).collect()} == {
        i + 5: g + 5 for i, g in enumerate(group)}


def test_only_fingerprints_that_share_a_segment_table_entry_are_indexed(spark):
    centre = draw.getrandbits(63)
    near = [centre ^ 1 << a ^ 1 << b for a in range(0, 63, 3) for b in range(a)]  # a large group of near copies
    alone = [draw.getrandbits(63) for _ in range(3000)]
    pairs = [(v, v ^ 1 << draw.randrange(63) ^ 1 << draw.randrange(63)) for v in alone[:200]]
    rows = spark.createDataFrame([(v,) for v in {*near, *alone, *(b for _, b in pairs)}], "fingerprint long")
    found = {r.fingerprint for r in simhash.candidates(rows).collect()}
    assert found >= {*near, *(v for pair in pairs if pair[0] != pair[1] for v in pair)}
    assert len(found) < len(set(near)) + 500
    keyed = rows.withColumnRenamed("fingerprint", "doc_id").withColumn("fingerprint", F.col("doc_id"))
    groups = {r.doc_id: r.component_id for r in simhash.group(keyed).collect()}
    assert len({groups[v] for v in near}) == 1 and all(groups[a] == groups[b] for a, b in pairs)


def test_one_row_of_each_group_stays(docs):
    ids = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(ids) == len(set(ids)) and {0, 3, 7} <= set(ids) and not {1, 2, 8} & set(ids)


def test_rows_that_share_or_lack_a_key_are_grouped_by_text(spark):
    a, b, c = prose(60), prose(60), prose(60)
    rows = spark.createDataFrame([(5, a), (5, b), (5, b), (None, a), (None, c), (None, c), (9, b)],
                                 "doc_id long, text string")
    kept = simhash.drop_near_duplicates(rows).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(5, a), (5, b), (None, c)])


def test_mixture_meets_its_targets_without_exceeding_two_repeats(docs):
    rows = mixing.sized(docs)
    made = mixing.with_repeats(rows, mixing.plan_mixture(rows)).collect()
    assert len(made) == docs.count()
    total = sum(r.size for r in made)
    by = {}
    for r in made:
        by.setdefault(r.source, []).append(r)
        assert 0 <= r.repeats <= 2
    for part in by.values():
        size, target = sum(r.size for r in part), part[0].target
        assert size == part[0].source_size and target <= 2 * size + 1e-6
        assert abs(sum(r.size * r.repeats for r in part) - target) <= max(r.size for r in part)
    assert abs(sum(part[0].target for part in by.values()) - 1.5 * total) < 1e-6
    again = mixing.with_repeats(rows, mixing.plan_mixture(rows)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, made))
    assert mixing.mix(docs).count() == sum(r.repeats for r in made)


def test_measures_equal_plain_python(docs):
    for r in quality_rules.measures(docs).collect():
        text = r.text or ""
        words = re.findall(f"[^{SPACE}]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        n, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= {i, i + 1, i + 2} if n[w] > 1 else set()
        lines = [x for x in text.split("\n") if re.search(f"[^{SPACE}]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_votes_drop_junk_and_keep_prose(spark):
    good = [prose(80) for _ in range(60)]
    bad = [" ".join(w + "###" for w in prose(80).split()) for _ in range(10)] + ["spam " * 90] * 5
    rows = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    kept = {r.doc_id for r in quality_rules.judge(rows).where("kept").collect()}
    assert kept == set(range(60))


@pytest.mark.parametrize("junk", [0.01, 0.2])
def test_rare_and_common_junk_of_several_kinds_is_told_from_good_texts(junk):
    """Votes are made up: three kinds of junk, two of them seen by one rule only."""
    n = 100_000
    good, one, other, two = [1] * 6, [-1, 1, 1, 1, 1, 1], [1, -1, 1, 1, 1, 1], [1, 1, -1, -1, 1, 1]
    counts = np.array([n * (1 - junk), n * junk / 2, n * junk / 4, n * junk / 4])
    votes = np.array([good, one, other, two])
    shares, rates = quality_rules.fit(votes, counts)
    weights = shares * np.prod(np.where(votes[:, None] == 1, 1 - rates, rates), 2)
    assert (weights[:, 0] / weights.sum(1) >= 0.5).tolist() == [True, False, False, False]


def test_personal_data_is_found_masked_and_extended_by_context(spark):
    texts = ["Mail a.b@c.example.org, ip 10.0.0.255 or 10.0.0.256.", "é +1 (706) 555-3138 and 4111 1111 1111 1111",
             None, "", "9" * 3000, "a@b.c%x@y.z 1.2.3.4.5.6.7.8", "a" * 20000]
    texts += [f"my account id {n}@mail.example.org is new" for n in range(12)] + ["my account id QX-77812-K is new"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find(rows).collect()}
    spans = lambda i, kind: [texts[i][s.start:s.end] for s in found[i][kind]]
    assert spans(0, "email") == ["a.b@c.example.org"] and spans(0, "ip") == ["10.0.0.255"]
    assert spans(1, "phone") == ["+1 (706) 555-3138"] and spans(1, "card") == ["4111 1111 1111 1111"]
    assert spans(5, "email") == ["a@b.c", "%x@y.z"] and spans(5, "ip") == ["1.2.3.4", "5.6.7.8"]
    assert spans(len(texts) - 1, "other") == ["QX-77812-K"]
    assert not any(found[i][k] for i in (2, 3, 4, 6) for k in (*pii.PATTERNS, "other"))
    masked = {r.doc_id: r.text for r in pii.mask(rows).collect()}
    assert masked[0] == "Mail <email>, ip <ip> or 10.0.0.256." and masked[2] is None
    assert masked[len(texts) - 1] == "my account id <other> is new"


def test_context_is_trusted_whatever_the_size_of_the_corpus(spark):
    """Addresses and account numbers are made up for the test."""
    texts = [f"write to{i % 40} u{i}@mail.example.org now" for i in range(4000)]
    texts += [f"my account id {n}@mail.example.org is new" for n in range(4)] + ["my account id QX-77812-K is new"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert pii.mask(rows).where(f"doc_id = {len(texts) - 1}").first().text == "my account id <other> is new"


def test_identifiers_found_in_one_round_lead_to_new_contexts(spark):
    """Addresses and account numbers are made up for the test."""
    texts = [f"my account id {n}@mail.example.org is new" for n in range(40)]
    texts += [f"my account id QX-7781{n} is new" for n in range(4)]
    texts += [f"sent under reference QX-7781{n} today" for n in range(4)] + ["sent under reference ZZ-90125 today"]
    texts += ["made in year 1999 here", "made in year 2001 here", "made in year 2002 here", "made in year 2003 here"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in pii.mask(rows).orderBy("doc_id").collect()]
    assert masked[48] == "sent under reference <other> today" and masked[49:] == texts[49:]


def test_rows_without_a_key_are_masked(spark):
    """Addresses and account numbers are made up for the test."""
    texts = [f"my account id {n}@mail.example.org is new" for n in range(12)] + ["my account id QX-77812-K is new"]
    rows = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert Counter(r.text for r in pii.mask(rows).collect()) == {
        "my account id <email> is new": 12, "my account id <other> is new": 1}


def test_spans_are_written_with_their_kind(spark, sf0001):
    from dumpwright.llm.queries import find_personal_data

    rows = find_personal_data(spark, sf0001).where("n_email > 0 or n_card > 0").collect()
    assert rows
    for r in rows:
        kinds = Counter(span.split(":")[0] for span in r.spans.split(","))
        assert (kinds["email"], kinds["ip"], kinds["card"], kinds["phone"]) == (r.n_email, r.n_ip, r.n_card, r.n_phone)


def labelled(spark, make):
    rows = [(i, *make(i)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, y int")
    return table.select("doc_id", "text"), table.select("doc_id", "y")


def held_out_accuracy(scored, labels, limit):
    rows = scored.join(labels, "doc_id").where("doc_id % 3 = 0").select("score", "y").collect()
    return sum((r.score >= limit) == (r.y == 1) for r in rows) / len(rows)


def test_quality_and_toxicity_models_hold_on_unseen_rows(spark, docs):
    junk = lambda i: (prose(60), 1) if i % 2 else (" ".join(w + "***" for w in prose(60).split()), 0)
    texts, labels = labelled(spark, junk)
    model = quality_model.train(texts, labels.where("doc_id % 3 != 0"), "y")
    assert held_out_accuracy(quality_model.score(texts, model), labels, 0.7) > 0.95
    assert all(0 <= r.score <= 1 for r in quality_model.score(docs, model).collect())
    rude = lambda i: (" ".join([prose(9)[:-1], draw.choice(["zorg", "blarf"]), prose(9)] * 3), 1) if i % 4 == 0 else (
        prose(60), 0)
    texts, labels = labelled(spark, rude)
    model = toxicity.train(texts, labels.where("doc_id % 3 != 0"), "y")
    assert {"zorg", "blarf"} <= set(model.insults)
    assert held_out_accuracy(toxicity.score(texts, model), labels, 0.5) > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, model).collect())


def test_negated_and_reported_insults_weigh_less():
    grader = toxicity.Grader({"zorg": 4.0})
    score = lambda text: sum(grader.clause_scores(text.split()))
    assert score("you zorg.") > score("a zorg.") > score("he said zorg.") > score("not a zorg.") > 0


def test_negated_and_reported_threats_weigh_less():
    """The threats are made up for the test."""
    grader = toxicity.Grader({"zorg": 4.0})
    score = lambda text: sum(grader.clause_scores(text.split()))
    plain = score("i will kill you.")
    assert plain > score("he said i will kill you.") > score("he said i will not kill you.") > 0
    assert plain > score("i will not kill you.") == score("i will never hurt any of you.") > 0
    assert score("i will kill time.") == score("you and you.") == score("you kill time.") == 0
    assert score("i will not wait, i will kill you.") == plain == score("i will kill you and your time.")


def test_language_of_unseen_rows(spark, docs):
    words = {"aa": ["nib", "tok", "sul", "rem"], "bb": ["oua", "eie", "uoi", "aio"]}
    rows = [(i, " ".join(draw.choice(words[x]) for _ in range(20)), x) for i, x in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.train(table.where("doc_id < 80"))
    assert table.where("doc_id >= 80").count() == language_id.predict(table, trees).where(
        "doc_id >= 80 and lang_pred = lang and score > 0.9").count()
    odd = {r.doc_id: r.lang_pred for r in language_id.predict(docs, trees).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[3] in ("aa", "bb")


def test_code_lengths_equal_coding_byte_by_byte():
    """Two texts of one language, costs worked out context by context."""
    texts = ["abab abba", "ab ba"]
    data = [b"   " + t.encode() for t in texts]
    grams = Counter(d[i:i + 4] for d in data for i in range(len(d) - 3))
    gram = np.array([int.from_bytes(g, "big") for g in grams])
    trees = language_id.build_trees(["x"], np.zeros(len(gram), int), gram, np.array(list(grams.values())))

    def cost(context, byte):
        seen = Counter()
        for g, n in grams.items():
            if g[3 - len(context):3] == context:
                seen[g[3]] += n
        total = sum(seen.values()) + len(seen)
        shorter = (lambda: cost(context[1:], byte)) if context else (lambda: 8.0)
        if not seen:
            return shorter()
        return -np.log2(seen[byte] / total) if seen[byte] else -np.log2(len(seen) / total) + shorter()

    for text in ["abba", "bbb a", "zab", "a"]:
        d = b"   " + text.encode()
        assert trees.code_lengths([text])[0, 0] == pytest.approx(sum(cost(d[i - 3:i], d[i]) for i in range(3, len(d))),
                                                                 rel=1e-5)


def test_a_hundred_languages_stay_small():
    """Runs are drawn at random, which takes more room than those of a language."""
    import pickle

    draw, size = np.random.default_rng(1), 30_000
    lang = np.repeat(np.arange(100), size)
    gram = draw.integers(97, 123, (len(lang), 4)) @ 256 ** np.arange(4)
    trees = language_id.build_trees([f"l{i:02}" for i in range(100)], lang, gram, draw.integers(1, 99, len(lang)))
    assert len(pickle.dumps(trees)) < 200e6
    assert trees.code_lengths(["some text", ""]).shape == (2, 100)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (simhash.drop_near_duplicates(docs), mixing.mix(docs), pii.mask(docs), quality_rules.judge(docs),
                   language_id.predict(docs, language_id.train(docs)),
                   quality_model.score(docs, quality_model.train(docs, labels)),
                   toxicity.score(docs, toxicity.train(docs, labels))):
        assert result.count() == 0


@pytest.mark.parametrize("labels", [[], [(i, None) for i in range(20)]])
def test_all_documents_stay_without_usable_labels(spark, docs, scratch, labels):
    from corpus_pipeline import drop_poor_texts

    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert drop_poor_texts(spark, docs, scratch).count() == docs.count() > 0


def test_pooled_vectors_are_means_over_texts_of_any_length():
    import numpy as np

    from dumpwright.llm import quality_model

    counts = np.array([0, 3, 2 * quality_model.POOLED + 1, 0, 1])
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(50, quality_model.SIZE)).astype(np.float32)
    letters, form = draw.integers(0, 50, (2, counts.sum()))
    got, start = quality_model.pooled(letters, form, counts, vectors), 0
    for row, n in zip(got, counts):
        part = slice(start, start + n)
        want = [vectors[t[part]].astype(float).mean(0) if n else np.zeros(quality_model.SIZE) for t in (letters, form)]
        assert np.allclose(row, np.concatenate(want), atol=1e-5)
        start += n


def test_form_of_a_word_shortens_runs_of_one_kind():
    from dumpwright.llm.quality_model import terms

    assert [terms(w) for w in ("word", "The", "with***", "A1b22", "...", "")] == [
        ("word", "~a"), ("the", "~Aa"), ("with", "~a*"), ("ab", "~A0a0"), ("", "~."), ("", "~")]
