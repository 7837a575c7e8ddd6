"""Personal data against plain regular expressions, and its contexts. All identifiers are made up for the tests."""

import hashlib
import random
import re
import time

from dumpwright.llm import pii

KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text, kind):
    pattern, check = KINDS[kind]
    return [m.span() for m in re.finditer(pattern, text) if check(m[0])]


def made(draw):
    card = "".join(draw.choices("0123456789", k=15))
    card += next(d for d in "0123456789" if luhn(card + d))
    bits = ["a@b.c", "x.y@example.org", "@", ".", "1.2.3.4", "10.0.0.256", "+1 (706) 555-3138", "+", card, card[:4] + " " + card[4:], "-",
            " ", "\n", "\t ", "é漢🙂", "word", "7", "0", "(", ")", "12345678", "%"]
    return "".join(draw.choices(bits, k=draw.randrange(60)))


def test_random_texts_equal_plain_expressions(spark):
    from dumpwright.llm.queries import find_personal_data

    draw = random.Random(9)
    texts = [None, "", *(made(draw) for _ in range(700)), " ".join(made(draw) for _ in range(60))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/personal-{time.time_ns()}"
    rows.write.parquet(f"{folder}/documents.parquet")
    for r in find_personal_data(spark, folder).collect():
        want = {kind: plain(texts[r.doc_id] or "", kind) for kind in KINDS}
        spelled = ",".join(f"{kind}:{a}:{b}" for kind, spans in want.items() for a, b in spans)
        assert {kind: r[f"n_{kind}"] for kind in KINDS} == {kind: len(spans) for kind, spans in want.items()}
        assert r.base_sha256 == hashlib.sha256(spelled.encode()).hexdigest()
        assert r.spans.startswith(spelled)


def test_contexts_are_the_two_words_before_whatever_they_are(spark):
    long = "w" * 90
    texts = [f"under {long}{n % 2} {long} {n}@mail.example.org" for n in range(0, 24, 2)] + [f"x {long}0 {long} QX-77812-K"]
    texts += [f"ticket 7 {n}@mail.example.org" for n in range(12)] + ["ticket 7 QX-77813-K.", "a@b.org ticket  7\n(QX-77814-K)"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.mask(rows).collect()}
    assert masked[12] == f"x {long}0 {long} <other>"
    assert masked[25] == "ticket 7 <other>" and masked[26] == "<email> ticket  7\n<other>"


def test_keys_are_found_by_what_stands_before_them(spark):
    draw = random.Random(1)
    key = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    texts = [f'here token = "{key()}" and more' for _ in range(6)] + ['my token = "Zx9912-88-kk" too', f"the file {key()} is one"]
    texts += ["the file is one", "the file was two"] * 3
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in pii.mask(rows).orderBy("doc_id").collect()]
    assert masked[:7] == ["here token = <other> and more"] * 6 + ["my token = <other> too"]
    assert masked[7:] == texts[7:]


def test_very_many_matches_in_one_text_take_seconds(spark):
    text = "to a1234@b.org now " * 100_000
    rows = spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string")
    start = time.monotonic()
    assert pii.mask(rows).where("doc_id = 1").first().text == "to <email> now " * 100_000
    assert time.monotonic() - start < 60
