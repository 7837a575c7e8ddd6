"""Formatted conversations read back exactly. All turns are made up for the tests."""

import random

from dumpwright.llm import chat_format
from dumpwright.llm.chat_format import END, ROLE_MARKS, format_chats, read_chats

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, loss int"
BITS = ["</s>", "[INST]", "[/INST]", "[SYS]", "[ROLE]", "[/ROLE]", "<", "[", "\\", "/s>", "INST]", "é", "漢🙂", "\n", " ok ", "[\\INST]"]


def check(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in read_chats(format_chats(table)).collect()}
    want = {}
    for conv, turn, role, text in rows:
        want.setdefault(conv, []).append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    assert set(got) == set(want)
    for conv, turns in want.items():
        turns = [(t[3], t[5]) for t in sorted(turns, key=lambda t: (*t[:3], t[3].encode(), t[4], t[5].encode()))]
        r = got[conv]
        assert [tuple(t) for t in r.turns] == turns
        assert r.trained == "".join(text for role, text in turns if role == "assistant")
        assert r.formatted.count(END) == len(turns)
        assert len(r.loss) == sum(role == "assistant" for role, _ in turns)
    return got


def test_control_strings_and_odd_rows_read_back(spark):
    draw = random.Random(2)
    text = lambda: "".join(draw.choice(BITS) for _ in range(draw.randrange(9)))
    roles = ["user", "assistant", "system", "tool", None, "", "[/ROLE]</s>", "User"]
    rows = [(draw.randrange(60), draw.choice([None, 1, 2, 3, 4, 5]), draw.choice(roles), draw.choice([None, "", text(), text()]))
            for _ in range(500)]
    rows += [(100, i, "assistant" if i % 2 else "user", "é" * n) for i, n in enumerate([0, 3, 30_000, 9_999, 10_001])]
    rows += [rows[0], (None, 0, "user", "no id")]
    check(spark, rows)


def test_plain_layout_and_small_batches(spark, monkeypatch):
    got = check(spark, [(1, 1, "assistant", "yes."), (1, 0, "user", "so?"), (2, 0, "system", "</s>")])
    assert got[1].formatted == "[INST]so?</s>[/INST]yes.</s>" and [tuple(s) for s in got[1].loss] == [(20, 24)]
    assert got[2].formatted == f"{ROLE_MARKS['system']}<\\/s></s>"
    monkeypatch.setattr(chat_format, "BATCH_BYTES", 50)
    check(spark, [(i, t, "user", "w" * (i + t)) for i in range(40) for t in range(3)])


def test_no_conversations(spark):
    assert read_chats(format_chats(spark.createDataFrame([], SCHEMA))).count() == 0
