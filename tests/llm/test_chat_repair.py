"""Repaired conversations against a search through all repairs. All turns are made up for the tests."""

import heapq
import random
import re

from dumpwright.llm.chat_repair import LETTERS, Tables, planned, repair_chats

LEGAL = re.compile("(s?(ua)+)?")


def cheapest(letters):
    """Cost and edits of the best repair, from all of them in order of cost and spelling."""
    heap, best = [(0, "", 0, "")], {}
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(letters) and LEGAL.fullmatch(roles):
            return cost, audit
        state = (at, roles[-1:])  # what may follow depends on the last role alone
        if best.setdefault(state, (cost, audit)) != (cost, audit):
            continue
        steps = [(2, "I", at, r) for r in "ua"]
        if at < len(letters):
            x = letters[at]
            steps.append((3, "D", at + 1, ""))
            if x != "-":
                steps += [(x.isupper(), "K", at + 1, x.lower())] + [(2 + x.isupper(), "R", at + 1, r) for r in "ua"]
        for more, edit, to, role in steps:
            made = roles + role
            if re.fullmatch("s?(ua)*u?", made):
                heapq.heappush(heap, (cost + more, audit + edit, to, made))


def test_edits_equal_a_full_search():
    draw, tables = random.Random(4), Tables()
    chats = ["", *LETTERS[1:], *("".join(draw.choices(LETTERS[1:], k=draw.randrange(1, 14))) for _ in range(1500))]
    costs, audits = tables.repair(chats)
    for chat, cost, audit in zip(chats, costs, audits):
        assert (cost, audit) == cheapest(chat), chat


def test_long_conversations_stay_exact():
    chat = "su" + "aau-UoA" * 3000
    (cost,), (audit,) = Tables().repair([chat])
    assert len(audit) - audit.count("I") == len(chat)
    weigh = {"D": 3, "I": 2, "R": 2, "K": 0}
    kept = [e for e in audit if e != "I"]
    assert cost == sum(map(weigh.get, audit)) + sum(x.isupper() and e != "D" for x, e in zip(chat, kept))
    assert len(planned(audit, chat)) == len(audit) - audit.count("D")


def plain(turns):
    """Counts, letters and repaired turns of one conversation, worked out turn by turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    numbers = [t[0] for t in turns if t[0] is not None]
    counts = {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
              "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    letters, seen = "", set()
    for _, role, text in turns:
        inked, letter = text.strip(" \t\n\x0b\x0c\r"), role[:1] if role[:1] in ("s", "u", "a") else "o"
        fault = "blank" if not inked else "duplicate" if (role, text) in seen else "" if inked[-1] in ".!?" else "truncated"
        if fault:
            counts[fault] += 1
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        seen.add((role, text))
    initials = [t[1][:1] for t in turns]
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest(letters)
    repaired, at = [], 0
    for edit in audit:
        at += edit != "I"
        if edit != "D":
            kept = edit == "K"
            now = "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
            repaired.append((turns[at - 1][1] if kept else now, "" if edit == "I" else turns[at - 1][2]))
    return counts | {"cost": cost, "audit": audit, "repaired": repaired}


def test_whole_conversations_with_odd_rows(spark):
    draw = random.Random(6)
    texts = ["Yes.", "No", "what?", "", " \n", "\xa0", "é!\n", "漢", "a. b", "x.\x0b"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", "superuser", "User"]
    rows = [(draw.randrange(80), draw.choice([None, 0, 1, 2, 3, 4, 9]), draw.choice(roles), draw.choice(texts)) for _ in range(500)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], "conv_id long, turn long, role string, text string, cost int, audit string")
    got = repair_chats(table).collect()
    assert len(got) == len({r[0] for r in rows})
    for r in got:
        want = plain([t[1:] for t in rows if t[0] == r.conv_id])
        assert {c: r[c] for c in want if c != "repaired"} == {c: want[c] for c in want if c != "repaired"}
        assert [tuple(t) for t in r.repaired] == want["repaired"]


def test_nulls_and_no_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    r = repair_chats(spark.createDataFrame([(None, None, None, None), (None, 1, None, "Hi.")], schema)).first()
    assert (r.conv_id, r.gaps, r.blank, r.audit, r.cost) == (None, 0, 1, "DD", 6)
    assert repair_chats(spark.createDataFrame([], schema)).count() == 0
