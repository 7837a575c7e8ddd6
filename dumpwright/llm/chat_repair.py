"""Repair conversations so that users and assistants take turns, by the cheapest edits.

A repaired conversation is empty or has a system turn at most, followed by
pairs of a user's and an assistant's turn. A turn can be kept, given the role
of user or assistant, or deleted; turns without text can be inserted. Blank
turns and repeats of an earlier turn have to be deleted.

The cheapest edits follow from one cost vector before each turn: what the rest
of the conversation costs at least, for each state the turns so far can be in.
Vectors differ by a constant from one of a few, so the effect of any block of
turns on them is worked out once for all (the "Four Russians" tables). A
conversation is read backward, one lookup for each block. The blocks are then
expanded, from the first one on, to trace the edits: a choice that keeps the
cost minimal is seen from the vectors behind it, so of equally cheap repairs
the first in alphabetical order is found without comparing any two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 4  # turns handled by one lookup
WHITE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# States: nothing yet, after a system turn, after a user's turn, after an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the only user's or assistant's turn that may follow
NEVER = 1 << 20

#: A turn is one letter: "-" must go; else its role's initial, in capitals if its text is cut off; "." is no turn.
LETTERS = ".-suaoSUAO"
ROLE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT, "o": None}


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Let inserted turns lead from a state to a cheaper one."""
    for _ in NEXT:
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


END = with_inserts([0, NEVER, NEVER, 0])


def edits(letter: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state: the edit's initial, its cost and the state after it."""
    if letter == ".":
        return [("", 0, state)]
    out = [("D", DELETE, state)]
    if letter != "-":
        role, extra = ROLE_OF[letter.lower()], CUT_OFF if letter.isupper() else 0
        if role == NEXT[state] or (role == SYSTEM and state == EMPTY):
            out.append(("K", extra, role))
        out.append(("R", REROLE + extra, NEXT[state]))
    return out


def before(letter: str, costs: tuple[int, ...]) -> tuple[int, ...]:
    """The cost vector before a turn, from the one behind it."""
    return with_inserts([min(cost + costs[to] for _, cost, to in edits(letter, s)) for s in range(4)])


class Tables:
    """The effect of every block of turns on every cost vector that can occur, up to a constant."""

    def __init__(self):
        self.vectors, number, steps = [END], {END: 0}, []
        for vector in self.vectors:  # grows while new vectors turn up
            for letter in LETTERS:
                new = before(letter, vector)
                low = min(new)
                new = tuple(c - low for c in new)
                if new not in number:
                    number[new] = len(number)
                    self.vectors.append(new)
                steps.append((number[new], low))
        step = np.array(steps).reshape(-1, len(LETTERS), 2)
        self.to, self.cost = np.arange(len(step))[:, None], np.zeros((len(step), 1), np.int64)
        for _ in range(BLOCK):  # one more turn in front of all shorter blocks
            ahead = step[self.to]
            self.cost = (self.cost[:, :, None] + ahead[..., 1]).swapaxes(1, 2).reshape(len(step), -1)
            self.to = ahead[..., 0].swapaxes(1, 2).reshape(len(step), -1)
        self.expand = cache(self.expand)

    def expand(self, vector: int, block: str, state: int) -> tuple[str, int]:
        """The edits of a block entered in a state, with a cost vector behind it; and the state after it."""
        behind = [self.vectors[vector]]
        for letter in reversed(block):
            behind.append(before(letter, behind[-1]))
        made = []
        for letter in block:
            here, after = behind.pop(), behind[-1]
            while True:
                choices = [e for e in edits(letter, state) if e[1] + after[e[2]] == here[state]]
                if INSERT + here[NEXT[state]] == here[state]:
                    choices.append(("I", INSERT, NEXT[state]))
                edit, _, state = min(choices)
                made.append(edit)
                if edit != "I":
                    break
        return "".join(made), state

    def repair(self, turns: list[str]) -> tuple[list[int], list[str]]:
        """The cost and the edits of each conversation, given as one letter for each turn."""
        blocks = np.array([-(-len(t) // BLOCK) for t in turns], np.int64)
        padded = [t.ljust(n * BLOCK, ".") for t, n in zip(turns, blocks)]
        places = np.zeros(128, np.int64)
        places[list(LETTERS.encode())] = np.arange(len(LETTERS))
        letters = places[np.frombuffer("".join(padded).encode(), np.uint8)].reshape(-1, BLOCK)
        codes = letters @ len(LETTERS) ** np.arange(BLOCK - 1, -1, -1)
        first = np.cumsum(blocks) - blocks
        vector, cost, behind = np.zeros(len(turns), np.int64), np.zeros(len(turns), np.int64), np.zeros(len(codes), np.int64)
        for k in range(1, blocks.max(initial=0) + 1):  # the k-th block from the end of every conversation that has one
            open_ = np.flatnonzero(blocks >= k)
            at = first[open_] + blocks[open_] - k
            behind[at] = vector[open_]
            cost[open_] += self.cost[vector[open_], codes[at]]
            vector[open_] = self.to[behind[at], codes[at]]
        audits = []
        for text, start, n in zip(padded, first, blocks):
            state, made = EMPTY, []
            for k in range(n):
                edit, state = self.expand(int(behind[start + k]), text[k * BLOCK:(k + 1) * BLOCK], state)
                made.append(edit)
            while state in (SYSTEM, USER):
                made.append("I")
                state = NEXT[state]
            audits.append("".join(made))
        return [int(c + self.vectors[v][EMPTY]) for c, v in zip(cost, vector)], audits


PLAN = T.ArrayType(T.StructType([T.StructField("turn", T.IntegerType()), T.StructField("role", T.StringType())]))


def planned(audit: str, turns: str) -> list[tuple[int | None, str | None]]:
    """The repaired turns: from which turn each comes (from 1), and its role if that is new."""
    out, state, at = [], EMPTY, 0
    for edit in audit:
        at += edit != "I"
        if edit == "D":
            continue
        keeps_system = edit == "K" and turns[at - 1] in "sS"
        state = SYSTEM if keeps_system else NEXT[state]
        role = None if edit == "K" else "user" if state == USER else "assistant"
        out.append((None if edit == "I" else at, role))
    return out


def repair_chats(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Repair the conversations in ``turns`` (``key, turn, role, text``); one row for each.

    Turns are taken in order, those without a number first and those with one
    number by role and text. Null texts are blank, and a null role is none of
    the known ones. Columns of the result:

    * ``gaps``: numbers missing between the first and the last turn;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no
      text, role and text as in an earlier turn, no full stop, question mark
      or exclamation mark at the end;
    * ``illegal``: pairs of neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: the cheapest edits, as their initials (Keep,
      Rerole, Delete, Insert) in order;
    * ``repaired``: the turns (``role, text``) that result.
    """
    rows = turns.select(F.col(key), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).repartition(key)
    # All of a conversation is in one partition already, so finding repeats only sorts.
    copy = F.row_number().over(Window.partitionBy(key, "role", "text").orderBy("turn"))
    inked = F.rtrim("text", F.lit(WHITE))
    fault = F.when(inked == "", "blank").when(F.col("copy") > 1, "duplicate").when(
        ~F.substring(inked, -1, 1).isin(".", "!", "?"), "truncated")
    chats = rows.withColumn("copy", copy).withColumn("fault", fault).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", "fault"))).alias("turns"))
    initial = lambda t: F.when(F.substring(t["role"], 1, 1).isin("s", "u", "a"), F.substring(t["role"], 1, 1)).otherwise("o")
    letter = lambda t: (F.when(t["fault"].isin("blank", "duplicate"), "-").when(t["fault"] == "truncated", F.upper(initial(t)))
                        .otherwise(initial(t)))
    lettered = chats.select(key, "turns", F.array_join(F.transform("turns", letter), "").alias("letters"))
    schema = T.StructType([*lettered.schema.fields, T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
                           T.StructField("plan", PLAN)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Tables()
        for batch in batches:
            letters = batch.column(2).to_pylist()
            costs, audits = tables.repair(letters)
            plans = [[{"turn": t, "role": r} for t, r in planned(a, x)] for a, x in zip(audits, letters)]
            plan = pa.array(plans, pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(costs, pa.int64()), pa.array(audits, pa.string()), plan],
                                             names=schema.names)

    numbers = F.filter(F.transform("turns", lambda t: t["turn"].cast("long")), F.isnotnull)
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    count = lambda name: F.size(F.filter("turns", lambda t: t["fault"] == name)).cast("long").alias(name)
    roles = F.transform("turns", initial)
    follows = F.zip_with(F.slice(roles, 1, F.size("turns") - 1), F.slice(roles, 2, F.size("turns")),
                         lambda one, next_: F.concat(one, next_))
    illegal = F.size(F.filter(follows, lambda pair: ~pair.isin("su", "ua", "au")))
    source = lambda p: F.try_element_at("turns", p["turn"])
    repaired = F.transform("plan", lambda p: F.struct(
        F.coalesce(p["role"], source(p)["role"]).alias("role"), F.coalesce(source(p)["text"], F.lit("")).alias("text")))
    return lettered.mapInArrow(run, schema).select(
        key, F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
        illegal.cast("long").alias("illegal"), "cost", "audit", repaired.alias("repaired"))
