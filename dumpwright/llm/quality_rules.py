"""Quality rules as weak supervision.

Each rule looks at one measure of a text and votes good or bad, or abstains.
Expectation-maximisation estimates from the votes alone how often each rule is
right on good texts and on several kinds of bad texts. A text stays if the probability that it is
good, given all votes, is at least one half. Texts with the same votes count as
one row, so the estimate runs over a table that is as small as the number of
combinations, whatever the size of the corpus.

Measures: words, characters in words, signs that prose rarely holds, repeated
lines, words in repeated three-word windows, capital words, and words equal to
the one before. A null text has no words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpwright.llm.common import WORD, staged

SYMBOLS = "#*$%&|<>"

#: Name, measure, limit below which a text looks good, limit above which it looks bad. Between them a rule abstains.
RULES = [
    ("symbols", "n_symbols / n_words", 0.05, 0.3),
    ("capitals", "n_capital_words / n_words", 0.2, 0.5),
    ("stutter", "n_same_words / n_words", 0.05, 0.3),
    ("windows", "n_repeat_words / n_words", 0.1, 0.4),
    ("lines", "n_dup_lines / n_lines", 0.1, 0.4),
    ("long_words", "abs(word_chars / n_words - 6)", 4, 8),
]


def let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, even where a lambda function reads it for every element."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more, the first one included.

    Windows are sorted by hash and position; equal neighbours are repeated.
    Their positions, sorted again, each add the words not yet covered.
    """
    shifted = lambda by: F.slice(words, F.lit(by + 1), F.greatest(F.size(words) - 2, F.lit(0)))
    hashes = F.transform(F.arrays_zip(shifted(0).alias("a"), shifted(1).alias("b"), shifted(2).alias("c")),
                         lambda w: F.xxhash64(w["a"], w["b"], w["c"]))

    def covered(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = lambda s, x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
        found = let(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: F.coalesce(same(s, x, i), F.lit(False))), lambda x: x["i"])))
        return F.aggregate(found, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(body, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    letters = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{Ll}]*\p{Lu}[^\x20\x09-\x0D\p{Ll}]*+(?![^\x20\x09-\x0D])"
    parts = lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
        F.aggregate(F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: a == b), F.lit(0),
                    lambda n, same: n + F.coalesce(same, F.lit(False)).cast("int")).alias("n_same_words"))
    line_parts = lambda x: F.struct(F.size(x).alias("n_lines"),
                                    (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    out = docs.withColumns({
        "_w": let(words, parts), "_l": let(lines, line_parts),
        "n_symbols": F.length(body) - F.length(F.translate(body, SYMBOLS, "")),
        "n_capital_words": F.regexp_count(body, F.lit(letters))})
    names = ["n_words", "word_chars", "n_repeat_words", "n_same_words"]
    return out.withColumns({**{n: F.col("_w")[n].cast("long") for n in names},
                            **{n: F.col("_l")[n].cast("long") for n in ("n_lines", "n_dup_lines")},
                            **{n: F.col(n).cast("long") for n in ("n_symbols", "n_capital_words")}}).drop("_w", "_l")


def votes() -> dict[str, Column]:
    """Per rule 1 for good, -1 for bad, 0 for no opinion."""
    return {name: F.expr(f"case when n_words = 0 then 0 when {measure} < {good} then 1 "
                         f"when {measure} > {bad} then -1 else 0 end") for name, measure, good, bad in RULES}


def posterior(shares: np.ndarray, rates: np.ndarray) -> Column:
    """Probability of a good text given its votes.

    ``shares`` holds the share of good texts and of each kind of bad text,
    ``rates`` how often each rule that votes calls a text of that kind bad. A
    rule that abstains says nothing.
    """
    weights = []
    for share, row in zip(shares.tolist(), rates.tolist()):
        weight = F.lit(share)
        for (name, *_), bad in zip(RULES, row):
            weight = weight * F.when(F.col(name) == 1, 1 - bad).when(F.col(name) == -1, bad).otherwise(1.0)
        weights.append(weight)
    return weights[0] / sum(weights[1:], weights[0])


def fit(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Shares and rates by expectation-maximisation, from the different rows of votes and their counts.

    Bad texts are bad in different ways, so each rule starts with a kind of its
    own, on which the other rules vote as on good texts. One made-up text of
    each kind keeps every rate between 0 and 1.
    """
    n = len(RULES)
    start = np.full((n + 1, n), 0.02)
    start[np.arange(1, n + 1), np.arange(n)] = 0.95
    shares, rates = np.array([0.8, *[0.2 / n] * n]), start
    good, bad = (votes == 1).astype(float), (votes == -1).astype(float)
    for _ in range(rounds):
        weights = shares * np.exp(good @ np.log(1 - rates).T + bad @ np.log(rates).T)
        weights *= (counts / weights.sum(1))[:, None]
        shares = (weights.sum(0) + 1) / (weights.sum() + n + 1)
        rates = (weights.T @ bad + start) / (weights.T @ (good + bad) + 1)
    return shares, rates


def estimate(voted: DataFrame) -> Column:
    """The posterior after expectation-maximisation over the votes of all texts."""
    names = [r[0] for r in RULES]
    rows = np.array(voted.groupBy(*names).count().collect(), float).reshape(-1, len(names) + 1)
    return posterior(*fit(rows[:, :-1], rows[:, -1]))


def judge(docs: DataFrame, text: str = "text", least: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Add the measures, ``good`` (the probability that the text is good) and ``kept``."""
    voted = staged(measures(docs, text).select(*(keep or docs.columns), *MEASURES).withColumns(votes()), "quality-votes")
    good = estimate(voted)
    return voted.withColumn("good", good).drop(*[r[0] for r in RULES]).withColumn("kept", F.col("good") >= least)


MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capital_words",
            "n_same_words"]
