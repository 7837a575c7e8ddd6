"""Toxicity of a text by a weighted finite-state grammar over its clauses.

Words become tags: insult, threat, target, negation, report or other. Insults
and their weights are learned from labelled texts, in any language; the other
word lists are given below. One small transducer for each rule reads a clause's
tags and passes on a factor for every tag. The transducers are composed into
one machine, whose factors multiply. A matched clause scores the sum of its
words' weights times their factors, so a negated or quoted insult counts less
and an insult with a target counts more. A threat scores through the target
that follows its verb, and counts less if its verb is negated or reported. A logistic model over the matched
clauses and the length of the text gives the probability.

The model learns from a bounded sample of labelled rows; texts are scored
whole. A null or empty text has no clause that matches. If the labels do not
hold both classes, every text gets the share of label 1, or 0 without labels.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright.llm.common import sample_per_class, staged, with_text_columns

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

#: Words that open a threat, address someone, negate or report speech, in English, German, French and Spanish.
WORDS = {
    THREAT: "kill hurt destroy beat töten verletzen zerstören schlagen tuer blesser détruire frapper matar herir "
            "destruir golpear",
    TARGET: "you your yours yourself du dich dir dein deine ihr euch tu toi ton ta tes vous votre vos tú usted "
            "ustedes vosotros tus",
    NEGATION: "not never no isn't aren't wasn't nicht kein keine nie pas jamais aucun nunca jamás ningún",
    REPORT: "said says say called calls wrote quoted reported sagte sagt nannte schrieb dit disait écrit appelé dijo "
            "dice llamó escribió",
}

#: Weight of a target before its factors, on the scale of the insults' log-odds. It only counts as the end of a threat.
THREAT_WEIGHT = 2.0

#: Distinct words whose tags a task remembers before it starts afresh.
REMEMBERED = 600_000


@dataclass
class Transducer:
    """A machine over tags: (state, tag) gives the next state and a factor. State 0 is where a clause starts.

    A tag without an arc keeps the state and has factor 1.
    """

    arcs: dict[tuple[int, int], tuple[int, float]] = field(default_factory=dict)

    def step(self, state: int, tag: int) -> tuple[int, float]:
        return self.arcs.get((state, tag), (state, 1.0))

    def compose(self, other: Transducer) -> Transducer:
        """Both machines side by side: states pair up and factors multiply."""
        number, todo, arcs = {(0, 0): 0}, [(0, 0)], {}
        while todo:
            pair = todo.pop()
            for tag in range(6):
                (a, x), (b, y) = self.step(pair[0], tag), other.step(pair[1], tag)
                if (a, b) not in number:
                    number[a, b] = len(number)
                    todo.append((a, b))
                arcs[number[pair], tag] = (number[a, b], x * y)
        return Transducer(arcs)


def grammar() -> Transducer:
    """The composed rules."""
    # An insult within three words of a negation counts half, and so does a threat whose verb is (state 4).
    negation = Transducer({(s, t): (max(s - 1, 0), 0.5 if s and t == INSULT else 1.0)
                           for s in range(4) for t in range(6)} | {(s, NEGATION): (3, 1.0) for s in range(4)}
                          | {(s, THREAT): (4, 1.0) for s in range(1, 4)} | {(4, INSULT): (4, 0.5), (4, TARGET): (0, 0.5)})
    # After a word of reporting the clause's insults and threats are someone else's.
    report = Transducer({(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.6), (1, TARGET): (1, 0.6)})
    # An insult counts more once the clause has named its target.
    insult = Transducer({(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.3)})
    # A target has weight only as the first one after the verb of a threat.
    threat = Transducer({(0, TARGET): (0, 0.0), (0, THREAT): (1, 1.0), (1, TARGET): (0, 1.0)})
    return insult.compose(threat).compose(negation).compose(report)


def letters_of(word: str) -> str:
    return word.strip(".,;:!?\"'()[]{}*#$%&|<>-_/\\…«»“”„¿¡").lower()


@dataclass
class ToxicityModel:
    insults: dict[str, float]
    weights: np.ndarray | None
    prior: float


class Grader:
    """Finds the clauses of texts that the grammar matches."""

    def __init__(self, insults: dict[str, float]):
        self.machine = grammar()
        self.tags = {w: (tag, THREAT_WEIGHT if tag == TARGET else 0.0) for tag, words in WORDS.items() for w in words.split()}
        self.tags |= {w: (INSULT, weight) for w, weight in insults.items()}
        self.known: dict[str, int] = {}

    def look_up(self, word: str) -> int:
        """1 if a clause can match through this word, else 0."""
        tag = self.tags.get(letters_of(word), (OTHER, 0.0))[0]
        self.known[word] = found = int(tag in (INSULT, THREAT))
        return found

    def clause_scores(self, words: list[str]) -> list[float]:
        """Scores of the matched clauses of a text."""
        out, state, total = [], 0, 0.0
        for word in words:
            tag, weight = self.tags.get(letters_of(word), (OTHER, 0.0))
            state, factor = self.machine.step(state, tag)
            total += weight * factor
            if word[-1] in ".,;:!?":
                if total:
                    out.append(total)
                state, total = 0, 0.0
        return [*out, total] if total else out

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: logarithms of its summed clause scores, matched clauses and words, and its density."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        out = np.zeros((len(texts), 5))
        for i, text in enumerate(texts):
            words = (text or "").split()
            get, look = self.known.get, self.look_up
            hit = False
            for word in set(words):
                found = get(word)
                if found or found is None and look(word):
                    hit = True
            scores = self.clause_scores(words) if hit else []
            total, n = sum(scores), len(words)
            out[i] = np.log1p(total), np.log1p(len(scores)), max(scores, default=0), np.log1p(n), 100 * total / (n + 50)
        return out


def learn_insults(sample: DataFrame, text: str, least: int) -> dict[str, float]:
    """Words far more frequent in toxic texts, with their log-odds.

    A word counts once for each word that stands before it, not for each text:
    the copies of one toxic text would make all of its words look toxic.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.concat(F.array(F.lit("")), words),
                       lambda word, before: F.struct(word.alias("word"), before.alias("before")))
    seen = (sample.select("y", F.explode(pairs).alias("p")).select("y", "p.*").where("word is not null").distinct()
            .groupBy("word").agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean")))
    totals = seen.agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")).first()
    if not totals.a or not totals.b:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / totals.a) - F.log((F.col("clean") + 0.5) / totals.b)
    rows = seen.where(F.col("toxic") >= least).select("word", odds.alias("odds")).where("odds >= 2").collect()
    return {r.word: r.odds for r in rows}


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id",
          texts_per_class: int = 5000, least: int = 4) -> ToxicityModel:
    """Learn from about ``texts_per_class`` labelled texts of each class, chosen by key hash.

    An insult must follow at least ``least`` different words in toxic texts.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("y"))
    sizes = {r.y: r["count"] for r in known.groupBy("y").count().collect()}
    prior = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.0
    if len(sizes) < 2:
        return ToxicityModel({}, None, prior)
    chosen = staged(sample_per_class(known, "y", key, texts_per_class, "toxicity"), "toxicity-labels")
    sample = staged(docs.select(key, text).join(chosen, key), "toxicity-sample")
    # Words are learned from one half of the sample and weighed on the other, where they are not known to fit.
    half = F.crc32(F.concat(F.lit("half"), F.col(key).cast("string"))) % 2
    insults = learn_insults(sample.where(half == 0), text, least)
    rows = with_text_columns(sample.where(half == 1), FEATURES, lambda: features_of(insults), text, [key, "y"])
    rows = rows.toPandas().sort_values(key)
    y = rows["y"].to_numpy(np.float64)
    if len(set(y)) < 2:
        return ToxicityModel(insults, None, prior)
    share = np.where(y > 0, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    weights = fit_logistic(np.stack(rows["x"]), y, share)
    return ToxicityModel(learn_insults(sample, text, least), weights, prior)


FEATURES = T.StructType([T.StructField("x", T.ArrayType(T.DoubleType()))])


def features_of(insults: dict[str, float]):
    grader = Grader(insults)
    return lambda texts: [list(grader.features(texts))]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic model by Newton's method, the constant last."""
    a, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (weight * (p - y)) + ridge * w
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + ridge * np.eye(len(w))
        w = w - np.clip(np.linalg.solve(curve, slope), -5, 5)
    return w


def score(docs: DataFrame, model: ToxicityModel, column: str = "text", keep: list[str] | None = None,
          name: str = "score") -> DataFrame:
    """Add ``name``, the probability that the text is toxic."""

    def start():
        if model.weights is None:
            return lambda texts: [[model.prior] * len(texts)]
        grader = Grader(model.insults)
        return lambda texts: [1 / (1 + np.exp(-np.clip(
            grader.features(texts) @ model.weights[:-1] + model.weights[-1], -50, 50)))]

    return with_text_columns(docs, T.StructType([T.StructField(name, T.DoubleType())]), start, column, keep)
