"""Quality of a text: random-indexing word vectors and a small neural network.

A word is read as two terms: its letters in lower case, and its form (``Aa`` for
``The``, ``a*`` for ``with***``, ``=`` for a word that repeats the one before).
Random indexing gives each term a sparse random index vector. A term's word
vector is the sum of the index vectors found around it in the training texts.
A text is the mean of the vectors of its words, and a network of two layers
turns that mean into a probability. The probability is calibrated with one
temperature, fitted on texts that the network did not learn from.

The model learns from a bounded sample of labelled rows; texts are scored
whole. Null and empty texts are a text without words and get a score like any
other. If the labels do not hold both classes, every text gets the share of
label 1 among them, or 0.5 without labels.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright.llm.common import Numbered, sample_per_class, slices, staged, with_text_columns

SIZE = 32  # components of a term's vector
WINDOW = 2  # neighbours on either side that count as context
RARE, REPEATED = "?", "="
#: Words whose vectors are summed at once.
POOLED = 4096
#: Distinct words whose terms a task remembers before it starts afresh.
REMEMBERED = 600_000


class Kinds(dict):
    """What stands for each character in a word's form: letters and digits become their kind."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = kind = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        return kind


KINDS, RUN = Kinds(), re.compile(r"(.)\1+", re.DOTALL)


def terms(word: str) -> tuple[str, str]:
    """The letters of a word in lower case, and its form with runs of one kind shortened."""
    if word.isalpha():
        if word.islower():  # most words; the general rule below gives the same
            return word.lower(), "~a"
        letters = word
    else:
        letters = "".join(filter(str.isalpha, word))
    return letters.lower(), "~" + RUN.sub(r"\1", word.translate(KINDS))


class Reader:
    """Turns texts into term numbers: per word its letters, its form, and its text."""

    def __init__(self, vocabulary: dict[str, int]):
        self.vocabulary = vocabulary
        self.words, self.known = Numbered(), np.zeros((0, 2), np.int64)

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letters and form terms of all words, end to end, and the number of words of each text."""
        if len(self.words) > REMEMBERED:
            self.words, self.known = Numbered(), self.known[:0]
        counts, use = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)]
        for i, text in enumerate(texts):
            words = (text or "").split()
            counts[i] = len(words)
            use.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
        if len(self.words) > len(self.known):
            rare, get = self.vocabulary.get(RARE, 0), self.vocabulary.get
            fresh = [terms(w) for w in list(self.words)[len(self.known):]]
            self.known = np.concatenate([self.known, np.array([(get(a, rare), get(b, rare)) for a, b in fresh])])
        word = np.concatenate(use)
        letters, form = self.known[word].T.copy()
        again = np.append(False, word[1:] == word[:-1])[:len(word)]
        again[np.cumsum(counts)[:-1][counts[1:] > 0]] = False  # the first word of a text repeats none
        form[again] = self.vocabulary.get(REPEATED, 0)
        return letters, form, counts


def pooled(letters: np.ndarray, form: np.ndarray, counts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text's letters and of its forms; zeros for a text without words."""
    out = np.zeros((len(counts), 2 * SIZE))
    end = 0
    for i, n in enumerate(counts.tolist()):
        start, end = end, end + n
        for low in range(start, end, POOLED):  # a few words at once stay in the processor's cache
            high = min(low + POOLED, end)
            out[i, :SIZE] += vectors.take(letters[low:high], axis=0).sum(0)
            out[i, SIZE:] += vectors.take(form[low:high], axis=0).sum(0)
    return out / np.maximum(counts, 1)[:, None]


def index_vectors(names: list[str]) -> np.ndarray:
    """A fixed random vector of -1, 0 and 1 for each term, mostly 0."""
    out = np.zeros((len(names), SIZE), np.float32)
    for i, name in enumerate(names):
        draw = np.random.default_rng(zlib.crc32(name.encode()))
        out[i, draw.choice(SIZE, 4, replace=False)] = [1, 1, -1, -1]
    return out


def vocabulary_of(sample: DataFrame, size: int, text: str) -> dict[str, int]:
    """The most frequent terms of the sample, numbered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for low, high in slices(texts):
                n: dict[str, int] = {}
                for t in texts[low:high]:
                    for word in (t or "").split():
                        n[word] = n.get(word, 0) + 1
                words = [(name, k) for word, k in n.items() for name in terms(word)]
                yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in words]), pa.array([k for _, k in words])],
                                                 names=["term", "n"])

    counts = sample.select(text).mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    top = counts.where("n >= 5").orderBy(F.desc("n"), "term").limit(size).collect()
    return {name: i for i, name in enumerate(dict.fromkeys([RARE, REPEATED, *(r.term for r in top)]))}


def word_vectors(sample: DataFrame, vocabulary: dict[str, int], text: str) -> np.ndarray:
    """Sum of the index vectors around each term, scaled to length 1."""
    index = index_vectors(list(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, sums = Reader(vocabulary), np.zeros((len(vocabulary), SIZE), np.float32)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for low, high in slices(texts):
                letters, form, counts = reader.read(texts[low:high])
                text_of, index_of = np.repeat(np.arange(len(counts)), counts), index[letters] + index[form]
                around = np.zeros_like(index_of)
                for step in range(1, WINDOW + 1):
                    same = (text_of[step:] == text_of[:-step])[:, None]
                    around[step:] += index_of[:-step] * same
                    around[:-step] += index_of[step:] * same
                for i in range(SIZE):
                    for term in (letters, form):
                        sums[:, i] += np.bincount(term, around[:, i], len(vocabulary))
        used = np.flatnonzero(np.abs(sums).sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.float32()))],
                                         names=["term", "v"])

    parts = sample.select(text).mapInArrow(run, "term long, v array<float>")
    rows = parts.groupBy("term").agg(*[F.sum(F.col("v")[i]).alias(f"v{i}") for i in range(SIZE)]).toPandas()
    out = np.zeros((len(vocabulary), SIZE), np.float32)
    out[rows["term"].to_numpy(np.int64)] = rows.drop(columns="term").to_numpy(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class Network:
    """Two layers: tanh, then one logit."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -50, 50)))


def loss(logit: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    return float(np.average(np.logaddexp(0, np.where(y > 0, -logit, logit)), weights=weight))


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, units: int = 24, steps: int = 600) -> Network:
    """Train on four fifths of the rows by Adam; fit the temperature on the rest."""
    draw = np.random.default_rng(0)
    rest = draw.permutation(len(x)) % 5 == 0 if len(x) >= 50 else np.zeros(len(x), bool)
    mean, scale = x.mean(0), x.std(0) + 1e-3
    a, t, w = ((x - mean) / scale)[~rest], y[~rest], weight[~rest] / weight[~rest].sum()
    p = [draw.normal(0, a.shape[1] ** -0.5, (a.shape[1], units)), np.zeros(units), draw.normal(0, 0.2, units),
         np.zeros(1)]
    m, v = [np.zeros_like(q) for q in p], [np.zeros_like(q) for q in p]
    for step in range(1, steps + 1):
        h = np.tanh(a @ p[0] + p[1])
        d = (1 / (1 + np.exp(-np.clip(h @ p[2] + p[3], -50, 50))) - t) * w
        back = d[:, None] * p[2] * (1 - h * h)
        for i, g in enumerate((a.T @ back + 1e-4 * p[0], back.sum(0), h.T @ d + 1e-4 * p[2], d.sum(keepdims=True))):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            p[i] = p[i] - 0.02 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    net = Network(mean, scale, p[0], p[1], p[2], float(p[3][0]))
    if rest.any():
        logit = net.logit(x[rest])
        net.temperature = min(np.geomspace(0.5, 8, 41), key=lambda k: loss(logit / k, y[rest], weight[rest]))
    return net


@dataclass
class QualityModel:
    vocabulary: dict[str, int]
    vectors: np.ndarray
    network: Network | None
    prior: float

    def scores(self, reader: Reader, texts: list) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.prior)
        return self.network.score(pooled(*reader.read(texts), self.vectors))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
          texts_per_class: int = 3000, vocabulary_size: int = 20_000) -> QualityModel:
    """Learn from about ``texts_per_class`` labelled texts of each class, chosen by key hash.

    Only the ``vocabulary_size`` most frequent terms that the sample holds five
    times or more have vectors. Below 50 texts none are set aside to calibrate
    the temperature, which then stays 1.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("y"))
    sizes = {r.y: r["count"] for r in known.groupBy("y").count().collect()}
    prior = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.5
    if len(sizes) < 2:
        return QualityModel({}, np.zeros((1, SIZE), np.float32), None, prior)
    chosen = staged(sample_per_class(known, "y", key, texts_per_class, "quality"), "quality-labels")
    sample = staged(docs.select(key, text).join(chosen, key), "quality-sample")
    vocabulary = vocabulary_of(sample, vocabulary_size, text)
    model = QualityModel(vocabulary, word_vectors(sample, vocabulary, text), None, prior)
    vectors = model.vectors

    def start():
        reader = Reader(vocabulary)
        return lambda texts: [list(pooled(*reader.read(texts), vectors))]

    new = T.StructType([T.StructField("x", T.ArrayType(T.DoubleType()))])
    rows = with_text_columns(sample, new, start, text, [key, "y"]).toPandas().sort_values(key)
    y = rows["y"].to_numpy(np.float64)
    if len(set(y)) < 2:
        return model
    share = np.where(y > 0, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    model.network = fit(np.stack(rows["x"]), y, share)
    return model


def score(docs: DataFrame, model: QualityModel, column: str = "text", keep: list[str] | None = None,
          name: str = "score") -> DataFrame:
    """Add ``name``, the probability of label 1."""

    def start():
        reader = Reader(model.vocabulary)
        return lambda texts: [model.scores(reader, texts)]

    return with_text_columns(docs, T.StructType([T.StructField(name, T.DoubleType())]), start, column, keep)
