"""Language of a text by prediction by partial matching.

Every language has a tree of byte contexts of up to three bytes. A byte that a
context has seen costs its share there; any other byte costs the context's
escape and is then coded by the next shorter context, down to a uniform code.
The statistics are frozen after training, so a text's exact code length under a
language is a sum of fixed costs, one for each byte after the three before it. The shortest code names the language.

Texts are read in lower case, as if three spaces stood before them, and with
every ASCII character other than letters as a space: digits and signs belong to
no language. A null text
and one without a letter get ``und`` with score 0, as do all texts when no row
has a language to learn from. Of equal code lengths the first language by name
wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright.llm.common import sample_per_class, slices, with_text_columns

UNKNOWN = "und"
ORDER = 3


LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def joined_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of the texts with ``ORDER`` spaces before each, and where each text starts."""
    data = [b" " * ORDER + t.lower().encode("utf-8", "replace").translate(LETTERS) for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in the sorted keys, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class ContextTree:
    """One language's costs in bits, by context length: of each byte seen in a context, and of each context's escape.

    A byte and its context are one number, the context's bytes first. Only what was seen takes room.
    """

    seen: list[tuple[np.ndarray, np.ndarray]]
    escape: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, grams: np.ndarray, n: np.ndarray) -> ContextTree:
        """The tree of runs of ``ORDER + 1`` bytes that were seen ``n`` times."""
        seen, escape = [], []
        for order in range(ORDER + 1):
            run, at = np.unique(grams & np.uint32(256 ** (order + 1) - 1), return_inverse=True)
            times = np.bincount(at, n)
            context, of = np.unique(run >> np.uint32(8), return_inverse=True)
            kinds = np.bincount(of)
            total = np.bincount(of, times) + kinds
            seen.append((run, -np.log2(times / total[of]).astype(np.float32)))
            escape.append((context, -np.log2(kinds / total).astype(np.float32)))
        return cls(seen, escape)

    def cost(self, grams: np.ndarray) -> np.ndarray:
        """Bits that the last byte of each run takes after the others."""
        out, left = np.zeros(len(grams), np.float32), np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            run = grams[left] & np.uint32(256 ** (order + 1) - 1)
            at, found = look_up(self.seen[order][0], run)
            out[left[found]] += self.seen[order][1][at[found]]
            left, run = left[~found], run[~found]
            at, found = look_up(self.escape[order][0], run >> np.uint32(8))
            out[left[found]] += self.escape[order][1][at[found]]
        out[left] += 8  # the uniform code of a byte
        return out


@dataclass
class ContextTrees:
    """The context tree of every language."""

    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text takes under each language."""
        data, starts = joined_bytes(texts)
        # Each distinct run is priced once for a language, however often it occurs.
        at, grams = pd.factorize(runs_of(data))
        # The spaces before a text cost nothing; an empty text ends where it starts.
        edges = np.stack([starts[:-1] + ORDER, starts[1:]], 1).ravel()
        sums, bits = np.zeros((len(texts), len(self.languages))), np.zeros(len(data) + 1)
        for i, tree in enumerate(self.trees):
            bits[ORDER:-1] = tree.cost(grams)[at]
            sums[:, i] = np.add.reduceat(bits, edges)[::2]
        sums[starts[1:] - starts[:-1] == ORDER] = 0
        return sums


def runs_of(data: np.ndarray) -> np.ndarray:
    """All runs of ``ORDER + 1`` bytes, each as one number."""
    d = data.astype(np.uint32)
    return (d[:-3] << 24) + (d[1:-2] << 16) + (d[2:-1] << 8) + d[3:]


def count_grams(sample: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each language's texts hold each run of four bytes: ``lang, gram, n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = (np.array(c.to_pylist(), object) for c in batch.columns)
            for low, high in slices(list(texts)):
                for name in sorted(set(langs[low:high])):
                    data, starts = joined_bytes(list(texts[low:high][langs[low:high] == name]))
                    grams = runs_of(data).astype(np.int64)
                    inside = np.ones(len(grams), bool)
                    for back in range(1, ORDER + 1):  # runs that reach into the next text
                        inside[starts[1:-1] - back] = False
                    gram, n = np.unique(grams[inside], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram),
                                                      pa.array(n)], names=["lang", "gram", "n"])

    grams = sample.select(F.col(lang), F.col(text)).mapInArrow(run, "lang string, gram long, n long")
    return grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_trees(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> ContextTrees:
    """Context trees from counts of runs; ``lang`` holds places in ``languages``."""
    parts = [lang == i for i in range(len(languages))]
    return ContextTrees(languages, [ContextTree.build(gram[p].astype(np.uint32), n[p]) for p in parts])


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          texts_per_language: int = 1000, runs_per_language: int = 30_000) -> ContextTrees | None:
    """Learn context trees from about ``texts_per_language`` whole texts of each language, chosen by key hash.

    A tree is built from the ``runs_per_language`` most frequent runs of four
    bytes in its language's sample. So it takes at most about 1.5 MB, and other
    languages take nothing from it.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sample = sample_per_class(rows.select(key, lang, text), lang, key, texts_per_language, "language")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    grams = count_grams(sample, text, lang).withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= runs_per_language).select("lang", "gram", "n").toPandas()
    if grams.empty:
        return None
    languages = sorted(grams["lang"].unique())
    number = {name: i for i, name in enumerate(languages)}
    return build_trees(languages, grams["lang"].map(number).to_numpy(), grams["gram"].to_numpy(), grams["n"].to_numpy())


PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def predict(docs: DataFrame, trees: ContextTrees | None, column: str = "text",
            keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability if all were equally likely beforehand."""

    def work(texts: list) -> list:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        at = [i for i, t in enumerate(texts) if trees and t and any(map(str.isalpha, t))]
        if at:
            bits = trees.code_lengths([texts[i] for i in at])
            best = bits.argmin(1)
            for i, b in zip(at, best):
                names[i] = trees.languages[b]
            scores[at] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        return [names, scores]

    return with_text_columns(docs, PREDICTION, lambda: work, column, keep)
