"""Find the texts that share the most telling words with each of a set of items, exactly.

A text scores the sum, over an item's distinct terms, of the term's weight
(the rarer, the higher) times its share in the text (more occurrences and
shorter texts give more, up to a limit). All numbers are whole.

The search runs over two trees. One splits the items, the other the texts at
hand, so that rows with common terms come together; every node holds for each
term the largest value below it. The sum of the products of two nodes' values
is a bound on every score between them. If it falls short of the weakest of
the best scores that each item of the node has so far, all these pairs are
passed over at once. Only pairs of leaves that no bound rules out are scored.

Texts are read once for each block of items: ``BLOCK_CHARS`` bounds what of
the items is held in memory. Each task keeps the best texts of every item, and
these few are compared at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright.llm.common import staged, with_text_columns

BLOCK_CHARS = 5_000_000
ITEM_LEAF, TEXT_LEAF, SPLIT = 16, 256, 4
NO_KEY = 2**63 - 1

#: ASCII letters in small, digits and all bytes of other characters belong to terms; the rest separates them.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

COUNTED = T.StructType([
    T.StructField("n_terms", T.LongType()),
    T.StructField("terms", T.ArrayType(T.IntegerType())),
    T.StructField("counts", T.ArrayType(T.IntegerType())),
])


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


@dataclass
class Rows:
    """Sparse rows, end to end: ``terms`` and their ``values``; row i ends at ``ends[i]``."""

    terms: np.ndarray
    values: np.ndarray
    ends: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        lengths = np.diff(self.ends, prepend=0)[rows]
        ends = np.cumsum(lengths)
        at = np.arange(lengths.sum()) + np.repeat(self.ends[rows] - ends, lengths)
        return Rows(self.terms[at], self.values[at], ends)

    def overlap(self, row: int, size: int) -> np.ndarray:
        """How much of each row's values lies on the terms of one row."""
        inside = np.zeros(size, bool)
        inside[self.terms[self.ends[row - 1] if row else 0:self.ends[row]]] = True
        sums = np.append(0, np.cumsum(np.where(inside[self.terms], self.values, 0)))
        return np.diff(sums[np.append(0, self.ends)])


@dataclass
class Node:
    """Rows of a tree, with the largest value of each of their terms; a leaf has a table of all values."""

    rows: np.ndarray
    terms: np.ndarray
    most: np.ndarray
    below: list[Node] = field(default_factory=list)
    table: np.ndarray | None = None


def grow(data: Rows, rows: np.ndarray, size: int, leaf: int) -> Node:
    """A tree over rows of ``size`` terms: each node is split around its heaviest row and rows most unlike those before."""
    if len(rows) <= leaf:
        terms, at = np.unique(data.terms, return_inverse=True)
        table = np.zeros((len(rows), len(terms)), np.int64)
        table[np.repeat(np.arange(len(rows)), np.diff(data.ends, prepend=0)), at] = data.values
        return Node(rows, terms, table.max(0, initial=0), table=table)
    weight = np.diff(np.append(0, np.cumsum(data.values))[np.append(0, data.ends)])
    near = np.zeros((SPLIT, len(rows)))
    seed = int(weight.argmax())
    for i in range(SPLIT):
        near[i] = data.overlap(seed, size) / np.maximum(weight, 1)
        seed = int(near[:i + 1].max(0).argmin())
    side = near.argmax(0)
    if (side == side[0]).all():
        side = np.arange(len(rows)) * 2 // len(rows)
    parts = [np.flatnonzero(side == i) for i in np.unique(side)]
    below = [grow(data.take(part), rows[part], size, leaf) for part in parts]
    terms = np.unique(np.concatenate([node.terms for node in below]))
    most = np.zeros(len(terms), np.int64)
    for node in below:
        at = np.searchsorted(terms, node.terms)
        most[at] = np.maximum(most[at], node.most)
    return Node(rows, terms, most, below)


class Search:
    """The best texts of each item, over all texts seen so far."""

    def __init__(self, items: Node, n_items: int, size: int, k: int):
        self.items, self.size, self.k = items, size, k
        self.scores, self.keys = np.zeros((n_items, k), np.int64), np.full((n_items, k), NO_KEY)
        self.place, self.scored = np.full(size, -1), 0

    def see(self, keys: np.ndarray, texts: Rows) -> None:
        if len(keys):
            self.descend(grow(texts, np.arange(len(keys)), self.size, TEXT_LEAF), [self.items], keys)

    def descend(self, texts: Node, items: list[Node], keys: np.ndarray) -> None:
        """Compare the texts of a node with those of some nodes of items, or pass over them."""
        most = np.zeros(self.size, np.int64)
        most[texts.terms] = texts.most
        open_, left = [], items
        while left:
            # An equal score can still win by its key, so only a smaller bound rules a pair of nodes out.
            left = [i for i in left if i.most @ most[i.terms] >= max(1, self.scores[i.rows, -1].min())]
            open_ += [i for i in left if texts.below or i.table is not None]
            left = [] if texts.below else [child for i in left for child in i.below]
        if texts.below:
            for node in texts.below:
                self.descend(node, [child for i in open_ for child in i.below or [i]], keys)
        elif open_:
            self.place[texts.terms] = np.arange(len(texts.terms))
            values = np.append(texts.table.T, np.zeros((1, len(texts.rows)), np.int64), 0)
            for leaf in open_:
                self.compare(leaf, values[self.place[leaf.terms]], keys[texts.rows])
            self.place[texts.terms] = -1

    def compare(self, items: Node, values: np.ndarray, keys: np.ndarray) -> None:
        self.scored += len(items.rows) * len(keys)
        # Doubles hold whole numbers below 2^53 exactly, and multiply much faster.
        exact = items.table.sum(1).max() * 10**6 < 2**53
        scores = (items.table.astype(float) @ values.astype(float)).astype(np.int64) if exact else items.table @ values
        weakest = np.maximum(1, self.scores[items.rows, -1])
        for i in np.flatnonzero(scores.max(1) >= weakest):
            item, new = items.rows[i], np.flatnonzero(scores[i] >= weakest[i])
            both, names = np.append(self.scores[item], scores[i, new]), np.append(self.keys[item], keys[new])
            best = np.lexsort((names, -both))[:self.k]
            self.scores[item], self.keys[item] = both[best], names[best]


def share(counts: np.ndarray, sizes: np.ndarray, n_texts: int, all_terms: int) -> np.ndarray:
    """A term's share in its text, from its count and the text's number of terms; at most 1,000,000."""
    length = 10 + 90 * sizes * n_texts // all_terms
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


def search_block(docs: DataFrame, items: list, item_type: T.DataType, k: int, text: str, key: str) -> DataFrame:
    """The best texts of a few items, given as pairs of id and text."""
    distinct = [sorted(set(terms_of(t))) for _, t in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*distinct)))}

    def start():
        def work(texts: list) -> list:
            sizes, found, counts, ends = [], [], [], [0]
            for t in texts:
                terms = terms_of(t)
                sizes.append(len(terms))
                seen = Counter(terms)
                both = seen.keys() & vocabulary.keys()
                found += map(vocabulary.__getitem__, both)
                counts += map(seen.__getitem__, both)
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            return [pa.array(sizes, pa.int64()), *lists]

        return work

    counted = staged(with_text_columns(docs.select(F.col(key).cast("long").alias("key"), text), COUNTED, start, text, ["key"])
                     .where("n_terms > 0"), "term-counts")
    n_texts, all_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding.get(i, 0) + 1)))
                       for i in range(len(vocabulary))], np.int64)
    terms = np.array([vocabulary[t] for d in distinct for t in d], np.int64)
    rows = Rows(terms, weight[terms], np.cumsum([len(d) for d in distinct]))
    tree = grow(rows, np.arange(len(items)), len(vocabulary), ITEM_LEAF)
    ids = pa.array([i for i, _ in items])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(tree, len(items), len(vocabulary), k)
        for batch in batches:
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            counts = batch.column(3).flatten().to_numpy().astype(np.int64)
            values = share(counts, np.repeat(batch.column(1).to_numpy(), lengths), n_texts, all_terms)
            search.see(batch.column(0).fill_null(NO_KEY).to_numpy(),
                       Rows(batch.column(2).flatten().to_numpy(), values, np.cumsum(lengths)))
        item, at = np.nonzero(search.scores)
        keys = search.keys[item, at]
        yield pa.RecordBatch.from_arrays([pa.array(item), ids.take(pa.array(item)), pa.array(search.scores[item, at]),
                                          pa.array(keys, mask=keys == NO_KEY)], names=["item", "item_id", "score", "doc_id"])

    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", item_type),
                           T.StructField("score", T.LongType()), T.StructField("doc_id", T.LongType())])
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = counted.mapInArrow(run, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id",
           item_key: str = "item_id") -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item the ``k`` texts of ``docs`` with the highest scores above 0.

    Equal scores are ranked by ``key``, which has to be a whole number; rows
    without one come last. Null and empty texts have no terms: they match
    nothing and do not count. Equal rows of ``items`` are one item; repeated
    rows of ``docs`` each have a rank. Further columns are left out.
    """
    wanted = items.select(F.col(item_key).alias("item_id"), F.col(text).alias("text")).distinct()
    blocks = math.ceil((wanted.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    kind = wanted.schema["item_id"].dataType
    empty = docs.sparkSession.createDataFrame([], T.StructType([
        T.StructField("item_id", kind), T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()),
        T.StructField("score", T.LongType())]))
    parts = []
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        parts.append(search_block(docs, [tuple(r) for r in part], kind, k, text, key))
    return reduce(DataFrame.unionByName, parts, empty) if blocks != 1 else parts[0]
