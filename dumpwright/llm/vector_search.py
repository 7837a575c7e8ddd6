"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered along a Hilbert
curve; several curves have their own projection and shift. Every curve is cut
into blocks of equal size. A query searches its own block and the neighbouring
ones within a reach, on every curve; the candidates are merged and ranked by
their exact inner products. The reach is measured: for a sample of queries the
true neighbours are found by comparison with all vectors, and the reach covers
the wanted share of them. On vectors without structure it covers most of the
curve, and the search is close to a full comparison.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part. Equal scores are ordered by id. Rows that
repeat an id count as one vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpwright.llm.common import staged, uniform

DIMENSIONS, BITS, TIE_BITS = 8, 6, 14
BLOCK_ROWS = 16_384  # vectors in a block, and queries that meet a block at once


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points on a grid, one point a row, coordinates below ``2**bits``."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            set_ = x[i] >> level & 1 == 1
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(set_, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            out = out << 1 | (x[i] >> level & 1)
    return out


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists have one length and no nulls."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def curve_keys(vectors: np.ndarray, curves: int) -> np.ndarray:
    """The position of each vector on each curve."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = np.zeros((len(vectors), curves), np.int64)
    for c in range(curves):
        draw = np.random.default_rng(c)
        axes = draw.normal(0, 1, (vectors.shape[1], DIMENSIONS))
        place = 0.25 + 0.25 * np.tanh(unit @ axes) + 0.5 * draw.random(DIMENSIONS)
        out[:, c] = hilbert_index(np.minimum(place * 2**BITS, 2**BITS - 1), BITS)
    return out


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, v`` of the vectors that take part."""
    v = F.col("v")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (
            F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0))
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (size.n if size else 0)).dropDuplicates(["id"])


def with_keys(rows: DataFrame, curves: int) -> DataFrame:
    """Add ``keys``: the position on each curve, with some bits of the id below it so that ties can be cut."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = curve_keys(matrix(b["v"]), curves) if b.num_rows else np.zeros((0, curves), np.int64)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                                             names=["id", "v", "keys"])

    tie = F.shiftrightunsigned(F.xxhash64("id"), 64 - TIE_BITS)
    return rows.mapInArrow(run, "id long, v array<double>, keys array<long>").withColumn(
        "keys", F.transform("keys", lambda k: F.shiftleft(k, TIE_BITS).bitwiseOR(tie)))


def best(queries: np.ndarray, ids: np.ndarray, own: np.ndarray, vectors: np.ndarray,
         k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the places and scores of its nearest vectors, its own id left out.

    The matrix product only preselects. Scores are summed again in one fixed
    order, so that equal vectors have equal scores.
    """
    rough = queries @ vectors.T
    for i, row in enumerate(rough):
        row[ids == own[i]] = -np.inf
        near = np.arange(len(row))
        if len(row) > k:
            edge = np.partition(row, len(row) - k)[len(row) - k]
            near = np.flatnonzero(row >= edge - 1e-9 * max(abs(edge), 1))
        near = near[row[near] > -np.inf]
        exact = (vectors[near] * queries[i]).sum(1)
        order = np.lexsort((ids[near], -exact))[:k]
        yield i, near[order], exact[order]


def measured_reach(placed: DataFrame, is_query: Column, k: int, recall: float, sample: int) -> int:
    """The number of neighbouring blocks within which a sample of queries finds the wanted share of neighbours."""
    asked = placed.where(is_query)
    share = sample / max(asked.count(), 1)
    rows = asked.where(uniform(F.col("id"), "reach") < share).toPandas()
    if rows.empty:
        return 0
    own, queries, blocks = rows["id"].to_numpy(), np.stack(rows["v"]), np.stack(rows["blocks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            ids, at = b["id"].to_numpy(), np.array(b["blocks"].to_pylist())
            found = [(own[i], ids[j], s, int(np.abs(at[j] - blocks[i]).min()))
                     for i, near, scores in best(queries, ids, own, matrix(b["v"]), k) for j, s in zip(near, scores)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)] if found else [
                pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.int64())],
                names=["query_id", "vec_id", "score", "apart"])

    found = nearest(placed.mapInArrow(run, "query_id long, vec_id long, score double, apart long"), k)
    return int(found.agg(F.percentile("apart", F.lit(recall))).first()[0] or 0) + 1


def nearest(found: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
           curves: int = 3, recall: float = 0.97, sample: int = 200, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors found for each query.

    ``is_query`` is a condition on the column ``id``. ``recall`` is the share
    of true neighbours that the reach must cover for ``sample`` queries.
    """
    rows = staged(with_keys(usable(vectors, key, vector), curves), "vectors")
    count = rows.count()
    n = max(-(-count // block_rows), 1)
    cuts = [[] for _ in range(curves)]
    if n > 1:
        steps = [i / n for i in range(1, n)]
        cuts = list(rows.agg(*[F.percentile_approx(F.col("keys")[c], steps, 10 * n + 1000)
                               for c in range(curves)]).first())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = np.array(b["keys"].to_pylist(), np.int64).reshape(-1, curves)
            blocks = np.stack([np.searchsorted(cuts[c], keys[:, c], "right") for c in range(curves)], 1)
            yield pa.RecordBatch.from_arrays([b["id"], b["v"], pa.array(list(blocks), pa.list_(pa.int64()))],
                                             names=["id", "v", "blocks"])

    placed = staged(rows.mapInArrow(place, "id long, v array<double>, blocks array<long>"), "vector-blocks")
    reach = min(measured_reach(placed, is_query, k, recall, sample), n - 1)
    # Queries that meet one block are dealt to as many groups as keep each of them small.
    parts = -(-placed.where(is_query).count() * min(2 * reach + 1, n) // (n * block_rows)) or 1
    data = placed.select("id", "v", F.posexplode("blocks").alias("curve", "block")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    near = F.sequence(F.greatest(F.col("own") - reach, F.lit(0)), F.least(F.col("own") + reach, F.lit(n - 1)))
    queries = (placed.where(is_query).select("id", "v", F.posexplode("blocks").alias("curve", "own"))
               .select("id", "v", "curve", F.explode(near).alias("block"),
                       F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            own, ids = left["id"].to_numpy(), right["id"].to_numpy()
            asked, vectors = matrix(left["v"].combine_chunks()), matrix(right["v"].combine_chunks())
            for low in range(0, len(own), 512):
                for i, near, scores in best(asked[low:low + 512], ids, own[low:low + 512], vectors, k):
                    out.append((np.full(len(near), own[low + i]), ids[near], scores))
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    keys = ["curve", "block", "part"]
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return nearest(merged, k).select("query_id", "rank", "vec_id", "score")
