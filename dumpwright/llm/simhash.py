"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's fingerprint has 64 bits: a bit is set if more than half of the hashes
of its three-word shingles have it set. Two texts are linked if their
fingerprints differ in at most two bits.

Fingerprints are cut into segments. Two fingerprints that differ in at most
two bits agree outside some two segments, so there is a table for every choice
of two segments, keyed by the others. A fingerprint that is alone under all its
keys has no match and is done; at any size most are.

The rest enumerate the Hamming ball of radius one within each segment. Two
fingerprints that differ in at most two bits share a code made in this way,
wherever the bits lie: each side covers one of them. At most 65 fingerprints
share a code, so matches need no cap, and a large group of near copies is never
compared pair by pair. All are compared in full with the smallest of them, and
links become groups as connected components. Exact copies share one fingerprint
and enter the tables once.

Null and empty texts have fingerprint zero, which is linked like any other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright.llm.common import staged, with_text_columns
from dumpwright.llm.graph import components

SHINGLE, SEED, MAX_BITS = 3, 42, 2
SEGMENTS = [range(b, min(b + 11, 64)) for b in range(0, 64, 11)]  # the bits of each segment


def fingerprints_of(texts: list[str | None]) -> np.ndarray:
    """Fingerprints of texts, as signed 64-bit integers."""
    hashes, counts, digest = [], [], xxhash.xxh64_intdigest
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII white space only
        if len(words) < SHINGLE:
            found = [digest(b" ".join(words), SEED)] if words else []
        else:
            found = [digest(b"%b %b %b" % s, SEED) for s in zip(words, words[1:], words[2:])]
        hashes.append(np.array(found, np.uint64))
        counts.append(len(found))
    n, out = np.array(counts), np.zeros(len(texts), np.int64)
    full = n > 0
    if full.any():
        bits = np.unpackbits(np.concatenate(hashes).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(n) - n)[full], axis=0, dtype=np.int64)
        out[full] = np.packbits(2 * ones > n[full, None], axis=1, bitorder="little").view("<i8")[:, 0]
    return out


FINGERPRINT = T.StructType([T.StructField("fingerprint", T.LongType())])


def fingerprints(docs: DataFrame, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` to each row."""
    return with_text_columns(docs, FINGERPRINT, lambda: lambda texts: [fingerprints_of(texts)], column, keep)


def signed(bits: int) -> int:
    return bits - 2**64 if bits >> 63 else bits


def candidates(distinct: DataFrame) -> DataFrame:
    """The fingerprints that agree with another one outside some ``MAX_BITS`` segments."""
    masks = [signed(2**64 - 1 - sum(1 << b for s in left_out for b in s))
             for left_out in combinations(SEGMENTS, MAX_BITS)]
    f = F.col("fingerprint")
    # Keys of all tables lie in one column; a clash of two hashes only adds a candidate.
    keys = F.array(*[F.xxhash64(F.lit(i), f.bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])
    tables = distinct.select("fingerprint", F.explode(keys).alias("key"))
    shared = staged(tables.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "simhash-keys")
    return tables.join(shared, "key", "left_semi").select("fingerprint").distinct()


def links(distinct: DataFrame) -> DataFrame:
    """Links between distinct fingerprints: each match with the smallest fingerprint under its code."""
    near = staged(candidates(distinct), "simhash-candidates")
    flips = F.array(*[F.lit(signed(flip)) for flip in [0, *[1 << b for segment in SEGMENTS for b in segment]]])
    codes = F.transform(flips, lambda flip: F.col("fingerprint").bitwiseXOR(flip))
    index = near.select("fingerprint", F.explode(codes).alias("code"))
    shared = index.groupBy("code").agg(F.min("fingerprint").alias("least"), F.count("*").alias("n"))
    shared = staged(shared.where("n > 1").select("code", "least"), "simhash-codes")
    return (index.join(shared, "code").where("fingerprint != least")
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("least"))) <= MAX_BITS)
            .select("fingerprint", "least").distinct())


def group(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add the group of each row with a fingerprint: ``component_id`` and ``root``.

    These are the smallest key and the smallest fingerprint reachable over links, the row's own included.
    """
    rows = staged(rows, "fingerprints")
    distinct = staged(rows.groupBy("fingerprint").agg(F.min(key).alias("least_key"), F.count("*").alias("copies")),
                      "fingerprint-copies")
    linked = components(links(distinct))
    roots = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_key", "copies", "component", F.coalesce("component", "fingerprint").alias("root"))
    roots = staged(roots.where("copies > 1 or component is not null"), "fingerprint-roots")
    least = roots.groupBy("root").agg(F.min("least_key").alias("component_id"))
    # Only fingerprints with copies or links need a look-up; any other row is its own group.
    found = staged(roots.join(least, "root").select(
        F.col("fingerprint").alias("_f"), "component_id", "root"), "groups")
    return (rows.drop("component_id", "root").join(found, F.col("fingerprint") == F.col("_f"), "left").drop("_f")
            .withColumn("component_id", F.coalesce("component_id", key))
            .withColumn("root", F.coalesce("root", "fingerprint")))


def drop_near_duplicates(docs: DataFrame, column: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest key.

    Rows without a key come last in their group. Rows with one key but
    different texts are told apart by a hash of the text. Keys and hashes alone
    are grouped; texts are only moved to drop repeats of a whole row.
    """
    text_hash = F.xxhash64(F.coalesce(F.col(column).cast("string"), F.lit("")))
    marked = fingerprints(docs.withColumn("_hash", text_hash), column, [key, "_hash"])
    row = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.col("_hash").alias("hash"))
    rows = group(marked, key).groupBy("root", row.alias("row")).agg(F.count("*").alias("n"))
    first = rows.groupBy("root").agg(F.min(F.struct("row", "n")).alias("first"))
    stays = staged(first.select("first.row.key", "first.row.hash", "first.n"), "representatives")
    same = docs[key].eqNullSafe(stays["key"]) & (text_hash == stays["hash"])
    once = docs.join(stays.where("n = 1"), same, "left_semi")
    repeated = docs.join(stays.where("n > 1"), same, "left_semi")
    return once.unionByName(repeated.withColumn("_hash", text_hash).dropDuplicates([key, "_hash"]).drop("_hash"))
