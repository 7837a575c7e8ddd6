"""Mix sources to target weights without sorting.

Each source has a target in words. A target that exceeds ``most`` times its
source's size stops there, and the excess goes to the other sources by weight.
A source is taken whole as often as its target allows; the rest comes from the
rows whose hash lies below a threshold. To find the threshold, sizes are summed
by source and hash bucket. The bucket in which the budget ends is cut into
finer buckets until one hash value remains. Thresholds are nested: a larger
budget keeps all rows of a smaller one, and reruns agree.

Null texts have size 0. Rows with one key share one hash and are taken
together. A null source is a source like any other, and comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpwright.llm.common import WORD, staged

HASH_BITS, LEVEL_BITS = 63, 10


def sized(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """``key, source, size, hash`` of each row, written once: everything the plan needs."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return staged(docs.select(key, F.col(source).alias("source"), size.alias("size"), row_hash(key)), "mix-sizes")


def row_hash(key: str):
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 64 - HASH_BITS).alias("hash")


def source_targets(rows: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target``, from one row for each source.

    With every target at ``most * size`` or ``level * weight``, whichever is
    less, there is one level at which the targets add up to the budget. Sources
    are filled in the order of ``size / weight``; the level reached rises while
    sources fill up and falls afterwards, so it is the largest one seen.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(whole) - most * before) / left
    return (sizes.withColumn("weight", weight).withColumn("level", level)
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size",
                    F.least(most * F.col("source_size"), F.col("level") * F.col("weight")).alias("target")))


def thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source how often it is taken whole, ``times``, and the hash ``cut`` up to which rows come once more."""
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = targets.withColumn("times", times.cast("int")).withColumn(
        "budget", F.greatest(F.lit(0.0), F.col("target") - F.col("times") * F.col("source_size")))
    # The open bucket of each source, from `low` on, in which the rest of its budget ends.
    open_ = staged(plan.withColumn("low", F.lit(0).cast("long")), "mix-plan")
    shift = HASH_BITS
    while True:
        width, shift = shift, max(shift - LEVEL_BITS, 0)
        s = open_.select(F.col("source").alias("_source"), "low", "budget")
        inside = rows.join(s, F.col("source").eqNullSafe(F.col("_source"))).where(
            F.shiftright(F.col("hash"), width) == F.shiftright(F.col("low"), width)) if width < HASH_BITS else \
            rows.join(s, F.col("source").eqNullSafe(F.col("_source")))
        buckets = (inside.groupBy("source", "budget", F.shiftright(F.col("hash"), shift).alias("bucket"))
                   .agg(F.sum("size").alias("n"), F.min("hash").alias("first"), F.max("hash").alias("last")))
        upto = F.sum("n").over(Window.partitionBy("source").orderBy("bucket"))
        ends = (buckets.withColumn("upto", upto).where("upto > budget").groupBy("source")
                .agg(F.min(F.struct("bucket", "n", "first", "last", "upto")).alias("b"))
                .select(F.col("source").alias("_source"), "b.*"))
        found = open_.select(*targets.columns, "times", "low", "budget").join(
            ends, F.col("source").eqNullSafe(F.col("_source")), "left")
        low = F.coalesce(F.shiftleft(F.col("bucket"), shift), F.lit(2**HASH_BITS - 1))
        below = F.col("upto") - F.col("n")
        open_ = staged(found.select(
            *targets.columns, "times", low.alias("low"),
            F.coalesce(F.col("budget") - below, F.lit(0.0)).alias("budget"),
            "n", F.coalesce(F.col("first") != F.col("last"), F.lit(False)).alias("mixed")), "mix-plan")
        if shift == 0 or not open_.where("mixed").limit(1).count():
            break
    # The last row or rows of one hash are taken if that comes nearer to the budget.
    spent = (F.col("times") > 0) & (F.col("target") <= F.col("times") * F.col("source_size"))
    cut = (F.when(spent, -1).when(F.col("n").isNull(), F.col("low"))
           .when(F.col("n") > 2 * F.col("budget"), F.col("low") - 1).otherwise(F.col("low") + (2**shift - 1)))
    return open_.select(*targets.columns, "times", cut.alias("cut"))


def plan_mixture(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                 most: float = 2) -> DataFrame:
    """One row for each source: its size, target, whole repeats and hash threshold.

    Weights go to the sources by code point and repeat. The targets add up to
    ``share`` times the words of all rows.
    """
    return staged(thresholds(rows, staged(source_targets(rows, weights, share, most), "mix-targets")), "mix-cuts")


def with_repeats(rows: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Add the plan's ``source_size, target`` and how often the mix takes each row, ``repeats``."""
    plan = plan.withColumnRenamed("source", "_source")
    new = ["source_size", "target", "repeats"]
    joined = rows.drop(*new).join(plan, F.col(source).eqNullSafe(F.col("_source")))
    hash_ = row_hash(key)
    return joined.withColumn("repeats", F.col("times") + (hash_ <= F.col("cut")).cast("int")).drop(
        "_source", "times", "cut")


def mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", **plan) -> DataFrame:
    """The mixed rows: each row of ``docs`` as often as the mix takes it."""
    cuts = plan_mixture(sized(docs, text, key, source), **plan)
    taken = with_repeats(docs, cuts, key, source).where("repeats > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "repeats"))).select(docs.columns)
