"""Reply threads: the comment each chain of replies starts from, and how deep each comment lies.

Chains are followed by doubling: every comment points at an ancestor, and each
round replaces that pointer by the ancestor's own one, so a chain of n
comments takes about log2(n) rounds.  Comments whose pointer has reached the
start of their chain are finished and take no further part.

After k rounds exactly the comments at depths below 2^k are finished.  Every
depth above 1 has a comment just above it, so a round that finishes nothing
shows that only chains running into a loop are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMENT_PREFIX, SUBMISSION_PREFIX = "t1_", "t3_"

#: State of a comment: it lies ``steps`` below ``jump``, the start of its chain once ``done`` is 1.
_STATE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("jump", T.StringType()),
    T.StructField("steps", T.LongType()),
    T.StructField("complete", T.BooleanType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("done", T.IntegerType()),
])


def reply_threads(comments: DataFrame, work: str) -> DataFrame:
    """``id, link_id, top_id, depth, complete`` of every comment.

    ``comments`` has one row per ``id``, with ``link_id`` and ``parent_id``.
    A comment's parent is the one whose id follows ``t1_`` in ``parent_id``;
    with any other or no ``parent_id``, or if that comment is not among
    ``comments``, it has none and starts a chain.  ``depth`` counts the
    comments from ``top_id`` on, both included.  ``complete`` says that
    ``top_id`` answers a submission, so that no comment above it is missing.
    Comments whose chain runs into a loop have no ``top_id`` and no ``depth``.

    Each round is written to the new folder ``work``: finished comments once, the
    others again in the next round.  Many replies to one comment share a join
    key; Spark's handling of skewed joins splits them.
    """
    spark = comments.sparkSession

    def write(state: DataFrame, number: int) -> None:
        state.write.mode("overwrite").partitionBy("done").parquet(f"{work}/round={number}")

    def state_after(number: int) -> DataFrame:
        """One row per comment: those finished in any round, and the others as the last round left them."""
        return spark.read.schema(_STATE).parquet(work).where((F.col("done") == 1) | (F.col("round") == number))

    answers = F.col("parent_id").startswith(COMMENT_PREFIX)
    parent = F.when(answers, F.substring("parent_id", len(COMMENT_PREFIX) + 1, 1 << 30))
    rows = comments.select("id", "link_id", parent.alias("parent"),
                           F.coalesce(F.col("parent_id").startswith(SUBMISSION_PREFIX), F.lit(False)).alias("complete"))
    # Only replies to comments are joined: all others would share the key NULL.
    replies = rows.where(F.col("parent").isNotNull())
    loaded = rows.select(F.col("id").alias("jump"))
    found = replies.join(loaded, replies["parent"] == loaded["jump"], "left").select("id", "link_id", "jump", "complete")
    others = rows.where(F.col("parent").isNull()).select("id", "link_id", F.lit(None).alias("jump"), "complete")
    start = found.unionByName(others)
    top = F.col("jump").isNull()
    write(start.select("id", "link_id", F.coalesce("jump", "id").alias("jump"), (~top).cast("long").alias("steps"),
                       F.when(top, F.col("complete")).alias("complete"), top.cast("int").alias("done")), 0)
    number = 0
    while True:
        state = state_after(number)
        left = state.where("done = 0").alias("a")
        counts = state.where(F.col("round") == number).agg(F.sum(1 - F.col("done")), F.sum("done")).first()
        if not counts[0] or (number and not counts[1]):
            break
        above = state.select("id", "jump", "steps", "complete", "done").alias("b")
        moved = left.join(above, F.col("a.jump") == F.col("b.id")).select(
            "a.id", "a.link_id", "b.jump", (F.col("a.steps") + F.col("b.steps")).alias("steps"), "b.complete", "b.done")
        number += 1
        write(moved, number)
    done = F.col("done") == 1
    return state_after(number).select(
        "id", "link_id", F.when(done, F.col("jump")).alias("top_id"),
        F.when(done, F.col("steps") + 1).cast("int").alias("depth"), (done & F.col("complete")).alias("complete"))
