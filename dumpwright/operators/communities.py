"""How communities develop and which authors they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpwright.functions.text import name_key
from dumpwright.operators.filter import keep_listed

DELETED = "[deleted]"

#: Communities of one author that a single task pairs with the author's others.
PAIRED_AT_ONCE = 1000


def known_author() -> Column:
    return F.when(F.col("author") != DELETED, F.col("author"))


def monthly_activity(records: DataFrame) -> DataFrame:
    """Submissions, comments, authors and first-time authors per community and UTC month.

    ``records`` has ``kind, subreddit, author, created_utc``. A deleted author
    is nobody, but their records count. Records are summed per author and month
    before anything else, so a busy community is never gathered in one task.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("created_utc") / 86400).cast("int"))
    counted = records.groupBy(
        name_key(F.col("subreddit")).alias("subreddit_lc"), F.trunc(day, "month").alias("month"),
        known_author().alias("who"),
    ).agg(F.count_if(F.col("kind") == "submission").alias("submissions"),
          F.count_if(F.col("kind") == "comment").alias("comments"))
    # Deleted authors need no first month; the month in their key spreads their rows.
    own = Window.partitionBy("subreddit_lc", "who", F.when(F.col("who").isNull(), F.col("month")))
    return counted.withColumn("first", F.min("month").over(own)).groupBy("subreddit_lc", "month").agg(
        F.sum("submissions").alias("submissions"), F.sum("comments").alias("comments"), F.count("who").alias("authors"),
        F.count_if(F.col("who").isNotNull() & (F.col("month") == F.col("first"))).alias("new_authors"))


def shared_authors(records: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Each two communities with a common author: their authors, the shared ones and the overlap (Jaccard index).

    ``records`` has ``subreddit, author``. An author of very many communities,
    such as a bot, is paired in several tasks: one side of the join is dealt to
    parts and the other is repeated for each part.
    """
    members = records.select(name_key(F.col("subreddit")).alias("s"), known_author().alias("who")).where(
        "s is not null and who is not null").distinct()
    sizes = keep_listed(members.groupBy("s").agg(F.count("*").alias("authors")), allowlist, "s", flag="listed")
    parts = members.groupBy("who").agg(F.count("*").alias("n")).where("n > 1").select(
        "who", F.ceil(F.col("n") / PAIRED_AT_ONCE).cast("int").alias("parts"))
    several = members.join(parts, "who")
    left = several.select("who", F.col("s").alias("a"), F.pmod(F.hash("s"), "parts").alias("part"))
    right = several.select("who", F.col("s").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = left.join(right, ["who", "part"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))
    side = lambda x: sizes.select(F.col("s").alias(x), F.col("authors").alias(f"authors_{x}"),
                                  F.col("listed").alias(f"listed_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        F.col("a").alias("subreddit_a"), F.col("b").alias("subreddit_b"), "authors_a", "authors_b", "shared",
        (F.col("shared") / (F.col("authors_a") + F.col("authors_b") - F.col("shared"))).alias("overlap"),
        "listed_a", "listed_b")
