"""Allow-list selection of communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpwright.functions.records import string_field
from dumpwright.functions.text import name_key

def build_allowlist(names: DataFrame, column: str = "name") -> DataFrame:
    """Distinct lower-cased names (``name_lc``).  White space is kept; no wildcard."""
    return names.select(name_key(F.col(column)).alias("name_lc")).where(F.col("name_lc").isNotNull()).distinct()


def keep_listed(
    records: DataFrame, allowlist: DataFrame, subreddit_col: str = "subreddit", flag: str | None = None
) -> DataFrame:
    """Rows whose lower-cased ``subreddit_col`` equals a listed ``name_lc`` exactly.

    An empty allow-list keeps nothing.  With ``flag`` every row is returned and
    the match is a boolean column of that name instead.  Spark broadcasts the
    list as long as its measured size allows.
    """
    key = name_key(F.col(subreddit_col))
    names = allowlist.select("name_lc").distinct()
    if flag:
        j = records.join(names.withColumn("_listed", F.lit(True)), key == F.col("name_lc"), "left")
        return j.withColumn(flag, F.coalesce(F.col("_listed"), F.lit(False))).drop("name_lc", "_listed")
    return records.join(names, key == F.col("name_lc"), "left_semi")


def filter_subreddits(valid: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Valid parsed records (``rec``) kept by the allow-list, with ``subreddit`` as stored."""
    with_sub = valid.withColumn("subreddit", string_field("rec", "subreddit"))
    return keep_listed(with_sub, allowlist, "subreddit")
