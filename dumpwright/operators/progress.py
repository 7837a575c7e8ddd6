"""Per-archive progress: ledger rows, checkpoints every N lines, pending archives, resumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpwright.functions.text import line_bytes

GIB = float(2**30)
DEFAULT_EVERY = 1_000_000


def _bytes_col(lines: DataFrame):
    # A scan already measured the raw bytes (before any UTF-8 repair).
    return F.col("line_bytes") if "line_bytes" in lines.columns else line_bytes(F.col("line"))


def file_progress(lines: DataFrame) -> DataFrame:
    """Ledger of fully read archives: ``path, total_lines, total_read, gib, is_done``.

    Every line counts, valid or not, kept or not; bytes are UTF-8 bytes of the
    line without its terminator.
    """
    return (
        lines.groupBy("path")
        .agg(F.count(F.lit(1)).alias("total_lines"), F.sum(_bytes_col(lines)).cast("bigint").alias("total_read"))
        .select("path", "total_lines", "total_read",
                F.round(F.col("total_read") / F.lit(GIB), 2).alias("gib"), F.lit(True).alias("is_done"))
    )


def ingest_metrics(lines: DataFrame, every: int = DEFAULT_EVERY) -> DataFrame:
    """Cumulative ``cum_lines, cum_bytes`` per archive at each bucket of ``every`` lines.

    Lines are pre-aggregated per (path, bucket) before the running sum, so the
    window only sees one row per bucket.
    """
    bucket = F.ceil(F.col("line_no") / F.lit(every)).cast("bigint")
    per_bucket = lines.groupBy("path", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_bytes_col(lines)).cast("bigint").alias("b")
    )
    w = Window.partitionBy("path").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_bucket.select(
        "path", "bucket", F.sum("n").over(w).cast("bigint").alias("cum_lines"),
        F.sum("b").over(w).cast("bigint").alias("cum_bytes"),
    )


def pending_archives(routed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Routed archives the ledger does not mark done, with ``resume_after`` (saved line count, 0 if none).

    Identity is the exact path string, so a changed file with a done entry is
    not read again.
    """
    saved = ledger.groupBy(F.col("fname").alias("path")).agg(
        F.max(F.col("is_done").cast("int")).alias("_done"), F.max("total_lines").alias("_lines")
    )
    joined = routed.join(saved, "path", "left")
    return joined.where(F.coalesce(F.col("_done"), F.lit(0)) == 0).select(
        "path", "kind", F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("resume_after")
    )


def resume_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop lines of done archives and, of the others, lines up to the saved count (resume strictly after it)."""
    saved = ledger.groupBy(F.col("fname").alias("path")).agg(
        F.max(F.col("is_done").cast("int")).alias("_done"), F.max("total_lines").alias("_lines")
    )
    joined = lines.join(saved, "path", "left")
    keep = (F.coalesce(F.col("_done"), F.lit(0)) == 0) & (F.col("line_no") > F.coalesce(F.col("_lines"), F.lit(0)))
    return joined.where(keep).select(*lines.columns)


def stale_ledger_entries(ledger: DataFrame, discovered: DataFrame, lines: DataFrame) -> DataFrame:
    """Ledger rows pointing at no discovered archive, or done archives without lines or with another count."""
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    listed = discovered.select(F.col("path").alias("fname"), F.lit(True).alias("_listed")).distinct()
    j = ledger.join(listed, "fname", "left").join(counts.withColumnRenamed("path", "fname"), "fname", "left")
    issue = (
        F.when(F.col("_listed").isNull(), F.lit("not_listed"))
        .when(F.col("is_done") & F.col("_n").isNull(), F.lit("done_without_lines"))
        .when(F.col("is_done") & (F.col("total_lines") != F.col("_n")), F.lit("count_mismatch"))
    )
    return j.select("fname", issue.alias("issue"), "total_lines").where(F.col("issue").isNotNull())
