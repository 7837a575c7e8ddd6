"""The progress ledger maintained from a stream of lines.

Per-archive totals are a streaming aggregation, so Spark's state store keeps
them with exactly-once semantics across restarts; every micro-batch appends
the updated totals to the ledger log after they are computed, and a replayed
batch appends the same totals again, which changes nothing.  An archive may go
on in a later micro-batch, so none is done until :func:`mark_done` says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpwright.functions.text import line_bytes
from dumpwright.plans.ledger import Ledger


def stream_file_progress(lines: DataFrame, ledger: Ledger, checkpoint: str, *, available_now: bool = True):
    """Start the stream that keeps ``ledger`` equal to the file progress of all lines seen so far."""
    totals = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("total_lines"), F.sum(line_bytes(F.col("line"))).cast("bigint").alias("total_read")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        ledger.record(batch.select(F.col("path").alias("fname"), "total_lines", "total_read",
                                   F.lit(False).alias("is_done")))

    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def mark_done(ledger: Ledger) -> None:
    """Mark every archive of the ledger done; call it when the stream has read all lines there are."""
    ledger.record(ledger.current().withColumn("is_done", F.lit(True)))


def ledger_with_gib(ledger: Ledger) -> DataFrame:
    """Current ledger as ``path, total_lines, total_read, gib, is_done``."""
    return ledger.current().select(
        F.col("fname").alias("path"), "total_lines", "total_read",
        F.round(F.col("total_read") / F.lit(float(2**30)), 2).alias("gib"), "is_done",
    )
