"""Structured Streaming loads of line streams.

Each micro-batch runs the batch loader inside ``foreachBatch``: validate,
quarantine, select, project and insert-ignore against the target table.  The
target table itself is the record of seen ids, so no watermark or
``dropDuplicates`` state grows with the stream and no old id is ever
re-admitted.  A replayed micro-batch (after a failure between the write and
the commit of the batch) inserts nothing twice, because its ids are already
stored, and its quarantine partition is replaced.

First-wins follows (path, line_no) order even when micro-batches arrive
out of that order: next to each keyed table an origin table records the
(path, line_no) of every row the stream stored.  A later batch holding an
earlier record of a stored id replaces that row (a new table snapshot, only
when it happens); rows stored before the stream began have no origin and are
never replaced.  The origin is written before the row, and its current value
is the earliest recorded, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dumpwright import schemas as S
from dumpwright.plans.load import FIRST_WINS, Targets, load_staged, stage_outcomes, write_quarantine
from dumpwright.sinks import fs
from dumpwright.sources.tables import LINE_TABLES, spread


def read_table_stream(spark: SparkSession, location: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a file stream: a folder of files, or a single file.

    A single-file table is streamed from its folder with a file-name filter,
    since a file stream source lists a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, location):
        return reader.parquet(location)
    parent, name = location.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def read_line_stream(spark: SparkSession, tables_dir: str, kind: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A line table (``path, line_no, line``) read as a file stream."""
    location = f"{tables_dir.rstrip('/')}/{LINE_TABLES[kind]}.parquet"
    return read_table_stream(spark, location, S.LINES_SCHEMA, max_files_per_trigger)


def load_micro_batch(batch: DataFrame, batch_id: int, kind: str, allowlist: DataFrame, targets: Targets,
                     work: str, allow_unknown: bool = False) -> None:
    here = f"{work}/batch={batch_id}"
    staged = stage_outcomes(spread(batch), kind, allowlist, f"{here}/outcomes", allow_unknown=allow_unknown)
    write_quarantine(staged, kind, targets, batch=batch_id)
    load_staged(staged, kind, targets, here, strategy=FIRST_WINS)


def stream_load_lines(
    lines: DataFrame,
    kind: str,
    allowlist: DataFrame,
    targets: Targets,
    checkpoint: str,
    *,
    available_now: bool = True,
    allow_unknown: bool = False,
):
    """Start the streaming load of a line stream; with ``available_now`` it stops when caught up.

    Returns the started query; the caller waits on it.
    """
    work = f"{checkpoint}/_work"
    writer = (
        lines.writeStream.foreachBatch(
            lambda df, bid: load_micro_batch(df, bid, kind, allowlist, targets, work, allow_unknown)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
