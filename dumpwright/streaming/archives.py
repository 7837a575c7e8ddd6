"""The archive tree as a file stream: each new archive is loaded once.

The stream lists file metadata only (the ``content`` column of the binary
file source is never selected, so no archive is read into memory by the
source).  Each micro-batch of new files runs the batch archive job on them;
the stream's checkpoint records the files taken, so a restart takes only
archives not seen before.  Damaged archives are left pending in the ledger
for the batch job to retry, since a file stream never offers a path twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright.plans.ingest import ingest_manifest
from dumpwright.plans.ledger import Ledger
from dumpwright.plans.load import FIRST_WINS, Targets
from dumpwright.sinks import fs
from dumpwright.sources.archives import list_archive_tree

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def archive_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files exactly two levels below ``root`` as a stream of ``path, size_bytes, modified_at``."""
    root = fs.qualified(spark, root).rstrip("/")
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(f"{root}/*/*")
    rel = F.substring(F.col("path"), len(root) + 2, 1 << 30)
    return files.where(F.col("path").startswith(root + "/") & (F.size(F.split(rel, "/")) == 2)).select(
        "path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


def stream_ingest(
    spark: SparkSession,
    root: str,
    allowlist: DataFrame,
    targets: Targets,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
):
    """Load every archive of the tree once, as a stream; with ``available_now`` it stops when caught up.

    A file stream passes over hidden and empty files. Once a stream waited for
    has caught up, the batch job takes the listed archives the ledger does not know.
    """

    def batch(manifest: DataFrame, batch_id: int) -> None:
        ingest_manifest(spark, manifest, allowlist, targets, f"{checkpoint}/_work/batch={batch_id}",
                        strategy=FIRST_WINS)

    writer = archive_stream(spark, root, max_files_per_trigger).writeStream.foreachBatch(batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if wait:
        q.awaitTermination()
        known = Ledger(spark, f"{targets.root}/ledger").current().select(F.col("fname").alias("path"))
        unseen = list_archive_tree(spark, root).join(known, "path", "left_anti")
        if unseen.limit(1).count():
            ingest_manifest(spark, unseen, allowlist, targets, f"{checkpoint}/_work/unseen", strategy=FIRST_WINS)
    return q
