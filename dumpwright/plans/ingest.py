"""The restartable archive load: list, route, scan, validate, filter, project, load, record progress.

Order of writes, so that a crash at any point and a restart give the same
tables as a clean run:

1. scanned lines and per-line outcomes are staged in the run folder;
2. the quarantine is written per archive (a retry replaces it);
3. keyed tables get the first record of every new id (an id already stored
   is skipped, so replaying an archive inserts nothing twice);
4. the ledger is written last: done archives with their line and byte totals,
   damaged archives as not done, so they stay pending and are tried again.

Archives the ledger marks done are not read again; a part-read archive is
read after its saved line.  Staged lines and outcomes are deleted once all this
is written; the work folder keeps the report and the archives' status.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpwright import schemas as S
from dumpwright.operators import progress
from dumpwright.plans.ledger import Ledger
from dumpwright.plans.load import (
    INSERT_IGNORE, QUARANTINE, Targets, load_staged, stage_outcomes, write_per_unit, write_quarantine,
)
from dumpwright.sinks import fs
from dumpwright.sources.tables import spread
from dumpwright.sources.archives import (
    COMPLETE,
    DAMAGED,
    list_archive_tree,
    route_archives,
    scan_archives,
    scan_pieces,
    scan_status,
    scanned_lines,
)

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["path", "kind", "status", "lines", "rejected", "filtered", "duplicates", "inserted"]
COUNT_COLUMNS = ["lines", "rejected", "filtered", "duplicates", "inserted"]
LOADED = "loaded"
SKIPPED = "skipped"
RECOVERED = "recovered"


def ingest_manifest(
    spark: SparkSession,
    manifest: DataFrame,
    allowlist: DataFrame,
    targets: Targets,
    work: str,
    *,
    summary: bool = False,
    strategy: str = INSERT_IGNORE,
    allow_unknown: bool = False,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """Load the archives of ``manifest`` (``path, size_bytes``) and return the run report.

    Report: one row per archive with ``kind``, ``status`` ('loaded', 'skipped'
    or 'damaged') and the counts ``lines = rejected + filtered + duplicates +
    inserted`` of this run.
    """
    ledger = Ledger(spark, f"{targets.root}/ledger")
    stage = f"{work}/stage-{uuid.uuid4().hex}"  # lines and records on their way; removed at the end
    route_archives(manifest.select("path")).write.mode("overwrite").parquet(f"{work}/listed")
    routed = spark.read.parquet(f"{work}/listed")
    pending = progress.pending_archives(routed, ledger.current())
    pending = pending.join(manifest.select("path", "size_bytes"), "path")
    pending.write.mode("overwrite").parquet(f"{work}/pending")
    pending = spark.read.parquet(f"{work}/pending")

    # Decode each pending archive once; stage lines and status rows by record kind.
    kinds = pending.select("path", "kind", "resume_after")
    decoded = scan_archives(pending).join(kinds, "path")
    decoded.write.mode("overwrite").partitionBy("kind").parquet(f"{stage}/scan")
    # With nothing pending the folder holds no file to take the columns from.
    scanned = spark.read.schema(decoded.schema).parquet(f"{stage}/scan")
    # One row per decoded piece and per archive, kept as small tables: their
    # sizes are known to the planner, so joining lines with them broadcasts them
    # instead of shuffling every line by archive (a hot archive would be one skewed task).
    scan_pieces(scanned).write.mode("overwrite").parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")
    scan_status(pieces).write.mode("overwrite").parquet(f"{work}/status")
    status = spark.read.parquet(f"{work}/status")
    complete = status.where(F.col("status") == COMPLETE).select("path")

    counts = []
    for kind in ("submission", "comment"):
        # Partition pruning reads only this kind's lines; resume strictly after the saved line.
        lines = spread(scanned_lines(scanned.where(F.col("kind") == kind), pieces))
        todo = lines.join(complete, "path", "left_semi").where(F.col("line_no") > F.col("resume_after"))
        part = todo.select("path", "line_no", "line", "utf8_valid")
        staged = stage_outcomes(part, kind, allowlist, f"{stage}/outcomes_{kind}", allow_unknown=allow_unknown)
        # The rest of a part-read archive is a unit of its own, beside the part read before.
        units = (pending.where(F.col("kind") == kind).join(complete, "path")
                 .select("path", F.col("resume_after").alias("batch")))
        write_quarantine(staged, kind, targets, on_error, units=units)
        if summary and kind == "submission":
            rows = staged.where("valid").select("path", *S.SUBMISSIONS_SMALL.schema.fieldNames())
            write_per_unit(rows, units, targets.summary_by_archive)
        counts.append(load_staged(staged, kind, targets, stage, strategy=strategy).counts)
    loaded = counts[0].unionByName(counts[1])

    # Progress is recorded only after the data of the archive is committed.
    full = scanned_lines(scanned, pieces).join(complete, "path", "left_semi")
    done = progress.file_progress(full).select(F.col("path").alias("fname"), "total_lines", "total_read", "is_done")
    empty_done = status.where((F.col("status") == COMPLETE) & (F.col("lines") == 0)).select(
        F.col("path").alias("fname"), F.lit(0).cast("bigint").alias("total_lines"),
        F.lit(0).cast("bigint").alias("total_read"), F.lit(True).alias("is_done"))
    # A damaged archive keeps the line saved when it was read in part.
    saved = ledger.current().select("fname", "total_lines", "total_read")
    damaged = (status.where(F.col("status") == DAMAGED).select(F.col("path").alias("fname")).join(saved, "fname", "left")
               .na.fill(0, ["total_lines", "total_read"])
               .select("*", F.lit(False).alias("is_done"), F.lit(True).alias("damaged")))
    damaged_rows = status.where(F.col("status") == DAMAGED).select("path", "error")
    if n := damaged_rows.count():
        log.warning("%d damaged archives left pending; %s/status lists them with their errors", n, work)
    entries = done.unionByName(empty_done).withColumn("damaged", F.lit(False)).unionByName(damaged)
    entries.write.mode("overwrite").parquet(f"{work}/progress")
    ledger.record(spark.read.schema(entries.schema).parquet(f"{work}/progress"))

    report = (
        routed.join(status.select("path", "status"), "path", "left")
        .join(loaded, "path", "left")
        .select(
            "path", "kind",
            F.when(F.col("status") == DAMAGED, F.lit(DAMAGED))
            .when(F.col("status") == COMPLETE, F.lit(LOADED))
            .otherwise(F.lit(SKIPPED)).alias("status"),
            *[F.when(F.col("status") == COMPLETE, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0))
              .cast("bigint").alias(c) for c in COUNT_COLUMNS],
        )
    )
    report.write.mode("overwrite").parquet(f"{work}/report")
    fs.remove(spark, stage)
    return spark.read.parquet(f"{work}/report")


def ingest_archives(
    spark: SparkSession,
    root: str,
    allowlist: DataFrame,
    targets: Targets,
    work: str,
    **options,
) -> DataFrame:
    """Run the whole load over the archive tree at ``root``; see :func:`ingest_manifest`."""
    return ingest_manifest(spark, list_archive_tree(spark, root), allowlist, targets, work, **options)


def retry_damaged(
    spark: SparkSession,
    root: str,
    allowlist: DataFrame,
    targets: Targets,
    work: str,
    **options,
) -> DataFrame:
    """Read again the listed archives that the ledger holds as damaged, and no others.

    Returns their run report, with status 'recovered' for an archive that now
    decodes to its end; it is loaded and marked done.  The others stay as they
    are.  Repeating the retry changes nothing.  See :func:`ingest_manifest`.
    """
    damaged = Ledger(spark, f"{targets.root}/ledger").damaged()
    manifest = list_archive_tree(spark, root).join(damaged, "path", "left_semi")
    report = ingest_manifest(spark, manifest, allowlist, targets, work, **options)
    return report.replace({LOADED: RECOVERED}, subset=["status"])
