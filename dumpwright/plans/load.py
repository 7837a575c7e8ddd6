"""Batch loads of raw lines into keyed tables.

The core step, :func:`load_lines`, validates one kind of lines, writes the
rejected ones to the quarantine, keeps the listed communities, projects the
records and appends the first record of every id the target does not hold
yet (insert-ignore).  The outcome of every line is staged once, so the single
JSON parse per line feeds the quarantine, the load and the per-archive counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright import schemas as S
from dumpwright.functions.text import strip_leading_nuls
from dumpwright.operators.audit import drift_rows
from dumpwright.operators.diagnostics import diagnose_rejects, reconcile_counts
from dumpwright.operators.filter import keep_listed
from dumpwright.operators.dedupe import first_per_key, last_per_key
from dumpwright.operators.keyed import insert_ignore, upsert
from dumpwright.operators.keyed import skip_existing as skip_existing_ids
from dumpwright.operators.parse import parse_records
from dumpwright.operators.project import project
from dumpwright.sinks.bucketed import BucketedTable
from dumpwright.sinks.parquet import ParquetTable, write_partitioned_replace

log = logging.getLogger(__name__)

INSERT_IGNORE = "insert_ignore"
UPSERT = "upsert"
FIRST_WINS = "first_wins"  # insert-ignore that keeps (path, line_no) order across runs


@dataclass
class Targets:
    """Where a load writes: keyed tables, the keyless summary and the quarantine."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/{name}", S.TABLE_SPECS[name].schema)

    def for_kind(self, kind: str) -> BucketedTable:
        spec = S.TARGET_FOR_KIND[kind]
        return BucketedTable(self.spark, f"{self.root}/{spec.name}", spec.schema, spec.key)

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def summary_by_archive(self) -> str:
        """Summary rows written by the archive job, one folder per archive (a retry replaces it)."""
        return f"{self.root}/submissions_small_by_archive"

    def read_summary(self) -> DataFrame:
        """The keyless summary: appended rows plus those the archive job wrote per archive."""
        from dumpwright.sinks import fs

        schema = S.SUBMISSIONS_SMALL.schema
        out = self.table("submissions_small").read()
        if fs.exists(self.spark, self.summary_by_archive):
            rows = self.spark.read.schema(schema).parquet(self.summary_by_archive).select(*schema.fieldNames())
            out = out.unionByName(rows.where(F.col("id").isNotNull()))
        return out

    def read_quarantine(self) -> DataFrame:
        from dumpwright.sinks import fs

        if not fs.exists(self.spark, self.quarantine):
            return self.spark.createDataFrame([], S.QUARANTINE_SCHEMA)
        rows = self.spark.read.schema(S.QUARANTINE_SCHEMA).parquet(self.quarantine).select(*S.QUARANTINE_SCHEMA.fieldNames())
        return rows.where(F.col("reason").isNotNull())


def check_strategy(strategy: str, skip_existing: bool) -> None:
    if strategy not in (INSERT_IGNORE, UPSERT, FIRST_WINS):
        raise ValueError(f"unknown load strategy {strategy!r}")
    if strategy == UPSERT and skip_existing:
        raise ValueError("upsert cannot be combined with skipping existing ids")


def line_outcomes(lines: DataFrame, kind: str, allowlist: DataFrame, *, allow_unknown: bool = False) -> DataFrame:
    """Validate, select and project every line in one pass over the lines.

    Columns: ``path, line_no, valid, kept, findings, line`` (the raw line of
    rejected lines only) and the projected columns of the stored layout (NULL
    for rejected lines).
    """
    parsed = parse_records(lines, kind, allow_unknown=allow_unknown)
    layout = "submission" if kind == "submission" else "comment"
    valid = F.col("valid")
    projected = project(parsed, layout, keep=("path", "line_no", "valid", "findings", "line"))
    value_cols = [c for c in projected.columns if c not in ("path", "line_no", "valid", "findings", "line")]
    staged = projected.select(
        "path", "line_no", "valid",
        F.when(~valid, F.col("findings")).alias("findings"),
        F.when(~valid, F.col("line")).alias("line"),
        *[F.when(valid, F.col(c)).alias(c) for c in value_cols],
    )
    marked = keep_listed(staged, allowlist, "subreddit", flag="kept")
    return marked.withColumn("kept", F.col("valid") & F.coalesce(F.col("kept"), F.lit(False)))


def stage_outcomes(
    lines: DataFrame, kind: str, allowlist: DataFrame, location: str, *, allow_unknown: bool = False
) -> DataFrame:
    """Write :func:`line_outcomes` to ``location`` and read it back (cuts the lineage)."""
    line_outcomes(lines, kind, allowlist, allow_unknown=allow_unknown).write.mode("overwrite").parquet(location)
    return lines.sparkSession.read.parquet(location)


def quarantine_rows(staged: DataFrame, kind: str) -> DataFrame:
    return diagnose_rejects(staged, kind)


QUARANTINE = "quarantine"
FAIL = "fail"


NO_BATCH = -1


def write_per_unit(rows: DataFrame, units: DataFrame, location: str, *outer: str) -> None:
    """Write rows of archives so that a retry replaces what the same unit of work wrote, and nothing else.

    ``units`` has ``path, batch`` and the ``outer`` partition columns: the archives
    worked on, and from which saved line or in which micro-batch.  Each unit also gets one row that is empty
    but for its keys: a retry without rows thus clears the earlier ones.
    """
    marks = units.distinct()
    keyed = rows.drop(*outer).join(marks, "path").unionByName(marks, allowMissingColumns=True)
    write_partitioned_replace(keyed.withColumn("archive", F.col("path")), location, [*outer, "archive", "batch"])


def write_quarantine(
    staged: DataFrame, kind: str, targets: Targets, on_error: str = QUARANTINE, batch: int = NO_BATCH,
    units: DataFrame | None = None
) -> None:
    """Write the findings of rejected lines, partitioned by kind, archive and stream batch.

    A retry of the same unit of work replaces its own partitions: an archive
    of a batch job (``batch`` -1), the rest of a part-read archive (``units``
    gives ``path, batch`` with the saved line as batch), or one micro-batch of
    a stream.  With
    ``on_error="fail"`` the first rejected line aborts the load instead,
    before anything is written.
    """
    if on_error not in (QUARANTINE, FAIL):
        raise ValueError(f"unknown on_error mode {on_error!r}")
    rows = quarantine_rows(staged, kind)
    if on_error == FAIL:
        bad = rows.limit(1).collect()
        if bad:
            r = bad[0]
            raise ValueError(f"rejected {kind} line {r['path']}:{r['line_no']}: {r['reason']} ({r['field']})")
    if units is None:
        units = staged.select("path", F.lit(batch).cast("bigint").alias("batch")).distinct()
    write_per_unit(rows, units.withColumn("kind", F.lit(kind)), targets.quarantine, "kind")


def report_drift(target: ParquetTable, spec: S.TableSpec) -> list[tuple]:
    """Log how the target differs from its declared layout before writing to it (advisory)."""
    rows = drift_rows(target.read().schema, spec) if target.exists() else []
    for r in rows:
        log.warning("schema drift in %s: column %s %s (expected %s, actual %s)", *r)
    return rows


ORIGIN_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
])


def origin_table(targets: Targets, kind: str) -> BucketedTable:
    return BucketedTable(targets.spark, f"{targets.for_kind(kind).location}_origin", ORIGIN_SCHEMA)


def current_origins(origins: BucketedTable) -> DataFrame:
    """Earliest recorded (path, line_no) per stored id."""
    first = origins.read().groupBy("id").agg(F.min(F.struct("path", "line_no")).alias("o"))
    return first.select("id", F.col("o.path").alias("o_path"), F.col("o.line_no").alias("o_line_no"))


def merge_first_wins(staged: DataFrame, kind: str, targets: Targets, work: str) -> DataFrame:
    """Load kept records so the table holds the first record per id in (path, line_no) order, across runs.

    Next to the keyed table an origin table records the (path, line_no) of
    every row stored this way.  A later run holding an earlier record of a
    stored id replaces that row (only the buckets with such rows are written
    again); rows without an origin (stored by other means) are never replaced.  A new
    row's origin is written before the row, a replaced row's after it: a run
    that stopped in between and is replayed finds the row still to write.
    Returns the rows written,
    with ``path`` and ``line_no``.
    """
    spark = staged.sparkSession
    spec = S.TARGET_FOR_KIND[kind]
    columns = spec.schema.fieldNames()
    target, origins = targets.for_kind(kind), origin_table(targets, kind)
    candidates = first_per_key(staged.where("kept").select("path", "line_no", *columns))
    candidates.write.mode("overwrite").parquet(f"{work}/first_wins_{kind}/candidates")
    cand = spark.read.parquet(f"{work}/first_wins_{kind}/candidates")
    new = skip_existing_ids(cand.repartition(target.buckets(), "id"), target.read())
    before = (F.col("path") < F.col("o_path")) | (
        (F.col("path") == F.col("o_path")) & (F.col("line_no") < F.col("o_line_no"))
    )
    earlier = cand.join(current_origins(origins), "id").where(before).select(*cand.columns)
    earlier.write.mode("overwrite").parquet(f"{work}/first_wins_{kind}/earlier")
    earlier = spark.read.parquet(f"{work}/first_wins_{kind}/earlier")
    new.write.mode("overwrite").parquet(f"{work}/first_wins_{kind}/new")
    new = spark.read.parquet(f"{work}/first_wins_{kind}/new")
    if not new.isEmpty():
        origins.append(new.select("id", "path", "line_no"))
        target.append(new.select(*columns))
    if not earlier.isEmpty():
        changed = target.read(target.changed_parts(earlier.select("id")))
        kept = changed.join(earlier.select("id"), "id", "left_anti")
        target.replace_parts(kept.unionByName(earlier.select(*columns)))
        origins.append(earlier.select("id", "path", "line_no"))
    return new.unionByName(earlier)


@dataclass
class LoadResult:
    counts: DataFrame  # per path: lines, rejected, filtered, duplicates, inserted
    inserted: DataFrame  # the lines whose records were written: at least path, line_no, id and subreddit


def load_staged(
    staged: DataFrame,
    kind: str,
    targets: Targets,
    work: str,
    *,
    strategy: str = INSERT_IGNORE,
    skip_existing: bool | None = None,
) -> LoadResult:
    """Load staged outcomes into the kind's keyed table and return per-archive counts.

    insert-ignore: the first kept record per id in (path, line_no) order is
    appended unless the table holds the id.  upsert: the last kept record per
    id replaces the stored values; buckets without such an id stay as they are.
    """
    check_strategy(strategy, strategy != UPSERT if skip_existing is None else skip_existing)
    spec = S.TARGET_FOR_KIND[kind]
    target = targets.for_kind(kind)
    report_drift(target, spec)
    columns = spec.schema.fieldNames()
    kept = staged.where("kept").select("path", "line_no", *columns)
    if strategy == FIRST_WINS:
        inserted = merge_first_wins(staged, kind, targets, work)
    elif strategy == INSERT_IGNORE:
        # The new ids are found from narrow rows first, so that texts are shuffled and written once.
        found = insert_ignore(kept.select("path", "line_no", "id", "subreddit"), target.read(), keep_order=True,
                              buckets=target.buckets())
        found.write.mode("overwrite").parquet(f"{work}/inserted_{kind}")
        inserted = staged.sparkSession.read.schema(found.schema).parquet(f"{work}/inserted_{kind}")
        if not inserted.isEmpty():
            target.append(first_per_key(kept, keep_order=False).join(inserted.select("id"), "id", "left_semi"))
    else:
        changed = target.read(target.changed_parts(kept.select("id")))
        merged = upsert(kept, changed, columns, preserve=("subreddit_id",) if kind == "submission" else ())
        target.replace_parts(merged)
        # Rows written by the merge: the last kept record of every id.
        inserted = last_per_key(kept, keep_order=True)
    counts = reconcile_counts(staged.select("path", "valid", "kept"), inserted)
    return LoadResult(counts, inserted)


def load_lines(
    lines: DataFrame,
    kind: str,
    allowlist: DataFrame,
    targets: Targets,
    work: str,
    *,
    strategy: str = INSERT_IGNORE,
    allow_unknown: bool = False,
    summary: bool = False,
    on_error: str = QUARANTINE,
) -> LoadResult:
    """Validate, quarantine, select, project and load one kind of lines.

    With ``summary`` (submissions only) every valid record, listed or not, is
    also appended to the keyless four-column summary table.
    """
    staged = stage_outcomes(lines, kind, allowlist, f"{work}/outcomes_{kind}", allow_unknown=allow_unknown)
    write_quarantine(staged, kind, targets, on_error)
    if summary and kind == "submission":
        small = targets.table("submissions_small")
        small.append(staged.where("valid").select(*S.SUBMISSIONS_SMALL.schema.fieldNames()))
    return load_staged(staged, kind, targets, work, strategy=strategy)


ALLOWLIST_SCHEMA = T.StructType([T.StructField("name_lc", T.StringType())])


def load_added_names(lines: dict[str, DataFrame], added: DataFrame, targets: Targets, work: str) -> DataFrame:
    """Load what names added to the allow-list select from archives that were loaded before.

    ``lines`` holds the lines of each record kind, ``added`` the new names
    (``name_lc``).  The allow-list is the table ``allowlist`` of ``targets``.
    It gets the names last, so that a run that stopped can be repeated; ids
    already stored stay as they are, and the ledger is not touched.  Only lines
    that name an added community are validated.  Returns the rows inserted:
    ``kind, id, path, line_no, subreddit``.
    """
    listed = ParquetTable(targets.spark, f"{targets.root}/allowlist", ALLOWLIST_SCHEMA)
    added.join(listed.read(), "name_lc", "left_anti").write.mode("overwrite").parquet(f"{work}/added")
    names = targets.spark.read.parquet(f"{work}/added")
    parts = []
    for kind, rows in lines.items():
        named = rows.withColumn("_named", F.get_json_object(strip_leading_nuls("line"), "$.subreddit"))
        staged = stage_outcomes(keep_listed(named, names, "_named").drop("_named"), kind, names, f"{work}/outcomes_{kind}")
        inserted = load_staged(staged, kind, targets, work).inserted
        parts.append(inserted.select(F.lit(kind).alias("kind"), "id", "path", "line_no", "subreddit"))
    listed.append(names)
    return reduce(DataFrame.unionByName, parts)


def load_lines_jdbc(
    lines: DataFrame,
    kind: str,
    allowlist: DataFrame,
    url: str,
    table: str,
    work: str,
    properties: dict[str, str] | None = None,
):
    """Load one kind of lines into a relational table over JDBC, first kept record per id.

    The rows are validated, selected and projected as for Parquet targets;
    the first kept record of every id is staged and merged set-wise, ids the
    table holds are skipped, and records whose text holds U+0000 are
    returned for the quarantine (see :mod:`dumpwright.sinks.jdbc`).
    """
    from dumpwright.sinks.jdbc import load_jdbc

    spec = S.TARGET_FOR_KIND[kind]
    staged = stage_outcomes(lines, kind, allowlist, f"{work}/outcomes_{kind}")
    first = first_per_key(staged.where("kept").select("path", "line_no", *spec.schema.fieldNames()), keep_order=False)
    return load_jdbc(lines.sparkSession, first, url, table, spec, properties)
