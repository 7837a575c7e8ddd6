"""Jobs over a folder of loader tables.

Every function here takes ``(spark, tables_dir)``: ``tables_dir`` holds the
loader's Parquet tables (``comment_lines``, ``submission_lines``,
``dump_files``, ``load_ledger``, ``stored_submissions``, ``stored_comments``,
``subreddit_allowlist``).  Jobs that write (loads, merges, quarantine,
ledger) write into a fresh run folder under the session's checkpoint folder
and return the written table read back.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dumpwright import schemas as S
from dumpwright.functions.epoch import epoch_seconds_unsigned, epoch_timestamp
from dumpwright.functions.records import field_sql, string_field
from dumpwright.functions.text import strip_leading_nuls as _strip
from dumpwright.operators import audit, diagnostics, progress
from dumpwright.operators.communities import monthly_activity, shared_authors
from dumpwright.operators.dedupe import first_per_key
from dumpwright.operators.filter import build_allowlist as _build_allowlist
from dumpwright.operators.filter import filter_subreddits as _filter_subreddits
from dumpwright.operators.keyed import insert_ignore, skip_existing
from dumpwright.operators.parse import parse_objects, parse_records, valid_records, validation_report
from dumpwright.operators.project import fill_defaults as _fill_defaults
from dumpwright.operators.project import project
from dumpwright.operators.threads import reply_threads
from dumpwright.plans.load import (
    ALLOWLIST_SCHEMA, FIRST_WINS, INSERT_IGNORE, UPSERT, Targets, check_strategy, current_origins, load_added_names,
    load_lines, origin_table, report_drift, stage_outcomes,
)
from dumpwright.session import run_folder
from dumpwright.sinks.parquet import ParquetTable, write_partitioned_replace
from dumpwright.sources.archives import misrouted_archives as _misrouted
from dumpwright.sources.archives import route_archives as _route
from dumpwright.sources.archives import two_level_entries
from dumpwright.sources.tables import conform, read_lines, read_table

log = logging.getLogger(__name__)

DUMP_ROOT = "dumps"
KINDS = ("comment", "submission")


# ---------------------------------------------------------------- helpers

def _allowlist(spark: SparkSession, d: str) -> DataFrame:
    return _build_allowlist(read_table(spark, d, "subreddit_allowlist"))


def _parsed(spark: SparkSession, d: str, kind: str, allow_unknown: bool = False) -> DataFrame:
    return parse_records(read_lines(spark, d, kind), kind, allow_unknown=allow_unknown)


def _valid(spark: SparkSession, d: str, kind: str) -> DataFrame:
    return valid_records(_parsed(spark, d, kind))


def _kept(spark: SparkSession, d: str, kind: str) -> DataFrame:
    return _filter_subreddits(_valid(spark, d, kind), _allowlist(spark, d))


def _projected(spark: SparkSession, d: str, kind: str) -> DataFrame:
    return project(_kept(spark, d, kind), kind)


def _stored(spark: SparkSession, d: str, kind: str) -> DataFrame:
    return read_table(spark, d, "stored_submissions" if kind == "submission" else "stored_comments")


def _seeded_targets(spark: SparkSession, d: str, name: str, kinds: tuple[str, ...]) -> Targets:
    """A run folder whose keyed tables start as the stored tables, in the declared layout.

    Drift of each stored table is reported before anything is written.
    """
    targets = Targets(spark, run_folder(spark, name))
    for kind in kinds:
        spec = S.TARGET_FOR_KIND[kind]
        stored = _stored(spark, d, kind)
        for r in audit.drift_rows(stored.schema, spec):
            log.warning("schema drift in %s: column %s %s (expected %s, actual %s)", *r)
        targets.for_kind(kind).replace(conform(stored, spec))
    return targets


# ---------------------------------------------------------------- archive listings

def discover_archives(spark: SparkSession, d: str) -> DataFrame:
    """Entries of the dump listing exactly two levels below the root, any extension."""
    return two_level_entries(read_table(spark, d, "dump_files"), DUMP_ROOT).select("path", "size_bytes")


def route_archives(spark: SparkSession, d: str) -> DataFrame:
    """Each discovered archive tagged 'submission' or 'comment' by its file name."""
    return _route(discover_archives(spark, d)).select("path", "kind")


def misrouted_archives(spark: SparkSession, d: str) -> DataFrame:
    """Archives that routing by the whole path would send to the wrong record kind."""
    return _misrouted(discover_archives(spark, d))


def pending_archives(spark: SparkSession, d: str) -> DataFrame:
    """Routed archives not marked done by the ledger, with the saved line count to resume after."""
    return progress.pending_archives(_route(discover_archives(spark, d)), read_table(spark, d, "load_ledger"))


def stale_ledger_entries(spark: SparkSession, d: str) -> DataFrame:
    """Ledger rows for unlisted archives, or done archives with no or other line counts."""
    lines = read_lines(spark, d, "comment").select("path").unionByName(read_lines(spark, d, "submission").select("path"))
    return progress.stale_ledger_entries(read_table(spark, d, "load_ledger"), discover_archives(spark, d), lines)


# ---------------------------------------------------------------- lines and progress

def strip_leading_nuls(spark: SparkSession, d: str) -> DataFrame:
    """Comment lines without the NUL characters at their start."""
    return read_lines(spark, d, "comment").select("path", "line_no", _strip(F.col("line")).alias("line"))


def resume_lines(spark: SparkSession, d: str) -> DataFrame:
    """Comment lines still to read after the ledger: done archives skipped, part-read ones after the saved line."""
    return progress.resume_lines(read_lines(spark, d, "comment"), read_table(spark, d, "load_ledger"))


def _all_lines(spark: SparkSession, d: str) -> DataFrame:
    return read_lines(spark, d, "comment").unionByName(read_lines(spark, d, "submission"))


def file_progress(spark: SparkSession, d: str) -> DataFrame:
    """Progress ledger of both line tables as fully read archives, written and read back."""
    folder = run_folder(spark, "file_progress")
    progress.file_progress(_all_lines(spark, d)).write.parquet(f"{folder}/ledger")
    return spark.read.parquet(f"{folder}/ledger")


def ingest_metrics(spark: SparkSession, d: str, every: int = progress.DEFAULT_EVERY) -> DataFrame:
    """Cumulative line and byte totals of each comment archive at every ``every`` lines.

    The run-wide count of processed lines and the elapsed time are logged.
    """
    obs = Observation("ingest_metrics")
    lines = read_lines(spark, d, "comment").observe(obs, F.count(F.lit(1)).alias("lines"))
    start = time.monotonic()
    folder = run_folder(spark, "ingest_metrics")
    progress.ingest_metrics(lines, every).write.parquet(folder)
    log.info("processed %s lines in %.1f s", obs.get.get("lines"), time.monotonic() - start)
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- validation

def parse_comments(spark: SparkSession, d: str) -> DataFrame:
    """Validation result of every comment line against the closed comment schema."""
    return validation_report(_parsed(spark, d, "comment"))


def parse_submissions(spark: SparkSession, d: str) -> DataFrame:
    """Validation result of every submission line against the closed submission schema."""
    return validation_report(_parsed(spark, d, "submission"))


def parse_comments_lenient(spark: SparkSession, d: str) -> DataFrame:
    """Comment validation that ignores unknown keys, so dumps with new fields can load."""
    return validation_report(_parsed(spark, d, "comment", allow_unknown=True))


def diagnose_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Quarantine of both line tables, written per archive (a retry replaces it) and read back."""
    folder = run_folder(spark, "quarantine")
    for kind in KINDS:
        rows = diagnostics.diagnose_rejects(_parsed(spark, d, kind), kind)
        write_partitioned_replace(rows.withColumn("archive", F.col("path")), folder, ["kind", "archive"])
    return spark.read.parquet(folder).select(*S.QUARANTINE_SCHEMA.fieldNames())


def reject_summary(spark: SparkSession, d: str) -> DataFrame:
    """Findings and lines per record kind, field and reason."""
    rejects = [diagnostics.diagnose_rejects(_parsed(spark, d, k), k) for k in KINDS]
    return diagnostics.reject_summary(rejects[0].unionByName(rejects[1]))


def unknown_field_census(spark: SparkSession, d: str) -> DataFrame:
    """Keys outside the closed schemas, per record kind."""
    parts = [diagnostics.unknown_field_census(_parsed(spark, d, k), k) for k in KINDS]
    return parts[0].unionByName(parts[1])


def field_type_census(spark: SparkSession, d: str) -> DataFrame:
    """JSON value types per top-level field and record kind."""
    parts = [diagnostics.field_type_census(parse_objects(read_lines(spark, d, k)), k) for k in KINDS]
    return parts[0].unionByName(parts[1])


def timestamp_fallback_audit(spark: SparkSession, d: str) -> DataFrame:
    """Valid records whose timestamps fell back to the epoch, by kind, field and source form."""
    parts = [diagnostics.timestamp_fallback_audit(_valid(spark, d, k), k) for k in KINDS]
    return parts[0].unionByName(parts[1])


def late_records(spark: SparkSession, d: str) -> DataFrame:
    """Valid records created before the month their archive is named for, per archive."""
    parts = [diagnostics.late_records(_valid(spark, d, k), k) for k in KINDS]
    return parts[0].unionByName(parts[1])


def duplicate_ids(spark: SparkSession, d: str) -> DataFrame:
    """Ids on more than one valid line, per record kind."""
    parts = [diagnostics.duplicate_ids(_valid(spark, d, k), k) for k in KINDS]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- normalisation and projection

def normalize_timestamps(spark: SparkSession, d: str) -> DataFrame:
    """Valid comment lines with their three epoch fields as UTC timestamps of whole seconds."""
    return _valid(spark, d, "comment").select(
        "path", "line_no", *[epoch_timestamp(field_sql("rec", c)).alias(c) for c in ("created_utc", "edited", "retrieved_on")]
    )


def to_epoch_seconds(spark: SparkSession, d: str) -> DataFrame:
    """Valid submission lines with their three epoch fields as unsigned seconds."""
    return _valid(spark, d, "submission").select(
        "path", "line_no",
        *[epoch_seconds_unsigned(field_sql("rec", c)).alias(c) for c in ("created_utc", "edited", "retrieved_on")],
    )


def normalize_parent_ids(spark: SparkSession, d: str) -> DataFrame:
    """Valid comment lines with the parent reference as text."""
    return project(_valid(spark, d, "comment"), "comment").select("path", "line_no", "parent_id")


def fill_defaults(spark: SparkSession, d: str) -> DataFrame:
    """Valid submission lines with ``domain`` and ``stickied`` defaulted."""
    return _fill_defaults(_valid(spark, d, "submission"))


def build_allowlist(spark: SparkSession, d: str) -> DataFrame:
    """Distinct lower-cased names of the configured allow-list."""
    return _allowlist(spark, d)


def filter_subreddits(spark: SparkSession, d: str) -> DataFrame:
    """Valid comment lines of listed communities."""
    return _kept(spark, d, "comment").select("path", "line_no", string_field("rec", "id").alias("id"), "subreddit")


def project_submissions(spark: SparkSession, d: str) -> DataFrame:
    """Kept submission lines in the 16 stored columns."""
    return _projected(spark, d, "submission")


def project_comments(spark: SparkSession, d: str) -> DataFrame:
    """Kept comment lines in the 11 stored columns."""
    return _projected(spark, d, "comment")


def project_submissions_small(spark: SparkSession, d: str) -> DataFrame:
    """Every valid submission line, listed or not, in the four summary columns."""
    return project(_valid(spark, d, "submission"), "submission_small")


def allowlist_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Valid comment and submission lines selected by each configured name."""
    return diagnostics.allowlist_coverage(
        read_table(spark, d, "subreddit_allowlist"), {k: _valid(spark, d, k) for k in KINDS}
    )


def nul_text_records(spark: SparkSession, d: str) -> DataFrame:
    """Kept comment lines whose text columns hold a NUL character."""
    text = ["author", "body", "id", "link_id", "parent_id", "permalink", "subreddit"]
    return diagnostics.nul_text_records(_projected(spark, d, "comment"), text)


def conflicting_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """Repeated kept comment ids whose projected rows differ."""
    return diagnostics.conflicting_duplicates(_projected(spark, d, "comment"), S.COMMENTS.schema.fieldNames())


# ---------------------------------------------------------------- stored tables

def find_broken_dates(spark: SparkSession, d: str) -> DataFrame:
    """Stored submissions created before 1990 (epoch-0 fallbacks included)."""
    return audit.find_broken_dates(_stored(spark, d, "submission"))


def export_epoch_submissions(spark: SparkSession, d: str) -> DataFrame:
    """Stored submissions with epoch-second timestamps; a missing edit time is 0."""
    return audit.export_epoch(_stored(spark, d, "submission"))


def export_epoch_comments(spark: SparkSession, d: str) -> DataFrame:
    """Stored comments with epoch-second timestamps, in their own layout without the load time."""
    return audit.export_epoch(_stored(spark, d, "comment"), drop=("loaded_at",))


def schema_drift(spark: SparkSession, d: str) -> DataFrame:
    """How the stored tables differ from the declared layouts."""
    return audit.schema_drift(
        spark, [(_stored(spark, d, "submission"), S.SUBMISSIONS), (_stored(spark, d, "comment"), S.COMMENTS)]
    )


def table_stats(spark: SparkSession, d: str) -> DataFrame:
    """Exact rows and storage size of the stored tables."""
    return audit.table_stats(
        spark, [("submissions", _stored(spark, d, "submission")), ("comments", _stored(spark, d, "comment"))]
    )


def table_stats_estimate(spark: SparkSession, d: str) -> DataFrame:
    """Row counts of the stored tables from Parquet file metadata."""
    return audit.table_stats_estimate(
        spark, [("submissions", _stored(spark, d, "submission")), ("comments", _stored(spark, d, "comment"))]
    )


# ---------------------------------------------------------------- keyed loads against stored tables

def skip_existing_submissions(spark: SparkSession, d: str) -> DataFrame:
    """Kept submission lines whose id is not stored (repeats of a new id all remain)."""
    return skip_existing(_projected(spark, d, "submission").select("path", "line_no", "id"), _stored(spark, d, "submission"))


def skip_existing_comments(spark: SparkSession, d: str) -> DataFrame:
    """Kept comment lines whose id is not stored."""
    return skip_existing(_projected(spark, d, "comment").select("path", "line_no", "id"), _stored(spark, d, "comment"))


def _insert_ignore_job(spark: SparkSession, d: str, kind: str) -> DataFrame:
    targets = _seeded_targets(spark, d, f"insert_ignore_{kind}", (kind,))
    target = targets.for_kind(kind)
    columns = S.TARGET_FOR_KIND[kind].schema.fieldNames()
    folder = f"{targets.root}/appended_{kind}"
    insert_ignore(_projected(spark, d, kind), target.read()).select(*columns).write.parquet(folder)
    appended = spark.read.parquet(folder)
    target.append(appended)
    return appended


def insert_ignore_submissions(spark: SparkSession, d: str) -> DataFrame:
    """Rows an insert-ignore load appends to the stored submissions (appended to a copy of it)."""
    return _insert_ignore_job(spark, d, "submission")


def insert_ignore_comments(spark: SparkSession, d: str) -> DataFrame:
    """Rows an insert-ignore load appends to the stored comments (appended to a copy of it)."""
    return _insert_ignore_job(spark, d, "comment")


def _load_job(spark: SparkSession, d: str, kind: str, name: str, *, summary: bool = False) -> Targets:
    targets = Targets(spark, run_folder(spark, name))
    load_lines(read_lines(spark, d, kind), kind, _allowlist(spark, d), targets, targets.root + "/_work",
               summary=summary)
    return targets


def load_comment_lines(spark: SparkSession, d: str) -> DataFrame:
    """Comment lines loaded into an empty comments table, first kept record per id."""
    return _load_job(spark, d, "comment", "load_comment_lines").for_kind("comment").read()


def load_submission_lines(spark: SparkSession, d: str) -> DataFrame:
    """Submission lines loaded into an empty submissions table, first kept record per id."""
    return _load_job(spark, d, "submission", "load_submission_lines").for_kind("submission").read()


def load_submissions_with_summary(spark: SparkSession, d: str) -> DataFrame:
    """Submission load that also appends every valid record to the keyless summary; returns the summary."""
    targets = _load_job(spark, d, "submission", "load_submissions_with_summary", summary=True)
    return targets.table("submissions_small").read()


def append_summary(spark: SparkSession, d: str) -> DataFrame:
    """The summary table after appending the summary rows of the submission lines twice."""
    targets = Targets(spark, run_folder(spark, "append_summary"))
    small = targets.table("submissions_small")
    rows = project(_valid(spark, d, "submission"), "submission_small", keep=())
    folder = f"{targets.root}/_work/summary"
    rows.write.parquet(folder)
    for _ in range(2):
        small.append(spark.read.parquet(folder))
    return small.read()


def subreddit_comment_counts(spark: SparkSession, d: str) -> DataFrame:
    """Loaded comments (first kept record per id) per lower-cased community."""
    loaded = first_per_key(_projected(spark, d, "comment").select("path", "line_no", "id", "subreddit"), keep_order=False)
    return loaded.groupBy(F.lower("subreddit").alias("subreddit_lc")).agg(F.count(F.lit(1)).alias("comments"))


def load_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Every line of every archive counted as rejected, filtered out, duplicate or inserted (empty targets)."""
    work = run_folder(spark, "load_reconciliation")
    parts = []
    for kind in KINDS:
        out = stage_outcomes(read_lines(spark, d, kind), kind, _allowlist(spark, d), f"{work}/{kind}")
        first = first_per_key(out.where("kept").select("path", "line_no", "id"))
        parts.append(diagnostics.reconcile_counts(out.select("path", "valid", "kept"), first))
    return parts[0].unionByName(parts[1])


def resume_interrupted_load(spark: SparkSession, d: str) -> DataFrame:
    """A stopped comment load restarted from its ledger into an empty table; the ledger is rewritten after."""
    from dumpwright.plans.ledger import Ledger

    targets = Targets(spark, run_folder(spark, "resume_interrupted_load"))
    ledger = Ledger(spark, targets.root + "/ledger")
    ledger.record(read_table(spark, d, "load_ledger"))
    lines = read_lines(spark, d, "comment")
    todo = progress.resume_lines(lines, ledger.current())
    load_lines(todo, "comment", _allowlist(spark, d), targets, targets.root + "/_work")
    # An archive whose saved line was its last one has nothing left to read, and is done as well.
    done = ledger.current().where("is_done").select(F.col("fname").alias("path"))
    read_paths = lines.select("path").distinct().join(done, "path", "left_anti")
    ledger.record(progress.file_progress(lines.join(read_paths, "path", "left_semi"))
                  .select(F.col("path").alias("fname"), "total_lines", "total_read", "is_done"))
    return targets.for_kind("comment").read()


def extend_allowlist(
    spark: SparkSession, d: str, added: tuple[str, ...] = ("FjordFishing", "slowtravel", "TIDETABLES")
) -> DataFrame:
    """Records inserted when names join the allow-list after every archive was loaded and marked done."""
    from dumpwright.plans.ledger import Ledger

    targets = Targets(spark, run_folder(spark, "extend_allowlist"))
    allowlist, lines = _allowlist(spark, d), {kind: read_lines(spark, d, kind) for kind in KINDS}
    for kind in KINDS:
        load_lines(lines[kind], kind, allowlist, targets, f"{targets.root}/_work/first")
    ParquetTable(spark, f"{targets.root}/allowlist", ALLOWLIST_SCHEMA).append(allowlist)
    Ledger(spark, f"{targets.root}/ledger").record(
        progress.file_progress(_all_lines(spark, d)).withColumnRenamed("path", "fname"))
    names = _build_allowlist(spark.createDataFrame([(name,) for name in added], "name string"))
    return load_added_names(lines, names, targets, f"{targets.root}/_work/added")


def thread_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per submission the comments it states and the comments loaded for it, to find gaps in the archives.

    Loaded comments without a loaded submission are counted under its id too.
    """
    submissions = load_submission_lines(spark, d).select(
        F.col("id").alias("submission_id"), "num_comments", F.lit(True).alias("loaded"))
    counts = (load_comment_lines(spark, d).where(F.col("link_id").startswith("t3_"))
              .groupBy(F.expr("substring(link_id, 4)").alias("submission_id")).agg(F.count("*").alias("comments")))
    joined = submissions.join(counts, "submission_id", "full")
    comments = F.coalesce("comments", F.lit(0).cast("bigint"))
    return joined.select("submission_id", F.coalesce("loaded", F.lit(False)).alias("loaded"), "num_comments",
                         comments.alias("comments"), (F.col("num_comments") - comments).alias("gap"))


def subreddit_activity(spark: SparkSession, d: str) -> DataFrame:
    """Loaded submissions and comments, active authors and newcomers of each community and month.

    Records with a broken creation time belong to no month and are left out.
    """
    loaded = {"comment": load_comment_lines(spark, d), "submission": load_submission_lines(spark, d)}
    parts = [rows.where(~audit.broken_date()).select(
        F.lit(kind).alias("kind"), "subreddit", "author", "created_utc") for kind, rows in loaded.items()]
    return monthly_activity(parts[0].unionByName(parts[1]))


def valid_authors(spark: SparkSession, d: str, kind: str) -> DataFrame:
    """``subreddit, author`` of every valid record, listed or not."""
    return _valid(spark, d, kind).select(*[string_field("rec", c).alias(c) for c in ("subreddit", "author")])


def subreddit_overlap(spark: SparkSession, d: str) -> DataFrame:
    """How many authors each two communities share, to see which others belong on the allow-list."""
    work = run_folder(spark, "subreddit_overlap")
    for kind in KINDS:  # written once: the pairs and the sizes both read it
        valid_authors(spark, d, kind).distinct().write.parquet(f"{work}/kind={kind}")
    return shared_authors(spark.read.parquet(work), _allowlist(spark, d))


def comment_threads(spark: SparkSession, d: str) -> DataFrame:
    """Where the reply thread of each loaded comment starts, how deep the comment lies and whether any is missing above."""
    return reply_threads(load_comment_lines(spark, d), run_folder(spark, "comment_threads"))


def _merge_job(spark: SparkSession, d: str, kind: str) -> DataFrame:
    check_strategy(UPSERT, skip_existing=False)
    targets = _seeded_targets(spark, d, f"upsert_{kind}", (kind,))
    load_lines(read_lines(spark, d, kind), kind, _allowlist(spark, d), targets, targets.root + "/_work",
               strategy=UPSERT)
    return targets.for_kind(kind).read()


def upsert_submissions(spark: SparkSession, d: str) -> DataFrame:
    """Stored submissions after a last-wins merge of the submission lines (subreddit_id kept)."""
    return _merge_job(spark, d, "submission")


def upsert_comments(spark: SparkSession, d: str) -> DataFrame:
    """Stored comments after a last-wins merge of the comment lines, in the declared layout."""
    return _merge_job(spark, d, "comment")


def _incremental_job(spark: SparkSession, d: str, kind: str) -> DataFrame:
    targets = _seeded_targets(spark, d, f"incremental_{kind}", (kind,))
    report_drift(targets.for_kind(kind), S.TARGET_FOR_KIND[kind])
    load_lines(read_lines(spark, d, kind), kind, _allowlist(spark, d), targets, targets.root + "/_work",
               strategy=INSERT_IGNORE)
    return targets.for_kind(kind).read()


def incremental_load_submissions(spark: SparkSession, d: str) -> DataFrame:
    """Stored submissions plus the first kept record of every new id; stored rows untouched."""
    return _incremental_job(spark, d, "submission")


def incremental_load_comments(spark: SparkSession, d: str) -> DataFrame:
    """Stored comments (declared layout) plus the first kept record of every new id."""
    return _incremental_job(spark, d, "comment")


def load_late_archives(spark: SparkSession, d: str) -> DataFrame:
    """Both stored tables after loading archives that arrived late, with the line each row came from.

    An id keeps its earliest record in (path, line_no) order; rows of unknown origin stay as they are.
    """
    targets = _seeded_targets(spark, d, "load_late_archives", KINDS)
    parts = []
    for kind in KINDS:
        target, origins = targets.for_kind(kind), origin_table(targets, kind)
        # The origin of a row deleted since says nothing about an id that comes again.
        origins.append(read_table(spark, d, "stored_origins").where(F.col("kind") == kind)
                       .join(target.read().select("id"), "id", "left_semi"))
        load_lines(read_lines(spark, d, kind), kind, _allowlist(spark, d), targets, targets.root + "/_work",
                   strategy=FIRST_WINS)
        parts.append(target.read().join(current_origins(origins), "id", "left").select(
            F.lit(kind).alias("kind"), "id", F.col("o_path").alias("path"), F.col("o_line_no").alias("line_no"),
            "author", "retrieved_on", F.col("score").cast("long").alias("score")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- streaming

def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_load_comment_lines(spark: SparkSession, d: str) -> DataFrame:
    """comment_lines read as a file stream into the comments table, surviving restarts (checkpoint)."""
    from dumpwright.streaming.loads import read_line_stream, stream_load_lines

    targets = Targets(spark, run_folder(spark, "stream_load_comment_lines"))
    _await(stream_load_lines(read_line_stream(spark, d, "comment"), "comment", _allowlist(spark, d), targets,
                             f"{targets.root}/_checkpoint"))
    return targets.for_kind("comment").read()


def stream_load_submission_lines(spark: SparkSession, d: str) -> DataFrame:
    """submission_lines read as a file stream into the submissions table, surviving restarts."""
    from dumpwright.streaming.loads import read_line_stream, stream_load_lines

    targets = Targets(spark, run_folder(spark, "stream_load_submission_lines"))
    _await(stream_load_lines(read_line_stream(spark, d, "submission"), "submission", _allowlist(spark, d), targets,
                             f"{targets.root}/_checkpoint"))
    return targets.for_kind("submission").read()


def stream_file_progress(spark: SparkSession, d: str) -> DataFrame:
    """The progress ledger kept from both line tables read as one stream."""
    from dumpwright.plans.ledger import Ledger
    from dumpwright.streaming.loads import read_line_stream
    from dumpwright.streaming.progress import ledger_with_gib, mark_done
    from dumpwright.streaming.progress import stream_file_progress as start

    folder = run_folder(spark, "stream_file_progress")
    ledger = Ledger(spark, f"{folder}/ledger")
    lines = read_line_stream(spark, d, "comment").unionByName(read_line_stream(spark, d, "submission"))
    _await(start(lines, ledger, f"{folder}/_checkpoint"))
    mark_done(ledger)
    return ledger_with_gib(ledger)
