"""Quarantine and profiling of parsed lines: rejects, censuses, duplicates, coverage, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpwright import schemas as S
from dumpwright.functions.epoch import epoch_seconds
from dumpwright.functions.json_values import json_type, variant_type
from dumpwright.functions.records import field_sql, string_field
from dumpwright.functions.text import name_key


def diagnose_rejects(parsed: DataFrame, kind: str) -> DataFrame:
    """Quarantine rows: one per failing check of a rejected line, with the line as read."""
    return parsed.where(~F.col("valid")).select(
        F.lit(kind).alias("kind"), "path", "line_no", F.explode("findings").alias("f"), "line"
    ).select("kind", "path", "line_no", F.col("f.field").alias("field"), F.col("f.reason").alias("reason"), "line")


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Findings and distinct lines per (kind, field, reason); NULL field is its own group.

    Two-level aggregation (per line, then per group) counts distinct lines
    without the row expansion of a distinct aggregate.
    """
    per_line = rejects.groupBy("kind", "field", "reason", "path", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("kind", "field", "reason").agg(
        F.sum("n").alias("findings"), F.count(F.lit(1)).alias("lines")
    )


def field_type_census(parsed: DataFrame, kind: str) -> DataFrame:
    """Lines per (kind, field, JSON type) over lines that are single JSON objects."""
    entries = parsed.where(F.col("rec").isNotNull()).select(F.explode(F.map_entries("rec")).alias("e"))
    typed = entries.select(F.col("e.key").alias("field"), json_type("e.value").alias("json_type"))
    return typed.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(kind).alias("kind"), "field", "json_type", "records"
    )


def unknown_field_census(parsed: DataFrame, kind: str) -> DataFrame:
    """Keys outside the closed schema: lines carrying them, archives, and lines blocked only by them."""
    known = F.array(*[F.lit(k) for k in sorted(S.RECORD_SCHEMAS[kind].fields)])
    only_unknown = F.forall(F.col("findings"), lambda f: f["reason"] == S.UNKNOWN_FIELD)
    rows = parsed.where(F.col("rec").isNotNull()).select(
        "path", F.explode(F.array_except(F.map_keys("rec"), known)).alias("key"), only_unknown.alias("_only")
    )
    per_archive = rows.groupBy("key", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_only").cast("bigint")).alias("b")
    )
    return per_archive.groupBy("key").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("archives"),
        F.sum("b").alias("blocked_otherwise_valid"),
    ).select(F.lit(kind).alias("kind"), "key", "records", "archives", "blocked_otherwise_valid")


TIMESTAMP_FIELDS = ("created_utc", "edited", "retrieved_on")


def timestamp_fallback_audit(valid: DataFrame, kind: str) -> DataFrame:
    """Valid lines whose stored timestamp fields convert to 0 seconds, by field and source form.

    ``bool``: true or false; ``bad_string``: a string that is not an optional
    sign and digits, or does not fit 64 bits; ``zero``: a number or digit
    string that is 0 after truncation.
    """
    per_field = []
    for name in TIMESTAMP_FIELDS:
        v_sql = field_sql("rec", name)
        v = F.expr(v_sql)
        t = variant_type(v_sql)
        secs = epoch_seconds(v_sql)
        s = v.cast("string")
        digits = s.rlike(r"^[+-]?[0-9]+\z") & s.try_cast("bigint").isNotNull()
        source = (
            F.when(t == "BOOLEAN", F.lit("bool"))
            .when((t == "STRING") & ~digits, F.lit("bad_string"))
            .when(secs == 0, F.lit("zero"))
        )
        per_field.append(F.struct(F.lit(name).alias("field"), source.alias("source")))
    rows = valid.select(F.explode(F.array(*per_field)).alias("x")).where(F.col("x.source").isNotNull())
    return rows.groupBy(F.col("x.field").alias("field"), F.col("x.source").alias("source")).agg(
        F.count(F.lit(1)).alias("records")
    ).select(F.lit(kind).alias("kind"), "field", "source", "records")


def duplicate_ids(valid: DataFrame, kind: str) -> DataFrame:
    """Ids on more than one valid line: occurrences, distinct archives and the first occurrence.

    Lines are first counted per (id, archive), which also gives the distinct
    archives without a distinct aggregate.
    """
    rows = valid.select("path", "line_no", string_field("rec", "id").alias("id"))
    per_archive = rows.groupBy("id", "path").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first"))
    agg = per_archive.groupBy("id").agg(
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("archives"),
        F.min(F.struct("path", "first")).alias("_first"),
    )
    return agg.where(F.col("occurrences") > 1).select(
        F.lit(kind).alias("kind"), "id", "occurrences", "archives",
        F.col("_first.path").alias("first_path"), F.col("_first.first").alias("first_line_no"),
    )


def conflicting_duplicates(projected: DataFrame, columns: list[str], score: str = "score") -> DataFrame:
    """Ids whose projected rows differ (NULLs equal): number of versions, first and last score."""
    versions = projected.groupBy("id", *[c for c in columns if c != "id"]).agg(
        F.min(F.struct("path", "line_no")).alias("_lo"), F.max(F.struct("path", "line_no")).alias("_hi")
    )
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct(F.col("_lo"), F.col(score))).alias("_first"),
        F.max(F.struct(F.col("_hi"), F.col(score))).alias("_last"),
    )
    return per_id.where(F.col("versions") > 1).select(
        "id", "versions", F.col("_first." + score).alias("first_score"), F.col("_last." + score).alias("last_score")
    )


def nul_text_records(projected: DataFrame, text_columns: list[str]) -> DataFrame:
    """Rows where a text column holds U+0000, with the sorted names of those columns."""
    hits = F.filter(
        F.array(*[F.when(F.col(c).contains("\u0000"), F.lit(c)) for c in sorted(text_columns)]),
        lambda x: x.isNotNull(),
    )
    return projected.select("path", "line_no", "id", hits.alias("columns")).where(F.size("columns") > 0)


def allowlist_coverage(names: DataFrame, valid_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Per configured name (exact string): valid comment and submission lines it selects."""
    out = names.select("name").distinct().withColumn("name_lc", name_key(F.col("name")))
    for kind, col in (("comment", "comments"), ("submission", "submissions")):
        counts = valid_by_kind[kind].groupBy(name_key(string_field("rec", "subreddit")).alias("name_lc")).agg(
            F.count(F.lit(1)).alias(col)
        )
        out = out.join(counts, "name_lc", "left")
    return out.select(
        "name", "name_lc", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"),
    )


def reconcile_counts(lines: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per path: ``lines, rejected, filtered, duplicates, inserted``.

    ``lines`` has ``path, valid, kept`` for every line; ``inserted`` has one row
    (with ``path``) per id the load inserted.  Both sides are aggregated to one
    row per archive before they meet, so no line-level join is needed.
    """
    per_path = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((~F.col("valid")).cast("bigint")).alias("rejected"),
        F.sum((F.col("valid") & ~F.col("kept")).cast("bigint")).alias("filtered"),
        F.sum(F.col("kept").cast("bigint")).alias("_kept"),
    )
    ins = inserted.groupBy("path").agg(F.count(F.lit(1)).alias("inserted"))
    j = per_path.join(ins, "path", "left").withColumn("inserted", F.coalesce("inserted", F.lit(0)).cast("bigint"))
    return j.select(
        "path", "lines", "rejected", "filtered", (F.col("_kept") - F.col("inserted")).alias("duplicates"), "inserted"
    )


def late_records(valid: DataFrame, kind: str) -> DataFrame:
    """Per archive named for a month (``..._YYYY-MM...``): valid records created before that month.

    Dumps are cut by month, so a record created earlier arrived late (an
    edit, a re-crawl, or a clock fallback to the epoch).  Returns ``kind,
    path, archive_month, records, late, earliest_created``; archives whose
    name carries no month are left out.
    """
    from dumpwright.functions.epoch import epoch_timestamp
    from dumpwright.functions.text import file_name

    month = F.regexp_extract(file_name(F.col("path")), r"_([0-9]{4}-[0-9]{2})", 1)
    start = F.to_timestamp(F.concat(month, F.lit("-01 00:00:00Z")), "yyyy-MM-dd HH:mm:ssX")
    rows = valid.select(
        "path", start.alias("archive_month"), epoch_timestamp(field_sql("rec", "created_utc")).alias("created")
    ).where(F.col("archive_month").isNotNull())
    return rows.groupBy("path", "archive_month").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("created") < F.col("archive_month")).cast("bigint")).alias("late"),
        F.min("created").alias("earliest_created"),
    ).select(F.lit(kind).alias("kind"), "path", "archive_month", "records", "late", "earliest_created")
