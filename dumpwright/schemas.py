"""Record schemas of the raw dumps and layouts of the stored tables.

Two field tables describe the closed JSON schemas of raw submission and raw
comment records (every key, its JSON type and whether it is required).  Three
table specs describe the stored layouts.  Validation, projection, table
creation and schema drift checks are all driven from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Field type codes used by the validator:
#   str   JSON string
#   bool  JSON true / false
#   i32   integer literal in signed 32-bit range
#   i64   integer literal in signed 64-bit range
#   u64   integer literal in 0 .. 2^64-1
#   ts    loosely typed epoch time: number, string or bool
#   tsc   as ts, and converted to a stored timestamp, so it must also lie in
#         the representable calendar range
#   pid   parent reference: string or signed 64-bit integer
#   arr   JSON array of anything
#   any   any JSON value, null included


@dataclass(frozen=True)
class RecordSchema:
    """A closed raw record schema: field name -> (type code, required)."""

    kind: str
    fields: dict[str, tuple[str, bool]]

    @property
    def required(self) -> list[str]:
        return sorted(k for k, (_, req) in self.fields.items() if req)

    @property
    def required_nullable(self) -> list[str]:
        """Required keys that may hold JSON null (they only have to be present)."""
        return sorted(k for k, (t, req) in self.fields.items() if req and t == "any")

    def type_map(self) -> dict[str, str]:
        return {k: t for k, (t, _) in self.fields.items()}


def _fields(required: dict[str, list[str]], optional: dict[str, list[str]]) -> dict[str, tuple[str, bool]]:
    out: dict[str, tuple[str, bool]] = {}
    for code, names in required.items():
        for n in names:
            out[n] = (code, True)
    for code, names in optional.items():
        for n in names:
            out[n] = (code, False)
    return out


# Raw submission record: 46 fields, 16 of them required.
SUBMISSION = RecordSchema(
    "submission",
    _fields(
        required={
            "str": ["author", "id", "permalink", "selftext", "subreddit", "title", "url"],
            "tsc": ["created_utc", "edited", "retrieved_on"],
            "bool": ["is_self", "over_18"],
            "i32": ["num_comments"],
            "i64": ["score"],
            "any": ["media", "media_embed"],
        },
        optional={
            "str": [
                "author_flair_css_class", "author_flair_text", "distinguished", "domain",
                "link_flair_css_class", "link_flair_text", "parent_whitelist_status", "subreddit_id",
                "subreddit_type", "suggested_sort", "thumbnail", "whitelist_status",
            ],
            "bool": [
                "archived", "brand_safe", "contest_mode", "hidden", "hide_score", "is_crosspostable",
                "is_reddit_media_domain", "is_video", "locked", "pinned", "spoiler", "stickied",
            ],
            "i32": ["gilded", "num_crossposts"],
            "u64": ["thumbnail_height", "thumbnail_width"],
            "any": ["secure_media", "secure_media_embed"],
        },
    ),
)

# Raw comment record: 80 fields, 11 of them required.  The raw score is a
# 64-bit integer, but the stored column is INT, so it is range-checked as i32.
COMMENT = RecordSchema(
    "comment",
    _fields(
        required={
            "str": ["author", "body", "id", "link_id", "subreddit", "subreddit_id"],
            "tsc": ["created_utc", "edited", "retrieved_on"],
            "i64": ["gilded"],
            "i32": ["score"],
        },
        optional={
            "str": [
                "approved_by", "author_flair_background_color", "author_flair_css_class",
                "author_flair_template_id", "author_flair_text", "author_flair_text_color",
                "author_flair_type", "author_fullname", "banned_by", "body_sha1", "collapsed_reason",
                "collapsed_reason_code", "comment_type", "distinguished", "mod_note", "mod_reason_by",
                "mod_reason_title", "name", "permalink", "removal_reason", "rte_mode",
                "subreddit_name_prefixed", "subreddit_type", "unrepliable_reason",
            ],
            "bool": [
                "archived", "author_cakeday", "author_is_blocked", "author_patreon_flair",
                "author_premium", "can_gild", "can_mod_post", "collapsed", "editable", "is_submitter",
                "locked", "no_follow", "saved", "score_hidden", "send_replies", "stickied",
            ],
            "i64": ["controversiality", "downs", "nest_level", "total_awards_received", "ups"],
            "u64": ["approved_at_utc", "banned_at_utc"],
            "ts": ["created", "edited_on", "updated_on"],
            "pid": ["parent_id"],
            "arr": [
                "all_awardings", "author_flair_richtext", "awarders", "mod_reports",
                "treatment_tags", "user_reports",
            ],
            "any": [
                "_meta", "associated_award", "collapsed_because_crowd_control",
                "expression_asset_data", "gildings", "likes", "media_metadata", "num_reports",
                "replies", "report_reasons", "top_awarded_type", "user_reports_dismissed",
            ],
        },
    ),
)

RECORD_SCHEMAS = {"submission": SUBMISSION, "comment": COMMENT}

# Seconds range accepted for a stored timestamp: 1 January of year -262144
# through 31 December 262143, 23:59:59 UTC (proleptic Gregorian calendar).
MIN_EPOCH_SECONDS = -8334632937600
MAX_EPOCH_SECONDS = 8210298412799


@dataclass(frozen=True)
class TableSpec:
    """A stored table: name, declared schema and key column (None when keyless)."""

    name: str
    schema: T.StructType
    key: str | None


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, TS, B, I, L = T.StringType(), T.TimestampType(), T.BooleanType(), T.IntegerType(), T.LongType()

SUBMISSIONS = TableSpec(
    "submissions",
    _struct([
        ("author", S), ("created_utc", TS), ("domain", S), ("edited", TS), ("id", S),
        ("is_self", B), ("num_comments", I), ("permalink", S), ("retrieved_on", TS), ("score", L),
        ("selftext", S), ("stickied", B), ("subreddit", S), ("subreddit_id", S), ("title", S),
        ("url", S),
    ]),
    "id",
)

COMMENTS = TableSpec(
    "comments",
    _struct([
        ("author", S), ("body", S), ("created_utc", TS), ("edited", TS), ("id", S), ("link_id", S),
        ("parent_id", S), ("permalink", S), ("retrieved_on", TS), ("score", I), ("subreddit", S),
    ]),
    "id",
)

SUBMISSIONS_SMALL = TableSpec(
    "submissions_small",
    _struct([("author", S), ("created_utc", TS), ("id", S), ("subreddit", S)]),
    None,
)

TABLE_SPECS = {t.name: t for t in (SUBMISSIONS, COMMENTS, SUBMISSIONS_SMALL)}
TARGET_FOR_KIND = {"submission": SUBMISSIONS, "comment": COMMENTS}

LINES_SCHEMA = _struct([("path", S), ("line_no", L), ("line", S)])

LEDGER_SCHEMA = _struct([("fname", S), ("total_lines", L), ("total_read", L), ("is_done", B)])

QUARANTINE_SCHEMA = _struct([
    ("kind", S), ("path", S), ("line_no", L), ("field", S), ("reason", S), ("line", S),
])

# Rejection codes, from the first check that fails.
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
MISSING_REQUIRED = "missing_required"
WRONG_TYPE = "wrong_type"
OUT_OF_RANGE = "out_of_range"
