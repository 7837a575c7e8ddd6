"""Projection of valid raw records onto the stored table layouts.

Each layout is a list of SQL expressions over the parsed record ``obj``, so a
projection is one ``selectExpr``.  Validation has settled the types of the
fields: a value is read as what it is, and JSON null or an absent key is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dumpwright.functions.epoch import epoch_timestamp_sql
from dumpwright.functions.records import parent_id_sql


def _value(name: str, sql_type: str) -> str:
    return f"try_variant_get(obj, '$.{name}', '{sql_type}')"


def _ts(name: str) -> str:
    return f"{epoch_timestamp_sql(f'_{name}')} AS {name}"


def _s(name: str) -> str:
    return f"{_value(name, 'string')} AS {name}"


def submission_columns() -> list[str]:
    """The 16 stored submission columns, in declared order.

    ``domain`` and ``stickied`` get their defaults ('' and false) when null or
    absent; ``subreddit_id`` is always NULL, whatever the record carries.
    """
    return [
        _s("author"), _ts("created_utc"),
        f"coalesce({_value('domain', 'string')}, '') AS domain",
        _ts("edited"), _s("id"), f"{_value('is_self', 'boolean')} AS is_self",
        f"{_value('num_comments', 'int')} AS num_comments", _s("permalink"),
        _ts("retrieved_on"), f"{_value('score', 'bigint')} AS score", _s("selftext"),
        f"coalesce({_value('stickied', 'boolean')}, false) AS stickied", _s("subreddit"),
        "CAST(NULL AS STRING) AS subreddit_id", _s("title"), _s("url"),
    ]


def comment_columns() -> list[str]:
    """The 11 stored comment columns, in declared order.

    ``parent_id`` is text ('unknown-n' for an integer, '' when null or absent)
    and ``permalink`` defaults to ''.
    """
    return [
        _s("author"), _s("body"), _ts("created_utc"), _ts("edited"), _s("id"), _s("link_id"),
        f"{parent_id_sql('_parent_id')} AS parent_id",
        f"coalesce({_value('permalink', 'string')}, '') AS permalink",
        _ts("retrieved_on"), f"{_value('score', 'int')} AS score", _s("subreddit"),
    ]


def submission_small_columns() -> list[str]:
    return [_s("author"), _ts("created_utc"), _s("id"), _s("subreddit")]


_COLUMNS = {
    "submission": submission_columns,
    "comment": comment_columns,
    "submission_small": submission_small_columns,
}


def project(records: DataFrame, layout: str, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Map records (with an ``obj`` column) to a stored layout, keeping the ``keep`` columns first."""
    # Typed in several steps, so looked up once before.
    loose = [f"{_value(c, 'variant')} AS _{c}" for c in ("created_utc", "edited", "retrieved_on", "parent_id")]
    return records.selectExpr(*keep, "obj", *loose).selectExpr(*keep, *_COLUMNS[layout]())


def project_submissions(records: DataFrame) -> DataFrame:
    return project(records, "submission")


def project_comments(records: DataFrame) -> DataFrame:
    return project(records, "comment")


def project_submissions_small(records: DataFrame) -> DataFrame:
    return project(records, "submission_small")


def fill_defaults(records: DataFrame) -> DataFrame:
    """``path, line_no, domain, stickied`` with the defaults of absent or null values."""
    return records.selectExpr(
        "path", "line_no",
        f"coalesce({_value('domain', 'string')}, '') AS domain",
        f"coalesce({_value('stickied', 'boolean')}, false) AS stickied",
    )
