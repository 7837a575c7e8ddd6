"""Strict validation of raw JSON lines against a closed record schema.

Each line is parsed once into a VARIANT.  A line is ``malformed`` unless it is
exactly one JSON object followed only by white space, with no top-level key
twice and no lone surrogate escape.  Every other check is then reported, each
as a (field, reason) finding:

* ``unknown_field``: a key outside the schema (case-sensitive), unless
  ``allow_unknown`` is set;
* ``missing_required``: a required key absent or JSON null (keys that only
  have to be present may be null);
* ``wrong_type``: a present, non-null value of the wrong JSON type; integer
  fields take only literals without fraction or exponent;
* ``out_of_range``: integers outside their range, and stored timestamps
  outside the calendar range.

Most records are plain: one look at the types of all their fields and at a few
values shows that nothing is wrong.  Only the others are checked field by field.

The result keeps the parsed record, as one variant ``obj`` for projections and
as ``rec``, a ``map<string, variant>``, so that nothing is parsed again.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpwright import schemas as S
from dumpwright.functions.epoch import epoch_in_range_sql
from dumpwright.functions.json_values import I64_MAX, I64_MIN, INT_DECIMAL, U64_MAX
from dumpwright.functions.sql import decimal, quote
from dumpwright.functions.text import strip_leading_nuls

_DUP_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Escaped backslashes and whole surrogate pairs.  A surrogate escape that is left without them is a lone one.
_NO_LONE_SURROGATE = r"\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_SURROGATE_ESCAPE = r"\\u[dD][89a-fA-F]"

PARSED_COLUMNS = ["path", "line_no", "line", "obj", "findings", "valid"]
_REC = "try_cast(obj AS MAP<STRING, VARIANT>)"


@contextmanager
def _variant_duplicate_keys(spark: SparkSession, allow: bool):
    """Resolve JSON parse expressions with duplicate keys allowed or not.

    The setting is read when an expression is resolved, so the DataFrame built
    inside keeps it; the session value is restored afterwards.
    """
    old = spark.conf.get(_DUP_KEYS_CONF, None)
    spark.conf.set(_DUP_KEYS_CONF, "true" if allow else "false")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_DUP_KEYS_CONF)
        else:
            spark.conf.set(_DUP_KEYS_CONF, old)


def barrier(df: DataFrame) -> DataFrame:
    """Stop later filters from being pushed into (and re-evaluating) expensive columns.

    Filters on generated columns cannot move below the generator, so one parse
    per line stays one parse, whatever is later done with the result.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _wrapped(text: Column, mark: str) -> Column:
    # Wrapping the line as the first element of a two-element array makes any text
    # after the object visible: the parse then fails or the second element is not the mark.
    # The mark behind it is new for each plan, so no line can hold it.
    return F.concat(F.lit("["), text, F.lit(f',"{mark}"]'))


def _type_reason_sql(allow_unknown: bool, line: str) -> str:
    """Finding for one present key as SQL over the lambda fields ``e.k``, ``e.x`` (type code), ``e.t`` and ``e.v``.

    A variant does not tell an integer literal beyond 64 bits from a number
    such as 9223372036854775808.0, nor from a double if it has over 38
    digits.  Only such values are looked up in the ``line`` again, where an
    integer literal reads as digits alone.
    """
    x, t, v = "e.x", "e.t", "e.v"
    n = f"try_variant_get({v}, '$', 'bigint')"
    d = f"try_variant_get({v}, '$', 'decimal(38,0)')"
    ints = f"{x} IN ('i32', 'i64', 'u64', 'pid')"
    unknown = "CAST(NULL AS STRING)" if allow_unknown else quote(S.UNKNOWN_FIELD)
    wrong, out = quote(S.WRONG_TYPE), quote(S.OUT_OF_RANGE)
    lo, hi = S.MIN_EPOCH_SECONDS, S.MAX_EPOCH_SECONDS
    in_range = epoch_in_range_sql(v, lo, hi, t)
    written = f"get_json_object({line}, concat('$.', e.k))"
    return (
        f"CASE WHEN {x} IS NULL THEN {unknown} "
        f"WHEN {t} = 'VOID' OR {x} = 'any' THEN NULL "
        f"WHEN {x} = 'str' THEN IF({t} <> 'STRING', {wrong}, NULL) "
        f"WHEN {x} = 'bool' THEN IF({t} <> 'BOOLEAN', {wrong}, NULL) "
        f"WHEN {x} = 'arr' THEN IF(NOT startswith({t}, 'ARRAY'), {wrong}, NULL) "
        f"WHEN {x} = 'pid' AND {t} = 'STRING' THEN NULL "
        f"WHEN {ints} AND {t} = 'BIGINT' THEN "
        f"CASE WHEN {x} = 'i32' AND NOT ({n} BETWEEN {-(2**31)} AND {2**31 - 1}) THEN {out} "
        f"WHEN {x} = 'u64' AND {n} < 0 THEN {out} END "
        f"WHEN {ints} AND ({t} = 'DOUBLE' OR {t} RLIKE {quote(INT_DECIMAL)}) THEN "
        f"CASE WHEN coalesce({d} BETWEEN {decimal(I64_MIN)} AND {decimal(I64_MAX)}, false) THEN {wrong} "
        f"WHEN NOT coalesce({written} RLIKE '^-?[0-9]+$', false) THEN {wrong} "
        f"WHEN {x} = 'u64' AND {d} BETWEEN {decimal(0)} AND {decimal(U64_MAX)} THEN NULL "
        f"ELSE {out} END "
        f"WHEN {ints} THEN {wrong} "
        f"WHEN {x} IN ('ts', 'tsc') AND NOT ({t} IN ('STRING', 'BOOLEAN', 'BIGINT', 'DOUBLE') "
        f"OR startswith({t}, 'DECIMAL')) THEN {wrong} "
        f"WHEN {x} = 'tsc' AND NOT ({in_range}) THEN {out} "
        f"END"
    )


def findings_sql(schema: S.RecordSchema, allow_unknown: bool, rec: str = "rec",
                 line: str = "ltrim('\\0', line)") -> str:
    """SQL of the findings array of a parsed record column ``rec`` (map<string, variant>) of the text ``line``.

    Built as one SQL expression: the spec of the closed schema is a literal
    map from key to type code, and each present key is typed once.
    """
    spec = "map(" + ", ".join(f"{quote(k)}, {quote(c)}" for k, c in sorted(schema.type_map().items())) + ")"
    required = "array(" + ", ".join(quote(k) for k in schema.required) + ")"
    nullable = schema.required_nullable
    may_be_null = f"k IN ({', '.join(quote(k) for k in nullable)})" if nullable else "false"
    missing = (
        f"transform(filter({required}, k -> NOT map_contains_key({rec}, k) "
        f"OR (is_variant_null(try_element_at({rec}, k)) AND NOT {may_be_null})), "
        f"k -> named_struct('field', k, 'reason', {quote(S.MISSING_REQUIRED)}))"
    )
    typed = (
        f"transform(map_entries({rec}), e -> named_struct('k', e.key, 'v', e.value, "
        f"'x', try_element_at({spec}, e.key), 't', schema_of_variant(e.value)))"
    )
    present = (
        f"filter(transform({typed}, e -> named_struct('field', e.k, 'reason', {_type_reason_sql(allow_unknown, line)})), "
        f"f -> f.reason IS NOT NULL)"
    )
    malformed = f"array(named_struct('field', CAST(NULL AS STRING), 'reason', {quote(S.MALFORMED)}))"
    return f"CASE WHEN {rec} IS NULL THEN {malformed} ELSE concat({missing}, {present}) END"


def _type_patterns() -> dict[str, str]:
    """For each type code a regular expression of the variant types that raise no finding, whatever the record."""
    inner = "[^<>`]*+"  # a quoted key could imitate other fields
    for _ in range(3):
        inner = f"[^<>`]*+(?:<{inner}>[^<>`]*+)*+"
    scalar = r"STRING|BOOLEAN|BIGINT|DOUBLE|DECIMAL\([0-9,]++\)"
    return {"str": "STRING", "bool": "BOOLEAN", "i32": "BIGINT", "i64": "BIGINT", "u64": "BIGINT", "pid": "STRING|BIGINT",
            "ts": scalar, "tsc": scalar, "arr": f"ARRAY<{inner}>",
            "any": f"{scalar}|VOID|(?:ARRAY|OBJECT)<{inner}>"}


def plain_record_sql(schema: S.RecordSchema, obj: str = "obj", shape: str = "shape") -> str:
    """True only for records without any finding; ``shape`` is the type of the variant ``obj``.

    A type lists the fields of an object in the order of their names.  Other
    records may be valid as well: :func:`findings_sql` tells.
    """
    patterns, fields, ranges = _type_patterns(), "", []
    limits = {"i32": ("bigint", -(2**31), 2**31 - 1), "u64": ("bigint", 0, I64_MAX),
              "tsc": ("double", S.MIN_EPOCH_SECONDS, S.MAX_EPOCH_SECONDS)}
    for name, (code, required) in sorted(schema.fields.items()):
        types = patterns[code] if required else f"{patterns[code]}|VOID"
        fields += f"(?:{name}: (?:{types})(?:, |>$)){'' if required else '?+'}"
        if code in limits:
            kind, low, high = limits[code]
            ranges.append(f"coalesce(try_variant_get({obj}, '$.{name}', '{kind}') BETWEEN {low} AND {high}, true)")
    return " AND ".join([f"{shape} RLIKE {quote(f'^OBJECT<{fields}$')}", *ranges])


def parse_records(
    lines: DataFrame,
    kind: str,
    *,
    allow_unknown: bool = False,
) -> DataFrame:
    """Validate raw lines of one record kind.

    ``lines`` has ``path, line_no, line`` and optionally ``utf8_valid`` (from
    the archive scan; a line with invalid UTF-8 is malformed).  Returns
    ``path, line_no, line, obj, findings, valid, rec`` where ``obj`` is the
    record as a variant and ``rec`` as ``map<string, variant>`` (both NULL when
    malformed), ``findings`` is an array of ``(field, reason)`` and ``line`` is
    kept for rejected lines only.
    """
    schema = S.RECORD_SCHEMAS[kind]
    findings = (f"CASE WHEN {plain_record_sql(schema)} THEN CAST(array() AS ARRAY<STRUCT<field: STRING, reason: STRING>>) "
                f"ELSE transform(array({_REC}), r -> {findings_sql(schema, allow_unknown, 'r')})[0] END")
    out = _parse_variants(lines).withColumn("findings", F.expr(findings)).withColumn("valid", F.size("findings") == 0)
    # Only rejected lines keep their raw text (for the quarantine); valid ones carry the parsed record.
    parsed = barrier(out.withColumn("line", F.when(~F.col("valid"), F.col("line"))).select(*PARSED_COLUMNS))
    return parsed.withColumn("rec", F.expr(_REC))


def parse_objects(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, rec`` of raw lines; ``rec`` is NULL unless the line is one well-formed JSON object."""
    return barrier(_parse_variants(lines).select("path", "line_no", "line", F.expr(_REC).alias("rec")))


def _parse_variants(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, obj, shape`` of raw lines: the JSON object as a variant, and its type; NULL if malformed."""
    spark, mark = lines.sparkSession, uuid.uuid4().hex
    text = strip_leading_nuls(F.col("line"))
    has_utf8_flag = "utf8_valid" in lines.columns
    base = lines.select(
        "path", "line_no", "line",
        (F.col("utf8_valid") if has_utf8_flag else F.lit(True)).alias("_utf8"),
        text.alias("_text"),
    )
    with _variant_duplicate_keys(spark, False):
        strict = base.withColumn("_strict", F.try_parse_json(_wrapped(F.col("_text"), mark)))
    keys = F.json_object_keys(F.col("_text"))
    no_top_level_repeat = F.coalesce(F.size(keys) == F.size(F.array_distinct(keys)), F.lit(False))
    with _variant_duplicate_keys(spark, True):
        # Repeated keys inside nested values are legal (the last one wins);
        # only a repeated top-level key makes a line malformed.
        both = strict.withColumn(
            "_parsed",
            F.coalesce(
                F.col("_strict"),
                F.when(no_top_level_repeat, F.try_parse_json(_wrapped(F.col("_text"), mark))),
            ),
        )
    # The full check rewrites the text; the cheap guard skips lines without surrogate escapes.
    lone_surrogate = (F.col("_text").contains(r"\ud") | F.col("_text").contains(r"\uD")) & F.regexp_replace(
        "_text", _NO_LONE_SURROGATE, " ").rlike(_SURROGATE_ESCAPE)
    whole = F.try_variant_get("_parsed", "$[1]", "string") == mark
    found = barrier(both.select(
        "path", "line_no", "line",
        F.when(F.col("_utf8") & ~F.coalesce(lone_surrogate, F.lit(False)) & whole,
               F.try_variant_get("_parsed", "$[0]", "variant")).alias("obj"),
    ))
    shaped = found.withColumn("shape", F.schema_of_variant("obj"))
    return shaped.withColumn("obj", F.when(F.col("shape").startswith("OBJECT<"), F.col("obj")))


def reasons_of(findings: Column) -> Column:
    """Sorted distinct rejection codes of a findings array."""
    return F.array_sort(F.array_distinct(F.transform(findings, lambda f: f["reason"])))


def validation_report(parsed: DataFrame) -> DataFrame:
    """One row per line: ``path, line_no, valid, reasons, id`` (id only when valid)."""
    rid = F.try_element_at(F.col("rec"), F.lit("id")).cast("string")
    return parsed.select(
        "path", "line_no", "valid",
        reasons_of(F.col("findings")).alias("reasons"),
        F.when(F.col("valid"), rid).alias("id"),
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    """Valid lines only: ``path, line_no, rec, obj``."""
    return parsed.where("valid").select("path", "line_no", "rec", "obj")
