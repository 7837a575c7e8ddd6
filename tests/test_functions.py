"""Column functions checked against plain-Python rules on generated values."""

import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dumpwright.functions.epoch import epoch_seconds, epoch_seconds_unsigned
from dumpwright.functions.json_values import json_type
from dumpwright.functions.text import line_bytes, strip_leading_nuls
from tests import expected as E

NUMBERS = st.one_of(
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.integers(min_value=-(10**15), max_value=10**15),
    st.floats(min_value=-1e15, max_value=1e15, allow_nan=False, allow_infinity=False),
)
STRINGS = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{1,22}\Z"),
    st.text(alphabet="0123456789 +-.eEn/a", max_size=12),
)
VALUES = st.one_of(NUMBERS, STRINGS, st.booleans())


def _variants(spark, values):
    rows = [(i, json.dumps({"v": v})) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, line string")
    return df.select("i", F.try_parse_json("line").alias("o")).select("i", F.variant_get("o", "$.v", "variant").alias("v"))


@settings(max_examples=4, deadline=None)
@given(st.lists(VALUES, min_size=50, max_size=200))
def test_epoch_seconds(spark, values):
    got = {r["i"]: (r["s"], r["u"]) for r in _variants(spark, values).select(
        "i", epoch_seconds("v").alias("s"), epoch_seconds_unsigned("v").alias("u")).collect()}
    for i, v in enumerate(values):
        assert got[i][0] == E.pv.epoch_seconds(v), v
        assert Decimal(got[i][1]) == E.u64(v), v


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(VALUES, st.none(), st.lists(st.integers(), max_size=2),
                          st.dictionaries(st.text(max_size=3), st.integers(), max_size=2)), min_size=30, max_size=100))
def test_json_type(spark, values):
    def plain(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "integer"
        if isinstance(v, float):
            return "number"
        if isinstance(v, str):
            return "string"
        return "array" if isinstance(v, list) else "object"

    got = {r["i"]: r["t"] for r in _variants(spark, values).select("i", json_type("v").alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == plain(v), v


def test_text_functions(spark):
    df = spark.createDataFrame([("\x00\x00a\x00b",), ("\x00",), ("x\r",), ("é\r\n",), ("\\u0000",)], "line string")
    rows = df.select(strip_leading_nuls(F.col("line")).alias("s"), line_bytes(F.col("line")).alias("b")).collect()
    assert [r["s"] for r in rows] == ["a\x00b", "", "x\r", "é\r\n", "\\u0000"]
    assert [r["b"] for r in rows] == [5, 1, 1, 4, 6]
