"""Loading a relational database over JDBC: create if missing, stage, merge set-wise.

1. The target's schema is compared with the declared layout (advisory).
2. A missing target is created with the declared columns and types and
   ``PRIMARY KEY (id)``; an existing one is never altered.
3. Rows whose text holds U+0000 (which PostgreSQL text rejects) are returned
   for the quarantine instead of being written.
4. The rows are written in parallel by Spark's JDBC writer to a fresh staging
   table, then one ``INSERT ... SELECT ... WHERE NOT EXISTS`` statement moves
   the ids the target does not hold yet, and the staging table is dropped.

The dialect covers PostgreSQL and embedded Derby.  The DDL and the merge run
on the driver through ``java.sql`` (one connection, a few statements); all
row traffic goes through Spark's partitioned writer.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright.operators.audit import drift_rows
from dumpwright.schemas import TableSpec

log = logging.getLogger(__name__)

_KEY_CHARS = 1024


@dataclass
class Dialect:
    name: str
    types: dict[str, str]
    key_type: str
    stage_cast: str  # how a staged text column is read in the merge, {c} is the column
    key_chars: int | None = None  # longest key that the database can hold

    def column_type(self, dt: T.DataType) -> str:
        return self.types[dt.simpleString()]


POSTGRES = Dialect(
    "postgresql",
    {"string": "TEXT", "timestamp": "TIMESTAMP WITH TIME ZONE", "boolean": "BOOLEAN", "int": "INTEGER",
     "bigint": "BIGINT"},
    "TEXT",
    "{c}",
)
# Derby cannot compare CLOBs or use them as keys: the key is a VARCHAR and
# staged text is cast for the comparison.
DERBY = Dialect(
    "derby",
    {"string": "CLOB", "timestamp": "TIMESTAMP", "boolean": "BOOLEAN", "int": "INTEGER", "bigint": "BIGINT"},
    f"VARCHAR({_KEY_CHARS})",
    "CAST({c} AS VARCHAR(" + str(_KEY_CHARS) + "))",
    _KEY_CHARS,
)


def dialect_for(url: str) -> Dialect:
    if url.startswith("jdbc:derby:"):
        return DERBY
    if url.startswith("jdbc:postgresql:"):
        return POSTGRES
    raise ValueError(f"no dialect for {url}")


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for name in {table, table.upper(), table.lower()}:
        rs = meta.getTables(None, None, name, None)
        try:
            if rs.next():
                return True
        finally:
            rs.close()
    return False


def _execute(conn, sql: str) -> int:
    stmt = conn.createStatement()
    try:
        return int(stmt.executeUpdate(sql))
    finally:
        stmt.close()


def create_table_sql(spec: TableSpec, table: str, dialect: Dialect) -> str:
    cols = []
    for f in spec.schema.fields:
        if f.name == spec.key:
            cols.append(f"{f.name} {dialect.key_type} NOT NULL")
        else:
            cols.append(f"{f.name} {dialect.column_type(f.dataType)}")
    return f"CREATE TABLE {table} ({', '.join(cols)}, PRIMARY KEY ({spec.key}))"


def merge_sql(spec: TableSpec, table: str, stage: str, dialect: Dialect) -> str:
    cols = spec.schema.fieldNames()
    key = spec.key
    select = ", ".join(dialect.stage_cast.format(c=f"s.{c}") if c == key else f"s.{c}" for c in cols)
    return (
        f"INSERT INTO {table} ({', '.join(cols)}) SELECT {select} FROM {stage} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = {dialect.stage_cast.format(c='s.' + key)})"
    )


def has_nul_text(df: DataFrame) -> F.Column:
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return F.coalesce(F.greatest(*[F.col(c).contains("\u0000") for c in strings]) if len(strings) > 1
                      else F.col(strings[0]).contains("\u0000"), F.lit(False))


def unstorable(df: DataFrame, key: str, dialect: Dialect) -> F.Column:
    """Whether a row cannot be stored unchanged: its text holds a NUL character, or its key is too long."""
    if dialect.key_chars is None:
        return has_nul_text(df)
    return has_nul_text(df) | F.coalesce(F.length(key) > dialect.key_chars, F.lit(False))


@dataclass
class JdbcLoadResult:
    merged: int
    quarantined: DataFrame
    drift: list[tuple]


def load_jdbc(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    spec: TableSpec,
    properties: dict[str, str] | None = None,
    *,
    num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> JdbcLoadResult:
    """Insert ``rows`` (one per id, declared layout) into ``table``, skipping ids it holds.

    Returns the number of rows the merge inserted, the rows quarantined for
    NUL characters or too long an id, and the drift of an existing target.
    """
    properties = dict(properties or {})
    dialect = dialect_for(url)
    conn = _connection(spark, url, properties)
    try:
        drift: list[tuple] = []
        if _table_exists(conn, table):
            actual = spark.read.jdbc(url, table, properties=properties).schema
            drift = drift_rows(actual, spec)
            for r in drift:
                log.warning("schema drift in %s: column %s %s (expected %s, actual %s)", *r)
        else:
            _execute(conn, create_table_sql(spec, table, dialect))
        declared = rows.select(*spec.schema.fieldNames())
        flagged = declared.withColumn("_bad", unstorable(declared, spec.key, dialect))
        clean = flagged.where(~F.col("_bad")).drop("_bad")
        quarantined = flagged.where("_bad").drop("_bad")
        stage = f"{table}_stage_{uuid.uuid4().hex[:10]}"
        writer = clean.write.option("batchsize", batch_size)
        if num_partitions:
            writer = writer.option("numPartitions", num_partitions)
        writer.jdbc(url, stage, mode="errorifexists", properties=properties)
        try:
            merged = _execute(conn, merge_sql(spec, table, stage, dialect))
        finally:
            _execute(conn, f"DROP TABLE {stage}")
        return JdbcLoadResult(merged, quarantined, drift)
    finally:
        conn.close()


def read_jdbc(spark: SparkSession, url: str, table: str, spec: TableSpec, properties: dict[str, str] | None = None) -> DataFrame:
    """The table read back in the declared layout (column names matched case-insensitively)."""
    df = spark.read.jdbc(url, table, properties=dict(properties or {}))
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
