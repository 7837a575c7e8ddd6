"""Audits of stored tables: schema drift, size statistics, broken dates and epoch exports."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright.schemas import TableSpec
from dumpwright.sinks.fs import open_path

log = logging.getLogger(__name__)

GIB = float(2**30)

DRIFT_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("issue", T.StringType()),
    T.StructField("expected", T.StringType()),
    T.StructField("actual", T.StringType()),
])


def drift_rows(actual: T.StructType, spec: TableSpec) -> list[tuple]:
    """Differences of a table schema from its declared layout, by column name (case-sensitive).

    Order and nullability are ignored; each differing column is reported once.
    """
    expected = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
    have = {f.name: f.dataType.simpleString() for f in actual.fields}
    rows = []
    for name in expected:
        if name not in have:
            rows.append((spec.name, name, "missing", expected[name], None))
        elif have[name] != expected[name]:
            rows.append((spec.name, name, "type_mismatch", expected[name], have[name]))
    for name in have:
        if name not in expected:
            rows.append((spec.name, name, "extra", None, have[name]))
    return rows


def schema_drift(spark: SparkSession, tables: list[tuple[DataFrame, TableSpec]]) -> DataFrame:
    """Advisory drift report of target tables (metadata only; nothing is altered)."""
    rows = [r for df, spec in tables for r in drift_rows(df.schema, spec)]
    for r in rows:
        log.warning("schema drift in %s: column %s %s (expected %s, actual %s)", *r)
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


#: Parquet footers that one task reads.
FOOTERS_PER_TASK = 16


def _data_files(df: DataFrame) -> list[str]:
    return [unquote(p) for p in df.inputFiles() if not p.rsplit("/", 1)[-1].startswith(("_", "."))]


def _file_sizes(spark: SparkSession, files: list[str]) -> int:
    """Total bytes of the given data files, listing each folder once (metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    wanted = {str(jvm.org.apache.hadoop.fs.Path(f)) for f in files}
    folders = {f.rsplit("/", 1)[0] for f in wanted}
    total = 0
    for folder in folders:
        p = jvm.org.apache.hadoop.fs.Path(folder)
        for st in p.getFileSystem(conf).listStatus(p):
            if str(st.getPath()) in wanted:
                total += int(st.getLen())
    return total


def table_stats(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Exact row count and storage bytes of the data files of each table, with GiB to 3 decimals."""
    rows = []
    for name, df in tables:
        rows.append((name, df.count(), _file_sizes(spark, _data_files(df))))
    out = spark.createDataFrame(rows, "target string, rows bigint, bytes bigint")
    return out.withColumn("gib", F.round(F.col("bytes") / F.lit(GIB), 3))


def _footer_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.parquet as pq

    for b in batches:
        names, counts = [], []
        for target, path in zip(b.column("target").to_pylist(), b.column("file").to_pylist()):
            with open_path(path) as fh:
                counts.append(pq.ParquetFile(fh).metadata.num_rows)
            names.append(target)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts, pa.int64())],
                                         names=["target", "rows"])


def table_stats_estimate(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row counts of each table from Parquet footers (file metadata), read in parallel on executors."""
    import sys

    from dumpwright.session import ship_by_value

    ship_by_value(sys.modules[__name__])
    files = [(name, f) for name, df in tables for f in _data_files(df)]
    listing = spark.createDataFrame(files, "target string, file string")
    per_file = listing.repartition(len(files) // FOOTERS_PER_TASK + 1).mapInArrow(
        _footer_rows, "target string, rows bigint"
    )
    names = spark.createDataFrame([(n,) for n, _ in tables], "target string")
    sums = per_file.groupBy("target").agg(F.sum("rows").cast("double").alias("rows_estimate"))
    return names.join(sums, "target", "left").select(
        "target", F.coalesce("rows_estimate", F.lit(0.0)).alias("rows_estimate")
    )


def broken_date(before: str = "1990-01-01 00:00:00") -> Column:
    """Whether a row's creation time lies before ``before`` (UTC), such as the epoch-0 fallback."""
    return F.col("created_utc") < F.to_timestamp(F.lit(before + "Z"), "yyyy-MM-dd HH:mm:ssX")


def find_broken_dates(submissions: DataFrame, before: str = "1990-01-01 00:00:00") -> DataFrame:
    """Stored rows whose creation time lies before ``before`` (UTC)."""
    return submissions.where(broken_date(before))


def export_epoch(table: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Stored rows with ``created_utc, edited, retrieved_on`` as epoch seconds; a NULL edit time is 0."""
    cols = []
    for f in table.schema.fields:
        if f.name in drop:
            continue
        if f.name in ("created_utc", "retrieved_on"):
            cols.append(F.unix_seconds(F.col(f.name)).alias(f.name))
        elif f.name == "edited":
            cols.append(F.coalesce(F.unix_seconds(F.col(f.name)), F.lit(0).cast("bigint")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return table.select(*cols)
