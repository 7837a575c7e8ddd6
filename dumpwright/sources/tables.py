"""Reading the loader's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpwright.schemas import TableSpec

LINE_TABLES = {"comment": "comment_lines", "submission": "submission_lines"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder: ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(scan: DataFrame) -> DataFrame:
    """Spread a plain file scan over all cores when it has fewer partitions than cores.

    One archive, or one small table file, is a single partition, and the
    per-line validation that follows is the costly step.  Scans with enough
    partitions (the normal case at scale) are left as they are, with no
    shuffle.  Only call this on a plain scan: counting its partitions plans
    the scan but runs nothing.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < cores:
        return scan.repartition(cores)
    return scan


def read_lines(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """Decoded archive lines of one record kind: ``path, line_no, line``."""
    return spread(read_table(spark, tables_dir, LINE_TABLES[kind]).select("path", "line_no", "line"))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """A table in its declared layout: columns by name, missing ones NULL, extra ones dropped, types cast.

    A stored value that does not fit its declared type raises an error.
    """
    have = set(df.columns)
    cols: list[Column] = []
    for f in spec.schema.fields:
        if f.name in have:
            c = F.col(f.name)
            cols.append((c if df.schema[f.name].dataType == f.dataType else c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
