"""Helpers shared by the text operators: tables, staged results, folds, samples and per-text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright.session import run_folder

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Text handled at once inside a task, in characters. A longer text is handled alone.
SLICE_CHARS = 2_000_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    This cuts the lineage with a copy that survives lost executors, and tells
    Spark the true size of the result before it plans the next join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def uniform(key: Column, seed: str) -> Column:
    """A number in [0, 1) that depends on the key and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(2**53))


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int, seed: str) -> DataFrame:
    """About ``per_class`` rows of each label value, chosen by a hash of the key.

    The rows of a class are counted first, and its share is taken by comparing
    each row's hash with one threshold, so nothing is sorted and a large class
    is never gathered. Rows without a label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    share = counts.select(F.col(label).alias("_label"), (F.lit(float(per_class)) / F.col("count")).alias("_share"))
    return (rows.join(F.broadcast(share), F.col(label) == F.col("_label"))
            .where(uniform(F.col(key), seed) < F.col("_share")).drop("_label", "_share"))


def with_text_columns(df: DataFrame, new: T.StructType, start: Callable[[], Callable[[list], list]],
                      column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from one text column in Arrow batches.

    ``start`` runs once in each task and returns a function from a list of
    texts (or None) to one list or Arrow array for each new column. ``keep``
    names the columns to pass on (default: all). A column of ``df`` that has
    the name of a new one is replaced.
    """
    names = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{column}`").cast("string").alias("_text"))
    schema = T.StructType([*source.schema.fields[:-1], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for low, high in slices(texts):
                part = batch.slice(low, high - low)
                made = work(texts[low:high])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(x if isinstance(x, pa.Array) else pa.array(x) for x in made)],
                    names=schema.names)

    return source.mapInArrow(run, schema)


class Numbered(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def slices(texts: list) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about ``SLICE_CHARS`` characters."""
    low = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_CHARS:
            yield low, i + 1
            low, size = i + 1, 0
    if low < len(texts):
        yield low, len(texts)
