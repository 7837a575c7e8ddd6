"""Parquet tables with keyed-load semantics.

A table is a folder of numbered snapshots ``v=000001``, ``v=000002``...  Loads
append files to the current snapshot; a merge writes the next snapshot.  A
snapshot counts once it holds this module's own marker file, which is written
last, so readers never see a half written one.  What an interrupted merge left
behind is ignored: its number is not used again.  Reading never writes.
Parquet has no primary key: the keyed writers below enforce one id per row
themselves and assume one writer per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpwright.sinks import fs

_COMMITTED = "_committed"


@dataclass
class ParquetTable:
    spark: SparkSession
    location: str
    schema: T.StructType

    def _numbers(self) -> list[int]:
        """Numbers of all snapshot folders, committed or not."""
        return [int(name[2:]) for name, is_dir, _, _ in fs.list_dir(self.spark, self.location)
                if is_dir and name.startswith("v=")]

    def _path(self, number: int) -> str:
        return f"{self.location}/v={number:06d}"

    def _next_path(self) -> str:
        return self._path(max(self._numbers(), default=0) + 1)

    def current_path(self) -> str | None:
        """Folder of the latest committed snapshot, None before the first write."""
        for number in sorted(self._numbers(), reverse=True):
            if fs.exists(self.spark, f"{self._path(number)}/{_COMMITTED}"):
                return self._path(number)
        return None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def _aligned(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def append(self, df: DataFrame) -> None:
        """Append rows (columns aligned by name to the table schema)."""
        path = self.current_path()
        if path is None:
            # An empty snapshot is committed first, so that rows count as soon as Spark has committed them.
            path = self._next_path()
            fs.touch(self.spark, f"{path}/{_COMMITTED}")
        self._aligned(df).write.mode("append").parquet(path)

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the next snapshot; it becomes current when committed."""
        path = self._next_path()
        self._aligned(df).write.parquet(path)
        fs.touch(self.spark, f"{path}/{_COMMITTED}")

    def storage_bytes(self) -> int:
        """Bytes of the current snapshot's data files."""
        return sum(size for name, is_dir, size, _ in fs.list_dir(self.spark, self.current_path() or self.location)
                   if not is_dir and not name.startswith(("_", ".")))


def write_partitioned_replace(df: DataFrame, location: str, partition_cols: list[str]) -> None:
    """Write rows so that each partition value present replaces only its own folder.

    A retry of the same unit of work (for example one archive) replaces what
    an earlier, interrupted attempt wrote for it.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(location))
